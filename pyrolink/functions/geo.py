"""Projection and unit rules as column expressions.

Positions are carried in lon/lat degrees (WGS84) and projected to the Albers
equal-area conic used for all metric work (EPSG:5070: GRS80 ellipsoid,
standard parallels 29.5 and 45.5 N, origin 23 N 96 W, no false origin).
Formulas follow Snyder, *Map Projections: A Working Manual* (USGS PP 1395),
ellipsoidal form.  The inverse iterates the published latitude update inside
a higher-order ``aggregate`` so the plan stays JVM-side.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Square metres per acre (international acre).
ACRE_M2 = 4046.8564224
# Acres given to a satellite detection when no pixel-size zone applies.
DEFAULT_PIXEL_ACRES = 100.0

# GRS80 ellipsoid and the EPSG:5070 parameters.
_A = 6378137.0
_INV_F = 298.257222101
_PHI1, _PHI2, _PHI0, _LAM0 = 29.5, 45.5, 23.0, -96.0

_F = 1.0 / _INV_F
E2 = _F * (2.0 - _F)
E = math.sqrt(E2)


def _q(phi: float) -> float:
    s = math.sin(phi)
    return (1 - E2) * (s / (1 - E2 * s * s) - math.log((1 - E * s) / (1 + E * s)) / (2 * E))


def _m(phi: float) -> float:
    s = math.sin(phi)
    return math.cos(phi) / math.sqrt(1 - E2 * s * s)


_p1, _p2, _p0 = (math.radians(v) for v in (_PHI1, _PHI2, _PHI0))
N = (_m(_p1) ** 2 - _m(_p2) ** 2) / (_q(_p2) - _q(_p1))
C = _m(_p1) ** 2 + N * _q(_p1)
RHO0 = _A * math.sqrt(C - N * _q(_p0)) / N
Q_POLE = _q(math.pi / 2)


def albers_xy(lon: float, lat: float) -> tuple[float, float]:
    """Plain-Python forward projection (used by tests and small helpers)."""
    q = _q(math.radians(lat))
    rho = _A * math.sqrt(C - N * q) / N
    theta = N * math.radians(lon - _LAM0)
    return rho * math.sin(theta), RHO0 - rho * math.cos(theta)


def project(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Forward projection of lon/lat degree columns to (x, y) metres."""
    s = F.sin(F.radians(lat))
    q = (1 - E2) * (
        s / (1 - E2 * s * s) - F.log((1 - E * s) / (1 + E * s)) / (2 * E)
    )
    rho = F.sqrt(F.lit(C) - q * N) * (_A / N)
    theta = F.radians(lon - _LAM0) * N
    return rho * F.sin(theta), F.lit(RHO0) - rho * F.cos(theta)


def project_struct(point: Column) -> Column:
    """Project a ``struct<x: lon, y: lat>`` to ``struct<x, y>`` in metres."""
    x, y = project(point["x"], point["y"])
    return F.struct(x.alias("x"), y.alias("y"))


def unproject(x: Column, y: Column, iterations: int = 8) -> tuple[Column, Column]:
    """Inverse projection of (x, y) metres to (lon, lat) degrees.

    Latitude solves q(phi) = q by Snyder's fixed-point update (eq. 3-16),
    started at asin(q/2); eight steps reach double precision.
    """
    rho = F.sqrt(x * x + (F.lit(RHO0) - y) * (F.lit(RHO0) - y))
    theta = F.atan2(x, F.lit(RHO0) - y)
    q = (F.lit(C) - rho * rho * (N * N / (_A * _A))) / N
    q = F.greatest(F.least(q, F.lit(Q_POLE)), F.lit(-Q_POLE))
    lon = F.degrees(theta / N) + _LAM0

    def step(phi: Column, _unused: Column) -> Column:
        s = F.sin(phi)
        one = 1 - E2 * s * s
        return phi + (one * one) / (2 * F.cos(phi)) * (
            q / (1 - E2) - s / one + F.log((1 - E * s) / (1 + E * s)) / (2 * E)
        )

    phi0 = F.asin(F.greatest(F.least(q / 2, F.lit(1.0)), F.lit(-1.0)))
    phi = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), phi0, step)
    return lon, F.degrees(phi)


def lon_lat(x: np.ndarray, y: np.ndarray, iterations: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Inverse projection of whole arrays, as in :func:`unproject`."""
    rho = np.hypot(x, RHO0 - y)
    theta = np.arctan2(x, RHO0 - y)
    q = np.clip((C - (rho * N / _A) ** 2) / N, -Q_POLE, Q_POLE)
    phi = np.arcsin(np.clip(q / 2, -1, 1))
    for _ in range(iterations):
        s = np.sin(phi)
        one = 1 - E2 * s * s
        phi = phi + one * one / (2 * np.cos(phi)) * (
            q / (1 - E2) - s / one + np.log((1 - E * s) / (1 + E * s)) / (2 * E)
        )
    return np.degrees(theta / N) + _LAM0, np.degrees(phi)


def radius_from_acres(acres: Column) -> Column:
    """Radius in metres of the disc whose area is ``acres``."""
    return F.sqrt(acres * ACRE_M2 / math.pi)


def acres_to_m2(acres: Column) -> Column:
    return acres * ACRE_M2


def m2_to_acres(m2: Column, digits: int = 2) -> Column:
    """Square metres to acres, rounded half away from zero."""
    return F.round(m2 / ACRE_M2, digits)


def valid_lat_lon(lat: Column, lon: Column) -> Column:
    """Latitude within +-90 and longitude within +-360, bounds included, not null."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-360.0, 360.0)
    )
