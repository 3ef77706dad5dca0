"""Polygon ring expressions on ``array<array<struct<x, y>>>`` columns.

Rings come outer first, holes after; a point is inside a shape when it lies
inside an odd number of its rings (even-odd rule).  All functions here are
higher-order Spark SQL expressions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyrolink.functions.geo import project_struct


def close_ring(ring: Column) -> Column:
    """Append the first point when the last point differs from it."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when(F.size(ring) == 0, ring).when(
        first != last, F.concat(ring, F.array(first))
    ).otherwise(ring)


def clean_rings(rings: Column) -> Column:
    """Close open rings and drop rings with fewer than three distinct points."""
    closed = F.transform(F.coalesce(rings, F.array()), close_ring)
    return F.filter(closed, lambda r: F.size(F.array_distinct(r)) >= 3)


def count_points(rings: Column) -> Column:
    """Number of points over all rings (closing points included)."""
    return F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r))


def project_rings(rings: Column) -> Column:
    """Project every vertex from lon/lat degrees to equal-area metres."""
    return F.transform(rings, lambda r: F.transform(r, project_struct))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of one closed ring (positive when counter-clockwise)."""

    def twice(ring: Column) -> Column:
        n = F.size(ring)
        return F.aggregate(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            F.lit(0.0),
            lambda acc, i: acc
            + F.when(
                i < n,
                F.element_at(ring, i)["x"] * F.element_at(ring, i + 1)["y"]
                - F.element_at(ring, i + 1)["x"] * F.element_at(ring, i)["y"],
            ).otherwise(F.lit(0.0)),
        )

    return _with(ring, twice) / 2.0


def nested_polygon_area(rings: Column) -> Column:
    """Even-odd area of rings whose holes lie inside the first ring.

    With nesting, the even-odd set is the outer ring minus its holes.
    """

    def of_shape(rings: Column) -> Column:
        outer = F.abs(ring_signed_area(F.element_at(rings, 1)))
        holes = F.aggregate(
            F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0))),
            F.lit(0.0),
            lambda acc, r: acc + F.abs(ring_signed_area(r)),
        )
        return F.when(F.size(rings) == 0, F.lit(0.0)).otherwise(outer - holes)

    return _with(rings, of_shape)


def ring_edges(rings: Column) -> Column:
    """Flatten rings into an array of edges ``struct<ax, ay, bx, by>``."""
    return F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(r) - 1, F.lit(1))),
                lambda i: F.struct(
                    F.element_at(r, i)["x"].alias("ax"),
                    F.element_at(r, i)["y"].alias("ay"),
                    F.element_at(r, F.least(i + 1, F.size(r)))["x"].alias("bx"),
                    F.element_at(r, F.least(i + 1, F.size(r)))["y"].alias("by"),
                ),
            ),
        )
    )


def point_in_edges(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd containment of a point in a shape given by its edges.

    Points on an edge count as inside.
    """

    def on_edge(e: Column) -> Column:
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        return (
            (cross == 0)
            & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
            & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
        )

    def crosses(e: Column) -> Column:
        straddles = (e["ay"] > py) != (e["by"] > py)
        x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        return straddles & (px < x_at)

    boundary = F.exists(edges, on_edge)
    n_cross = F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0)
    )
    return boundary | (n_cross % 2 == 1)


def _coords(rings: Column, axis: str) -> Column:
    return F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p[axis])))


def bbox(rings: Column) -> tuple[Column, Column, Column, Column]:
    """(min x, min y, max x, max y) over all vertices."""
    xs, ys = _coords(rings, "x"), _coords(rings, "y")
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def centroid(rings: Column) -> Column:
    """``struct<x, y>``: centroid of closed rings in metres whose holes lie inside the first ring.

    Sums the moments of the triangles between the first point and each edge;
    a hole's moments are taken off, whichever way it runs.  A shape without
    area has the mean of its outer ring's points, one without rings has nulls.
    """
    def of_ring(ring: Column, origin: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            a, b = F.element_at(ring, i), F.element_at(ring, i + 1)
            ax, ay, bx, by = a["x"] - origin["x"], a["y"] - origin["y"], b["x"] - origin["x"], b["y"] - origin["y"]
            twice = ax * by - bx * ay
            return F.struct(
                (acc["a"] + twice).alias("a"), (acc["x"] + (ax + bx) * twice).alias("x"), (acc["y"] + (ay + by) * twice).alias("y")
            )

        edges = F.slice(F.sequence(F.lit(1), F.size(ring)), 1, F.size(ring) - 1)
        return F.aggregate(edges, F.struct(*[F.lit(0.0).alias(c) for c in "axy"]), add)

    def signed(m: Column, place: Column) -> Column:
        sign = F.signum(m["a"]) * F.when(place == 0, 1.0).otherwise(-1.0)
        return F.struct(*[(m[c] * sign).alias(c) for c in "axy"])

    def summed(acc: Column, m: Column) -> Column:
        return F.struct(*[(acc[c] + m[c]).alias(c) for c in "axy"])

    def of_shape(shape: Column) -> Column:
        origin = F.try_element_at(F.try_element_at(shape, F.lit(1)), F.lit(1))
        each = F.transform(F.transform(shape, lambda ring: of_ring(ring, origin)), signed)
        mean_x, mean_y = outer_ring_mean(shape)
        return _with(
            F.aggregate(each, F.struct(*[F.lit(0.0).alias(c) for c in "axy"]), summed),
            lambda m: F.struct(
                F.when(m["a"] > 0, origin["x"] + F.try_divide(m["x"], 3 * m["a"])).otherwise(mean_x).alias("x"),
                F.when(m["a"] > 0, origin["y"] + F.try_divide(m["y"], 3 * m["a"])).otherwise(mean_y).alias("y"),
            ),
        )

    return _with(rings, of_shape)


def outer_ring_mean(rings: Column) -> tuple[Column, Column]:
    """Mean of the distinct vertices of the first ring; null for a shape without one."""
    pts = F.array_distinct(F.try_element_at(rings, F.lit(1)))
    n = F.size(pts)
    sx = F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["x"])
    sy = F.aggregate(pts, F.lit(0.0), lambda acc, p: acc + p["y"])
    return F.try_divide(sx, n), F.try_divide(sy, n)
