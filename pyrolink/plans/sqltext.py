"""Portable SQL fragments used by the reference SQL of each job.

The jobs themselves are DataFrame plans; the SQL constants beside them state
the same results in plain SQL over the input tables (views named after the
tables) and are what the tests compare against.  These fragments spell the
shared rules once: projection, day parsing and validity.
"""

from __future__ import annotations

from pyrolink.functions import geo

ACRE = repr(geo.ACRE_M2)


def albers_x(lon: str, lat: str) -> str:
    return (
        f"({geo._A!r} * sqrt({geo.C!r} - {geo.N!r} * {_q(lat)}) / {geo.N!r}"
        f" * sin({geo.N!r} * radians({lon} + 96.0)))"
    )


def albers_y(lon: str, lat: str) -> str:
    return (
        f"({geo.RHO0!r} - {geo._A!r} * sqrt({geo.C!r} - {geo.N!r} * {_q(lat)}) / {geo.N!r}"
        f" * cos({geo.N!r} * radians({lon} + 96.0)))"
    )


def _q(lat: str) -> str:
    s = f"sin(radians({lat}))"
    e2, e = repr(geo.E2), repr(geo.E)
    return (
        f"((1 - {e2}) * ({s} / (1 - {e2} * {s} * {s})"
        f" - ln((1 - {e} * {s}) / (1 + {e} * {s})) / (2 * {e})))"
    )


def year_day(col: str) -> str:
    """yyyyDDD text to a date, null unless seven digits naming a real day."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{7}}') "
        f"THEN CAST(try_strptime({col}, '%Y%j') AS DATE) END)"
    )


def ymd(col: str) -> str:
    """yyyy-MM-dd text to a date, null when it does not parse."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def valid_loc(lat: str, lon: str) -> str:
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -360 AND 360)"


def utc(ts: str) -> str:
    """A time-zone aware timestamp as a plain UTC timestamp."""
    return f"timezone('UTC', {ts})"


VALID_DETECTIONS = f"""
SELECT DISTINCT det_id, {utc('ingest_time')} AS ingest_time, source,
       {year_day('year_day')} AS day, lat, lon,
       {albers_x('lon', 'lat')} AS x, {albers_y('lon', 'lat')} AS y
FROM detections
WHERE {year_day('year_day')} IS NOT NULL AND {valid_loc('lat', 'lon')}
"""
