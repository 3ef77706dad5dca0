"""Validation and date rules applied to canonical raw records.

Each rule is a column predicate; ``flag_*`` functions add one boolean per rule
so the same plan yields both the kept rows and per-source drop counts (one
grouped aggregate with map-side combine, never a driver loop).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink.functions import dates
from pyrolink.functions.geo import ACRE_M2, valid_lat_lon

# Reports growing this many acres per day or less collapse to their start day.
GROWTH_OVERRIDE_ACRES_PER_DAY = 10.0


def flag_points(raw: DataFrame) -> DataFrame:
    """Rule flags for point records: bad date, bad location."""
    return raw.withColumn("bad_date", F.col("start_day").isNull()).withColumn(
        "bad_location", ~valid_lat_lon(F.col("lat"), F.col("lon"))
    )


def valid_points(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("start_day").isNotNull() & valid_lat_lon(F.col("lat"), F.col("lon")))


def area_ok(area: Column) -> Column:
    return area.isNotNull() & (area > 0)


def report_interval(start: Column, end_raw: Column, acres: Column, override: bool = True):
    """Report interval after the ordering rule and, optionally, the growth override.

    The end defaults to the start and a start after the end moves back to the
    end.  With ``override``, a report that spans no whole day or grows at most
    ten acres per day collapses to its start day.
    """
    s, e = dates.ordered_interval(start, end_raw)
    if not override:
        return s, e
    dd = F.datediff(e, s)
    collapse = (dd == 0) | (acres / F.when(dd != 0, dd) <= GROWTH_OVERRIDE_ACRES_PER_DAY)
    return s, F.when(collapse, s).otherwise(e)


def valid_reports(raw: DataFrame, override: bool = True) -> DataFrame:
    """Valid ground records with their date rules applied (start_date, end_date, area_m2)."""
    kept = raw.where(
        F.col("start_day").isNotNull()
        & area_ok(F.col("area_acres"))
        & valid_lat_lon(F.col("lat"), F.col("lon"))
    )
    s, e = report_interval(F.col("start_day"), F.col("end_day_raw"), F.col("area_acres"), override)
    return kept.withColumn("start_date", s).withColumn("end_date", e).withColumn(
        "area_m2", F.col("area_acres") * ACRE_M2
    )


def valid_polygons(raw: DataFrame) -> DataFrame:
    """Valid perimeter records (area, start and a usable ring present)."""
    return raw.where(
        F.col("start_day").isNotNull() & area_ok(F.col("area_acres")) & F.col("valid_shape")
    ).withColumn("start_date", F.col("start_day")).withColumn("end_date", F.col("end_day"))
