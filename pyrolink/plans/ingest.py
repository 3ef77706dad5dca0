"""Ingest jobs: canonical scans, validation counts, date rules, layers and units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink.functions import dates, geo
from pyrolink.functions import rings as R
from pyrolink.functions.geo import DEFAULT_PIXEL_ACRES
from pyrolink.operators import ingest, layers
from pyrolink.plans import sqltext
from pyrolink.plans.common import Inputs


def scan_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satellite detections as canonical raw records (no row dropped)."""
    r = Inputs(spark, data_dir).raw_points
    return r.select(
        "raw_id", "source", "start_ts", "end_ts", "lat", "lon", "fire_name", "fire_type", "attrs"
    )


def scan_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident reports as canonical raw records with end-of-day times."""
    r = Inputs(spark, data_dir).raw_reports
    return r.select(
        "raw_id", "start_ts", "end_ts", "area_acres", "fire_id", "fire_name", "fire_type", "lat", "lon"
    )


def scan_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perimeter polygons as canonical raw records with repaired rings."""
    r = Inputs(spark, data_dir).raw_polygons
    return r.select(
        "raw_id", "source", "start_ts", "end_ts", "area_m2", "fire_id", "fire_name", "fire_type",
        F.col("n_rings").cast("int").alias("n_rings"),
        F.col("n_points").cast("int").alias("n_points"),
        "valid_shape",
    )


def scan_by_source(spark: SparkSession, data_dir: str, slug: str = "sat_crops") -> DataFrame:
    """Raw detection rows of one source only (exact slug match)."""
    return Inputs(spark, data_dir).t.detections.where(F.col("source") == slug)


def _point_rows(inp: Inputs) -> DataFrame:
    d = inp.t.detections.select("source", "lat", "lon")
    r = inp.t.incident_reports.select(
        "source", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return d.unionByName(r)


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: point rows read, kept, dropped for a null or out-of-range coordinate."""
    p = _point_rows(Inputs(spark, data_dir))
    null = F.col("lat").isNull() | F.col("lon").isNull()
    ok = geo.valid_lat_lon(F.col("lat"), F.col("lon"))
    return p.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(ok, 1)).alias("rows_kept"),
        F.count(F.when(null, 1)).alias("dropped_null"),
        F.count(F.when(~null & ~ok, 1)).alias("dropped_range"),
    )


def validate_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: report and perimeter rows dropped for a missing or non-positive area."""
    t = Inputs(spark, data_dir).t
    a = t.incident_reports.select("source", F.col("area").alias("a")).unionByName(
        t.perimeters.select("source", F.col("gis_acres").alias("a"))
    )
    return a.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("a").isNull(), 1)).alias("dropped_null"),
        F.count(F.when(F.col("a") <= 0, 1)).alias("dropped_nonpositive"),
        F.count(F.when(F.col("a") > 0, 1)).alias("rows_kept"),
        F.sum(F.when(F.col("a") > 0, F.col("a"))).alias("kept_acres"),
    )


def _dated(inp: Inputs) -> DataFrame:
    t = inp.t
    rep = t.incident_reports.select(
        "source",
        F.col("report_id").alias("row_id"),
        dates.parse_ymd(F.col("start_date")).alias("s0"),
        dates.parse_ymd(F.col("report_date")).alias("e0"),
    )
    per = t.perimeters.select(
        "source", F.col("perim_id").alias("row_id"), F.col("date_start").alias("s0"), F.col("date_end").alias("e0")
    )
    rows = rep.unionByName(per).where(F.col("s0").isNotNull())
    s, e = dates.ordered_interval(F.col("s0"), F.col("e0"))
    return rows.select("source", "row_id", s.alias("s"), e.alias("e"), (F.col("e0") < F.col("s0")).alias("inv"))


def date_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and perimeters with the ingest date rules applied."""
    d = _dated(Inputs(spark, data_dir))
    return d.select(
        "source",
        "row_id",
        dates.day_start(F.col("s")).alias("start_ts"),
        dates.day_end(F.col("e")).alias("end_ts"),
        F.coalesce("inv", F.lit(False)).alias("inverted"),
    )


def ground_end_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports collapsed to one day when they span no whole day or grow slowly."""
    t = Inputs(spark, data_dir).t
    r = t.incident_reports.select(
        "report_id", "area", dates.parse_ymd(F.col("start_date")).alias("s0"),
        dates.parse_ymd(F.col("report_date")).alias("e0"),
    ).where(F.col("s0").isNotNull() & ingest.area_ok(F.col("area")))
    s, e1 = dates.ordered_interval(F.col("s0"), F.col("e0"))
    _, e2 = ingest.report_interval(F.col("s0"), F.col("e0"), F.col("area"))
    out = r.select("report_id", s.alias("start_date"), e2.alias("end_date"), (e1 != e2).alias("overridden"))
    return out.select(
        "report_id", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"), "overridden",
    )


def _located_detections(inp: Inputs) -> DataFrame:
    return inp.t.detections.where(geo.valid_lat_lon(F.col("lat"), F.col("lon")))


def layer_pixel_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (detection, containing zone) with its pixel acres; no zone gives 100 acres."""
    inp = Inputs(spark, data_dir)
    d = _located_detections(inp).select("det_id", "ingest_time", "lat", "lon")
    z = layers.all_zones(d, inp.t.pixel_areas, ["acre_pixel"])
    return z.select(
        "det_id", "ingest_time", "zone_id",
        F.coalesce("acre_pixel", F.lit(DEFAULT_PIXEL_ACRES)).alias("acres"),
    )


def layer_lookup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection with the smallest containing zone's pixel acres (100 when none)."""
    inp = Inputs(spark, data_dir)
    d = _located_detections(inp).select("det_id", "ingest_time", "lat", "lon")
    z = layers.first_zone(d, inp.t.pixel_areas, ["acre_pixel"])
    return z.select(
        "det_id", "ingest_time", "zone_id",
        F.coalesce("acre_pixel", F.lit(DEFAULT_PIXEL_ACRES)).alias("acres"),
    )


def firetype_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wildfire when the detection's month is in its zone's season list, else prescribed."""
    inp = Inputs(spark, data_dir)
    v = inp.valid_points.select(
        F.col("raw_id").alias("det_id"), "ingest_time", "lat", "lon", F.month("start_day").alias("month")
    )
    return layers.season_type(v, inp.t.fire_seasons).select(
        "det_id", "ingest_time", F.col("month").cast("int").alias("month"), "zone_id", "fire_type"
    )


def attribute_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unmapped detection column as (det_id, name, value) text rows."""
    r = Inputs(spark, data_dir).raw_points
    m = F.map_concat(F.col("attrs"), F.create_map(F.lit("source"), F.col("source")))
    return r.select(F.col("raw_id").alias("det_id"), F.explode(m).alias("name", "value"))


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections and reports projected to equal-area metres with their disc radius."""
    t = Inputs(spark, data_dir).t
    d = t.detections.select(
        "source", F.col("det_id").alias("row_id"), "lat", "lon", F.lit(DEFAULT_PIXEL_ACRES).alias("acres")
    )
    r = t.incident_reports.select(
        "source", F.col("report_id").alias("row_id"), F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"), F.col("area").alias("acres"),
    ).where(ingest.area_ok(F.col("acres")))
    p = d.unionByName(r).where(geo.valid_lat_lon(F.col("lat"), F.col("lon")))
    x, y = geo.project(F.col("lon"), F.col("lat"))
    return p.select("source", "row_id", x.alias("x"), y.alias("y"), geo.radius_from_acres(F.col("acres")).alias("radius_m"))


def unproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of detections through the projection and its inverse."""
    t = Inputs(spark, data_dir).t
    d = t.detections.where(
        F.col("lat").between(-85.0, 85.0) & F.col("lon").between(-180.0, 180.0)
    )
    x, y = geo.project(F.col("lon"), F.col("lat"))
    p = d.select("det_id", "ingest_time", x.alias("x"), y.alias("y"))
    lon, lat = geo.unproject(F.col("x"), F.col("y"))
    return p.select("det_id", "ingest_time", lon.alias("lon"), lat.alias("lat"))


def unit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and perimeter areas in square metres and back to acres (2 decimals)."""
    t = Inputs(spark, data_dir).t
    a = t.incident_reports.select("source", F.col("report_id").alias("row_id"), F.col("area").alias("a")).unionByName(
        t.perimeters.select("source", F.col("perim_id").alias("row_id"), F.col("gis_acres").alias("a"))
    ).where(F.col("a").isNotNull())
    m2 = geo.acres_to_m2(F.col("a"))
    return a.select("source", "row_id", m2.alias("area_m2"), geo.m2_to_acres(m2).alias("acres_back"))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows read, dropped by the first failing rule, kept, and kept date range."""
    t = Inputs(spark, data_dir).t
    d = t.detections.select(
        "source",
        dates.parse_year_day(F.col("year_day")).alias("start"),
        F.lit(False).alias("bad_area"),
        (~geo.valid_lat_lon(F.col("lat"), F.col("lon"))).alias("bad_loc"),
    )
    r = t.incident_reports.select(
        "source",
        dates.parse_ymd(F.col("start_date")).alias("start"),
        (~ingest.area_ok(F.col("area"))).alias("bad_area"),
        (~geo.valid_lat_lon(F.col("latitude"), F.col("longitude"))).alias("bad_loc"),
    )
    p = t.perimeters.select(
        "source",
        F.col("date_start").alias("start"),
        (~ingest.area_ok(F.col("gis_acres"))).alias("bad_area"),
        (F.size(R.clean_rings(F.col("rings"))) == 0).alias("bad_loc"),
    )
    a = d.unionByName(r).unionByName(p)
    bad_date = F.col("start").isNull()
    bad_area = ~bad_date & F.col("bad_area")
    bad_loc = ~bad_date & ~F.col("bad_area") & F.col("bad_loc")
    kept = ~bad_date & ~F.col("bad_area") & ~F.col("bad_loc")
    return a.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.when(bad_date, 1)).alias("bad_date"),
        F.count(F.when(bad_area, 1)).alias("bad_area"),
        F.count(F.when(bad_loc, 1)).alias("bad_location"),
        F.count(F.when(kept, 1)).alias("rows_kept"),
        F.min(F.when(kept, F.col("start"))).alias("min_start"),
        F.max(F.when(kept, F.col("start"))).alias("max_start"),
    )


def identity_clumps(inp: Inputs, override: bool = False) -> DataFrame:
    """One clump per valid report or perimeter: clump_id, source, dates, area, identity."""
    rep = inp.valid_reports(override=override).select(
        F.col("raw_id").alias("clump_id"), "source", "start_date", "end_date", "area_m2",
        "fire_id", "fire_name", "fire_type", "lat", "lon", F.lit(None).alias("rings"),
    )
    per = inp.valid_polygons.select(
        F.col("raw_id").alias("clump_id"), "source", "start_date", "end_date", "area_m2",
        "fire_id", "fire_name", "fire_type", F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"), "rings",
    )
    return rep.unionByName(per, allowMissingColumns=True)


def clump_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clump per valid report and perimeter with its own dates and area."""
    c = identity_clumps(Inputs(spark, data_dir))
    return c.select("clump_id", "source", "start_date", "end_date", "area_m2")


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, each day that starts or ends some clump, with the counts of each."""
    c = identity_clumps(Inputs(spark, data_dir))
    ev = c.select("source", F.col("start_date").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        c.select("source", F.col("end_date").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    )
    return ev.groupBy("source", "day").agg(
        F.sum("s").cast("bigint").alias("n_starts"), F.sum("e").cast("bigint").alias("n_ends")
    ).orderBy("source", "day")


def multiday_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid record spread over its days with its area divided equally."""
    c = identity_clumps(Inputs(spark, data_dir))
    n = F.datediff("end_date", "start_date") + 1
    return c.select(
        "source", F.col("clump_id").alias("row_id"),
        F.explode(F.sequence("start_date", "end_date")).alias("day"),
        (F.col("area_m2") / n).alias("area_m2"),
    )


# Reference SQL: per-source location checks over detections and reports.
VALIDATE_LOCATIONS_SQL = """
WITH p AS (SELECT source, lat, lon FROM detections
           UNION ALL SELECT source, latitude, longitude FROM incident_reports)
SELECT source, count(*) AS rows_in,
       count(*) FILTER (WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -360 AND 360) AS rows_kept,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS dropped_null,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL
                        AND NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -360 AND 360)) AS dropped_range
FROM p GROUP BY source
"""

# Reference SQL: report end override.
GROUND_END_OVERRIDE_SQL = f"""
WITH r AS (
  SELECT report_id, area, {sqltext.ymd('start_date')} AS s0, {sqltext.ymd('report_date')} AS e0
  FROM incident_reports),
o AS (
  SELECT report_id, area, CASE WHEN coalesce(e0, s0) < s0 THEN coalesce(e0, s0) ELSE s0 END AS s,
         coalesce(e0, s0) AS e
  FROM r WHERE s0 IS NOT NULL AND area > 0),
f AS (
  SELECT report_id, s AS start_date,
         CASE WHEN e - s = 0 OR area / (e - s) <= 10 THEN s ELSE e END AS end_date, e
  FROM o)
SELECT report_id, start_date, end_date, CAST(end_date - start_date + 1 AS INT) AS days,
       end_date <> e AS overridden
FROM f
"""

# Reference SQL: square metres and back.
UNIT_CONVERSION_SQL = f"""
SELECT source, report_id AS row_id, area * {sqltext.ACRE} AS area_m2,
       round(area * {sqltext.ACRE} / {sqltext.ACRE}, 2) AS acres_back
FROM incident_reports WHERE area IS NOT NULL
UNION ALL
SELECT source, perim_id, gis_acres * {sqltext.ACRE}, round(gis_acres * {sqltext.ACRE} / {sqltext.ACRE}, 2)
FROM perimeters WHERE gis_acres IS NOT NULL
"""



# Reference SQL: per-source area checks over report and perimeter rows.
VALIDATE_AREA_SQL = """
WITH a AS (SELECT source, area AS a FROM incident_reports
           UNION ALL SELECT source, gis_acres FROM perimeters)
SELECT source, count(*) AS rows_in,
       count(*) FILTER (WHERE a IS NULL) AS dropped_null,
       count(*) FILTER (WHERE a <= 0) AS dropped_nonpositive,
       count(*) FILTER (WHERE a > 0) AS rows_kept,
       sum(a) FILTER (WHERE a > 0) AS kept_acres
FROM a GROUP BY source
"""

# Reference SQL: date rules of reports and perimeters (missing end, inverted
# interval, midnight start and end of day).
DATE_RULES_SQL = f"""
WITH d AS (SELECT source, report_id AS row_id, {sqltext.ymd('start_date')} AS s0,
                  {sqltext.ymd('report_date')} AS e0 FROM incident_reports
           UNION ALL SELECT source, perim_id, date_start, date_end FROM perimeters),
n AS (SELECT source, row_id, s0, e0, coalesce(e0, s0) AS e FROM d WHERE s0 IS NOT NULL)
SELECT source, row_id, CAST(least(s0, e) AS TIMESTAMP) AS start_ts,
       CAST(e AS TIMESTAMP) + INTERVAL 86399 SECOND AS end_ts,
       coalesce(e0 < s0, false) AS inverted
FROM n
"""

# Reference SQL: the detection rows of the default source, unchanged.
SCAN_BY_SOURCE_SQL = """
SELECT det_id, year_day, lat, lon, method, frp, confidence, fire_type, tile, source,
       timezone('UTC', ingest_time) AS ingest_time, scan_file
FROM detections WHERE source = 'sat_crops'
"""

# Reference SQL: one clump per valid report or perimeter with its ruled dates.
CLUMP_IDENTITY_SQL = f"""
WITH r AS (
  SELECT report_id AS clump_id, source, {sqltext.ymd('start_date')} AS s0,
         {sqltext.ymd('report_date')} AS e0, area AS a
  FROM incident_reports
  WHERE {sqltext.ymd('start_date')} IS NOT NULL AND area > 0 AND {sqltext.valid_loc('latitude', 'longitude')}
  UNION ALL
  SELECT perim_id, source, date_start, date_end, gis_acres FROM perimeters
  WHERE date_start IS NOT NULL AND gis_acres > 0
    AND len(list_filter(coalesce(rings, []), lambda x: len(list_distinct(x)) >= 3)) > 0)
SELECT clump_id, source, least(s0, coalesce(e0, s0)) AS start_date, coalesce(e0, s0) AS end_date,
       a * {sqltext.ACRE} AS area_m2
FROM r
"""

# Reference SQL: per source, the days that start or end identity clumps.
ACTIVITY_DAYS_SQL = f"""
WITH c AS ({CLUMP_IDENTITY_SQL}),
ev AS (SELECT source, start_date AS day, 1 AS s, 0 AS e FROM c
       UNION ALL SELECT source, end_date, 0, 1 FROM c)
SELECT source, day, CAST(sum(s) AS BIGINT) AS n_starts, CAST(sum(e) AS BIGINT) AS n_ends
FROM ev GROUP BY source, day
"""

# Reference SQL: identity clumps spread over their days, area split equally.
MULTIDAY_EXPAND_SQL = f"""
WITH c AS ({CLUMP_IDENTITY_SQL})
SELECT source, clump_id AS row_id,
       CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day,
       area_m2 / (datediff('day', start_date, end_date) + 1) AS area_m2
FROM c
"""

# Reference SQL: per-source load counts, each dropped row under its first
# failing rule (date, area, location or shape), and the kept date range.
INGEST_METRICS_SQL = f"""
WITH d AS (
  SELECT source, {sqltext.year_day('year_day')} AS s, true AS area_ok,
         coalesce({sqltext.valid_loc('lat', 'lon')}, false) AS loc_ok FROM detections
  UNION ALL
  SELECT source, {sqltext.ymd('start_date')}, coalesce(area > 0, false),
         coalesce({sqltext.valid_loc('latitude', 'longitude')}, false) FROM incident_reports
  UNION ALL
  SELECT source, date_start, coalesce(gis_acres > 0, false),
         len(list_filter(coalesce(rings, []), lambda x: len(list_distinct(x)) >= 3)) > 0 FROM perimeters),
f AS (SELECT *, s IS NOT NULL AND area_ok AND loc_ok AS kept FROM d)
SELECT source, count(*) AS rows_read,
       count(*) FILTER (WHERE s IS NULL) AS bad_date,
       count(*) FILTER (WHERE s IS NOT NULL AND NOT area_ok) AS bad_area,
       count(*) FILTER (WHERE s IS NOT NULL AND area_ok AND NOT loc_ok) AS bad_location,
       count(*) FILTER (WHERE kept) AS rows_kept,
       min(s) FILTER (WHERE kept) AS min_start, max(s) FILTER (WHERE kept) AS max_start
FROM f GROUP BY source
"""
