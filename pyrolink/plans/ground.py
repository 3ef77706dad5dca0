"""Incident-report jobs: identity clumps, association by incident number, fire attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink.functions.text import fire_key
from pyrolink.operators import assoc, ordered
from pyrolink.plans import sqltext
from pyrolink.plans.common import Inputs


def ground_records(inp: Inputs, valid: DataFrame | None = None) -> DataFrame:
    """Valid reports (with the growth override) keyed for association."""
    r = inp.valid_reports(override=True) if valid is None else valid
    return keyed_reports(r, inp.params)


def keyed_reports(r: DataFrame, params: DataFrame) -> DataFrame:
    """Valid reports keyed by incident number, with the link gap of their source."""
    p = params.select(
        "source", F.greatest("back_days", "forward_days").cast("int").alias("gap"), "false_alarm_rate"
    )
    return r.join(F.broadcast(p), "source", "left").select(
        "source",
        F.col("raw_id").alias("row_id"),
        fire_key(F.col("fire_id")).alias("fire_key"),
        "start_date",
        "end_date",
        "area_m2",
        F.trim("fire_name").alias("name"),
        F.trim("fire_type").alias("ftype"),
        F.coalesce("gap", F.lit(0)).alias("gap"),
        "false_alarm_rate",
        "lat",
        "lon",
    )


def ground_fires(inp: Inputs, valid: DataFrame | None = None) -> DataFrame:
    """Reports with their ``fire_id`` (islands of overlapping windows per incident key)."""
    return assoc.id_islands(ground_records(inp, valid), gap="gap")


def modal_value(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Most frequent non-blank ``value`` per group; ties to the smallest value."""
    counted = (
        df.where(F.col(value).isNotNull() & (F.col(value) != ""))
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counted.groupBy(group).agg(F.min(F.struct((-F.col("n")).alias("k"), F.col(value).alias("v"))).alias("b"))
    return best.select(group, F.col("b.v").alias(out))


def assoc_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid report with its fire: equal incident key and overlapping windows."""
    f = ground_fires(Inputs(spark, data_dir))
    n = f.groupBy("fire_id").agg(F.count(F.lit(1)).alias("n_reports"))
    return f.join(n, "fire_id").select(F.col("row_id").alias("report_id"), "fire_key", "fire_id", "n_reports")


def assoc_by_id_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid report with its fire by the seeded row-order fold of incident numbers.

    Reports are taken in report-id order; an unlabelled report seeds and
    labels every report of its source with the same incident key whose dates
    overlap its window [start - back_days, end + forward_days], without
    merging the classes those reports had.  The component fire of
    :func:`assoc_by_id` is kept beside the ordered one.
    """
    inp = Inputs(spark, data_dir)
    f = ground_fires(inp)
    p = inp.params.select("source", "back_days", "forward_days")
    link = F.when(F.col("fire_key") != "", F.concat_ws("\u0000", "source", "fire_key")).otherwise(F.lit(""))
    rows = f.join(F.broadcast(p), "source", "left").select(
        "row_id", link.alias("link_key"), "start_date", "end_date",
        F.date_sub("start_date", F.coalesce("back_days", F.lit(0)).cast("int")).alias("window_start"),
        F.date_add("end_date", F.coalesce("forward_days", F.lit(0)).cast("int")).alias("window_end"),
    )
    lab = ordered.windowed_key_fold(rows, "row_id")
    per = lab.groupBy("l_row_id").agg(
        F.min("row_id").alias("ordered_fire_id"), F.count(F.lit(1)).alias("n_reports")
    )
    return f.select("row_id", "fire_key", "fire_id").join(lab, "row_id").join(per, "l_row_id").select(
        F.col("row_id").alias("report_id"), "fire_key", F.col("fire_id").alias("component_fire_id"),
        F.col("l_row_id").alias("seed_report_id"), "ordered_fire_id", "n_reports",
    )


def fire_modal_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ground fire, the most common name and type over its reports."""
    f = ground_fires(Inputs(spark, data_dir))
    ids = f.select("fire_id").distinct()
    return ids.join(modal_value(f, "fire_id", "name", "fire_name"), "fire_id", "left").join(
        modal_value(f, "fire_id", "ftype", "fire_type"), "fire_id", "left"
    )


def fire_table(f: DataFrame) -> DataFrame:
    """One row per ground fire with its dates, size, modal attributes and probability."""
    agg = f.groupBy("fire_id").agg(
        F.min("fire_key").alias("fire_key"),
        F.min("source").alias("source"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("area_m2").alias("area_m2"),
        F.first("false_alarm_rate").alias("far"),
    )
    out = agg.join(modal_value(f, "fire_id", "name", "fire_name"), "fire_id", "left").join(
        modal_value(f, "fire_id", "ftype", "fire_type"), "fire_id", "left"
    )
    return out.select(
        "fire_id", "source", "fire_key", "start_date", "end_date", "n_reports", "area_m2",
        "fire_name", "fire_type", (1 - F.col("far")).alias("probability"),
    )


# Reference SQL: reports linked by equal incident key and overlapping windows.
# Sorted by start within a key, a report joins the running island unless it
# starts after every earlier report's end plus the larger of the back and
# forward days; fires are the islands, blank keys stay alone.
ASSOC_BY_ID_SQL = f"""
WITH r AS (
  SELECT report_id, source, area, upper(trim(coalesce(incident_number, ''))) AS fire_key,
         {sqltext.ymd('start_date')} AS s0, {sqltext.ymd('report_date')} AS e0
  FROM incident_reports
  WHERE {sqltext.ymd('start_date')} IS NOT NULL AND area > 0
    AND {sqltext.valid_loc('latitude', 'longitude')}),
o AS (
  SELECT report_id, source, fire_key, area, least(s0, coalesce(e0, s0)) AS s, coalesce(e0, s0) AS e FROM r),
v AS (
  SELECT o.report_id, o.source, o.fire_key, o.s,
         CASE WHEN o.e - o.s = 0 OR o.area / (o.e - o.s) <= 10 THEN o.s ELSE o.e END AS e,
         greatest(coalesce(c.back_days, 0), coalesce(c.forward_days, 0)) AS gap
  FROM o LEFT JOIN source_configs c ON c.slug = o.source),
k AS (
  SELECT *, max(e + gap) OVER (PARTITION BY source, fire_key ORDER BY s, report_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM v WHERE fire_key <> ''),
i AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY source, fire_key ORDER BY s, report_id ROWS UNBOUNDED PRECEDING) AS island
  FROM k),
f AS (
  SELECT report_id, fire_key, min(report_id) OVER (PARTITION BY source, fire_key, island) AS fire_id FROM i
  UNION ALL SELECT report_id, fire_key, report_id FROM v WHERE fire_key = '')
SELECT report_id, fire_key, fire_id, count(*) OVER (PARTITION BY fire_id) AS n_reports FROM f
"""

# Reference SQL: per ground fire, the most frequent trimmed name and type
# (blank and null ignored, ties to the smallest value).
FIRE_MODAL_ATTRIBUTE_SQL = f"""
WITH a AS ({ASSOC_BY_ID_SQL}),
j AS (SELECT a.fire_id, trim(r.incident_name) AS nm, trim(r.incident_type) AS ty
      FROM a JOIN incident_reports r USING (report_id)),
n AS (SELECT fire_id, nm AS v, count(*) AS c FROM j WHERE nm IS NOT NULL AND nm <> '' GROUP BY fire_id, nm),
t AS (SELECT fire_id, ty AS v, count(*) AS c FROM j WHERE ty IS NOT NULL AND ty <> '' GROUP BY fire_id, ty),
bn AS (SELECT fire_id, v FROM (SELECT *, row_number() OVER (PARTITION BY fire_id ORDER BY c DESC, v) AS k FROM n)
       WHERE k = 1),
bt AS (SELECT fire_id, v FROM (SELECT *, row_number() OVER (PARTITION BY fire_id ORDER BY c DESC, v) AS k FROM t)
       WHERE k = 1)
SELECT f.fire_id, bn.v AS fire_name, bt.v AS fire_type
FROM (SELECT DISTINCT fire_id FROM a) f
LEFT JOIN bn USING (fire_id) LEFT JOIN bt USING (fire_id)
"""
