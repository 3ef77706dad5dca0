"""Resolution of event attributes from member fires.

An event's members are fires of several sources; each source carries a weight
per attribute kind (size, shape, growth, name, type).  For each kind only the
members whose source weight equals the event's highest are used: the total
area sums the top size members, the outline unites the top shape members, the
name and type come from the first top name / type member, and the daily
growth is spread over the clumps of the top growth members.

All group-wise choices are aggregates (map-side combined) joined back on the
event key, never windows over whole events, so an event holding a large
share of all fires does not land in one task.

``members`` columns used here: event (any orderable key), source, fire_id,
area_m2, name, ftype, start_date, end_date, probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink.sources.configs import WEIGHT_KINDS

UNKNOWN_EVENT_NAME = "Unknown Fire"


def weighted(members: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per (member, weight kind) with the member's source weight."""
    w = weights.select(
        "source",
        F.array(
            *[
                F.struct(F.lit(k).alias("weight_kind"), F.col(f"{k}_weight").alias("weight"))
                for k in WEIGHT_KINDS
            ]
        ).alias("_w"),
    )
    return members.join(F.broadcast(w), "source", "left").select(
        "*", F.explode_outer("_w").alias("_k")
    ).select(
        *[c for c in members.columns],
        F.col("_k.weight_kind").alias("weight_kind"),
        F.col("_k.weight").alias("weight"),
    )


def top_weight(members: DataFrame, weights: DataFrame, kinds=WEIGHT_KINDS) -> DataFrame:
    """Members whose weight equals their event's highest for each kind (ties kept)."""
    wm = weighted(members, weights).where(F.col("weight_kind").isin(*kinds))
    top = wm.groupBy("event", "weight_kind").agg(F.max("weight").alias("_top"))
    return wm.join(top, ["event", "weight_kind"]).where(F.col("weight") == F.col("_top")).drop("_top")


def _first_named(top: DataFrame, kind: str, value: str, out: str) -> DataFrame:
    v = F.trim(F.col(value))
    best = (
        top.where((F.col("weight_kind") == kind) & v.isNotNull() & (v != ""))
        .groupBy("event")
        .agg(F.min(F.struct("source", "fire_id", v.alias("v"))).alias("_b"))
    )
    return best.select("event", F.col("_b.v").alias(out))


def attributes(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Per event: total area (top size members), display name and fire type."""
    top = top_weight(members, weights, ("size", "name", "type"))
    area = top.where(F.col("weight_kind") == "size").groupBy("event").agg(
        F.sum("area_m2").alias("total_area_m2")
    )
    events = members.select("event").distinct()
    out = (
        events.join(area, "event", "left")
        .join(_first_named(top, "name", "name", "display_name"), "event", "left")
        .join(_first_named(top, "type", "ftype", "fire_type"), "event", "left")
    )
    return out.select(
        "event",
        "total_area_m2",
        F.coalesce("display_name", F.lit(UNKNOWN_EVENT_NAME)).alias("display_name"),
        "fire_type",
    )


def probability(members: DataFrame) -> DataFrame:
    """Per event: member count and 1 - product(1 - p) over members."""
    return members.groupBy("event").agg(
        F.count(F.lit(1)).alias("n_fires"),
        (1 - F.product(1 - F.col("probability"))).alias("probability"),
    )


def dates(members: DataFrame) -> DataFrame:
    """Per event: earliest start, latest end and the number of days."""
    return members.groupBy("event").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    ).withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))


def spread_days(clumps: DataFrame) -> DataFrame:
    """Each clump spread over its days: one row per day with its share of the area."""
    n = F.datediff("end_date", "start_date") + 1
    return clumps.select(
        "*", F.explode(F.sequence("start_date", "end_date")).alias("day")
    ).withColumn("day_area_m2", F.col("area_m2") / n)


def day_fractions(growth_clumps: DataFrame) -> DataFrame:
    """Per (event, day, lon, lat): share of the event's growth.

    ``growth_clumps``: event, start_date, end_date, area_m2, lon, lat (the
    clumps of the event's top growth-weight members).
    """
    d = spread_days(growth_clumps)
    per = d.groupBy("event", "day", "lon", "lat").agg(F.sum("day_area_m2").alias("a"))
    tot = d.groupBy("event").agg(F.sum("day_area_m2").alias("t"))
    return per.join(tot, "event").select(
        "event", "day", "lon", "lat", (F.col("a") / F.col("t")).alias("fraction")
    )


def source_names(members: DataFrame, configs: DataFrame) -> DataFrame:
    """Per event: distinct contributing source names, sorted, ';'-joined, and their count."""
    names = configs.select(F.col("slug").alias("source"), F.trim("name").alias("sname"))
    m = members.select("event", "source").distinct().join(F.broadcast(names), "source", "left")
    m = m.select("event", F.coalesce("sname", "source").alias("sname")).distinct()
    return m.groupBy("event").agg(
        F.array_join(F.array_sort(F.collect_list("sname")), ";").alias("sources"),
        F.count(F.lit(1)).alias("n_sources"),
    )


def in_window(events: DataFrame, window_start, window_end) -> DataFrame:
    """Events with ``in_endpoint`` (start or end inside the window) and ``in_overlap`` flags."""
    ws, we = F.lit(window_start).cast("date"), F.lit(window_end).cast("date")
    endpoint = F.col("start_date").between(ws, we) | F.col("end_date").between(ws, we)
    overlap = (F.col("start_date") <= we) & (F.col("end_date") >= ws)
    return events.withColumn("in_endpoint", endpoint).withColumn("in_overlap", overlap).where(
        F.col("in_endpoint") | F.col("in_overlap")
    )
