"""Perimeter jobs: ring measures, overlap association, fire dates, areas and probability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyrolink.functions import rings as R
from pyrolink.functions.geo import ACRE_M2, m2_to_acres
from pyrolink.functions.text import fire_key
from pyrolink.operators import assoc, ordered
from pyrolink.operators.components import connected_components
from pyrolink.operators.geometry import flat_rings, simplified_point_count, simplified_rings, union_growth_by_group
from pyrolink.plans.common import Inputs

# Simplification tolerance, degrees.
SIMPLIFY_TOLERANCE_DEG = 0.001


def perimeter_records(inp: Inputs, valid: DataFrame | None = None) -> DataFrame:
    """Valid perimeters with their association parameters."""
    valid = inp.valid_polygons if valid is None else valid
    p = inp.params.select(
        "source", F.col("back_days").cast("int").alias("back_days"),
        F.col("forward_days").cast("int").alias("forward_days"), "false_alarm_rate",
    )
    return valid.join(F.broadcast(p), "source", "left").select(
        "source",
        F.col("raw_id").alias("row_id"),
        fire_key(F.col("fire_id")).alias("fire_key"),
        "start_date",
        "end_date",
        "area_m2",
        "area_acres",
        F.trim("fire_name").alias("name"),
        F.trim("fire_type").alias("ftype"),
        "rings",
        F.coalesce("back_days", F.lit(0)).alias("back_days"),
        F.coalesce("forward_days", F.lit(0)).alias("forward_days"),
        "false_alarm_rate",
    )


def perimeter_fires(inp: Inputs, recs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(records with fire_id, directed overlap edges)."""
    recs = perimeter_records(inp) if recs is None else recs
    # Written once: the records feed both sides of the overlap join, the id
    # links and the labelling.
    recs = recs.checkpoint()
    edges = assoc.overlap_edges(recs)
    links = edges.select(F.col("seed_id").alias("u"), F.col("other_id").alias("v")).unionByName(
        assoc.id_star_edges(recs).select("u", "v")
    )
    fires = connected_components(recs.withColumnRenamed("row_id", "node"), links, node="node")
    return fires.withColumnRenamed("node", "row_id").withColumnRenamed("component", "fire_id"), edges


def ring_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected even-odd area of each perimeter and its ratio to the mapped acres."""
    t = Inputs(spark, data_dir).t
    cleaned = R.project_rings(R.clean_rings(F.col("rings")))
    base = F.col("gis_acres") * ACRE_M2
    return t.perimeters.select("perim_id", "gis_acres", R.nested_polygon_area(cleaned).alias("area_m2")).select(
        "perim_id",
        "area_m2",
        F.when(F.col("gis_acres").isNotNull() & (F.col("gis_acres") != 0), F.col("area_m2") / base).alias("ratio"),
    )


def simplify_perimeters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point counts before and after simplifying each ring within 0.001 degrees."""
    t = Inputs(spark, data_dir).t
    closed = F.transform(F.coalesce(F.col("rings"), F.array()), R.close_ring)
    xs, ys, sz = flat_rings(closed)
    return t.perimeters.select(
        "perim_id",
        R.count_points(closed).cast("int").alias("n_points_in"),
        simplified_point_count(xs, ys, sz, F.lit(SIMPLIFY_TOLERANCE_DEG)).alias("n_points_out"),
    )


def latest_perimeters(fires: DataFrame) -> DataFrame:
    """One row per fire: its perimeter with the latest end; ties go to the larger one, then to the smaller id.

    ``fires``: fire_id, row_id, end_date, area_acres and any other columns.
    """
    place = F.struct("end_date", "area_acres", (-F.col("row_id")).alias("first"))
    latest = fires.groupBy("fire_id").agg(F.max(place).alias("latest"))
    return fires.join(latest.select("fire_id", (-F.col("latest.first")).alias("row_id")), ["fire_id", "row_id"])


def perimeter_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest perimeter of every mapped fire with rings simplified within 0.001 degrees, for a map."""
    fires, _ = perimeter_fires(Inputs(spark, data_dir))
    latest = latest_perimeters(fires).withColumn("rings", R.clean_rings(F.col("rings")))
    return latest.select(
        "fire_id", "source", F.col("row_id").alias("perim_id"), "end_date", F.col("area_acres").alias("gis_acres"),
        simplified_rings(*flat_rings(F.col("rings")), F.lit(SIMPLIFY_TOLERANCE_DEG)).alias("rings"),
    )


def progression(fires: DataFrame) -> DataFrame:
    """Each fire's footprint after every day on which a perimeter of it ends.

    ``fires``: fire_id, source, end_date and projected, closed ``rings``.
    """
    per_day = fires.groupBy("fire_id", "source", F.col("end_date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    xs, ys, sizes = flat_rings(F.col("rings"))
    members = fires.select(
        "fire_id", F.col("end_date").alias("day"), xs.alias("xs"), ys.alias("ys"), sizes.alias("sizes")
    )
    grown = per_day.join(union_growth_by_group(members, "fire_id"), ["fire_id", "day"], "left")
    # One row per fire and day, so a fire's window holds no more rows than it has days.
    so_far = Window.partitionBy("fire_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    new = F.greatest(F.coalesce("new_m2", F.lit(0.0)), F.lit(0.0))
    return grown.select(
        "fire_id", "source", "day", F.sum("n").over(so_far).alias("n_perimeters"),
        F.sum(new).over(so_far).alias("area_m2"), F.round(new / ACRE_M2, 2).alias("new_acres"),
    )


def perimeter_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each mapped fire grew: its footprint after each mapping day and the newly burned acres."""
    fires, _ = perimeter_fires(Inputs(spark, data_dir))
    return progression(fires.withColumn("rings", R.project_rings(F.col("rings"))))


def perimeter_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed perimeter pairs with overlapping windows and shared interior area."""
    return assoc.overlap_edges(perimeter_records(Inputs(spark, data_dir)))


def assoc_perimeter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid perimeter with its fire: components of overlap and shared-id links."""
    f, _ = perimeter_fires(Inputs(spark, data_dir))
    per = f.groupBy("fire_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_perimeters"),
    )
    return f.select("row_id", "source", "fire_id").join(per, "fire_id").select(
        F.col("row_id").alias("perim_id"), "source", "fire_id", "start_date", "end_date", "n_perimeters"
    )


def assoc_perimeter_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid perimeter with its fire by the seeded row-order fold.

    Perimeters are nodes in perim_id order within their source.  An
    unlabelled perimeter seeds: it labels the perimeters its window and shape
    reach and merges their former fires, then every perimeter of its source
    with the same fire id takes its label without merging their former fires
    (see :func:`pyrolink.operators.ordered.seeded_row_fold`).  The component
    fire is kept beside the ordered one.
    """
    f, edges = perimeter_fires(Inputs(spark, data_dir))
    link = F.when(F.col("fire_key") != "", F.concat_ws("\u0000", "source", "fire_key")).otherwise(F.lit(""))
    nodes = f.select("row_id", link.alias("link_key"))
    e = edges.select(F.col("seed_id").alias("s_row_id"), F.col("other_id").alias("d_row_id"))
    lab = ordered.seeded_row_fold(nodes, e, "row_id")
    per = lab.groupBy("l_row_id").agg(
        F.min("row_id").alias("ordered_fire_id"), F.count(F.lit(1)).alias("n_perimeters")
    )
    return f.select("row_id", "source", "fire_id").join(lab, "row_id").join(per, "l_row_id").select(
        F.col("row_id").alias("perim_id"), "source", F.col("fire_id").alias("component_fire_id"),
        F.col("l_row_id").alias("seed_perim_id"), "ordered_fire_id", "n_perimeters",
    )


def fire_table(f: DataFrame) -> DataFrame:
    """One row per perimeter fire: dates, member count, summed area and probability."""
    return f.groupBy("fire_id").agg(
        F.min("source").alias("source"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_perimeters"),
        F.sum("area_m2").alias("area_m2"),
        (1 - F.first("false_alarm_rate")).alias("probability"),
    )


def fire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perimeter fire, earliest start and latest end."""
    f, _ = perimeter_fires(Inputs(spark, data_dir))
    t = fire_table(f)
    return t.select(
        "fire_id", "source", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
    )


def fire_area_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perimeter fire, the summed mapped area."""
    f, _ = perimeter_fires(Inputs(spark, data_dir))
    t = fire_table(f)
    return t.select("fire_id", "area_m2", m2_to_acres(F.col("area_m2")).alias("acres"))


def fire_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perimeter fire, one minus its source's false-alarm rate."""
    f, _ = perimeter_fires(Inputs(spark, data_dir))
    return fire_table(f).select("fire_id", "source", "probability")


def clump_fire_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each perimeter clump with the upper-cased fire id of its record."""
    t = Inputs(spark, data_dir).t
    return t.perimeters.select(F.col("perim_id").alias("clump_id"), "source", fire_key(F.col("fire_id")).alias("fire_key"))


def fires_in_window(fires: DataFrame, slugs, window_start, window_end, exclude: DataFrame | None = None) -> DataFrame:
    """Fires of the given sources whose dates overlap a window, minus listed fire ids."""
    sel = fires.where(
        F.col("source").isin(list(slugs))
        & (F.col("start_date") <= F.lit(window_end))
        & (F.col("end_date") >= F.lit(window_start))
    )
    if exclude is not None:
        sel = sel.join(exclude.select("fire_id"), "fire_id", "left_anti")
    return sel


# Reference SQL: each perimeter row as its own clump with its fire key.
CLUMP_FIRE_ID_SQL = """
SELECT perim_id AS clump_id, source, upper(trim(coalesce(fire_id, ''))) AS fire_key FROM perimeters
"""
