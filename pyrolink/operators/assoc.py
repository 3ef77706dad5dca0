"""Association of one source's clumps into fires.

Three linkers, each producing edges for connected components:

* satellite (space and time): a seed clump on day d reaches clumps dated
  d-back .. d+forward whose member discs lie within the size-dependent search
  distance; the pair search is one grid join keyed on source and a span of a
  few days, between small squares of members.
* incident reports (shared id in a time window): reports with the same
  upper-cased incident number link when their windows overlap.  On a line
  this is interval union, so fires are the islands of the intervals
  [start, end + max(back, forward)] within a key, found with a running
  maximum over per-day pre-aggregates (no pairs are formed, a hot key stays
  bounded by its number of distinct days).
* perimeters (space-time overlap or shared id): polygons whose dated windows
  overlap and which share interior area, plus a star link from each
  perimeter to the smallest perimeter of its fire id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.functions import rings as R
from pyrolink.operators import outer
from pyrolink.operators.components import connected_components, starred
from pyrolink.operators.geometry import flat_rings, polygons_overlap
from pyrolink.operators.spatial_join import box_pairs, prefixed

ASSOC_CELL_M = 15000.0
# Days that the search for linked clumps takes at once.
ASSOC_DAYS = 4
# Days whose links are joined up together, before those of all days are.
STAR_DAYS = 8
# Turns in which it searches large inputs, and the squares that one turn takes at least.
ASSOC_TURNS = 4
TURN_SQUARES = 500_000
POLYGON_CELL_M = 10000.0


def space_time_edges(members: DataFrame, seeds: DataFrame, cell: float = ASSOC_CELL_M) -> DataFrame:
    """Directed clump edges (seed -> other) of the satellite linker.

    ``members``: clump_id, source, day, x, y, r, grow (one row per node).
    ``seeds``: clump_id, back_days, forward_days, search_m (the seed's
    size-dependent distance, not negative).  Output: source, seed_clump_id, other_clump_id
    and ``span``, a number for a few days around the seed's.

    The edges are written once, and the tables behind them deleted.
    """
    with session.temporary_tables(members.sparkSession):
        return session.stored(_space_time_edges(members, seeds, cell), "clump-edges", outlives=True)


def _space_time_edges(members: DataFrame, seeds: DataFrame, cell: float) -> DataFrame:
    members = members.withColumn("reach", F.col("r") + F.col("grow"))
    # No two clumps of a source are linked at less than twice its smallest reach, so squares may be that large.
    least = members.groupBy("source").agg((2 * F.min("reach")).alias("near"))
    seeding = seeds.select("clump_id", "back_days", "forward_days", "search_m")
    m = outer.in_squares(
        members.join(F.broadcast(least), "source").join(seeding, "clump_id", "left"),
        ["clump_id", "source", "day", "reach", "back_days", "forward_days", "search_m"], "x", "y", "near",
    ).drop("sx", "sy", "near", "square").withColumn("day", F.unix_date("day"))
    a = m.withColumns({"first": F.col("day") - F.col("back_days"), "last": F.col("day") + F.col("forward_days")})
    a = a.withColumn("span", F.explode(F.sequence(_span("first"), _span("last"))))
    a = a.withColumn("around", F.floor(F.col("day") / STAR_DAYS)).drop("day", "back_days", "forward_days")
    b = m.drop("back_days", "forward_days", "search_m").withColumn("span", _span("day"))
    # Large inputs are searched in turns, so that the disk holds the shuffled rows of one turn only.
    turns = min(ASSOC_TURNS, 1 + m.count() // TURN_SQUARES)
    found = []
    for turn in range(turns):
        now = F.pmod("span", F.lit(turns)) == turn
        hits = _linked(a.where(now), b.where(now), cell)
        found.append(session.stored(hits, "clump-links") if turns > 1 else hits)
    return reduce(DataFrame.unionByName, found).distinct()


def _span(day: str) -> F.Column:
    return F.floor(F.col(day) / ASSOC_DAYS)


def _linked(a: DataFrame, b: DataFrame, cell: float) -> DataFrame:
    pairs = box_pairs(
        prefixed(a, "a_"), prefixed(b, "b_"), cell, keys=[("a_source", "b_source"), ("a_span", "b_span")],
        grow=(F.col("a_reach") + F.col("a_search_m"), F.col("b_reach")),
    )
    hit = pairs.where(
        F.col("b_day").between(F.col("a_first"), F.col("a_last"))
        & (F.col("a_clump_id") != F.col("b_clump_id"))
        & outer.any_within(F.col("a_reach") + F.col("b_reach") + F.col("a_search_m"))
    )
    return hit.select(
        F.col("a_source").alias("source"),
        F.col("a_clump_id").alias("seed_clump_id"),
        F.col("b_clump_id").alias("other_clump_id"),
        F.col("a_around").alias("span"),
    )


def fires_from_edges(nodes: DataFrame, edges: DataFrame, node: str, u: str, v: str, place: list[str]) -> DataFrame:
    """Components of ``nodes`` over ``edges`` (longs, taken as undirected); adds ``fire_id``.

    Edges with equal ``place`` columns are joined up first (see :func:`starred`).
    """
    e = starred(edges.select(F.col(u).alias("u"), F.col(v).alias("v"), *place), place)
    return connected_components(nodes, e, node=node).withColumnRenamed("component", "fire_id")


def id_islands(records: DataFrame, gap: str) -> DataFrame:
    """Fires of records linked by equal key and overlapping windows.

    ``records``: source, row_id, fire_key, start_date, end_date and the column
    ``gap`` (max of back and forward days).  Blank keys stay alone.  Adds
    ``fire_id`` = smallest row_id of the fire.
    """
    keyed = records.where(F.col("fire_key") != "")
    per_day = keyed.groupBy("source", "fire_key", "start_date").agg(
        F.max(F.date_add("end_date", F.col(gap))).alias("reach_end")
    )
    w = Window.partitionBy("source", "fire_key").orderBy("start_date")
    prev = F.max("reach_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    islands = per_day.withColumn(
        "new_island", F.when(prev.isNull() | (F.col("start_date") > prev), 1).otherwise(0)
    ).withColumn("island", F.sum("new_island").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    tagged = keyed.join(
        islands.select("source", "fire_key", "start_date", "island"),
        ["source", "fire_key", "start_date"],
    )
    fid = tagged.groupBy("source", "fire_key", "island").agg(F.min("row_id").alias("fire_id"))
    linked = tagged.join(fid, ["source", "fire_key", "island"]).drop("island")
    alone = records.where(F.col("fire_key") == "").withColumn("fire_id", F.col("row_id"))
    return linked.unionByName(alone)


def polygon_members(polys: DataFrame) -> DataFrame:
    """Projected, flattened polygons with their boxes (metres)."""
    proj = polys.withColumn("prings", R.project_rings(F.col("rings")))
    xs, ys, sz = flat_rings(F.col("prings"))
    minx, miny, maxx, maxy = R.bbox(F.col("prings"))
    return proj.select(
        "*",
        xs.alias("xs"),
        ys.alias("ys"),
        sz.alias("sizes"),
        minx.alias("minx"),
        miny.alias("miny"),
        maxx.alias("maxx"),
        maxy.alias("maxy"),
    ).drop("prings")


def overlap_edges(polys: DataFrame, cell: float = POLYGON_CELL_M) -> DataFrame:
    """Directed perimeter edges: seed window overlaps the other's dates and shapes share area.

    ``polys``: source, row_id, start_date, end_date, back_days, forward_days,
    rings.  Output: source, seed_id, other_id.
    """
    p = polygon_members(polys).select(
        "source", "row_id", "start_date", "end_date", "back_days", "forward_days",
        "xs", "ys", "sizes", "minx", "miny", "maxx", "maxy",
    )
    pairs = box_pairs(prefixed(p, "a_"), prefixed(p, "b_"), cell, keys=[("a_source", "b_source")])

    def window_hits(s: str, o: str) -> F.Column:
        return (F.date_sub(F.col(f"{s}start_date"), F.col(f"{s}back_days")) <= F.col(f"{o}end_date")) & (
            F.col(f"{o}start_date") <= F.date_add(F.col(f"{s}end_date"), F.col(f"{s}forward_days"))
        )

    cand = pairs.where(F.col("a_row_id") < F.col("b_row_id")).withColumn(
        "ab", window_hits("a_", "b_")
    ).withColumn("ba", window_hits("b_", "a_")).where(F.col("ab") | F.col("ba"))
    # Boxes that only touch share no interior.
    cand = cand.where(
        (F.col("a_minx") < F.col("b_maxx"))
        & (F.col("b_minx") < F.col("a_maxx"))
        & (F.col("a_miny") < F.col("b_maxy"))
        & (F.col("b_miny") < F.col("a_maxy"))
    )
    hit = cand.where(polygons_overlap("a_xs", "a_ys", "a_sizes", "b_xs", "b_ys", "b_sizes"))
    # Both directions come from one row, so that shapes are compared once.
    ways = F.array(
        F.when(F.col("ab"), F.struct(F.col("a_row_id").alias("seed_id"), F.col("b_row_id").alias("other_id"))),
        F.when(F.col("ba"), F.struct(F.col("b_row_id").alias("seed_id"), F.col("a_row_id").alias("other_id"))),
    )
    return hit.select(F.col("a_source").alias("source"), F.explode(F.array_compact(ways)).alias("way")).select(
        "source", "way.*"
    )


def id_star_edges(records: DataFrame) -> DataFrame:
    """Edges from each record to the smallest record of its non-blank key (per source)."""
    keyed = records.where(F.col("fire_key") != "")
    head = keyed.groupBy("source", "fire_key").agg(F.min("row_id").alias("head_id"))
    return keyed.join(head, ["source", "fire_key"]).where(
        F.col("row_id") != F.col("head_id")
    ).select("source", F.col("row_id").alias("u"), F.col("head_id").alias("v"))
