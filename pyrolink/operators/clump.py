"""Same-day clumping of satellite detections.

Each distinct detection (det_id, ingest_time) is a node: a disc of the pixel
radius around its projected position, grown by the source's clump radius.
Nodes of one source and day whose grown discs overlap are linked (a grid
join keyed on source and day), and clumps are the connected components.  A
clump's id is its smallest det_id.  Repeated deliveries are merged into one
node before the join, with their multiplicity kept for counts and areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.functions.geo import ACRE_M2, DEFAULT_PIXEL_ACRES, project, radius_from_acres
from pyrolink.operators import outer
from pyrolink.operators.components import connected_components, starred
from pyrolink.operators.spatial_join import box_pairs, prefixed

# Grid cell edge of the clumping join, metres (about one grown-disc diameter).
CLUMP_CELL_M = 2500.0
# The same for squares of discs, which reach farther.
SQUARE_CELL_M = 8000.0
# Edge of the blocks whose links are first joined up on their own, metres.
BLOCK_M = 50_000.0


def detection_nodes(
    valid: DataFrame, params: DataFrame, acres_col: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Distinct nodes of valid satellite records.

    ``valid`` has raw_id, ingest_time, source, start_day, lat, lon (and
    ``acres_col`` when pixel acres were looked up).  ``params`` gives each
    source's clump_radius.  Output: node struct, det_id, ingest_time, source,
    day, x, y, r (pixel radius), grow (clump radius), acres, rows
    (multiplicity of the node among the input rows) and the columns ``keep``.
    """
    acres = F.coalesce(F.col(acres_col), F.lit(DEFAULT_PIXEL_ACRES)) if acres_col else F.lit(DEFAULT_PIXEL_ACRES)
    rows = valid.select(
        F.col("raw_id").alias("det_id"),
        "ingest_time",
        "source",
        F.col("start_day").alias("day"),
        "lat",
        "lon",
        acres.alias("acres"),
        *keep,
    )
    # Rows equal in (det_id, ingest_time) are copies, so grouping on every
    # column merges exactly the repeats while keeping a plain hash aggregate.
    nodes = rows.groupBy("det_id", "ingest_time", "source", "day", "lat", "lon", "acres", *keep).agg(
        F.count(F.lit(1)).alias("rows")
    )
    x, y = project(F.col("lon"), F.col("lat"))
    return (
        nodes.join(F.broadcast(params.select("source", "clump_radius")), "source", "left")
        .select(
            F.struct("det_id", "ingest_time").alias("node"),
            "det_id",
            "ingest_time",
            "source",
            "day",
            x.alias("x"),
            y.alias("y"),
            radius_from_acres(F.col("acres")).alias("r"),
            F.coalesce("clump_radius", F.lit(0.0)).alias("grow"),
            "acres",
            "rows",
            *keep,
        )
    )


def clump_edges(nodes: DataFrame, cell: float = CLUMP_CELL_M) -> DataFrame:
    """Unordered pairs of same-source, same-day nodes whose grown discs overlap.

    Output: a_node < b_node, with source and day.
    """
    side = nodes.select("node", "source", "day", "x", "y", "r", "grow")
    side = side.withColumns({f"{end}{c}": F.col(c) for end in ("min", "max") for c in "xy"})
    pairs = box_pairs(
        prefixed(side, "a_"), prefixed(side, "b_"), cell, keys=[("a_source", "b_source"), ("a_day", "b_day")],
        grow=(F.col("a_r") + F.col("a_grow"), F.col("b_r") + F.col("b_grow")),
    )
    dx = F.col("a_x") - F.col("b_x")
    dy = F.col("a_y") - F.col("b_y")
    reach = F.col("a_r") + F.col("b_r") + F.col("a_grow") + F.col("b_grow")
    return pairs.where(
        (F.col("a_node") < F.col("b_node")) & (dx * dx + dy * dy < reach * reach)
    ).select(
        F.col("a_source").alias("source"),
        F.col("a_day").alias("day"),
        "a_node",
        "b_node",
    )


def clump_nodes(nodes: DataFrame, cell: float = SQUARE_CELL_M) -> DataFrame:
    """Nodes with ``clump_id``: the smallest det_id of their same-day component.

    Components need no list of all pairs.  Grown discs of one size in one small
    square all overlap, so a square is one vertex of the graph, and two squares
    are linked when any of their discs overlap.

    The nodes are written once, since several stages read them; of all tables
    written here only the labelled result is left.
    """
    node = F.struct("det_id", "ingest_time")
    reach = F.col("r") + F.col("grow")
    sx, sy = outer.square_columns("x", "y", reach)
    # Discs without a size overlap nothing at their own place.
    alone = F.when(reach > 0, F.lit(0)).otherwise(F.xxhash64(node))
    keys = ["source", "day", "alone"]
    square = [*keys, "reach", "sx", "sy"]
    with session.temporary_tables(nodes.sparkSession):
        nodes = session.stored(nodes.drop("node"), "nodes")
        nodes = nodes.withColumns({"reach": reach, "sx": sx, "sy": sy, "alone": alone})
        squares = outer.in_squares(nodes, keys, "x", "y", "reach", F.min(node).alias("node"))
        labelled = connected_components(
            squares.select(*square, "node", "square"), _square_links(squares, cell), node="square"
        )
        least = labelled.groupBy("component").agg(F.min("node")["det_id"].alias("clump_id"))
        found = nodes.join(labelled.join(least, "component").select(*square, "clump_id"), square)
        clumped = session.stored(found.drop("reach", "sx", "sy", "alone"), "clumped", outlives=True)
    return clumped.withColumn("node", node)


def _square_links(squares: DataFrame, cell: float) -> DataFrame:
    """Links ``u, v`` that join up the same-source, same-day squares with overlapping grown discs."""
    side = squares.select("square", "source", "day", "reach", "points", "minx", "miny", "maxx", "maxy")
    pairs = box_pairs(
        prefixed(side, "a_"), prefixed(side, "b_"), cell, keys=[("a_source", "b_source"), ("a_day", "b_day")],
        grow=(F.col("a_reach"), F.col("b_reach")),
    )
    linked = pairs.where(
        (F.col("a_square") < F.col("b_square")) & outer.any_within(F.col("a_reach") + F.col("b_reach"))
    )
    block = [F.floor(F.col(c) / BLOCK_M) for c in ("a_minx", "a_miny")]
    return starred(linked.select(F.col("a_square").alias("u"), F.col("b_square").alias("v"), "a_source", "a_day",
                                 block[0].alias("bx"), block[1].alias("by")), ["a_source", "a_day", "bx", "by"])


def clump_table(clumped: DataFrame, params: DataFrame, count_rows: bool = True) -> DataFrame:
    """One row per clump: source, day, member counts, pixel-rule area inputs.

    ``n_detections`` counts input rows (repeats included) when ``count_rows``,
    else distinct nodes; ``acres_sum`` sums acres the same way.
    """
    weight = F.col("rows") if count_rows else F.lit(1)
    agg = clumped.groupBy("clump_id", "source", "day").agg(
        F.sum(weight).alias("n_detections"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.sum(F.col("acres") * weight).alias("acres_sum"),
    )
    return agg.join(F.broadcast(params.select("source", "pixel_threshold")), "source", "left").withColumn(
        "pixel_area_m2", F.col("acres_sum") * ACRE_M2
    )
