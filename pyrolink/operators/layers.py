"""Point-in-polygon lookups against attribute layers (pixel size, fire season).

A layer is a small table of zones with rings in lon/lat degrees.  Its zones
are indexed by the grid cells their boxes cover, one row per cell holding the
cell's zones and their edges.  Points meet the index through a broadcast
equi-join on their cell, so the point side is never shuffled; containment is
the even-odd test of :func:`pyrolink.functions.rings.point_in_edges` (edges
inside).  The index is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink.functions import rings
from pyrolink.operators.spatial_join import cell_columns
from pyrolink.sources.configs import broadcast_if_small

# Cell edge of the layer index, degrees.
LAYER_CELL_DEG = 0.5


def layer_index(zones: DataFrame, value_cols: list[str], cell: float = LAYER_CELL_DEG) -> DataFrame:
    """One row per grid cell with the array of zones whose box covers it."""
    z = zones.select(
        "zone_id",
        *value_cols,
        rings.ring_edges(rings.clean_rings(F.col("rings"))).alias("edges"),
        *[c.alias(n) for c, n in zip(rings.bbox(F.col("rings")), ("minx", "miny", "maxx", "maxy"))],
    )
    cells = z.withColumn(
        "cell",
        F.explode(cell_columns(F.col("minx"), F.col("miny"), F.col("maxx"), F.col("maxy"), cell)),
    )
    return cells.groupBy(F.col("cell.gx").alias("gx"), F.col("cell.gy").alias("gy")).agg(
        F.collect_list(
            F.struct("zone_id", *value_cols, "edges")
        ).alias("zones")
    )


def containing_zones(
    points: DataFrame,
    zones: DataFrame,
    value_cols: list[str],
    lon: str = "lon",
    lat: str = "lat",
    cell: float = LAYER_CELL_DEG,
) -> DataFrame:
    """Add ``zones_in``: the zones containing each point, sorted by zone_id."""
    idx = broadcast_if_small(layer_index(zones, value_cols, cell))
    p = points.withColumn("_gx", F.floor(F.col(lon) / cell)).withColumn(
        "_gy", F.floor(F.col(lat) / cell)
    )
    joined = p.join(
        idx, (F.col("_gx") == idx["gx"]) & (F.col("_gy") == idx["gy"]), "left"
    ).drop("_gx", "_gy", "gx", "gy")
    px, py = F.col(lon), F.col(lat)
    inside = F.filter(
        F.coalesce(F.col("zones"), F.array()),
        lambda z: rings.point_in_edges(px, py, z["edges"]),
    )
    ordered = F.array_sort(
        F.transform(inside, lambda z: F.struct(z["zone_id"].alias("zone_id"), *[z[c].alias(c) for c in value_cols]))
    )
    return joined.withColumn("zones_in", ordered).drop("zones")


def first_zone(points: DataFrame, zones: DataFrame, value_cols: list[str], **kw) -> DataFrame:
    """Each point with the smallest containing zone (``zone_id`` and values, null when none)."""
    z = containing_zones(points, zones, value_cols, **kw)
    head = F.element_at(F.col("zones_in"), 1)
    z = z.withColumn("_z", F.when(F.size("zones_in") > 0, head))
    return z.select(
        *[c for c in points.columns],
        F.col("_z.zone_id").alias("zone_id"),
        *[F.col(f"_z.{c}").alias(c) for c in value_cols],
    )


def all_zones(points: DataFrame, zones: DataFrame, value_cols: list[str], **kw) -> DataFrame:
    """One row per (point, containing zone); a point in no zone keeps one row with nulls."""
    z = containing_zones(points, zones, value_cols, **kw)
    z = z.withColumn("_z", F.explode_outer("zones_in"))
    return z.select(
        *[c for c in points.columns],
        F.col("_z.zone_id").alias("zone_id"),
        *[F.col(f"_z.{c}").alias(c) for c in value_cols],
    )


def season_months(text: Column) -> Column:
    """Month numbers of a comma list such as ``' 5,6 ,7'``; empty parts ignored."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda s: F.trim(s))
    return F.transform(
        F.filter(parts, lambda s: s.rlike(r"^[0-9]+$")), lambda s: s.cast("int")
    )


def season_type(points: DataFrame, seasons: DataFrame) -> DataFrame:
    """Points (lat, lon, month) with their season zone and ``fire_type``.

    WF when the month is in the zone's season list; RX in other months, and
    where no zone or no list applies.
    """
    wf = F.coalesce(F.array_contains(season_months(F.col("wf_season")), F.col("month")), F.lit(False))
    return first_zone(points, seasons, ["wf_season"]).withColumn("fire_type", F.when(wf, "WF").otherwise("RX"))
