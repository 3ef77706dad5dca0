"""Spark plans for shape measures: union of discs, polygon overlap and distance.

Discs and polygons are *members* of a shape: a disc is a centre and radius in
metres, a polygon its projected rings flattened to vertex arrays.  Pairing and
grouping are Spark joins and aggregates; only the per-row geometry runs in
Arrow-batched pandas UDFs (:mod:`pyrolink.functions.shapes`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pyrolink import session
from pyrolink.functions import geo, shapes, union
from pyrolink.operators import outer
from pyrolink.operators.spatial_join import cell_columns

UNION_CELL_M = 2000.0
# The same for shapes of discs alone.
DISC_CELL_M = 4000.0


def flat_rings(rings: Column) -> tuple[Column, Column, Column]:
    """Flatten rings to (xs, ys, sizes) arrays for the geometry UDFs."""
    xs = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p["x"])))
    ys = F.flatten(F.transform(rings, lambda r: F.transform(r, lambda p: p["y"])))
    sizes = F.transform(rings, lambda r: F.size(r))
    return xs, ys, sizes


def _disc_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Area and first moments from the part of the discs' outline in each cell."""
    for batch in batches:
        discs = batch.column("discs")
        values = discs.flatten()
        x, y, r = (values.field(c).to_numpy(zero_copy_only=False) for c in "xyr")
        sizes = discs.value_lengths().to_numpy(zero_copy_only=False)
        low = [batch.column(c).to_numpy(zero_copy_only=False) * DISC_CELL_M for c in ("gx", "gy")]
        moments = shapes.outline_moments(x, y, r, sizes, *low, DISC_CELL_M)
        yield pa.RecordBatch.from_arrays([batch.column("g"), *map(pa.array, moments)], ["g", "area", "mx", "my"])


def union_area_by_group(
    members: DataFrame,
    group: str,
    x: str = "x",
    y: str = "y",
    r: str = "r",
    grow_col: str | None = None,
) -> DataFrame:
    """Exact area and centroid of the union of each group's discs.

    ``members`` has the group column and disc centre/radius columns (radius
    ``r`` plus optional ``grow_col``).  Discs equal in centre and radius count
    once, and discs that others of their small square cover are left out.  The
    discs of a group meet in the cells of a grid; the arcs that no other disc
    covers there give a cell's share of the area and moments, and the shares add
    up per group.  Output: group, n_disc_shapes, union_area_m2, cx, cy.
    """
    radius = F.col(r) + (F.col(grow_col) if grow_col else F.lit(0.0))
    discs = members.select(
        F.col(group).alias("g"), F.col(x).alias("x"), F.col(y).alias("y"), radius.alias("r")
    ).distinct()
    squares = outer.in_squares(discs, ["g"], "x", "y", "r", F.count(F.lit(1)).alias("n"))
    discs = squares.select("g", F.explode("points").alias("p"), "r").select("g", "p.x", "p.y", "r")
    box = [F.col(c) + k * F.col("r") for k in (-1, 1) for c in "xy"]
    cells = discs.select("g", F.struct("x", "y", "r").alias("disc"), F.explode(cell_columns(*box, DISC_CELL_M)).alias("at"))
    cells = cells.groupBy("g", "at.gx", "at.gy").agg(F.collect_list("disc").alias("discs"))
    columns = T.StructType.fromDDL("area double, mx double, my double").fields
    m = cells.mapInArrow(_disc_moments, T.StructType([T.StructField("g", cells.schema["g"].dataType), *columns]))
    agg = m.groupBy(F.col("g").alias(group)).agg(
        F.sum("area").alias("union_area_m2"), F.sum("mx").alias("_mx"), F.sum("my").alias("_my")
    )
    counts = squares.groupBy(F.col("g").alias(group)).agg(F.sum("n").alias("n_disc_shapes"))
    return agg.join(counts, group).select(
        group,
        "n_disc_shapes",
        "union_area_m2",
        (F.col("_mx") / F.col("union_area_m2")).alias("cx"),
        (F.col("_my") / F.col("union_area_m2")).alias("cy"),
    )


def _cell_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of every shape in each grid cell: that it fills the cell, or its edges there."""
    for batch in batches:
        rows, gx, gy, full, edges = [], [], [], [], []
        for i, row in enumerate(batch.drop_columns(["g"]).to_pylist()):
            if row["kind"] == "disc":
                xs, ys = union.disc_ring(row["x"], row["y"], row["r"])
                outline = shapes.polygon_edges(xs, ys, [len(xs)])
            else:
                outline = shapes.polygon_edges(row["xs"], row["ys"], row["sizes"])
            for cx, cy, piece in union.by_cell(outline, UNION_CELL_M):
                rows.append(i)
                gx.append(cx)
                gy.append(cy)
                full.append(union.fills(piece, _cell_box(cx, cy)))
                edges.append(None if full[-1] else piece.ravel())
            if len(rows) > 10_000:
                yield _cell_batch(batch, rows, gx, gy, full, edges)
                rows, gx, gy, full, edges = [], [], [], [], []
        yield _cell_batch(batch, rows, gx, gy, full, edges)


def _cell_box(gx: int, gy: int) -> union.Box:
    return gx * UNION_CELL_M, gy * UNION_CELL_M, (gx + 1) * UNION_CELL_M, (gy + 1) * UNION_CELL_M


def _cell_batch(batch: pa.RecordBatch, rows, gx, gy, full, edges) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            batch.column("g").take(pa.array(rows, pa.int64())),
            pa.array(gx, pa.int64()),
            pa.array(gy, pa.int64()),
            pa.array(full, pa.bool_()),
            pa.array(edges, pa.list_(pa.float64())),
        ],
        ["g", "gx", "gy", "full", "edges"],
    )


@pandas_udf(T.DoubleType())
def _cell_union_area(gx: pd.Series, gy: pd.Series, pieces: pd.Series) -> pd.Series:
    areas = [
        union.union_area([np.reshape(p, (-1, 4)) for p in many], _cell_box(x, y)) for x, y, many in zip(gx, gy, pieces)
    ]
    return pd.Series(areas, dtype="float64")


@pandas_udf(T.StringType())
def geojson_polygon(
    kind: pd.Series, x: pd.Series, y: pd.Series, r: pd.Series, xs: pd.Series, ys: pd.Series, sizes: pd.Series
) -> pd.Series:
    """Coordinates of each member as a GeoJSON polygon in degrees; null for one without rings."""
    out = []
    for k, cx, cy, cr, px, py, n in zip(kind, x, y, r, xs, ys, sizes):
        if k == "disc":
            px, py = union.disc_ring(cx, cy, cr)
            n = [len(px)]
        lon, lat = geo.lon_lat(np.asarray(px, float), np.asarray(py, float))
        points = [f"[{a:.7f},{b:.7f}]" for a, b in zip(lon, lat)]
        ends = np.cumsum(n).astype(int).tolist()
        rings = [f"[{','.join(points[a:b])}]" for a, b in zip([0, *ends], ends)]
        out.append(f"[{','.join(rings)}]" if rings else None)
    return pd.Series(out, dtype="object")


def outline_area_by_group(members: DataFrame, group: str) -> DataFrame:
    """``(group, area_m2)``: area of the union of each group's discs and polygons, overlaps counted once.

    ``members``: the group, ``kind`` (``disc`` or ``poly``), ``x, y, r`` of
    discs and the flattened closed rings ``xs, ys, sizes`` of polygons, in
    metres.  Groups of discs alone are exact.  In others, discs count as
    polygons (0.04 % smaller); each shape is cut up by grid cells, and cells
    are united and added up on their own.  A cell that one shape fills keeps
    nothing of the others.
    """
    shape = ["kind", "x", "y", "r", "xs", "ys", "sizes"]
    rows = members.select(F.col(group).alias("g"), *shape).distinct()
    mixed = rows.where("kind <> 'disc'").select("g").distinct()
    discs = union_area_by_group(rows.join(mixed, "g", "left_anti"), "g").select("g", F.col("union_area_m2").alias("area_m2"))
    columns = T.StructType.fromDDL("gx long, gy long, full boolean, edges array<double>").fields
    columns = T.StructType([T.StructField("g", rows.schema["g"].dataType), *columns])
    pieces = session.stored(rows.join(mixed, "g", "left_semi").mapInArrow(_cell_pieces, columns), "outline-cells")
    full = pieces.where("full").select("g", "gx", "gy").distinct()
    border = pieces.where("not full").join(full, ["g", "gx", "gy"], "left_anti")
    border = border.groupBy("g", "gx", "gy").agg(F.collect_list("edges").alias("pieces"))
    cells = full.select("g", F.lit(UNION_CELL_M**2).alias("area_m2")).unionByName(
        border.select("g", _cell_union_area("gx", "gy", "pieces").alias("area_m2"))
    )
    areas = cells.groupBy("g").agg(F.sum("area_m2").alias("area_m2"))
    return discs.unionByName(areas).withColumnRenamed("g", group)


@pandas_udf(T.BooleanType())
def polygons_overlap(
    axs: pd.Series, ays: pd.Series, asz: pd.Series, bxs: pd.Series, bys: pd.Series, bsz: pd.Series
) -> pd.Series:
    """Whether two flattened polygons share interior."""
    return pd.Series([shapes.polygons_overlap(*pair) for pair in zip(axs, ays, asz, bxs, bys, bsz)], dtype="bool")


@pandas_udf(T.DoubleType())
def shape_distance(
    a_kind: pd.Series,
    ax: pd.Series,
    ay: pd.Series,
    ar: pd.Series,
    axs: pd.Series,
    ays: pd.Series,
    asz: pd.Series,
    b_kind: pd.Series,
    bx: pd.Series,
    by: pd.Series,
    br: pd.Series,
    bxs: pd.Series,
    bys: pd.Series,
    bsz: pd.Series,
) -> pd.Series:
    """Distance between two members (disc or polygon), 0 when they touch or overlap."""
    out = np.empty(len(a_kind))
    for i in range(len(a_kind)):
        ka, kb = a_kind.iat[i], b_kind.iat[i]
        if ka == "disc" and kb == "disc":
            d = math.hypot(ax.iat[i] - bx.iat[i], ay.iat[i] - by.iat[i]) - ar.iat[i] - br.iat[i]
        elif ka == "disc":
            d = shapes.point_polygon_distance(ax.iat[i], ay.iat[i], bxs.iat[i], bys.iat[i], bsz.iat[i]) - ar.iat[i]
        elif kb == "disc":
            d = shapes.point_polygon_distance(bx.iat[i], by.iat[i], axs.iat[i], ays.iat[i], asz.iat[i]) - br.iat[i]
        else:
            d = shapes.polygon_distance(axs.iat[i], ays.iat[i], asz.iat[i], bxs.iat[i], bys.iat[i], bsz.iat[i])
        out[i] = max(d, 0.0)
    return pd.Series(out)


def _simplified(xs, ys, sizes, tolerance: float) -> list[np.ndarray]:
    """Rings within ``tolerance`` of the given ones that cross neither themselves nor each other."""
    ends = np.cumsum(sizes).astype(int).tolist()
    rings = [np.column_stack([xs[a:b], ys[a:b]]) for a, b in zip([0, *ends], ends)]
    for k, ring in enumerate(rings):
        rings[k] = shapes.simplify_ring(ring, tolerance, rings[:k] + rings[k + 1 :])
    return rings


@pandas_udf(T.IntegerType())
def simplified_point_count(xs: pd.Series, ys: pd.Series, sizes: pd.Series, tol: pd.Series) -> pd.Series:
    """Point count after simplifying each ring within ``tol`` (validity kept)."""
    found = [sum(map(len, _simplified(x, y, n, float(t)))) for x, y, n, t in zip(xs, ys, sizes, tol)]
    return pd.Series(found, dtype="int32")


@pandas_udf(T.ArrayType(T.ArrayType(T.StructType([T.StructField(n, T.DoubleType()) for n in "xy"]))))
def simplified_rings(xs: pd.Series, ys: pd.Series, sizes: pd.Series, tol: pd.Series) -> pd.Series:
    """The rings themselves after simplifying each within ``tol`` (validity kept)."""
    found = [
        [[{"x": a, "y": b} for a, b in ring.tolist()] for ring in _simplified(x, y, n, float(t))]
        for x, y, n, t in zip(xs, ys, sizes, tol)
    ]
    return pd.Series(found, dtype="object")


@pandas_udf(T.ArrayType(T.StructType([T.StructField("day", T.IntegerType()), T.StructField("area_m2", T.DoubleType())])))
def _cell_growth(gx: pd.Series, gy: pd.Series, days: pd.Series, pieces: pd.Series) -> pd.Series:
    """Ground newly covered in a cell on each day; ``days`` ascend beside their pieces."""
    out = []
    for x, y, when, many in zip(gx, gy, days, pieces):
        first_of_day = np.flatnonzero(np.diff(when, prepend=when[0] - 1))
        new = union.growth([np.reshape(p, (-1, 4)) for p in many], _cell_box(x, y))
        areas = np.add.reduceat(new, first_of_day).tolist()
        grown = [{"day": int(when[k]), "area_m2": area} for k, area in zip(first_of_day, areas)]
        out.append(grown)
    return pd.Series(out, dtype="object")


def union_growth_by_group(members: DataFrame, group: str) -> DataFrame:
    """``(group, day, new_m2)``: ground that each group's polygons cover on a day and on none before.

    ``members``: the group, ``day`` and the flattened closed rings ``xs, ys,
    sizes`` in metres.  Equal polygons count on their first day.  Polygons are
    cut up by grid cells, and each cell's growth is followed on its own until
    one polygon fills it.  Days without new ground may be missing.
    """
    first = members.groupBy(group, "xs", "ys", "sizes").agg(F.min(F.unix_date("day")).alias("day"))
    nothing = F.lit(None).cast("double")
    rows = first.select(
        F.struct(F.col(group).alias("id"), "day").alias("g"), F.lit("poly").alias("kind"),
        nothing.alias("x"), nothing.alias("y"), nothing.alias("r"), "xs", "ys", "sizes",
    )
    columns = T.StructType.fromDDL("gx long, gy long, full boolean, edges array<double>").fields
    columns = T.StructType([T.StructField("g", rows.schema["g"].dataType), *columns])
    pieces = session.stored(rows.mapInArrow(_cell_pieces, columns), "growth-cells")
    pieces = pieces.select(F.col("g.id").alias("id"), F.col("g.day").alias("day"), "gx", "gy", "full", "edges")
    cell = ["id", "gx", "gy"]
    filled = pieces.where("full").groupBy(cell).agg(F.min("day").alias("filled"))
    open_ = pieces.where("not full").join(filled, cell, "left").where("filled IS NULL OR day < filled")
    by_day = F.array_sort(F.collect_list(F.struct("day", "edges")))
    growth = open_.groupBy(cell).agg(by_day.alias("parts")).select(
        *cell, F.explode(_cell_growth("gx", "gy", F.col("parts.day"), F.col("parts.edges"))).alias("new")
    ).select(*cell, "new.day", "new.area_m2")
    growth = session.stored(growth, "growth")  # read twice
    covered = growth.groupBy(cell).agg(F.sum("area_m2").alias("covered"))
    rest = filled.join(covered, cell, "left").select(
        *cell, F.col("filled").alias("day"), (UNION_CELL_M**2 - F.coalesce("covered", F.lit(0.0))).alias("area_m2")
    )
    return growth.unionByName(rest).groupBy("id", "day").agg(F.sum("area_m2").alias("new_m2")).select(
        F.col("id").alias(group), F.date_from_unix_date("day").alias("day"), "new_m2"
    )
