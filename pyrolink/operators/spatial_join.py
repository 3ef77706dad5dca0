"""Grid-partitioned spatial candidate joins.

Spark has no spatial join strategy: a pure range condition plans as a nested
loop.  Here each shape carries a bounding box already grown by its search
reach; the box is exploded into the cells of a square grid it covers, and the
two sides meet in an equi-join on (keys, cell).  A pair whose boxes share
several cells is emitted only in the cell holding the lower-left corner of
the boxes' intersection, so no ``distinct`` is needed.  Exact predicates run
as residual filters on the candidates.

Hot cells (a long-burning fire puts many shapes in one cell-day) are split by
AQE's skew-join handling; cells are sized by the caller to the typical reach,
so a shape covers few cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_columns(
    minx: Column, miny: Column, maxx: Column, maxy: Column, cell: float
) -> Column:
    """Array of ``struct<gx, gy>`` grid cells covered by a box."""
    x0, x1 = F.floor(minx / cell), F.floor(maxx / cell)
    y0, y1 = F.floor(miny / cell), F.floor(maxy / cell)
    return F.flatten(
        F.transform(
            F.sequence(x0, x1),
            lambda gx: F.transform(
                F.sequence(y0, y1), lambda gy: F.struct(gx.alias("gx"), gy.alias("gy"))
            ),
        )
    )


def _grown(prefix: str, by: Column) -> dict[str, Column]:
    low = {f"{prefix}{c}": F.col(f"{prefix}{c}") - by for c in ("minx", "miny")}
    return low | {f"{prefix}{c}": F.col(f"{prefix}{c}") + by for c in ("maxx", "maxy")}


def explode_cells(df: DataFrame, prefix: str, cell: float, grow: Column | None = None) -> DataFrame:
    """Add one row per cell (``<prefix>gx``, ``<prefix>gy``) that the box covers, grown by ``grow`` metres."""
    b = list(_grown(prefix, F.lit(0.0) if grow is None else grow).values())
    return df.withColumn(f"{prefix}cell", F.explode(cell_columns(*b, cell))).select(
        "*",
        F.col(f"{prefix}cell.gx").alias(f"{prefix}gx"),
        F.col(f"{prefix}cell.gy").alias(f"{prefix}gy"),
    ).drop(f"{prefix}cell")


def box_pairs(
    left: DataFrame,
    right: DataFrame,
    cell: float,
    keys: Sequence[tuple[str, str]] = (),
    left_prefix: str = "a_",
    right_prefix: str = "b_",
    grow: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Pairs of rows whose grown boxes intersect, each pair once.

    ``left`` columns start with ``left_prefix`` and include ``<p>minx, <p>miny,
    <p>maxx, <p>maxy``; likewise ``right``.  ``keys`` are extra equi-join
    column pairs (source, day, ...).  The cell columns are dropped.

    With ``grow``, the boxes are still to be grown by these metres of the left
    and right rows; the pairs come with grown boxes.  Rows then travel with the
    plain ones, which take less room where a box is a single point.
    """
    a, b = left_prefix, right_prefix
    la = explode_cells(left, a, cell, grow[0] if grow else None)
    rb = explode_cells(right, b, cell, grow[1] if grow else None)
    cond = [F.col(f"{a}gx") == F.col(f"{b}gx"), F.col(f"{a}gy") == F.col(f"{b}gy")]
    cond += [F.col(lk) == F.col(rk) for lk, rk in keys]
    joined = la.join(rb, cond, "inner")
    if grow:
        joined = joined.withColumns({**_grown(a, grow[0]), **_grown(b, grow[1])})
    ref_x = F.floor(F.greatest(F.col(f"{a}minx"), F.col(f"{b}minx")) / cell)
    ref_y = F.floor(F.greatest(F.col(f"{a}miny"), F.col(f"{b}miny")) / cell)
    overlap = (
        (F.col(f"{a}minx") <= F.col(f"{b}maxx"))
        & (F.col(f"{b}minx") <= F.col(f"{a}maxx"))
        & (F.col(f"{a}miny") <= F.col(f"{b}maxy"))
        & (F.col(f"{b}miny") <= F.col(f"{a}maxy"))
    )
    return joined.where(
        overlap & (ref_x == F.col(f"{a}gx")) & (ref_y == F.col(f"{a}gy"))
    ).drop(f"{a}gx", f"{a}gy", f"{b}gx", f"{b}gy")


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column with ``prefix``."""
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])
