"""Points gathered in small squares, with only those kept that reach farthest.

Where observations crowd, the pairs among them grow with the square of their
number, while most of them add nothing: a disc around a point in the middle of
a crowd lies inside the discs around the others.  A square is small enough that
every disc in it holds the square's centre, so seen from there the discs' union
is one outline, and a disc without a part of that outline is covered.  The
points that have a part are the only ones that decide

* the union of the discs, and
* whether any point of the square comes within a distance of somewhere else,
  for every distance from the discs' radius up.

Their number hardly grows with the crowd.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pyrolink import session

# Side of a square over the radius of its discs: just under the square root of
# two, so two discs of a square always overlap and each holds its centre.
SIDE = 1.414
# Squares with fewer points are left as they are.
CROWD = 12
# Discs compared with each other at once.
_CHUNK = 128
# Metres by which a distance told from grown boxes may be wrong, amply.
_ROUNDING = 0.001


def square_columns(x: str, y: str, radius: Column) -> tuple[Column, Column]:
    """The square of a point; a point without a radius has its own place as square."""
    side = radius * SIDE
    return tuple(
        F.when(radius > 0, F.floor(F.col(c) / side).cast("double")).otherwise(F.col(c)) for c in (x, y)
    )


def in_squares(points: DataFrame, keys: list[str], x: str, y: str, radius: str, *more: Column) -> DataFrame:
    """One row for each square of equal ``keys`` and ``radius``, with its outer points.

    Output: keys, ``radius``, ``sx``, ``sy`` (the square), ``points`` (array of
    struct<x, y>), their box (``minx`` to ``maxy``), the aggregates ``more`` and
    ``square``, a number of its own for each row.
    The squares are written once, since both sides of a join read them, and
    without their boxes, which their points tell.
    """
    sx, sy = square_columns(x, y, F.col(radius))
    squares = points.withColumns({"sx": sx, "sy": sy}).groupBy(*keys, radius, "sx", "sy").agg(
        F.collect_set(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))).alias("points"), *more
    )
    crowd = [F.when(F.size("points") >= CROWD, F.col(f"points.{c}")) for c in "xy"]
    squares = squares.withColumn("kept", _outer(*crowd, F.col(radius)))
    thinned = F.when(F.col("kept").isNull(), F.col("points")).otherwise(F.transform("kept", lambda i: F.get("points", i)))
    squares = squares.withColumn("points", thinned).drop("kept").withColumn("square", F.monotonically_increasing_id())
    box = {f"{name}{c}": of(f"points.{c}") for name, of in (("min", F.array_min), ("max", F.array_max)) for c in "xy"}
    return session.stored(squares, "squares").withColumns(box)


def any_within(reach: Column, touching: bool = False) -> Column:
    """Whether a point of square ``a_`` lies closer than ``reach`` to one of square ``b_``, or as close if ``touching``.

    For pairs of squares whose boxes are grown by ``reach`` together.  Mostly the
    boxes tell already that every or no pair of points is that close; only the
    others have their points compared.
    """

    def low(axis: str) -> list[Column]:
        return [F.col(f"a_min{axis}") - F.col(f"b_max{axis}") + reach, F.col(f"b_min{axis}") - F.col(f"a_max{axis}") + reach]

    def squared(x: Column, y: Column) -> Column:
        return x * x + y * y

    def close(p: Column, q: Column) -> Column:
        apart = squared(p["x"] - q["x"], p["y"] - q["y"])
        return F.sqrt(apart) <= reach if touching else apart < reach * reach

    nearest = squared(*(F.greatest(F.lit(0.0), *low(axis)) for axis in "xy"))
    farthest = squared(*(F.least(*low(axis)) for axis in "xy"))
    surely, possibly = reach - _ROUNDING, reach + _ROUNDING
    return (
        F.when((surely > 0) & (farthest < surely * surely), F.lit(True))
        .when(nearest > possibly * possibly, F.lit(False))
        .otherwise(F.exists("a_points", lambda p: F.exists("b_points", lambda q: close(p, q))))
    )


@pandas_udf(T.ArrayType(T.IntegerType()))
def _outer(xs: pd.Series, ys: pd.Series, radius: pd.Series) -> pd.Series:
    found = [None if x is None else outer_points(np.asarray(x), np.asarray(y), r) for x, y, r in zip(xs, ys, radius)]
    return pd.Series(found, dtype="object")


def outer_points(x: np.ndarray, y: np.ndarray, r: float) -> np.ndarray:
    """Places of the points whose disc of radius ``r`` has a part of the union's outline.

    The points are distinct and lie in one square.  They are compared in chunks,
    and what is left of the chunks again, until a single chunk is left or
    nothing more is covered.
    """
    along = x
    left = np.argsort(along, kind="stable").astype(np.int32)
    while r > 0:
        parts = np.array_split(left, -(-len(left) // _CHUNK))
        kept = np.concatenate([p[_has_outline(x[p], y[p], r)] for p in parts])
        if len(parts) == 1 or len(kept) == len(left):
            return kept
        along = y if along is x else x  # so that the next chunks hold other neighbours
        left = kept[np.argsort(along[kept], kind="stable")]
    return left


def _has_outline(x: np.ndarray, y: np.ndarray, r: float) -> np.ndarray:
    dx, dy = x[None, :] - x[:, None], y[None, :] - y[:, None]
    # A little less than the arc that a disc covers, so that rounding keeps a point rather than drops it.
    half = np.maximum(np.arccos(np.clip(np.hypot(dx, dy) / (2 * r), 0, 1)) - 1e-9, 0)
    np.fill_diagonal(half, 0)
    start = np.mod(np.arctan2(dy, dx) - half, 2 * np.pi)
    order = np.argsort(start, axis=1)
    start = np.take_along_axis(start, order, 1)
    end = start + 2 * np.take_along_axis(half, order, 1)
    # What the arcs that run past the full turn cover at its beginning.
    around = end.max(axis=1, keepdims=True) - 2 * np.pi
    covered = np.maximum.accumulate(np.hstack([np.maximum(around, 0), end]), axis=1)
    following = np.hstack([start, np.full((len(x), 1), 2 * np.pi)])
    return (following > covered).any(axis=1)
