"""Positions of rows in a sort order, without a window over the whole table.

``row_number()`` over an unpartitioned window moves every row to one task, and
one over a partitioned window does so with every large group.  Here Spark
range-partitions and sorts the rows and writes them with their place inside
their partition; the rows that a group has in earlier partitions are added to
that.  Only one small row for each partition and group goes through a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyrolink import session

_PLACE_BITS = 33  # of monotonically_increasing_id, below the partition's number


def number_rows(
    df: DataFrame, order_cols: list[str], out: str, within: str | None = None, size: str | None = None
) -> DataFrame:
    """Add ``out``: position (from 1) of each row in ``order_cols`` order.

    Rows that tie get positions next to each other in any order.  With
    ``within``, positions start anew for each value of that column; null is a
    value like any other.  ``size`` names a further column for the number of
    rows that are counted together.
    """
    tied = F.struct(F.col(within) if within else F.lit(0)).alias("tied")
    place = F.monotonically_increasing_id().alias("at")
    rows = df.orderBy(*([within] if within else []), *order_cols).select(F.struct(*df.columns).alias("row"), tied, place)
    rows = session.stored(rows, "numbered").withColumn("part", F.shiftright("at", _PLACE_BITS))
    runs = rows.groupBy("part", "tied").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    same = Window.partitionBy("tied")
    earlier = F.sum("n").over(same.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift")
    runs = runs.select("part", "tied", shift, F.sum("n").over(same).alias("total"))
    if not within:
        runs = F.broadcast(runs)  # one row for each partition
    found = [(F.col("at") + F.col("shift")).alias(out)] + ([F.col("total").alias(size)] if size else [])
    return rows.join(runs, ["part", "tied"]).select("row.*", *found)
