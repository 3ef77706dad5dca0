"""Table sinks of the engine: Parquet tables partitioned by source or stream.

A source's rows are written under its ``source=<slug>`` partition: the
``replace`` policy overwrites only that partition (dynamic partition
overwrite), also when the new delivery is empty; ``append`` adds files to it.  Rows of other sources are never
touched, and a reader prunes partitions by the slug.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.sources.configs import DATA_POLICIES

# Characters that Spark writes as %XX in partition folder names.
_ESCAPED = "\"#%'*/:=?\\\x7f{[]^"


def table_dir(root: str, table: str) -> str:
    return os.path.join(root, table)


def partition_dir(root: str, table: str, key: str, value) -> str:
    """Folder of one partition, with the characters escaped that Spark escapes in such names."""
    name = "".join(f"%{ord(c):02X}" if c in _ESCAPED or ord(c) < 32 else c for c in str(value))
    return os.path.join(table_dir(root, table), f"{key}={name}")


def write_partition(df: DataFrame, root: str, table: str, key: str, value, policy: str = "replace") -> None:
    """Write the rows of ``key`` = ``value`` into ``root/table`` under the data policy.

    ``df`` holds rows of that partition only.  A replace by no rows leaves an
    empty partition, and a first load of no rows creates one, so readers always
    find the table's columns.
    """
    if policy not in DATA_POLICIES:
        raise ValueError(f"unknown data policy {policy!r}; expected one of {DATA_POLICIES}")
    spark, path = df.sparkSession, partition_dir(root, table, key, value)
    before = session.file_names(spark, path)
    w = df.write.partitionBy(key)
    if policy == "replace":
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        w = w.mode("append")
    with session.without_shuffle_files(spark):
        w.parquet(table_dir(root, table))
    # Spark leaves a partition alone when the new data has no row for it.
    untouched = session.file_names(spark, path) == before
    if untouched and (policy == "replace" or not before):
        spark.createDataFrame([], df.drop(key).schema).write.mode("overwrite").parquet(path)


def write_table(df: DataFrame, root: str, table: str) -> None:
    """Replace a whole (small) table such as a registry."""
    df.write.mode("overwrite").parquet(table_dir(root, table))


def read_partition(spark: SparkSession, root: str, table: str, key: str, value) -> DataFrame | None:
    """Rows of one partition of ``root/table``, or None when the table does not exist."""
    path = table_dir(root, table)
    if not session.path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(key) == value)
