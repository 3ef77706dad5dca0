"""Readers for the input tables.

Every table is one Parquet dataset named after the table inside a data
folder.  Readers return lazy DataFrames; filters and projections written
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyrolink import session

INPUT_TABLES = (
    "detections",
    "incident_reports",
    "perimeters",
    "pixel_areas",
    "fire_seasons",
    "source_configs",
    "stream_configs",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(path):
        return path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = session.prepare(spark)
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def use(self, name: str, df: DataFrame) -> None:
        """Read ``name`` from ``df`` instead of the data folder (a subset or a later delivery)."""
        if name not in INPUT_TABLES:
            raise ValueError(f"unknown input table {name!r}")
        self._cache[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
