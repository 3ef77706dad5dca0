"""Source and stream tables: replaced and appended partitions, purges, exports."""

import datetime
import glob
import json
import os
import time

import pytest

from pyrolink import session
from pyrolink.plans import reconcile, registry
from pyrolink.sources import sinks


@pytest.fixture
def root(spark):
    return session.run_root(session.prepare(spark), "test-sinks")


def _rows(spark, root, value):
    return sorted(r.x for r in sinks.read_partition(spark, root, "t", "source", value).collect())


def test_policies_with_and_without_rows(spark, root):
    two = spark.createDataFrame([(1, "a"), (2, "a")], "x int, source string")
    other = spark.createDataFrame([(9, "b:c")], "x int, source string")
    none = two.where("x > 5")
    sinks.write_partition(none, root, "t", "source", "empty", "append")
    assert _rows(spark, root, "empty") == []
    sinks.write_partition(two, root, "t", "source", "a")
    sinks.write_partition(other, root, "t", "source", "b:c")
    sinks.write_partition(two, root, "t", "source", "a", "append")
    sinks.write_partition(none, root, "t", "source", "a", "append")
    assert _rows(spark, root, "a") == [1, 1, 2, 2]
    sinks.write_partition(two, root, "t", "source", "a")
    assert _rows(spark, root, "a") == [1, 2]
    sinks.write_partition(none, root, "t", "source", "a")
    sinks.write_partition(none, root, "t", "source", "b:c")
    assert _rows(spark, root, "a") == _rows(spark, root, "b:c") == []


def test_registries_are_written(spark, sf0001, root):
    sources = registry.register_sources(spark, sf0001, root)
    streams = registry.register_streams(spark, sf0001, root)
    assert sources.count() == spark.read.parquet(os.path.join(root, "weights")).count() == 8
    assert streams.count() == spark.read.parquet(os.path.join(root, "stream")).count() == 6


def test_temporary_tables_go_with_their_block(spark):
    frame = spark.range(5)
    with session.temporary_tables(spark):
        inner = session.stored(frame, "inner")
        folder = os.path.dirname(inner.inputFiles()[0])
        assert inner.count() == 5 and session.path_exists(spark, folder)
    assert not session.path_exists(spark, folder)
    with pytest.raises(ZeroDivisionError), session.temporary_tables(spark):
        folder = os.path.dirname(session.stored(frame, "failed").inputFiles()[0])
        1 / 0
    assert not session.path_exists(spark, folder)


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    def held():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    before = held()
    rows = spark.range(10_000).selectExpr("id % 100 as k", "'a' as source").groupBy("k", "source").count()
    sinks.write_partition(rows, str(tmp_path), "counts", "source", "a")
    until = time.monotonic() + 5
    while held() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert held() <= before
