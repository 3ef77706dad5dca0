"""An incremental reconcile must leave what one run over all rows leaves.

Fires are made up for the test and written as loaded tables of two report
sources, so that only the reconcile runs.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.plans import reconcile
from pyrolink.plans.common import Inputs
from pyrolink.sources import configs as cfg
from pyrolink.sources import sinks

SOURCES = ("ground_reports", "state_reports")
DAY = datetime.date(2023, 6, 1)


def fire(number, lon, acres=100.0, day=0, source=SOURCES[0], name="Fire"):
    return source, number, lon, acres, DAY + datetime.timedelta(day), name


def deliver(spark, root, fires):
    rows = spark.createDataFrame(fires, "source string, fire_id long, lon double, acres double, start_date date, name string")
    rows = rows.withColumns({
        "end_date": F.date_add("start_date", 1), "area_m2": F.col("acres") * 4046.8564224, "lat": F.lit(40.0),
        "fire_name": F.col("name"), "fire_type": F.lit("WF"), "probability": F.lit(0.9), "n_members": F.lit(1).cast("long"),
        "clump_id": F.col("fire_id"), "raw_id": F.col("fire_id"), "ingest_time": F.lit(None).cast("timestamp"),
    }).cache()
    tables = {
        "fire": ["fire_id", "start_date", "end_date", "area_m2", "fire_name", "fire_type", "probability", "n_members"],
        "clump": ["clump_id", "start_date", "end_date", "area_m2", "lon", "lat"],
        "clump_fire": ["clump_id", "fire_id"],
        "raw_clump": ["raw_id", "ingest_time", "clump_id"],
    }
    for slug in SOURCES:
        for table, columns in tables.items():
            sinks.write_partition(rows.where(F.col("source") == slug).select(*columns, "source"), root, table, "source", slug)


def tables(spark, root):
    """All event tables without the column that holds the day of the run."""
    stored = reconcile.stored_events(spark, root, 9)
    assert set(stored) == set(reconcile.EVENT_TABLES)
    return {t: sorted(map(str, rows.drop("create_date").collect())) for t, rows in stored.items()}


# 0.01 degrees are about 850 metres; a report reaches 4 km.
FIRST = [fire(1, -120.0), fire(2, -120.03), fire(3, -119.0), fire(4, -118.0), fire(5, -117.0), fire(6, -117.06),
         fire(7, -116.0), fire(8, -115.0, source=SOURCES[1]), fire(9, -114.0), fire(10, -113.97, day=60)]
LATER = {
    "moved away": {2: fire(2, -110.0)},
    "moved together": {4: fire(4, -119.03)},
    "bridge merges two events": {11: fire(11, -117.03)},
    "vanished": {1: None},
    "grown": {7: fire(7, -116.0, acres=5000.0)},
    "renamed": {8: fire(8, -115.0, source=SOURCES[1], name="Other")},
    "other dates": {10: fire(10, -113.97, day=1)},
    "new": {12: fire(12, -100.0)},
    "nothing": {},
}


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    inp = Inputs(spark, sf0001)
    stream = cfg.load_stream(inp.t.stream_configs, inp.t.source_configs, 1)
    return inp, type(stream)(**{**vars(stream), "stream_id": 9, "source_slugs": SOURCES})


def test_same_tables_as_one_run(spark, inputs):
    inp, stream = inputs
    step, full = session.run_root(spark, "steps"), session.run_root(spark, "full")
    deliver(spark, step, FIRST)
    reconcile.reconcile_incremental(inp, stream, step)
    fires = {f[1]: f for f in FIRST}
    # One delivery with a few changes, then one with the rest.
    names = list(LATER)
    for part in (names[:3], names[3:]):
        for name in part:
            fires |= LATER[name]
        left = [f for f in fires.values() if f]
        deliver(spark, step, left)
        status = {r.event_key: r.status for r in reconcile.reconcile_incremental(inp, stream, step).collect()}
    assert status["ground_reports:5"] == "kept" and status["ground_reports:12"] == "new"
    assert status["ground_reports:9"] == status["ground_reports:7"] == "merged"
    deliver(spark, full, left)
    reconcile.write_events(spark, reconcile.reconcile(inp, stream, full), full)
    assert tables(spark, step) == tables(spark, full)
