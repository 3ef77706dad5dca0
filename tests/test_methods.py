"""Loads by methods that users register, and the agreement of sources."""

import pytest
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.plans import loads
from pyrolink.plans.common import Inputs


def test_registered_methods_run_because_the_configuration_names_them(spark, sf0001, monkeypatch):
    monkeypatch.setattr(loads, "METHODS", {stage: dict(found) for stage, found in loads.METHODS.items()})

    def three_reports(inputs, config):  # records made up for the test
        return spark.createDataFrame(
            [(1, "A", 10.0), (2, "A", 5.0), (3, "", 1.0)], "raw_id bigint, fire_key string, area_m2 double"
        ).select("*", F.lit("2023-06-01").cast("date").alias("start_date"), F.lit("2023-06-02").cast("date").alias("end_date"))

    def one_fire(clumps, config):
        return clumps.select("clump_id", F.lit(7).cast("bigint").alias("fire_id"))

    loads.register_method("ingest", "three_reports", three_reports)
    inp = Inputs(spark, sf0001)
    row = inp.t.source_configs.where("slug = 'ground_reports'").withColumn("ingest_method", F.lit("three_reports"))
    row = row.withColumn("clump_method", F.lit("identity"))

    def load(method):
        named = Inputs(spark, sf0001)
        named.t.use("source_configs", row.withColumn("assoc_method", F.lit(method)))
        root = session.run_root(spark, "methods")
        loads.load_sources(named, root, ["ground_reports"])
        return {r.fire_id: (r.n_members, r.area_m2) for r in loads.stored_fires(spark, root, "ground_reports").collect()}

    with pytest.raises(ValueError, match="unknown association method"):
        load("one_fire")
    loads.register_method("association", "one_fire", one_fire)
    assert load("one_fire") == {7: (3, 16.0)}
    assert load("incident_id") == {1: (2, 15.0), 3: (1, 1.0)}
    with pytest.raises(ValueError, match="unknown stage"):
        loads.register_method("export", "x", one_fire)
