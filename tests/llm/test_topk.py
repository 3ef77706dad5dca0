"""Top-k products against all products, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pyrolink.llm import topk


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_matches_all_products(spark, bucket_rows):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(90, 6)) * rng.choice([0.1, 1, 5], size=(90, 1))
    vectors[40:60] = vectors[3]
    vectors[70] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(100, None, "n"), (101, [None] * 6, "n"), (102, [float("nan")] * 6, "n"), (103, [float("inf")] + [0.0] * 5, "n"), (104, [1.0, 2.0], "two"), (105, [], "none")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    frame = frame.where(topk.usable("embedding")).select("vec_id", topk.quantized("embedding").alias("v"))
    found = {}
    for r in topk.top_k(frame, frame.where(F.col("vec_id") % 5 == 0), "vec_id", "v", 5, bucket_rows).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.id, r.score)
    whole = np.floor(vectors * 256).astype(int)
    for i in range(0, 90, 5):
        scores = whole @ whole[i]
        best = sorted((j for j in range(90) if j != i), key=lambda j: (-scores[j], j))[:5]
        assert [found[i][k] for k in range(1, 6)] == [(j, scores[j]) for j in best]
    assert set(found) == set(range(0, 90, 5))


def test_missing_and_repeated_ids(spark):
    rows = [(0, [1.0]), (1, [2.0]), (1, [2.0]), (None, [9.0]), (2, [3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, v array<double>")
    found = topk.top_k(frame, frame, "vec_id", "v", 2).collect()
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in found) == [
        (0, 1, 2, 3), (0, 2, 1, 2), (1, 1, 2, 6), (1, 2, 0, 2), (2, 1, 1, 6), (2, 2, 0, 3)]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, v array<double>")
    assert topk.top_k(frame, frame, "vec_id", "v").count() == 0
