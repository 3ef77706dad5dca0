"""Exact top-k inner products by norm buckets.

Vectors are grouped by length into buckets of bounded size.  The bucket of the
longest vectors gives every query a first list of scores; its k-th score is a
threshold that a better vector must reach.  Divided by the lengths of the query
and of a bucket's longest vector, the threshold becomes a cosine that holds for
this bucket alone.  A cosine above one rules the bucket out, a high one prunes
its vectors by the query's largest coordinate, and a low one by their length.
The vectors that remain are verified by their exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyrolink import session

BUCKET_ROWS = 4096
#: From this local cosine on, coordinates prune more than lengths.
COORDINATE_COSINE = 0.6


def usable(vector: str) -> Column:
    """Whether a vector is not null and has finite components only."""
    number = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: number(x.cast("double")))


def quantized(vector: str, factor: int = 256) -> Column:
    """Components as the whole numbers ``floor(factor * x)``, kept as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def _matrix(rows: list[bytes], dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float64).reshape(-1, dims)


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """One row for each bucket of up to about ``rows`` vectors of similar length."""
    grade = F.when(F.col("norm") > 0, F.floor(F.log("norm") * 10)).otherwise(F.lit(-(10**6)))
    graded = vectors.withColumn("grade", grade.cast("long"))
    sizes = graded.groupBy("dims", "grade").count()
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / rows))
    buckets = graded.join(sizes, ["dims", "grade"]).withColumn("part", part)

    def pack(bucket: pa.Table) -> pa.Table:
        order = np.lexsort((bucket["id"].to_numpy(), -bucket["norm"].to_numpy()))
        bucket = bucket.take(pa.array(order)).combine_chunks()
        values = bucket["v"].combine_chunks().flatten().to_numpy().astype(np.float64)
        return pa.table(
            {
                "dims": bucket["dims"][:1],
                "longest": bucket["norm"][:1],
                "ids": pa.array([bucket["id"].to_numpy().astype(np.int64).tobytes()]),
                "values": pa.array([values.tobytes()]),
            }
        )

    return buckets.groupBy("dims", "grade", "part").applyInArrow(
        pack, "dims int, longest double, ids binary, values binary"
    )


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, smaller ids first among equals."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _search(
    q_ids: np.ndarray, q: np.ndarray, least: np.ndarray, ids: np.ndarray, p: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the best ids and scores in one bucket, vectors below its threshold left out.

    The bucket's vectors come in order of falling length.
    """
    length = np.sqrt((p * p).sum(axis=1))
    q_length = np.sqrt((q * q).sum(axis=1))
    slack = 1e-9  # for rounding in the bounds; products themselves are exact
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(least > 0, least / (q_length * length[0]), -1.0) - slack
        unit = p / np.maximum(length, 1e-300)[:, None]
        reach = np.where(least > 0, least / q_length, 0.0) * (1 - slack)
    alive = np.flatnonzero(~(cosine > 1))
    by_length = alive[cosine[alive] < COORDINATE_COSINE]
    products = q[by_length] @ p.T if len(by_length) else None
    row = dict(zip(by_length.tolist(), range(len(by_length))))
    for i in alive.tolist():
        if i in row:
            kept = np.arange(np.searchsorted(-length, -reach[i], "right"))
            scores = products[row[i], : len(kept)]
        else:
            # cos(q, p) <= cos of the angle between their shares in one coordinate.
            axis = int(np.abs(q[i]).argmax())
            a, b = q[i, axis] / q_length[i], unit[:, axis]
            bound = a * b + np.sqrt(max(1 - a * a, 0)) * np.sqrt(np.maximum(1 - b * b, 0))
            kept = np.flatnonzero(bound >= cosine[i])
            scores = p[kept] @ q[i]
        other = ids[kept] != q_ids[i]
        kept, scores = kept[other], scores[other]
        best = _best(ids[kept], scores, k)
        yield i, ids[kept[best]], scores[best]


def top_k(
    vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 5, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """``(query_id, rank, id, score)``: the k highest inner products of every query, itself left out.

    Both frames hold integer ids and vectors of whole numbers; products must
    stay below 2**53, where they are exact.  Ties go to the smaller id.  Only
    vectors with as many components are compared.  Null vectors and rows without
    an id take no part; fewer than k candidates are all returned.  Equal rows
    count once, and an id with several vectors asks and answers with each.
    """

    def norms(df: DataFrame) -> DataFrame:
        square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).where("size(v) > 0 and id is not null").distinct()
        return rows.select("id", "v", F.size("v").alias("dims"), F.sqrt(square).alias("norm"))

    buckets = session.stored(_packed(norms(vectors), bucket_rows), "buckets")
    longest = buckets.groupBy("dims").agg(F.max_by(F.struct("ids", "values"), "longest").alias("first"))
    columns = "query_dims int, q_ids binary, q_values binary, least binary, weakest double"

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                q_ids, q = np.frombuffer(r["ids"], np.int64), _matrix([r["values"]], r["dims"])
                least = np.zeros(len(q))
                if r["first"]:
                    ids, p = np.frombuffer(r["first"]["ids"], np.int64), _matrix([r["first"]["values"]], r["dims"])
                    for i, _, scores in _search(q_ids, q, least, ids, p, k):
                        least[i] = max(scores[k - 1], 0) if len(scores) == k else 0
                ratio = least / np.maximum(np.sqrt((q * q).sum(axis=1)), 1e-300)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "query_dims": r["dims"],
                            "q_ids": r["ids"],
                            "q_values": r["values"],
                            "least": least.tobytes(),
                            "weakest": float(ratio.min()),
                        }
                    ],
                    pa.schema(
                        [("query_dims", pa.int32()), ("q_ids", pa.binary()), ("q_values", pa.binary()), ("least", pa.binary()), ("weakest", pa.float64())]
                    ),
                )

    asked = _packed(norms(queries), bucket_rows // 4).join(longest, "dims", "left")
    asked = session.stored(asked.mapInArrow(thresholds, columns), "queries")
    # Whole buckets that are too short for every query of a block never meet it.
    pairs = asked.join(
        buckets,
        (F.col("dims") == F.col("query_dims")) & (F.col("longest") >= F.col("weakest") * (1 - 1e-9)),
    ).repartition(F.xxhash64("q_ids", "ids"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                r = batch.slice(n, 1).to_pylist()[0]
                q_ids, q = np.frombuffer(r["q_ids"], np.int64), _matrix([r["q_values"]], r["dims"])
                ids, p = np.frombuffer(r["ids"], np.int64), _matrix([r["values"]], r["dims"])
                found = list(_search(q_ids, q, np.frombuffer(r["least"]), ids, p, k))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(q_ids[[i for i, _, _ in found]], [len(x) for _, x, _ in found])),
                            pa.array(np.concatenate([x for _, x, _ in found])),
                            pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64)),
                        ],
                        ["query_id", "id", "score"],
                    )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = pairs.mapInArrow(verify, "query_id long, id long, score long")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "id", "score").where(F.col("rank") <= k)
