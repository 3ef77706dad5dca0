"""Connected components of large graphs as DataFrame iterations.

Implements the alternating large-star / small-star contraction of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each step is
one grouped minimum and one join over the edge table, the edge set shrinks
toward one star per component centred at the component's smallest node, and
the number of rounds grows as O(log^2 n) whatever the graph's diameter.  Node
ids may be any orderable type (longs, or structs such as (det_id,
ingest_time)).

Where neighbours in the graph are known to lie near each other, :func:`starred`
joins up the edges of each task first, so that the rounds have fewer to carry.

Each round's edges are written to shared storage, so lineage stays short and a
lost executor only recomputes the current round.  The edges of the round before
are deleted then, so the disk holds two rounds at most, besides the first edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink import session

MAX_ROUNDS = 100
# Edges that a task joins up at once.
_JOINED = 1_000_000


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u < v), self loops and repeats removed."""
    return (
        edges.select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        )
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Each node u links every larger neighbour to the smallest of u and its
    # neighbours.  The minimum is a grouped aggregate joined back on u: partial
    # minima are taken before the shuffle, and the join splits a hot centre.
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    larger = e.select("u", "v").join(least, "u")
    return _normalise(larger.select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    # e is normalised (u < v): u is a smaller neighbour of v.  Each v links its
    # smaller neighbours and itself to the smallest of them.
    least = e.groupBy("v").agg(F.min("u").alias("m"))
    to_min = e.join(least, "v").select(F.col("u"), F.col("m").alias("v"))
    centre = least.select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalise(to_min.unionByName(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has either only larger neighbours or exactly one smaller one.

    One grouped aggregate over both orientations of the (u < v) edges counts
    each node's smaller neighbours and flags a larger one.
    """
    ends = e.select(F.col("v").alias("n"), F.lit(1).alias("small"), F.lit(0).alias("large")).unionByName(
        e.select(F.col("u").alias("n"), F.lit(0).alias("small"), F.lit(1).alias("large"))
    )
    per = ends.groupBy("n").agg(F.sum("small").alias("n_small"), F.max("large").alias("has_large"))
    bad = per.where((F.col("n_small") > 1) | ((F.col("n_small") >= 1) & (F.col("has_large") == 1)))
    return bad.limit(1).count() == 0


def starred(edges: DataFrame, place: list[str]) -> DataFrame:
    """Edges ``u, v`` (longs) with the same components, fewer and mostly stars already.

    Edges of equal ``place`` columns go to the same task.  Any columns give the
    same components; those that keep neighbours together leave the fewest edges.
    """
    return edges.repartition(*place).select("u", "v").mapInArrow(_starred, "u long, v long")


def _starred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= _JOINED:
            yield _stars(held)
            held = []
    if held:
        yield _stars(held)


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ends = [np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in batches]) for i in (0, 1)]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    least = least_connected(*np.split(at, 2), len(nodes))
    member = least != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[least[member]]), pa.array(nodes[member])], ["u", "v"])


def least_connected(u: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """The smallest node connected to each of the nodes 0 to n - 1 by the edges ``u, v``."""
    least = np.arange(n)
    while len(u):
        a, b = least[u], least[v]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        apart = least[u] != least[v]
        u, v = u[apart], v[apart]
    return least


def _with_leaves(e: DataFrame) -> DataFrame:
    """Edges (u < v) with ``leaf``: whether v has no other edge."""
    ends = e.select(F.col("u").alias("v")).unionByName(e.select("v"))
    inner = ends.groupBy("v").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("v", F.lit(False).alias("leaf"))
    return e.join(inner, "v", "left").select("u", "v", F.coalesce("leaf", F.lit(True)).alias("leaf"))


def star_edges(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Contract ``edges(u, v)`` into stars: rows (v = member, u = component minimum).

    A node whose only edge leads to a smaller one shares that one's component
    and is never its smallest node.  Such leaves take no part in the rounds;
    they are put back at the end.
    """
    spark = edges.sparkSession
    marked, first = session.stored_at(_with_leaves(_normalise(edges)), "edges")
    e, at = marked.where("not leaf").select("u", "v"), None
    for _ in range(max_rounds):
        if _is_star_forest(e):
            least = e.select(F.col("v").alias("u"), F.col("u").alias("m"))
            leaves = marked.where("leaf").join(least, "u", "left").select(F.coalesce("m", "u").alias("u"), "v")
            stars = session.stored(leaves.unionByName(e), "edges")
            for path in filter(None, (first, at)):
                session.drop_stored(spark, path)
            return stars
        before = at
        e, at = session.stored_at(_small_star(_large_star(e)), "edges")
        if before:
            session.drop_stored(spark, before)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node", max_rounds: int = MAX_ROUNDS
) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``u`` and ``v`` of
    the same type (direction and repeats do not matter).  Returns ``nodes``
    with an added ``component`` column.  Isolated nodes are their own label.
    """
    stars = star_edges(edges, max_rounds)
    labels = stars.select(F.col("v").alias(node), F.col("u").alias("component"))
    out = nodes.join(labels, node, "left")
    return out.withColumn("component", F.coalesce(F.col("component"), F.col(node)))
