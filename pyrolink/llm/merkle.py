"""Merkle manifest of a dataset: proof that a row belongs to it, unchanged.

Every row is a leaf.  The leaves of each group form a tree, and the groups'
roots form one tree above them, whose root stands for the whole dataset.  A
level is built by a slot pivot: conditional aggregates spread the children of
each parent into as many columns as the tree has fanout.  The concatenated
columns hash to the parent, and the columns without a child's own one are its
siblings.  They are handed down from the root level by level, so that every
leaf ends up with the siblings on its path, from which anyone can fold the leaf
back up to the root.

No parent has more children than the fanout, so a group that holds most of the
rows is spread over the cluster like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.operators.sequence import number_rows

#: For each level from the leaf up, the siblings' digests left and right of the node on the path.
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the length in UTF-8 bytes, a colon and the text."""
    text = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])


def fold(node: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, node, lambda below, step: digest(step["left"], below, step["right"]))


def proof(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _slots(fanout: int) -> list[str]:
    return [f"c{s}" for s in range(fanout)]


def _siblings(slot: Column, fanout: int) -> Column:
    """Digests of the parent's other children before and after ``slot``."""
    def beside(wanted: list[Column]) -> Column:
        digests = [F.coalesce(f"above.{c}", F.lit("")) for c in _slots(fanout)]
        return F.concat(*[F.when(w, d).otherwise("") for w, d in zip(wanted, digests)])

    left = beside([slot > s for s in range(fanout)])
    return F.struct(left.alias("left"), beside([slot < s for s in range(fanout)]).alias("right"))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One level up: the children's digests in one column each, and the digest of them all."""
    slots = [F.max(F.when(F.col("i") % fanout == s, F.col("node"))).alias(c) for s, c in enumerate(_slots(fanout))]
    above = nodes.where("n > 1").groupBy("tree", F.floor(F.col("i") / fanout).alias("i")).agg(*slots, F.max("n").alias("n"))
    node = F.sha2(F.concat_ws("", *_slots(fanout)), 256)
    return above.withColumn("n", F.ceil(F.col("n") / fanout)).withColumn("node", node)


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels of all trees, the leaves ``(tree, i, n, node)`` first; ``n`` counts a tree's nodes on that level."""
    largest = nodes.agg(F.max("n")).first()[0] or 1
    levels = [nodes]
    while largest > 1:
        levels.append(session.stored(_parents(levels[-1], fanout), "merkle-level"))
        largest = -(-largest // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``(tree, height, node)``: the root of every tree and the level on which it stands."""
    return reduce(
        DataFrame.unionByName,
        [level.where("n = 1").select("tree", F.lit(k).alias("height"), "node") for k, level in enumerate(levels)],
    )


def _handed_down(levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The leaves with the ``path`` to their tree's top, continued by the top's own path, and the top's ``ends``."""
    slots = _slots(fanout)
    nodes = None
    for height in reversed(range(len(levels))):
        none = [F.lit(None).cast("string").alias(c) for c in slots]
        above = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("up"), F.struct(*none, "path", "ends").alias("above")
        )
        if nodes is not None:
            above = above.unionByName(nodes.select("tree", F.col("i").alias("up"), F.struct(*slots, "path", "ends").alias("above")))
        # Only a top has no siblings' columns above it; a parent's first child is never missing.
        own = F.when(F.col("above.c0").isNull(), F.array().cast(PATH)).otherwise(
            F.array(_siblings(F.col("i") % fanout, fanout))
        )
        nodes = levels[height].withColumn("up", F.floor(F.col("i") / fanout)).join(above, ["tree", "up"])
        nodes = nodes.select(*levels[height].columns, F.concat(own, "above.path").alias("path"), "above.ends")
    return nodes


def manifest(leaves: DataFrame, group: str, key: str, node: str, fanout: int = 3) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to every row of ``leaves``.

    ``node`` names the column with the row's digest (see :func:`leaf`).  Leaves
    ascend by ``key`` within their ``group``, groups ascend by value; nulls come
    first in both and are values like any other.  Rows that share a key are
    ordered by digest, so repeated rows give the same root in any order.  A
    group of one row is its own subroot.  An empty table gives no rows.  Other
    columns are kept, but for those named like the three new ones.
    """
    kept = [c for c in leaves.columns if c not in ("path", "subroot", "root")]
    row = F.struct(*kept).alias("row")
    rows = leaves.select(row, F.col(group).alias("tree"), F.col(key).alias("key"), F.col(node).alias("node"))
    # Sorting reads its input twice; digests of whole texts are computed once.
    rows = number_rows(session.stored(rows, "merkle-rows"), ["key", "node"], "i", within="tree", size="n")
    rows = rows.select("row", F.struct("tree").alias("tree"), (F.col("i") - 1).alias("i"), "n", "node")
    levels = _levels(session.stored(rows, "merkle-leaves"), fanout)
    subroots = session.stored(_tops(levels), "merkle-subroots")

    groups = number_rows(subroots, ["tree"], "i", size="n").select(
        F.col("tree").alias("group"), F.lit(0).alias("tree"), (F.col("i") - 1).alias("i"), "n", "node"
    )
    group_levels = _levels(session.stored(groups, "merkle-groups"), fanout)
    top = _tops(group_levels).withColumn("path", F.array().cast(PATH)).withColumn("ends", F.col("node"))
    groups = _handed_down(group_levels, top, fanout)
    groups = groups.select(
        F.col("group").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), F.col("ends").alias("root")).alias("ends")
    )
    subroots = session.stored(subroots.join(groups, "tree"), "merkle-tops")
    return _handed_down(levels, subroots, fanout).select("row.*", "path", "ends.*")
