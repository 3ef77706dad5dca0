"""Manifests against plain-Python trees over rows made up for the test."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pyrolink.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes, fanout):
    """The root, and for every node the siblings of each level."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[a : a + fanout] for a in range(0, len(nodes), fanout)]
        for path, i in zip(paths, at):
            run, slot = runs[i // fanout], i % fanout
            path.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        nodes, at = [sha("".join(run)) for run in runs], [i // fanout for i in at]
    return nodes[0], paths


def expected(rows, fanout):
    order = lambda r: (r[1] is not None, (r[1] or "").encode())
    groups = [sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))) for _, g in groupby(sorted(rows, key=order), order)]
    trees = [tree([leaf(*r) for r in g], fanout) for g in groups]
    root, higher = tree([t[0] for t in trees], fanout)
    out = []
    for group, (subroot, paths), rest in zip(groups, trees, higher):
        out += [(leaf(*r), subroot, root, path + rest) for r, path in zip(group, paths)]
    return sorted(out)


def built(spark, rows, fanout=3):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("path", F.lit("kept out"))
    docs = docs.withColumn("leaf", merkle.leaf(F.col("doc_id"), F.col("source"), F.col("text")))
    return merkle.manifest(docs, "source", "doc_id", "leaf", fanout)


@pytest.mark.parametrize("fanout", [2, 3])
def test_same_tree_as_plain_python(spark, fanout):
    sizes = {None: 4, "": 1, "a": 27, "b": 28, "é": 2, "Z": 100, "~": 3}
    rows = [(i * 7 % 1009, s, f"text {i}\n") for s, n in sizes.items() for i in range(n)]
    rows += [(5, "a", None), (5, "a", None), (5, "a", ""), (None, "b", "ö" * 50_000), (None, None, None)]
    found = [(r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in built(spark, rows, fanout).collect()]
    assert sorted(found) == expected(rows, fanout)


def test_fold_leads_to_root_only_for_the_true_row(spark):
    rows = [(i, "s" if i % 3 else "t", f"line {i}\nend") for i in range(50)]
    found = built(spark, rows)
    changed = merkle.leaf(F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit("")))
    out = found.select(
        (merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("true"),
        (merkle.fold(changed, F.col("path")) == F.col("root")).alias("changed"),
        merkle.proof(F.col("path")).alias("proof"),
        "path",
    ).collect()
    assert all(r.true and not r.changed for r in out)
    assert all(r.proof == sha("".join(s.left + s.right for s in r.path)) for r in out)


def test_one_row_and_no_rows(spark):
    (row,) = built(spark, [(1, None, "only")]).collect()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert built(spark, []).collect() == []
