"""Suffix-array matches against a plain search for every window, on texts made up for the test."""

import random
import re

import pytest

from pyrolink.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, window):
    out = {}
    for key, text in docs:
        w, hit, names = words(text), set(), set()
        for name, item in items:
            v = words(item)
            m = min(window, len(v))
            for i in range(len(v) - m + 1 if m else 0):
                for j in range(len(w) - m + 1):
                    if w[j : j + m] == v[i : i + m]:
                        hit.update(range(j, j + m))
                        names.add(name or "")
        out[key] = (len(w), len(hit), sorted(names))
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["a", "B", "c", "é1", "z" * 20]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(str(i % 25), text(rng.choice([0, 1, 4, 12, 13, 14, 30]))) for i in range(30)] + [(None, "b b é1"), ("n", None)]
    docs = [(i, text(rng.choice([1, 10, 60]))) for i in range(60)]
    docs += [(100 + i, f"{text(8)}{items[i][1]} {text(8)}") for i in range(30)]
    docs += [(200, None), (201, ""), (202, "A " * 500), (203, docs[0][1])]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
@pytest.mark.parametrize("window", [13, 3])
def test_hits_match_plain_search(spark, tables, block_bytes, window):
    docs, items = tables
    found = decontaminate.find(
        spark.createDataFrame([(k, t, "x") for k, t in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id string, text string"),
        window=window,
        block_bytes=block_bytes,
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == plain(docs, items, window)


@pytest.mark.parametrize("block_bytes", [1 << 20, 50])
def test_repeated_rows_and_keys_stay_apart(spark, block_bytes):
    passage = " ".join(f"word{i}" for i in range(20))
    frame = spark.createDataFrame([(1, "fine")] * 3 + [(1, passage), (1, "fine too"), (None, "fine")], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{passage} {i}") for i in range(9)], "item_id long, text string")
    found = decontaminate.find(frame, items, block_bytes=block_bytes).collect()
    assert sorted((r.n_words, r.n_hit, len(r["items"])) for r in found) == [(1, 0, 0)] * 4 + [(2, 0, 0), (20, 20, 9)]
    kept = decontaminate.clean(frame, items, block_bytes=block_bytes).collect()
    assert sorted(r.text for r in kept) == ["fine"] * 4 + ["fine too"]


def test_clean_keeps_uncontaminated_rows(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    docs = [(1, passage, None), (2, "nothing of it " * 10, "x"), (3, passage + " other" * 400, "y"), (4, None, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, row string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    kept = decontaminate.clean(frame, items)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4}
    assert decontaminate.clean(frame, items.limit(0)).count() == 4
    assert decontaminate.clean(frame.limit(0), items).count() == 0
