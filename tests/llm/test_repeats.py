"""Repeated byte strings against a plain scan, on texts made up for the test."""

import random

import pytest

from pyrolink.llm import repeats


def plain(texts, length):
    seen, out = set(), {}
    for key, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(data[i : i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (len(data), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("phrases_per_task", [20_000, 3])
@pytest.mark.parametrize("length", [100, 9, 8])
def test_matches_plain_scan(spark, length, phrases_per_task):
    rng = random.Random(length)
    word = lambda: rng.choice(["sun ", "moon", "ß", "star, ", "漢"]) if length < 20 else rng.choice("abcdeéß ") * rng.choice([1, 1, 2])
    text = lambda n: "".join(word() for _ in range(n))
    passage = text(200)
    texts = [text(rng.choice([3, 20, 90])) + passage[rng.randint(0, 60) : rng.randint(80, 200)] + text(30) for _ in range(40)]
    texts += [None, "", "a", "a" * 99, "a" * 100, "a" * 700, passage, passage, texts[0], "ab" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as start", "'n' as n", "text as key")
    rows = repeats.remove_repeats(docs, length=length, phrases_per_task=phrases_per_task).collect()
    found = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in rows}
    assert found == plain(dict(enumerate(texts)), length)


@pytest.mark.parametrize("phrases_per_task", [20_000, 3])
def test_repeated_rows_and_keys_lose_no_text(spark, phrases_per_task):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, other = text(300), text(250)
    rows = [(1, passage)] * 3 + [(2, text(50) + passage), (3, other), (3, "x" + other + "y"), (None, text(120)), (None, other[:150])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.remove_repeats(docs, phrases_per_task=phrases_per_task).collect()
    kept = {i: sorted(bytes(r.kept).decode() for r in found if r.doc_id == i) for i in (1, 2, 3, None)}
    assert kept[1] == [passage] * 3 and kept[2] == [rows[3][1][:50]]
    assert sorted(map(len, kept[None])) == [120, 150]
    everything = "".join(kept[None] + kept[3])
    assert all(everything.count(part) == 1 for part in (other[:100], other[150:]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0
