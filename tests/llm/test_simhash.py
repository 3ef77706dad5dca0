"""SimHash groups against a plain recomputation on small texts made up for the test."""

import random
import re

import pytest
import xxhash

from pyrolink.llm import simhash


def plain_fingerprint(text, k=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(prints, max_bits):
    label = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    label[a] = label[b] = min(label.get(a, a), label.get(b, b), a, b)
    return label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(50)] + ["É", "longword" * 9, "ÄÖ", "Z"]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 300]))) for _ in range(25)]
    near = [" ".join(w if rng.random() > 0.01 else "x" for w in base[i % 25].split(" ")) for i in range(40)]
    odd = [None, "", " \n\t ", "One", "one", "a  b\tc", "A b C", "e f g", "y " * 3000]
    return dict(enumerate(base + near + odd))


@pytest.mark.parametrize("crowded", [2000, 1])
def test_groups_match_plain_computation(spark, texts, crowded):
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, key string")
    rows = simhash.near_duplicates(docs, crowded=crowded).collect()
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component for r in rows} == plain_components(prints, 3)
    kept = {r.doc_id for r in simhash.keep_one(docs, crowded=crowded).collect()}
    assert kept == {r.component for r in rows}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("crowded", [2000, 1])
def test_links_keep_components_of_close_fingerprints(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(6)}
    for v in list(values):
        for _ in range(12):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.add(v)
    signed = {v - 2**64 if v >> 63 else v: v for v in values}
    found = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits, crowded).collect()
    assert all((signed[r.u] ^ signed[r.v]).bit_count() <= max_bits for r in found)
    label = {v: v for v in signed}
    for _ in signed:
        for r in found:
            label[r.u] = label[r.v] = min(label[r.u], label[r.v])
    unsigned = plain_components({v: signed[v] for v in signed}, max_bits)
    assert label == unsigned


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    """Keys that are null or repeat, over texts made up for the test."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (None, c), (6, c), (5, d), (7, d)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == [(a, 0), (b, 0), (c, 5), (d, 5)]
