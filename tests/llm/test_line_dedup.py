"""Repeated line chunks against a plain recomputation on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from pyrolink.llm import line_dedup


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    line = lambda: " ".join(rng.choices(["sun", "moon", "star", "É", "x" * 40], k=rng.randint(3, 9)))
    passage = [line() for _ in range(12)]
    out = ["\n".join([line() for _ in range(rng.randint(1, 9))] + passage[: rng.choice([0, 12])] + [line()]) for _ in range(30)]
    two = "the first of two lines\nand the second"
    return [None, "", "\n\n\n\n\n", "\n\n\n\n\n", out[0], out[0], two, two, two + "\n", *out, "same\n" * 2000]


def check(before, after):
    """What is left are whole lines in order, and no text is lost from the corpus."""
    seen = {line for t in after.values() for line in t.split("\n")}
    for key, text in before.items():
        lines = iter((text or "").split("\n"))
        assert all(x in lines for x in after[key].split("\n")) or after[key] == ""
        assert {x for x in (text or "").split("\n") if x.strip()} <= seen


def test_repeated_passages_go_and_the_first_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, "k", 3) for i, t in enumerate(texts)], "doc_id long, text string, chunk string, start int")
    out = line_dedup.remove_repeats(docs)
    assert out.columns == [*docs.columns, "removed_lines", "all_lines"]
    rows = {r.doc_id: r for r in out.collect()}
    assert len(rows) == len(texts)
    check(dict(enumerate(texts)), {k: r.text for k, r in rows.items()})
    assert rows[4].text == texts[4] and rows[5].text == ""
    assert (rows[6].text, rows[7].text) == (texts[6], "")
    assert rows[2].text == rows[3].text == texts[2]
    with_passage = [r for r in rows.values() if r.doc_id > 9 and r.all_lines > 12 and r.doc_id != len(texts) - 1]
    assert sum(r.removed_lines >= 6 for r in with_passage) >= 0.8 * (len(with_passage) - 1)
    for r in rows.values():
        assert r.all_lines == len((texts[r.doc_id] or "").split("\n"))
        if not r.removed_lines:
            assert r.text == (texts[r.doc_id] or "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.remove_repeats(docs).count() == 0


def left_over(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_dedup.remove_repeats(docs).orderBy("doc_id").collect()]


def test_short_passages_inside_other_text(spark):
    """Passages of two to five lines go whole, whatever made-up lines stand around them."""
    own = lambda doc, part: [f"only in {doc} {part} {i}" for i in range(4)]
    passages = [[f"passage {n} line {i}" for i in range(n)] for n in (2, 3, 4, 5)]
    texts = ["\n".join(own(d, "a") + passages[d % 4] + own(d, "b")) for d in range(12)]
    assert left_over(spark, texts) == texts[:4] + ["\n".join(own(d, "a") + own(d, "b")) for d in range(4, 12)]


A, B, C, D, E = (f"{name} line of a text made up for this test" for name in ("one", "two", "three", "four", "five"))


def test_repeats_within_a_document_and_single_lines(spark):
    texts = [f"{A}\n{A}\n{A}", f"x\n{A}\ny", f"{B}\n{C}\n{D}\n{B}\n{C}"]
    assert left_over(spark, texts) == [*texts[:2], f"{B}\n{C}\n{D}"]


def test_short_common_lines_stay(spark):
    """Code and talk made up for the test, whose ends or answers are alike."""
    texts = [
        "for (a in list) {\n  if (a) {\n    first(a);\n  }\n}\n", "while (b) {\n  if (c) {\n    second(b);\n  }\n}\n",
        "Are you in?\nYes.\nNo.\nWhy?", "Is it raining?\nYes.\nNo.\nGood.",
    ]
    assert left_over(spark, texts) == texts


def test_repeated_and_missing_keys_lose_no_text(spark):
    rows = [(None, f"{A}\n{B}"), (None, f"{C}\n{D}\n{E}"), (1, f"x\n{A}\n{C}"), (1, f"new\n{A}\n{C}\nz"), (2, "\n".join([A, B, C, D, E]))]
    out = line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {line for r in out for line in r.text.split("\n") if line} == {A, B, C, D, E, "x", "z", "new"}
    assert [r.text for r in out if r.doc_id == 2] == [""]


def plain(texts):
    """Lines left by comparing every stretch of lines with all that stands before it."""
    lines = [t.split("\n") for t in texts]
    least, most = line_dedup.LEAST_CHARACTERS, line_dedup.WINDOW_LINES
    seen, out = {}, []
    for d, own in enumerate(lines):
        gone = set()
        for last in range(1, len(own)):
            for first in range(last - 1, max(last - most, -1), -1):
                stretch = tuple(own[first : last + 1])
                if sum(map(len, stretch)) >= least:
                    before = seen.setdefault(stretch, (d, last))
                    if before[0] < d or before[1] < first:
                        gone |= set(range(first, last + 1))
                    break
        out.append("\n".join(x for i, x in enumerate(own) if i not in gone))
    return out


def test_same_as_comparing_everything(spark):
    rng = random.Random(8)
    pool = ["}", "end", "ok", *(f"sentence number {i} of the pool" for i in range(300))]
    blocks = [rng.choices(pool, k=rng.randint(2, 40)) for _ in range(30)]
    texts = ["\n".join(x for _ in range(rng.randint(1, 4)) for x in rng.choice(blocks) + rng.choices(pool, k=3)) for _ in range(80)]
    assert left_over(spark, texts) == plain(texts)


def test_chunks_do_not_shift(spark):
    """A passage is cut alike after any number of other lines."""
    passage = [f"line {i} of a passage made up for this test" for i in range(60)]
    texts = ["\n".join([f"own {d} {i}" for i in range(d)] + passage) for d in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", F.inline(line_dedup._passages(F.split("text", "\n")))).where("chunk").collect()
    chunks = [{r.h for r in found if r.doc_id == d} for d in range(4)]
    assert len(set.intersection(*chunks)) >= len(chunks[0]) - 2 > 1


def test_clashing_columns(spark):
    row = (1, "text", "mine", 7, "h")
    docs = spark.createDataFrame([row], "doc_id long, text string, all_lines string, removed_lines int, h string")
    assert [tuple(r) for r in line_dedup.remove_repeats(docs, counts=False).collect()] == [row]
    assert line_dedup.remove_repeats(docs).columns == ["doc_id", "text", "h", "removed_lines", "all_lines"]


def test_paragraphs_between_blank_lines(spark):
    """Copies of made-up texts with blank lines between paragraphs go whole."""
    texts = ["\n\n".join(f"text {t} paragraph {i}" for i in range(5 + t)) for t in range(10)]
    spaced = ["\n" + t.replace("\n\n", "\n \n\n") + "\n\n" for t in texts]
    inside = "before\n\n" + texts[3] + "\n\nafter"
    assert left_over(spark, [*texts, *texts, *spaced, inside]) == [*texts, *[""] * 20, "before\n\nafter"]
