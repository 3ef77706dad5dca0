"""Language labels of small texts made up for the test."""

import itertools
import random

import numpy as np
import pytest

from pyrolink.llm import language

SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog and then they were walking through the woods with nothing to say",
    "de": "der schnelle braune fuchs springt über den faulen hund und dann gingen sie schweigend durch den wald nach hause",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку и потом они молча шли через лес домой без слов",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.sample(t.split(), 12)), k) for i, (k, t) in enumerate(list(SAMPLES.items()) * 40)]
    rows += [(900, None, "en"), (901, "nobody knows", None), (902, "", "de")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return language.train(labelled, "doc_id", "text", "lang")


def test_documents_and_spans(spark, model):
    mixed = f"{SAMPLES['en']}. {SAMPLES['de'].upper()}! {SAMPLES['ru'][:30]}"
    texts = [None, "", "12 -- 34 ۳", "walking through the woods", "Через лес", mixed, "x" * 200_000, "漢字"]
    docs = spark.createDataFrame([(i, t, "zz", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [found[i].lang for i in range(3)] == ["und"] * 3
    assert [found[i].score for i in range(3)] == [0] * 3
    assert found[3].lang == "en" and found[3].score == 1
    assert found[4].lang == "ru"
    assert [s.lang for s in found[5].spans] == ["en", "de", "ru"]
    assert mixed[found[5].spans[1].start : found[5].spans[1].end] == SAMPLES["de"].upper()
    assert found[6].lang != "und" and found[7].lang != "und"
    kept = language.confident(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {3, 4, 6, 7}


def test_text_in_several_known_languages_stays(spark, model):
    parts = [" ".join(t.split()[:9]) for t in SAMPLES.values()]
    docs = spark.createDataFrame([(5, ". ".join(parts)), (5, ". ".join(parts))], "doc_id long, text string")
    assert all(r.score < 0.5 and r.known == 1 for r in language.identify(docs, model).collect())
    assert language.confident(docs, model).count() == 2


def test_viterbi_finds_best_path():
    rng = np.random.default_rng(2)
    count = np.array([3, 0, 5, 1])
    score = rng.normal(size=(9, 3)).astype(np.float32)
    label = language._viterbi(score, count, 0.8)
    for a, b in ((0, 3), (3, 8), (8, 9)):
        value = lambda path: sum(score[a + i, p] for i, p in enumerate(path)) - 0.8 * sum(x != y for x, y in itertools.pairwise(path))
        best = max(itertools.product(range(3), repeat=b - a), key=value)
        assert tuple(label[a:b]) == best


def test_without_labelled_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    empty = language.train(docs, "doc_id", "text", "lang")
    assert [r.lang for r in language.identify(docs, empty).collect()] == ["und"]
    assert language.identify(docs.limit(0), empty).count() == 0
