"""Cached token counts against the tokenizers library on texts made up for the test."""

import os
import random

import pytest
from tokenizers import Tokenizer

from pyrolink.llm import token_counts


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    pieces = [
        "the", "The", "THE", " ", "  ", "\n", "\t", "\x0b", "\x0c", "\x1c", "\x85", " ", "　", "'s", "'LL", "don't",
        "É", "é", "́", "Σ", "ΟΔΟΣ", "İ", "ß", "漢字", "🙂", "12", "٣", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>",
        "<|startoftext|>", "!!", "_", "\x00", "</w>",
    ]
    mixed = ["".join(rng.choices(pieces, k=rng.choice([2, 5, 30, 200]))) for _ in range(1500)]
    return [None, "", " \n", "a" * 30_000, "Word " * 20_000, "word\n" * 20_000, *mixed, *mixed[:50]]


@pytest.mark.parametrize("name", [token_counts.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_same_counts_as_library(spark, texts, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    for row in token_counts.count(docs, str(tmp_path), path=path).collect():
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), text


def test_only_new_contents_are_encoded_and_appended(spark, tmp_path):
    cache = str(tmp_path)
    schema = "doc_id long, text string, digest string, n_tokens string"
    first = spark.createDataFrame([(1, "One two", "x", "x"), (1, "one\n TWO", "x", "x"), (None, "three", "x", "x")], schema)
    assert sorted(r.n_tokens for r in token_counts.count(first, cache).collect()) == [1, 2, 2]
    stored = spark.read.parquet(cache)
    assert stored.count() == 2

    # A stored count is taken as it is: a changed one shows that nothing was encoded again.
    changed = str(tmp_path / "changed")
    version = stored.first().tokenizer
    stored.selectExpr("digest", "n_tokens + 100 n_tokens").write.parquet(f"{changed}/tokenizer={version}")
    second = spark.createDataFrame([(1, "one two"), (2, "four")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in token_counts.count(second, changed).collect()) == [1, 102]
    assert spark.read.parquet(changed).count() == 3


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count(docs, str(tmp_path)).count() == 0
    assert token_counts.count(docs, str(tmp_path)).count() == 0
