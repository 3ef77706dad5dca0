"""Forced-boundary BPE against the tokenizers library on texts made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

from pyrolink.llm import bpe


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = [
        "the", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "'re", "’s", "!", "!!", "é", "ß", "ñ", "漢字", "🙂", " ",
        "　", " ", "12", "٣", "<|endoftext|>", "<|", "|>", "$$$", "&&&", "Z", "é", "\x00", "\x1f", "\x85", ".", "qzx", "_",
    ]
    mixed = ["".join(rng.choices(pieces, k=rng.choice([2, 5, 30, 200]))) for _ in range(1500)]
    return [None, "", " ", "   ", "a" * 30_000, "word " * 20_000, *mixed]


def test_same_ids_and_text_as_library(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(bpe.default_path())
    wanted = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    for row in bpe.encode(docs, decoded=True).collect():
        assert row.ids == wanted[row.doc_id], texts[row.doc_id]
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_small_cache_changes_nothing(texts):
    with open(bpe.default_path(), encoding="utf-8") as f:
        codec = bpe.Codec(f.read())
    import pyarrow as pa

    from pyrolink.llm import buffers

    data = buffers.utf8(pa.array(texts, pa.string()))
    first = codec.encode(*data)[0].tolist()
    codec.known_bytes = bpe.CACHE_BYTES + 1
    codec.known.pop(next(iter(codec.known)))
    assert codec.encode(*data)[0].tolist() == first


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs).count() == 0
