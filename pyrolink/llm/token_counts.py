"""Token counts of texts, kept in a cache of digests.

A text's count depends on its normalised content and on the tokenizer's version
only.  Both are known by digest, and a table of counts by the two digests
outlives the run.  Texts are joined to it by digest; only those that it misses
are encoded, each different one once, and their counts are appended.  A corpus
that has hardly changed since the last run thus moves digests instead of texts.

Normalising keeps every count.  For a tokenizer that drops white space and
ignores case, texts that differ in neither way but these share one entry;
otherwise the content counts as it is.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink import session
from pyrolink.llm import buffers

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bounds of what one task keeps: bytes of words with known counts, and digests it has passed on.
CACHE_BYTES = 4 << 20
SEEN_DIGESTS = 50_000
BATCH_BYTES = 1 << 20


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Counter:
    """Normalised contents and token counts for one tokenizer file."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        # Words alone are kept: no token reaches across white space or holds any.
        self.by_word = (
            any(s["type"] == "Lowercase" for s in steps)
            and any(s["type"] == "Split" and s["behavior"] == "Removed" and s["invert"] for s in splits)
            and not any(t["normalized"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        )
        self.special = [t["content"].encode()[:2] for t in spec["added_tokens"]]
        self.known: dict[bytes, int] = {}
        self.known_bytes = 0

    def normalised(self, text: bytes) -> bytes:
        """The content that decides the count; the case of special tokens' strings matters."""
        if not self.by_word:
            return text
        text = b" ".join(text.split())
        return text if any(s in text for s in self.special) else text.lower()

    def count(self, content: bytes) -> int:
        """Number of tokens of a normalised content."""
        if not self.by_word:
            return len(self.tokenizer.encode(content.decode(), add_special_tokens=False).ids)
        words = content.split(b" ") if content else []
        counts = list(map(self.known.get, words))
        if None in counts:
            self._learn({w for w, n in zip(words, counts) if n is None}, words)
            counts = map(self.known.__getitem__, words)
        return sum(counts)

    def _learn(self, new: set[bytes], needed: list[bytes]) -> None:
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
            new = set(needed)
        todo = list(new)
        for start in range(0, len(todo), 4096):
            part = todo[start : start + 4096]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, found)))
        self.known_bytes += sum(map(len, todo))


@lru_cache(maxsize=2)
def _counter(definition: str) -> Counter:
    return Counter(definition)


def _rows(column: pa.Array) -> Iterator[bytes]:
    data, at = buffers.utf8(column)
    view = memoryview(np.ascontiguousarray(data))
    return (bytes(view[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist()))


def _digests(docs: DataFrame, key: str, text: str, definition) -> DataFrame:
    """``(key, n_bytes, digest)`` for every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for part in buffers.slices(batches):
            digests = [hashlib.sha256(counter.normalised(t)).digest() for t in _rows(part.column("text"))]
            sizes = np.diff(buffers.utf8(part.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(sizes), pa.array(digests, pa.binary())], ["key", "n_bytes", "digest"]
            )

    return buffers.map_texts(docs, key, text, run, "n_bytes long, digest binary")


def _contents(docs: DataFrame, text: str, definition) -> DataFrame:
    """``(digest, content)`` of all texts; a task passes copies on once while it remembers them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        seen: set[bytes] = set()
        for part in buffers.slices(batches, "text", BATCH_BYTES):
            new: dict[bytes, bytes] = {}
            for row in _rows(part.column("text")):
                content = counter.normalised(row)
                digest = hashlib.sha256(content).digest()
                if digest not in seen:
                    seen.add(digest)
                    new[digest] = content
            yield pa.RecordBatch.from_arrays(
                [pa.array(new.keys(), pa.binary()), pa.array(new.values(), pa.binary())], ["digest", "content"]
            )
            if len(seen) > SEEN_DIGESTS:
                seen = set()

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "digest binary, content binary")


def _encoded(contents: DataFrame, definition) -> DataFrame:
    """``(digest, n_tokens)`` of normalised contents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            counts = [counter.count(content.as_py()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"]
            )

    return contents.mapInArrow(run, "digest binary, n_tokens long")


def _stored_counts(cache: str, version: str, spark) -> DataFrame:
    """``(digest, n_tokens)`` of one tokenizer version; runs at the same time may have added a text twice."""
    path = f"{cache}/tokenizer={version}"
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    rows = spark.read.schema("digest binary, n_tokens long").parquet(path)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count(
    docs: DataFrame, cache: str, key: str = "doc_id", text: str = "text", path: str | None = None
) -> DataFrame:
    """``(key, n_bytes, n_tokens)`` for every document: its UTF-8 bytes and the tokens of its whole text.

    Counts are those of the tokenizers library without added special tokens;
    their strings in a text count as the library's default has it.  Null counts
    as empty, and both have no tokens.  Rows are counted one by one, whatever
    their keys; other columns take no part.  ``cache`` is a folder that the
    cluster shares, new or from earlier runs; only this function's own files
    are added to it.  ``path`` is the tokenizer's file, by default the one in
    ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(path or default_path(), encoding="utf-8") as f:
        content = f.read()
    version = hashlib.sha256(content.encode()).hexdigest()
    definition = spark.sparkContext.broadcast(content)

    digests = session.stored(_digests(docs, key, text, definition), "text-digests")
    missing = digests.select("digest").distinct().join(_stored_counts(cache, version, spark), "digest", "left_anti")
    missing = session.stored(missing, "missing-digests")
    todo = _contents(docs, text, definition).join(missing, "digest", "left_semi")
    todo = todo.groupBy("digest").agg(F.first("content").alias("content"))
    _encoded(todo, definition).write.mode("append").parquet(f"{cache}/tokenizer={version}")
    return digests.join(_stored_counts(cache, version, spark), "digest").select(key, "n_bytes", "n_tokens")
