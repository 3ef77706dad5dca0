"""Language identification of mixed-language text.

Ranges of Unicode scripts narrow each word to the languages written in its
script.  Every word then gets a score for each of them from its letter
trigrams, and a Viterbi pass over the words, in which a change of language
costs a penalty, labels spans of one language.  A document's language is the
one with the most letters.

Trigram weights are learned from labelled documents by counting them in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink.llm import buffers

UNKNOWN = "und"
BUCKETS = 1 << 16
#: First code points of scripts; a letter belongs to the last range that begins at or before it.
SCRIPTS = {
    "latin": 0x0000,
    "greek": 0x0370,
    "cyrillic": 0x0400,
    "armenian": 0x0530,
    "hebrew": 0x0590,
    "arabic": 0x0600,
    "indic": 0x0900,
    "thai": 0x0E00,
    "other asian": 0x0F00,
    "latin extended": 0x1E00,
    "greek extended": 0x1F00,
    "signs": 0x2000,
    "kana": 0x3040,
    "han": 0x3400,
    "hangul": 0xAC00,
    "rare": 0xD7A4,
}
#: Ranges that continue another script.
_SAME = {"latin extended": "latin", "greek extended": "greek"}


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # languages x trigram buckets, log probabilities
    scripts: np.ndarray  # languages x scripts, whether the language is written in it


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, its lower case and its script."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in np.flatnonzero(letter).tolist():
        small = chr(i).lower()
        if len(small) == 1:
            lower[i] = ord(small)
    names = list(SCRIPTS)
    script = np.searchsorted(list(SCRIPTS.values()), np.arange(0x110000), "right") - 1
    number = np.array([names.index(_SAME.get(n, n)) for n in names])
    return letter, lower, number[script].astype(np.uint8)


class _Words(NamedTuple):
    begin: np.ndarray  # first letter of each word, as an index into the slice
    end: np.ndarray
    count: np.ndarray  # words in each document
    starts: np.ndarray  # first character of each document
    trigram: np.ndarray  # bucket of the trigram that starts at each character
    script: np.ndarray  # of each word


def _words(texts: pa.Array) -> _Words:
    letter, lower, script = _characters()
    texts = texts.fill_null("").to_pylist()
    chars = np.frombuffer(f" {' '.join(texts)}   ".encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[1], 1 + np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    is_letter = letter[chars]
    begin, end, count = buffers.words(is_letter, starts)
    low = np.where(is_letter, lower[chars], np.uint32(0x20))
    h = low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA77) ^ low[2:] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return _Words(begin, end, count, starts, (h >> np.uint32(16)).astype(np.uint16), script[chars[begin]])


def _per_word(values: np.ndarray, w: _Words) -> np.ndarray:
    """Sum over the trigrams of each word, those with its neighbouring blanks included."""
    return np.add.reduceat(values, np.column_stack([w.begin - 1, w.end - 1]).ravel())[::2]


def train(labelled: DataFrame, key: str, text: str, lang: str, max_rows: int = 20_000) -> Model:
    """Learn trigram weights and scripts of every language in the column ``lang``.

    Rows without a language or text are left out.  Of more than ``max_rows``
    rows, about that many are taken by a hash of ``key``; weights change
    little beyond.  The model has one row of weights for each language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    share = max_rows / max(rows.count(), 1)
    rows = rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in buffers.slices(batches, "text"):
            w = _words(part.column("text"))
            if not len(w.begin):
                continue
            langs = np.array(part.column("lang").to_pylist(), object)
            of_word = np.repeat(langs, w.count)
            length = w.end - w.begin
            place = np.repeat(w.begin - 1 - np.cumsum(length) + length, length) + np.arange(length.sum())
            of_gram = np.repeat(of_word, length)
            for name in set(langs):
                own = counts.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                own[:BUCKETS] += np.bincount(w.trigram[place[of_gram == name]], minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(w.script[of_word == name], minlength=len(SCRIPTS))
        for name, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "at", "n"]
            )

    counted = (
        rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .mapInArrow(run, "lang string, at long, n long")
        .groupBy("lang", "at")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(counted["lang"].to_pylist()))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    row = np.searchsorted(languages, counted["lang"].to_pylist()) if languages else []
    table[row, counted["at"].to_numpy()] = counted["n"].to_numpy()
    grams, scripts = table[:, :BUCKETS] + 0.1, table[:, BUCKETS:]
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return Model(languages, weights, scripts > 0.01 * scripts.sum(axis=1, keepdims=True))


def _viterbi(score: np.ndarray, count: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word; documents advance side by side, one word at a time."""
    n, n_labels = score.shape
    first = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    active = np.searchsorted(-count[order], -np.arange(int(count.max(initial=0))), "left")
    first = first[order]
    switched = np.zeros((n, n_labels), bool)
    best = np.zeros(n, np.int64)  # the label to switch from at each word
    state = np.zeros((len(count), n_labels), np.float32)
    for t, m in enumerate(active):
        now = state[:m]
        top = now.argmax(axis=1)
        level = now[np.arange(m), top][:, None] - penalty
        at = first[:m] + t
        best[at], switched[at] = top, now < level
        state[:m] = np.maximum(now, level) + score[at]
    out = np.zeros(n, np.int64)
    label = state.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = first[:m] + t
        out[at] = label[:m]
        label[:m] = np.where(switched[at, label[:m]], best[at], label[:m])
    return out


def identify(
    docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", penalty: float = 12.0
) -> DataFrame:
    """``(key, lang, score, known, spans)`` for every document.

    ``lang`` is the language with the most letters (the first by name on a
    tie), ``score`` its share of them, ``known`` the share of letters in a
    script that some language of the model uses, and ``spans`` lists the
    stretches of one language with their first and last character offset.
    Null, empty and letterless texts get ``und``, score and known 0, and no
    spans.  Every row is judged on its own, whatever its key.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    n_labels = len(model.languages)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, scripts = shared.value
        names = np.array([*languages, UNKNOWN], object)
        size = max(1 << 16, (10 << 20) // max(n_labels, 4))
        for part in buffers.slices(batches, "text", size):
            w = _words(part.column("text"))
            n_docs, doc = part.num_rows, np.repeat(np.arange(part.num_rows), w.count)
            if len(w.begin) and n_labels:
                score = np.stack([_per_word(row[w.trigram], w) for row in weights], axis=1)
                allowed = scripts[:, w.script].T
                known = np.bincount(doc, weights=(w.end - w.begin) * allowed.any(axis=1), minlength=n_docs)
                score[~allowed & allowed.any(axis=1, keepdims=True)] = -1e6
                label = _viterbi(score, w.count, penalty)
                letters = np.bincount(
                    doc * n_labels + label, weights=w.end - w.begin, minlength=n_docs * n_labels
                ).reshape(n_docs, n_labels)
            else:
                label, letters = np.zeros(len(doc), np.int64), np.zeros((n_docs, max(n_labels, 1)))
                known = np.zeros(n_docs)
                doc = doc[:0] if not n_labels else doc
            total = letters.sum(axis=1)
            found = np.where(total > 0, letters.argmax(axis=1), n_labels)
            share = letters.max(axis=1) / np.maximum(total, 1)
            opens = np.flatnonzero(np.diff(doc, prepend=-1).astype(bool) | np.diff(label[: len(doc)], prepend=-1).astype(bool))
            closes = np.concatenate([opens[1:], [len(doc)]])[: len(opens)] - 1
            origin = w.starts[doc[opens]]
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(doc[opens], np.arange(n_docs + 1)).astype(np.int32)),
                pa.StructArray.from_arrays(
                    [
                        pa.array((w.begin[opens] - origin).astype(np.int32)),
                        pa.array((w.end[closes] - origin).astype(np.int32)),
                        pa.array(names[label[opens]], pa.string()),
                    ],
                    fields=list(span),
                ),
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(names[found], pa.string()), pa.array(share), pa.array(known / np.maximum(total, 1)), spans],
                ["key", "lang", "score", "known", "spans"],
            )

    return buffers.map_texts(
        docs, key, text, run, "lang string, score double, known double, spans array<struct<start:int,end:int,lang:string>>"
    )


def confident(
    docs: DataFrame, model: Model, text: str = "text", least: float = 0.5, **settings
) -> DataFrame:
    """The documents with at least the share ``least`` of their letters in one language or in known scripts.

    A text that mixes known languages stays, however small each part is.  All
    columns are kept.
    """
    found = identify(buffers.whole_rows(docs, text), model, "row", **settings)
    return found.where((F.col("lang") != UNKNOWN) & (F.greatest("score", "known") >= least)).select("row.*")
