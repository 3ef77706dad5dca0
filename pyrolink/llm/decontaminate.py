"""Benchmark decontamination with suffix arrays of the training text.

The words of each slice of documents, a shard, are sorted into a suffix array.
Every suffix of the benchmark items is then looked up by binary search, which
gives all places where a window of its words occurs verbatim.  Windows that
follow each other join into the longest matches, and documents with too large
a share of matched words can be removed.

The benchmark is the query set.  It is sent to the tasks in blocks of bounded
size.  A document meets one block after the other on its way through a task, so
a benchmark of any size reads the documents once and shuffles none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink.llm import buffers
from pyrolink.llm.suffixes import suffix_array

WINDOW = 13
BLOCK_BYTES = 4 << 20

#: A word is a run of digits, letters and everything beyond ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Queries(NamedTuple):
    """Distinct windows of benchmark words and the items that hold them."""

    codes: np.ndarray  # word codes of all items in a row
    start: np.ndarray  # of each distinct window in codes
    size: np.ndarray
    window: np.ndarray  # pairs of window and item, ordered by window
    item: np.ndarray
    names: np.ndarray


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts, a zero after each text, and the number of words in each."""
    data, at = buffers.utf8(column)
    buf, starts = buffers.padded(buffers.LOWER[data], at)
    begin, end, count = buffers.words(_WORD[buf], starts)
    h = buffers.word_hashes(buf, begin, end)
    out = np.zeros(len(h) + len(count), np.uint64)
    out[np.arange(len(h)) + np.repeat(np.arange(len(count)), count)] = np.maximum(h, np.uint64(1))
    return out, count


def _keys(codes: np.ndarray) -> np.ndarray:
    """Four words as one sortable integer, for the suffix at each place and 16 places beyond."""
    short = np.concatenate([codes >> np.uint64(48), np.zeros(20, np.uint64)])
    return short[:-3] << np.uint64(48) | short[1:-2] << np.uint64(32) | short[2:-1] << np.uint64(16) | short[3:]


def _search(keys: np.ndarray, order: np.ndarray, wanted: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of the suffix array in which each wanted window occurs, by binary search."""
    low, high = np.zeros(len(size), np.int64), np.full(len(size), len(order))
    for level in range(wanted.shape[1]):
        some = np.flatnonzero((size > 4 * level) & (low < high))
        free = np.uint64(16) * np.maximum(4 * (level + 1) - size[some], 0).astype(np.uint64)
        least = wanted[some, level] >> free << free
        most = least | ((np.uint64(1) << free) - np.uint64(1))
        edges = []
        for above, bound in ((False, least), (True, most)):
            a, b = low[some].copy(), high[some].copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                key = keys[order[np.minimum(middle, len(order) - 1)] + 4 * level]
                right = open_ & ((key <= bound) if above else (key < bound))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            edges.append(a)
        low[some], high[some] = edges
    return low, high


def _queries(names: list[str], texts: list[str], window: int) -> Queries:
    codes, count = _codes(pa.array(texts, pa.string()))
    first = np.cumsum(count + 1) - count - 1
    n_windows = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
    item = np.repeat(np.arange(len(names)), n_windows)
    start = first[item] + np.arange(len(item)) - (np.cumsum(n_windows) - n_windows)[item]
    size = np.minimum(count[item], window)
    padded = np.concatenate([codes, np.zeros(window, np.uint64)])
    digest = size.astype(np.uint64)
    for k in range(window):
        digest = buffers.mixed(digest + np.where(k < size, padded[start + k], np.uint64(0)))
    _, at, distinct = np.unique(digest, return_index=True, return_inverse=True)
    by = np.argsort(distinct, kind="stable")
    return Queries(codes, start[at], size[at], distinct[by], item[by], np.array(names, object))


def _matches(codes: np.ndarray, q: Queries, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in the shard and a window that occurs there."""
    keys = _keys(codes)
    order, _ = suffix_array(keys, np.arange(len(codes)), range(0, window, 4))
    wanted = _keys(q.codes)[q.start[:, None] + np.arange(0, window, 4)]
    low, high = _search(keys, order, wanted, q.size)
    found = np.repeat(np.arange(len(low)), high - low)
    place = order[np.arange(len(found)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)]
    # The keys hold 16 bits of each word: compare the whole codes.
    codes = np.concatenate([codes, np.zeros(window, np.uint64)])
    wanted = np.concatenate([q.codes, np.zeros(window, np.uint64)])
    same = np.ones(len(found), bool)
    for k in range(window):
        same &= (codes[place + k] == wanted[q.start[found] + k]) | (k >= q.size[found])
    return place[same], found[same]


def find(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(key, n_words, n_hit, spans, items)`` for every document.

    ASCII capitals are lower-cased and words are runs of letters, digits and
    characters beyond ASCII.  A window is ``window`` consecutive words of a
    benchmark item, or all words of a shorter one; document words inside any
    occurrence of a window are hit.  ``spans`` lists the longest runs of hit
    words as first word and word after the last, ``items`` the names of the
    items that occur, in order.  Null and empty texts have no words, items
    without words never occur, and a missing item name counts as ``''``.
    Every row is judged on its own, whatever its key.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def block(rows: DataFrame, number: int) -> DataFrame:
        chosen = benchmark.where(F.pmod(F.xxhash64(item, item_text), F.lit(n_blocks)) == number)
        items = chosen.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.coalesce(item_text, F.lit(""))).collect()
        shared = spark.sparkContext.broadcast(_queries([r[0] for r in items], [r[1] for r in items], window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            q = shared.value
            for part in buffers.slices(batches, "text"):
                codes, count = _codes(part.column("text"))
                first = np.cumsum(count + 1) - count - 1
                place, found = _matches(codes, q, window)
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, place, 1)
                np.add.at(change, place + q.size[found], -1)
                edges = np.flatnonzero(np.diff(np.cumsum(change[:-1]) > 0, prepend=False, append=False))
                begin, end = edges[::2], edges[1::2]
                doc = np.searchsorted(first, begin, "right") - 1
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(doc, np.arange(len(count) + 1)).astype(np.int32)),
                    pa.StructArray.from_arrays(
                        [pa.array((x - first[doc]).astype(np.int32)) for x in (begin, end)], fields=list(span)
                    ),
                )
                pair = np.unique((np.searchsorted(first, place, "right") - 1) * max(len(q.start), 1) + found)
                of_doc, of_window = np.divmod(pair, max(len(q.start), 1))
                low, high = np.searchsorted(q.window, of_window), np.searchsorted(q.window, of_window, "right")
                names: list[set[str]] = [set() for _ in range(len(count))]
                for d, a, b in zip(of_doc.tolist(), low.tolist(), high.tolist()):
                    names[d].update(q.names[q.item[a:b]])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(count), spans, pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
                    ["key", "n_words", "spans", "items"],
                )

        return buffers.map_texts(
            rows, "row", "text", run, "n_words long, spans array<struct<start:int,end:int>>, items array<string>"
        )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    for number in range(n_blocks):
        # Rows carry their text only as long as another block needs it, and what earlier blocks have found.
        carried = ["key"] + ["text"] * (number < n_blocks - 1) + ["spans", "items"] * (number > 0)
        rows = block(rows.select(F.struct(*carried).alias("row"), "text"), number)
        before = {c: F.concat(f"row.{c}", c) if c in carried else F.col(c) for c in ("spans", "items")}
        texts = [F.col("row.text")] if "text" in carried else []
        rows = rows.select("row.key", *texts, "n_words", *[found.alias(c) for c, found in before.items()])
    if n_blocks > 1:
        rows = rows.withColumns(
            {"spans": _merged(F.array_sort("spans")), "items": F.array_sort(F.array_distinct("items"))}
        )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select(F.col("key").alias(key), "n_words", hit.alias("n_hit"), "spans", "items")


def _merged(spans):
    """Join sorted spans that overlap or touch."""

    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), add)


def contaminated(n_hit, n_words, one_in: int = 20):
    """Whether at least one word in ``one_in`` is hit."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def clean(docs: DataFrame, benchmark: DataFrame, text: str = "text", one_in: int = 20, **settings) -> DataFrame:
    """The documents that are not contaminated; all their columns are kept."""
    found = find(buffers.whole_rows(docs, text), benchmark, "row", **settings)
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"), one_in)).select("row.*")
