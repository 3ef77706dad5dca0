"""Removal of repeated byte strings through prefix-free parsing.

Texts are parsed into phrases at triggers: places where a rolling hash is the
least among those of a string of the wanted length.  Every such string has
exactly one trigger and lies whole in that trigger's phrase, so equal strings
lie at the same distance from the trigger in phrases with equal triggers, and
phrases without a partner need no further look.

The distinct phrases with a partner form the dictionary, each with its first
place in the parse.  All later places of a dictionary phrase repeat it whole.
The suffixes of dictionary phrases that share a trigger are sorted into suffix
arrays; ties there are ordered by their place in the parse, which gives the
order of the corpus: all but the first of a run of equal strings are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pyrolink import session
from pyrolink.llm import buffers
from pyrolink.llm.suffixes import suffix_array

PHRASES_PER_TASK = 20_000
_BASE = 0xD6E8FEB86659FD93
_SPREAD = buffers.mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` bytes, a power of two."""
    size, base = 1, _BASE
    while size < width:
        values = values[:-size] * np.uint64(base) + values[size:]
        size, base = 2 * size, base * base % 2**64
    return values


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _parse(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of a slice: document, start, number of strings, trigger hash and content hash."""
    width = 1 << ((length // 2).bit_length() - 1)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    spread = _SPREAD[data]
    gram = buffers.mixed(_rolling(spread, width))
    ranked = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    trigger = (_least(ranked, length - width + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(at[1:], np.diff(at))[: len(trigger)]
    whole = np.arange(len(trigger)) + length <= ends
    change = (trigger[1:] != trigger[:-1]) | (ends[1:] != ends[:-1])
    start = np.flatnonzero(whole & np.concatenate([[True], change]))
    total = np.concatenate([[0], np.cumsum(whole)])
    n = total[np.concatenate([start[1:], [len(whole)]])] - total[start]
    # The content hash is a difference of prefix sums, shifted to a common power.
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread * _powers(_BASE, len(data)), dtype=np.uint64)])
    shift = _powers(pow(_BASE, -1, 2**64), len(data))
    content = (prefix[start + n + length - 1] - prefix[start]) * shift[start]
    content = buffers.mixed(content + (n * length + trigger[start] - start).astype(np.uint64))
    doc = np.searchsorted(at, start, "right") - 1
    return doc, start - at[doc], n, gram[trigger[start]], content


def phrases(docs: DataFrame, length: int) -> DataFrame:
    """``(key, start, n, gram, content)``: all phrases; ``n`` strings of ``length`` bytes begin in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffers.slices(batches, "text", 1 << 20):
            doc, start, n, gram, content = _parse(*buffers.utf8(part.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key").take(pa.array(doc)),
                    pa.array(start.astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array(gram.view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                ["key", "start", "n", "gram", "content"],
            )

    return buffers.map_texts(docs, "key", "text", run, "start int, n int, gram long, content long")


def _runs(flag: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of runs of true values that do not cross ``breaks``."""
    cut = np.zeros(len(flag) + 1, bool)
    cut[breaks] = True
    before = np.concatenate([[False], flag[:-1]])
    start = np.flatnonzero(flag & (~before | cut[:-1]))
    after = np.concatenate([flag[1:], [False]])
    end = np.flatnonzero(flag & (~after | cut[1:]))
    return start, end - start + 1


def _in_order(part: pa.Table) -> pa.Table:
    """Phrases in the order of the parse, nulls first; those of repeated rows are taken once."""
    key = part["key"].combine_chunks()
    fields = key.flatten() if pa.types.is_struct(key.type) else [key]
    place = pa.table([*fields, part["start"]], [str(i) for i in range(len(fields) + 1)])
    order = pc.sort_indices(place, [(name, "ascending") for name in place.column_names], null_placement="at_start")
    place = place.take(order)
    same = np.ones(max(len(place) - 1, 0), bool)
    for column in place.columns:
        column = column.combine_chunks()
        equal = pc.equal(column[1:], column[:-1]).fill_null(False)
        equal = pc.or_(equal, pc.and_(column[1:].is_null(), column[:-1].is_null()))
        same &= equal.to_numpy(zero_copy_only=False)
    first = np.concatenate([[True], ~same])[: len(place)]
    return part.take(order.filter(pa.array(first))).combine_chunks()


def _sort_dictionary(part: pa.Table, length: int) -> pa.Table:
    """Repeated strings among the phrases of one task.

    Returns runs of repeats as key, start and number of strings.  Where the
    phrases of a trigger are spread over several tasks, the first place of each
    distinct string is returned with the string's hash instead, for comparison
    with the other tasks.
    """
    part = _in_order(part)
    content = part["content"].combine_chunks().cast(pa.large_binary())
    at = np.frombuffer(content.buffers()[1], np.int64)[content.offset : content.offset + len(content) + 1]
    data = np.concatenate([np.frombuffer(content.buffers()[2], np.uint8)[at[0] : at[-1]], np.zeros(8, np.uint8)])
    at = at - at[0]
    n = np.diff(at) - length + 1
    first = np.cumsum(n) - n
    phrase = np.repeat(np.arange(len(n)), n)
    places = at[phrase] + np.arange(len(phrase)) - first[phrase]
    keys = np.ndarray(len(data) - 7, ">u8", data.tobytes(), strides=(1,)).astype(np.uint64)
    steps = [*range(0, max(length - 7, 1), 8), length - 8] if length > 8 else [0]
    if length < 8:
        keys >>= np.uint64(8 * (8 - length))
    order, new = suffix_array(keys, places, steps)
    group = np.flatnonzero(new)
    earliest = np.minimum.reduceat(order, group) if len(order) else order
    repeat = np.ones(len(data), bool)
    repeat[earliest] = False
    repeat = repeat[places]
    run, size = _runs(repeat, first)
    start = part["start"].to_numpy()
    spread = np.flatnonzero(~repeat & part["spread"].to_numpy(zero_copy_only=False)[phrase])
    base = np.uint64(_BASE)
    h = np.zeros(len(spread), np.uint64)
    for k in range(length if len(spread) else 0):
        h = h * base + _SPREAD[data[places[spread] + k]]
    row = np.concatenate([run, spread])
    of = phrase[row]
    return pa.table(
        {
            "key": part["key"].take(pa.array(of)),
            "start": pa.array((start[of] + row - first[of]).astype(np.int32)),
            "n": pa.array(np.concatenate([size, np.ones(len(spread))]).astype(np.int32)),
            "string": pa.array(np.concatenate([np.zeros(len(run), np.uint64), h]).view(np.int64), mask=np.arange(len(row)) < len(run)),
        }
    )


def repeated_strings(docs: DataFrame, length: int, phrases_per_task: int) -> DataFrame:
    """``(key, start, n)``: at ``n`` places from ``start`` on, a string begins that begins earlier too."""
    found = phrases(docs, length)
    often = found.groupBy("gram").count().where("count > 1").select("gram")
    shared = session.stored(found.join(often, "gram"), "phrases")
    dictionary = session.stored(
        shared.groupBy("gram", "content")
        .agg(F.min(F.struct("key", "start", "n")).alias("first"))
        .select("gram", "first.*"),
        "dictionary",
    )
    later = shared.join(dictionary, ["key", "start"], "left_anti").select("key", "start", "n")

    # A trigger's phrases go to one task, or to several where they are many.
    variants = dictionary.groupBy("gram").count().where("count > 1")
    tasks = -(-(variants.agg(F.sum("count")).first()[0] or 0) // phrases_per_task) or 1
    parts = F.ceil(F.col("count") / phrases_per_task)
    chosen = dictionary.join(variants, "gram").select(
        "key",
        "start",
        "n",
        F.pmod(F.xxhash64("gram", F.pmod(F.xxhash64("key", "start"), parts)), F.lit(tasks)).alias("task"),
        (parts > 1).alias("spread"),
    )
    content = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n") + length - 1)
    schema = StructType([StructField("key", docs.schema["key"].dataType)])
    schema = StructType([*schema, *StructType.fromDDL("start int, n int, string long")])
    compared = session.stored(
        docs.join(chosen, "key")
        .select("task", "spread", "key", "start", content.alias("content"))
        .groupBy("task")
        .applyInArrow(lambda part: _sort_dictionary(part, length), schema),
        "repeats",
    )
    open_ = compared.where("string is not null")
    place = F.struct("key", "start")
    first = open_.groupBy("string").agg(F.min(place).alias("first"))
    elsewhere = open_.join(first, "string").where(place != F.col("first"))
    return (
        later.unionByName(compared.where("string is null").select("key", "start", "n"))
        .unionByName(elsewhere.select("key", "start", "n"))
    )


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 100,
    phrases_per_task: int = PHRASES_PER_TASK,
) -> DataFrame:
    """``(key, n_bytes, spans, kept)`` for every document.

    Removes each UTF-8 byte covered by a string of ``length`` bytes that also
    starts earlier in the corpus, in the order of keys and places.  ``spans``
    are the longest removed runs as first byte and byte after the last, and
    ``kept`` holds the other bytes, which need not be valid UTF-8.  Null counts
    as empty.  A null key comes first.  Where rows share a key, a hash of their
    text orders them; rows with the same key and text count as one document and
    stay alike.
    """
    keys = docs.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    alone = keys[0] == keys[1]  # a plain key is shorter in every shuffle
    place = F.col(key) if alone else F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    docs = docs.select(place.alias("key"), F.col(text).alias("text"))
    repeats = (
        repeated_strings(docs.where(F.octet_length("text") >= length), length, phrases_per_task)
        .groupBy(F.col("key").alias("repeat_key"))
        .agg(F.collect_list("start").alias("start"), F.collect_list("n").alias("n"))
    )
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffers.slices(batches, "text"):
            data, at = buffers.utf8(part.column("text"))
            starts, ns = part.column("start"), part.column("n")
            doc = np.repeat(np.arange(part.num_rows), starts.value_lengths().fill_null(0).to_numpy())
            begin = at[doc] + starts.flatten().to_numpy()
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + ns.flatten().to_numpy() + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            first, size = _runs(gone, at)
            of = np.searchsorted(at, first, "right") - 1
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)).astype(np.int32)),
                pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (first - at[of], first - at[of] + size)], fields=list(span)
                ),
            )
            left = np.concatenate([[0], np.cumsum(~gone)])[at].astype(np.int32)
            kept = pa.Array.from_buffers(
                pa.binary(), part.num_rows, [None, pa.py_buffer(left.tobytes()), pa.py_buffer(data[~gone].tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.diff(at)), spans, kept], ["key", "n_bytes", "spans", "kept"]
            )

    schema = StructType([StructField("key", docs.schema["key"].dataType)])
    schema = StructType(
        [*schema, *StructType.fromDDL("n_bytes long, spans array<struct<start:int,end:int>>, kept binary")]
    )
    joined = docs.join(repeats, F.col("key") == F.col("repeat_key"), "left").select("key", "text", "start", "n")
    found = joined.mapInArrow(run, schema)
    return found.select(F.col("key" if alone else "key.key").alias(key), "n_bytes", "spans", "kept")
