"""Text columns as flat byte arrays.

The text operators work on whole Arrow batches at once: the UTF-8 bytes of all
documents of a slice lie in one numpy array, and documents and words are
ranges of it.  Slices are bounded in bytes, so a task's memory does not grow
with the batch; only a single document longer than the bound makes a slice
longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20

#: ASCII capitals to small letters, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges whose texts together hold at most ``max_bytes``."""
    for batch in batches:
        _, at = utf8(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def padded(data: np.ndarray, at: np.ndarray, fill: int = 0x20) -> tuple[np.ndarray, np.ndarray]:
    """The same documents with one ``fill`` byte before the first and after each."""
    n = len(at) - 1
    out = np.full(len(data) + n + 1, fill, np.uint8)
    out[np.arange(1, len(data) + 1) + np.repeat(np.arange(n), np.diff(at))] = data
    return out, at + np.arange(n + 1) + 1


def words(is_word: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of word bytes in a padded buffer.

    Returns their starts and ends and the number of words in each document,
    whose first bytes are ``starts`` (one more entry closes the last document).
    """
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    return begin, end, np.diff(np.searchsorted(begin, starts))


def word_hashes(buf: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word's bytes, mixed so that all bits depend on all bytes."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    length = end - begin
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    powers = np.full(int(length.max()), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    values = (buf[place + np.repeat(begin, length)].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(values, first) + length.astype(np.uint64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def map_texts(
    docs: DataFrame,
    key: str,
    text: str,
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Run an Arrow function over the columns ``key`` and ``text``.

    ``run`` returns a column ``key`` and those that ``columns`` declares.  The
    key may be of any type; a struct of all columns carries whole rows along.
    """
    fields = StructType.fromDDL(columns).fields
    schema = StructType([StructField("key", docs.schema[key].dataType), *fields])
    out = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)
    return out.withColumnRenamed("key", key)


def whole_rows(docs: DataFrame, text: str) -> DataFrame:
    """``(row, text)``: every row as one struct, to be carried through :func:`map_texts`."""
    return docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
