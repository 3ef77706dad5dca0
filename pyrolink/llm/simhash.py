"""SimHash near-duplicates through a byte-position index with count filtering.

Each document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in few bits share most of their eight bytes at the
same positions, so the number of shared positional bytes has a guaranteed
minimum.  The index posts every distinct fingerprint under combinations of
byte positions that any pair with that minimum must share; pairs found there
are tallied, kept when they reach the minimum, and verified by their bit
distance.  Components of the remaining links are the near-duplicate groups.

Copies of a text share a fingerprint and are one entry of the index.  Inside a
crowded posting fingerprints are not paired with each other: every fingerprint
meets, through all values within one and two flipped bits, one agreed
neighbour that is a true link, which keeps the components exact while the work
stays in proportion to the posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrolink.llm import buffers
from pyrolink.operators.components import connected_components

SEED = 42
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LANES = np.uint64(0x0101010101010101)


#: The primes of the XXH64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _xxh64(flat: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """XXH64 of many short stretches of ``flat``, one pass for each length.

    Stretches of 32 bytes and more are rare among shingles and go through the
    xxhash library.
    """
    buf = flat + bytes(8)
    eight = np.ndarray(len(flat) + 1, "<u8", buf, strides=(1,))
    four = np.ndarray(len(flat) + 1, "<u4", buf, strides=(1,))
    one = np.frombuffer(buf, np.uint8)
    out = np.empty(len(start), np.uint64)
    order = np.argsort(np.minimum(length, 32).astype(np.uint8), kind="stable")
    edge = np.searchsorted(length[order[: int((length < 32).sum())]], np.arange(33))
    for size in range(1, 32):
        rows = order[edge[size] : edge[size + 1]]
        if not len(rows):
            continue
        at, left = start[rows], size
        h = np.full(len(rows), SEED + int(_P5) + size, np.uint64)
        while left >= 8:
            h ^= _rotate(eight[at] * _P2, 31) * _P1
            h = _rotate(h, 27) * _P1 + _P4
            at, left = at + 8, left - 8
        if left >= 4:
            h ^= four[at].astype(np.uint64) * _P1
            h = _rotate(h, 23) * _P2 + _P3
            at, left = at + 4, left - 4
        for k in range(left):
            h = _rotate(h ^ (one[at + k].astype(np.uint64) * _P5), 11) * _P1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        out[rows] = h ^ (h >> np.uint64(32))
    for row in order[edge[32] :].tolist():
        a = int(start[row])
        out[row] = xxhash.xxh64_intdigest(flat[a : a + int(length[row])], SEED)
    return out


def _fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprints of a slice of texts, as unsigned 64-bit integers."""
    data, at = buffers.utf8(column)
    n_docs = len(at) - 1
    buf, starts = buffers.padded(buffers.LOWER[data], at)
    word = ~_SPACE[buf]
    begin, end, count = buffers.words(word, starts)
    out = np.zeros(n_docs, np.uint64)
    if not len(begin):
        return out
    # Each word followed by one space: a shingle is then one stretch of bytes.
    flat = np.where(word, buf, 0x20)[word | np.concatenate([[False], word[:-1]])].tobytes()
    stop = np.cumsum(end - begin + 1) - 1
    start = np.concatenate([[0], stop[:-1] + 1])
    first = np.cumsum(count) - count
    n_shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    shingle_first = np.cumsum(n_shingles) - n_shingles
    doc = np.repeat(np.arange(n_docs), n_shingles)
    from_word = np.arange(len(doc)) - shingle_first[doc] + first[doc]
    to_word = from_word + np.minimum(count, shingle)[doc] - 1
    h = _xxh64(flat, start[from_word], stop[to_word] - start[from_word])
    # Eight byte counters ride in one integer; a block of 255 shingles cannot overflow them.
    blocks = -(-n_shingles // 255)
    has = n_shingles > 0
    block_doc = np.repeat(np.arange(n_docs), blocks)
    nth = np.arange(len(block_doc)) - (np.cumsum(blocks) - blocks)[block_doc]
    block_start = shingle_first[block_doc] + 255 * nth
    doc_block = (np.cumsum(blocks) - blocks)[has]
    for bit in range(8):
        lanes = np.add.reduceat((h >> np.uint64(bit)) & _LANES, block_start)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), doc_block, axis=0)
        for byte in range(8):
            over = 2 * ones[:, byte] > n_shingles[has]
            out[has] |= over.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(key, fingerprint)``: the SimHash of every text as a signed 64-bit integer.

    ASCII capitals are lower-cased, words are split at ASCII white space, and
    every run of ``shingle`` words counts, repeats included; a text of fewer
    words is one shingle.  Null, empty and blank texts have fingerprint zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in buffers.slices(batches, "text"):
            fp = pa.array(_fingerprints(part.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("key"), fp], ["key", "fingerprint"])

    return buffers.map_texts(docs, key, text, run, "fingerprint long")


def _postings(positions: int = 8, shared: int = 5, size: int = 4) -> list[tuple[int, ...]]:
    """Few combinations of ``size`` byte positions, one of which lies in any ``shared`` positions."""
    left = set(combinations(range(positions), shared))
    chosen = []
    while left:
        best = max(
            combinations(range(positions), size), key=lambda c: sum(set(c) <= set(x) for x in left)
        )
        chosen.append(best)
        left = {x for x in left if not set(best) <= set(x)}
    return chosen


def _mask(positions: tuple[int, ...]) -> int:
    """Bits of the given byte positions, as a signed 64-bit integer."""
    value = sum(0xFF << (8 * p) for p in positions)
    return value - (1 << 64) if value >> 63 else value


def _signed_bit(*bits: int) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def links(fingerprint: DataFrame, max_bits: int = 3, crowded: int = 2000) -> DataFrame:
    """Links ``(u, v)`` between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprint`` holds distinct values in its column ``fingerprint``.  In
    postings of up to ``crowded`` entries all links are found; in larger ones
    only as many as keep every linked pair in one component.  ``max_bits`` may
    be 1 to 3.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3")
    spark = fingerprint.sparkSession
    minimum = 8 - max_bits
    postings = _postings(8, minimum)
    posted = fingerprint.select(
        "fingerprint",
        F.posexplode(
            F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_mask(p))) for p in postings])
        ).alias("posting", "value"),
    )
    sizes = posted.groupBy("posting", "value").count().where("count > 1")
    shared = posted.join(sizes, ["posting", "value"]).checkpoint()

    # A pair that shares several postings counts in the first of them only.
    first = [
        next((i for i, p in enumerate(postings) if all(m >> x & 1 for x in p)), -1) for m in range(256)
    ]
    a = shared.where(F.col("count") <= crowded).select("posting", "value", F.col("fingerprint").alias("u"))
    b = a.withColumnRenamed("u", "v")
    differ = F.col("u").bitwiseXOR(F.col("v"))
    same = [(differ.bitwiseAND(F.lit(_mask((p,)))) == 0).cast("int") for p in range(8)]
    tally = sum(same[1:], same[0])
    which = sum((s * (1 << p) for p, s in enumerate(same)), F.lit(0))
    pairs = a.join(b, ["posting", "value"]).where(
        (F.col("u") < F.col("v"))
        & (tally >= minimum)
        & (F.bit_count(differ) <= max_bits)
        & (F.element_at(F.array(*map(F.lit, first)), which + 1) == F.col("posting"))
    )

    # Crowded postings: fingerprints within one bit of a value are within
    # max_bits of all that lie within max_bits - 1 bits of it, so each of the
    # latter links to the smallest of the former.
    flips = []
    for i, p in enumerate(postings):
        free = [8 * x + bit for x in range(8) if x not in p for bit in range(8)]
        for n in range(max(max_bits - 1, 1) + 1):
            flips += [(i, _signed_bit(*c), n) for c in combinations(free, n)]
    flips = spark.createDataFrame(flips, "posting int, flip long, bits int")
    near = (
        shared.where(F.col("count") > crowded)
        .join(F.broadcast(flips), "posting")
        .select("posting", "fingerprint", "bits", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at"))
    )
    reach = (1, 1) if max_bits == 2 else (1, 2) if max_bits == 3 else (0, 1)
    hubs = near.where(F.col("bits") <= reach[0]).groupBy("posting", "at").agg(F.min("fingerprint").alias("u"))
    spread = (
        near.where(F.col("bits") <= reach[1])
        .join(hubs, ["posting", "at"])
        .where(F.col("u") != F.col("fingerprint"))
        .select("u", F.col("fingerprint").alias("v"))
        .distinct()
    )
    return pairs.select("u", "v").unionByName(spread)


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_bits: int = 3,
    crowded: int = 2000,
) -> DataFrame:
    """``(key, fingerprint, component)`` for every document.

    ``component`` is the smallest key reachable over links between
    fingerprints that differ in at most ``max_bits`` bits, the document itself
    included.  Texts without words have fingerprint zero and link like any
    other.  An empty table gives an empty result; columns other than the two
    named are ignored.
    """
    prints = fingerprints(docs, key, text, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    groups = connected_components(
        distinct.withColumnRenamed("fingerprint", "node"),
        links(distinct.select("fingerprint"), max_bits, crowded),
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    label = groups.join(smallest, "component").select(
        F.col("node").alias("fingerprint"), F.col("smallest").alias("component")
    )
    return prints.join(label, "fingerprint").select(key, "fingerprint", "component")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One row of each near-duplicate group, with all its columns.

    It is the row with the smallest key; a row without a key stays only when
    its whole group has none.  Of rows that repeat this key, the one with the
    least hash of its text stays, and any one of those that repeat both.
    """
    identity = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    rows = docs.select(identity.alias("id"), F.col(text).alias("text"))
    groups = near_duplicates(rows, "id", "text", **settings)
    kept = groups.where(F.col("id") == F.col("component")).select("id")
    whole = docs.select(identity.alias("id"), F.struct("*").alias("row"))
    return whole.join(kept, "id", "left_semi").dropDuplicates(["id"]).select("row.*")
