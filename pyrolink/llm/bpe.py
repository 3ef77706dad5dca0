"""Byte-level BPE by forced boundaries.

Two neighbouring bytes that occur in no vocabulary token can never end up in
one token, so a text may be cut between them before it is encoded.  The
resulting fragments, mostly single words, are encoded independently, each
distinct one once while it stays in a task's bounded cache, and their ids are
concatenated.  A cut is only made where the tokenizer's own word splitting
cannot look across it: never after white space and never beside an apostrophe.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pyrolink.llm import buffers

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHE_BYTES = 1 << 20
SLICE_BYTES = 1 << 20

_CUT = 0xFF  # never occurs in UTF-8
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one tokenizer file, with the fragments it has met."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        splitter = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte_of = _alphabet()
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.joined = np.zeros((256, 256), bool)
        for token in tokens.values():
            for a, b in zip(token, token[1:]):
                self.joined[a, b] = True
        ordered = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.token_size = np.array([len(t) for t in ordered])
        self.token_start = np.cumsum(self.token_size) - self.token_size
        self.known: dict[bytes, bytes] = {}
        self.known_bytes = 0

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a fragment may end before each byte."""
        cut = np.zeros(len(data), bool)
        left, right = data[:-1], data[1:]
        cut[1:] = ~self.joined[left, right] & ~_BLANK[left] & (left != 0x27) & (right != 0x27)
        cut &= (data & 0xC0) != 0x80
        # White space beyond ASCII, and what shares its first bytes.
        wide = (left == 0xC2) & ((right == 0x85) | (right == 0xA0))
        cut[2:] &= ~wide[:-1]
        lead = left[:-1].astype(np.uint16) << 8 | right[:-1]
        cut[3:] &= ~np.isin(lead[:-1], [0xE19A, 0xE280, 0xE281, 0xE380])
        return cut

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all documents in a row, and the number of each document's ids."""
        n_docs = len(at) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(n_docs, np.int64)
        cut = self._cuts(data)
        cut[at[:-1][np.diff(at) > 0]] = True
        before = np.cumsum(cut)
        spread = np.full(len(data) + int(before[-1]), _CUT, np.uint8)
        spread[np.arange(len(data)) + before] = data
        fragments = spread.tobytes().split(b"\xff")[1:]
        ids = list(map(self.known.get, fragments))
        if None in ids:
            self._learn({f for f, i in zip(fragments, ids) if i is None}, fragments)
            ids = list(map(self.known.__getitem__, fragments))
        n_ids = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        fragments_before = np.concatenate([[0], before])[at]
        return np.frombuffer(b"".join(ids), np.int32), np.diff(n_ids[fragments_before])

    def _learn(self, new: set[bytes], needed: list[bytes]) -> None:
        if self.known_bytes > CACHE_BYTES:
            self.known, self.known_bytes = {}, 0
            new = set(needed)
        todo = list(new)
        found = self.tokenizer.encode_batch([f.decode() for f in todo], add_special_tokens=False)
        for fragment, encoding in zip(todo, found):
            self.known[fragment] = np.array(encoding.ids, np.int32).tobytes()
        self.known_bytes += sum(map(len, todo))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of consecutive runs of ids; bytes that are no UTF-8 become replacement characters."""
        size = self.token_size[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(int(ends[-1])) + np.repeat(self.token_start[ids] - ends[:-1], size)
        data = self.token_bytes[place].tobytes()
        at = ends[np.concatenate([[0], np.cumsum(counts)])]
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist())], pa.string())


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def encode(
    docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None, decoded: bool = False
) -> DataFrame:
    """``(key, ids)`` for every document: the ids that the tokenizer file at ``path`` gives its whole text.

    Strings of special tokens in a text become those tokens, as in the
    tokenizers library; none are added.  Null counts as empty and gives no
    ids.  With ``decoded`` the text that the ids decode to is returned too.
    ``path`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``; the
    file is read once where the job is defined and sent to the tasks.
    """
    with open(path or default_path(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for part in buffers.slices(batches, "text", SLICE_BYTES):
            ids, counts = codec.encode(*buffers.utf8(part.column("text")))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            columns = [part.column("key"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))]
            names = ["key", "ids"]
            if decoded:
                columns.append(codec.decode(ids, counts))
                names.append("decoded")
            yield pa.RecordBatch.from_arrays(columns, names)

    return buffers.map_texts(docs, key, text, run, "ids array<int>" + ", decoded string" * decoded)
