"""Byte-level BPE encoding and decoding with numpy.

A text is cut into words once per distinct word; the words not seen before are
merged together: they lie as rows of padded matrices, one per range of lengths, and
in each round every row merges its leftmost pair of lowest rank. Ranks come from a
hash table of token pairs. A merge shortens a row by one column, and rows without a
pair left leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from seamline.llm.frames import slices, table, texts_of

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
# Longer words are merged one by one with a heap; a matrix of them would be mostly padding.
LONGEST_ROW = 128
CACHED_WORDS = 600_000

_WORD = re.compile(r"\s*\S+|\s+")
# White space for Python's patterns, ordinary characters for the split pattern.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class PairRanks:
    """Open-addressing hash table from a pair of token ids to the id of their union."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(4 * len(left) + 1))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        key = left.astype(np.int64) << 32 | right
        slot, value = self._slot(key), merged
        while key.size:
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.values[slot[put]] = key[put], value[put]
            left_over = np.ones(key.size, bool)
            left_over[put] = False
            key, value = key[left_over], value[left_over]
            slot = (slot[left_over] + 1) & (1 << self.bits) - 1

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slot = self._slot(key)
        found = np.full(key.shape, NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        key, slot = key[open_], slot[open_]
        while open_.size:
            there = self.keys[slot]
            hit = there == key
            found[open_[hit]] = self.values[slot[hit]]
            on = ~hit & (there != -1)
            open_, key, slot = open_[on], key[on], (slot[on] + 1) & (1 << self.bits) - 1
        return found


class ByteBPE:
    """Encodes texts as the ranks of a ``.tiktoken`` file prescribe, and decodes ids."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.digits = [str(i) for i in range(len(self.tokens))]
        pairs = [(a, b, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                 if (a := self.ranks.get(token[:i])) is not None and (b := self.ranks.get(token[i:])) is not None]
        self.pair_rank = PairRanks(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of every text."""
        words = [[t] if _SEPARATORS.search(t) else _WORD.findall(t) for t in texts]
        self._learn({w for ws in words for w in ws}.difference(self.known))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _learn(self, words: set[str]) -> None:
        pieces = {w: [p.encode("utf-8", "replace") for p in self.pattern.findall(w)] for w in words}
        merged = self._merge(list({p for ps in pieces.values() for p in ps}))
        self.known.update((w, b"".join(map(merged.__getitem__, ps))) for w, ps in pieces.items())

    def _merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each piece, as the bytes of 32-bit integers."""
        out, rows = {}, {}
        for piece in pieces:
            if (rank := self.ranks.get(piece)) is not None:
                out[piece] = np.int32(rank).tobytes()
            elif len(piece) > LONGEST_ROW:
                out[piece] = self._merge_long(piece)
            else:
                rows.setdefault(-(-len(piece) // 4) * 4, []).append(piece)
        for width, group in rows.items():
            for start in range(0, len(group), 20_000):
                self._merge_rows(group[start:start + 20_000], width, out)
        return out

    def _merge_rows(self, pieces: list[bytes], width: int, out: dict[bytes, bytes]) -> None:
        size = np.array([len(p) for p in pieces])
        octets = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < size[:, None], self.byte_ids[octets], np.int32(-1))
        rank = self.pair_rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        row = np.arange(len(ids))
        while row.size:
            at = rank.argmin(1)
            every = np.arange(row.size)
            best = rank[every, at]
            done = best == NONE
            for i in np.flatnonzero(done):
                out[pieces[row[i]]] = ids[i, :size[i]].tobytes()
            on = ~done
            ids, rank, row, size, at, best = ids[on], rank[on], row[on], size[on] - 1, at[on], best[on]
            if not row.size:
                return
            every = np.arange(row.size)
            ids[every, at] = best
            gone = np.arange(ids.shape[1]) != (at + 1)[:, None]
            ids = ids[gone].reshape(row.size, -1)
            if ids.shape[1] == 1:
                rank = np.full((row.size, 1), NONE, np.int32)
                continue
            # The pair that merged goes; its neighbours get the ranks of their new pairs.
            rank = rank[np.arange(rank.shape[1]) != at[:, None]].reshape(row.size, -1)
            for shift in (-1, 0):
                left = at + shift
                there = np.flatnonzero((left >= 0) & (left < ids.shape[1] - 1))
                rank[there, left[there]] = self.pair_rank(ids[there, left[there]], ids[there, left[there] + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, in the order of a heap of (rank, place)."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pair_rank(ids[:-1], ids[1:])
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, i + 1) for i, r in enumerate(ranks.tolist()) if r != NONE]
        heapq.heapify(heap)
        text = [self.tokens[i] for i in ids]
        while heap:
            rank, i, j = heapq.heappop(heap)
            if ids[i] < 0 or after[i] != j or j >= len(ids) or self.ranks.get(text[i] + text[j]) != rank:
                continue
            ids[i], text[i], ids[j], after[i] = rank, text[i] + text[j], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := self.ranks.get(text[a] + text[b])) is not None:
                    heapq.heappush(heap, (r, a, b))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()


@lru_cache(maxsize=2)
def codec(ranks_path: str, pattern: str = SPLIT_PATTERN) -> ByteBPE:
    """The codec of a rank file; a Python worker builds it once."""
    return ByteBPE(ranks_path, pattern)


def encode(df: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the token ids of each whole text. Null texts have none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = codec(ranks_path).encode(texts_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], [id_col, "ids"])

    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(df: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, bytes)``: the bytes that each array of token ids stands for. Bytes, as
    ids may end inside a character."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [codec(ranks_path).decode(np.array(ids or [], np.int32)) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], [id_col, "bytes"])

    return df.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, bytes binary")


def _digests(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    bpe = codec(ranks_path)
    for batch in slices(batches):
        ids = bpe.encode(texts_of(batch.column("text")))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_tokens": [len(i) for i in ids],
            "ids_sha256": [hashlib.sha256(" ".join(map(bpe.digits.__getitem__, i.tolist())).encode()).hexdigest() for i in ids],
            "decoded_sha256": [hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids]})


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they
    decode to, to compare corpora and tokenizers without keeping the ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return table(spark, folder, "documents").select("doc_id", "text").mapInArrow(
        partial(_digests, ranks_path=ranks),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
