"""Alignment of the token ids that two tokenizers give the same text.

Both tokenizations cover the same bytes, so every token of one overlaps some of the
other. How many documents link a pair of ids is counted outside memory, in runs:

1. A task aligns its documents in blocks. The pairs of a block, with the number of its
   documents that hold them, are dealt to buckets by their first id; what a bucket gets
   is one sorted, compressed run. Each document keeps the places of its pairs in there.
2. A bucket merges its runs with a heap and so adds up every pair. All pairs of a first
   id follow each other, which yields the highest count among them. The runs then pass a
   second time, and each is answered with the counts of its own pairs.
3. The answers of a block meet its documents, which add up their links.

A pair that most documents share is one entry per run, however many documents hold it.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.bpe import SPLIT_PATTERN
from seamline.llm.frames import slices, stored, table, texts_of

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
BUCKETS = 256
# A block ends when its documents hold so many different pairs, each counted by itself.
BLOCK_PAIRS = 4_000_000
# Runs merged at a time.
FAN_IN = 256

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class Alignment(NamedTuple):
    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    groups: str
    pairs: np.ndarray  # first id << 32 | second id, ascending
    times: np.ndarray


NOTHING = Alignment(0, 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


class TokenAligner:
    """Aligns a byte-level BPE (a ``tokenizers`` file) with a ``sentencepiece`` model."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"] if t["special"]}
        # The vocabulary writes bytes as characters: visible ones as themselves, the others
        # as those from U+0100 on.
        visible = [b for b in range(33, 256) if chr(b).isprintable()]
        others = (b for b in range(256) if b not in visible)
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in model["model"]["vocab"].items() if token not in special}
        self.bytes_encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.piece_encoder = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.of_b = [self._piece_bytes(i) for i in range(self.piece_encoder.get_piece_size())]
        self.width_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.width_a[list(ranks.values())] = [len(t) for t in ranks]
        self.width_b = np.array([len(t) for t in self.of_b])
        # Each id as text with the mark that follows it, inside its group and at the end.
        self.said_a = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(self.width_a))], object)
        self.said_b = np.array([f"{i}{mark}" for mark in ",;" for i in range(len(self.width_b))], object)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.piece_encoder.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.piece_encoder.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str) -> Alignment:
        """The alignment of a space and ``text``; nothing where a tokenizer changes the bytes."""
        given = f" {text}"
        a, b = self.bytes_encoder.encode_ordinary(given), self.piece_encoder.encode(text)
        # The byte-level encoder keeps all bytes by its nature.
        if not text or b"".join(map(self.of_b.__getitem__, b)) != given.encode():
            return NOTHING
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.width_a[a]), np.cumsum(self.width_b[b])
        # Between two neighbouring ends of either kind lies the overlap of one token of each.
        cuts = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        cuts = cuts[np.r_[True, cuts[1:] != cuts[:-1]]]
        links = a[np.searchsorted(ends_a, cuts)] << 32 | b[np.searchsorted(ends_b, cuts)]
        pairs, times = np.unique(links, return_counts=True)
        last_a, last_b = (ends_b[np.searchsorted(ends_b, ends_a)] == ends_a), (ends_a[np.searchsorted(ends_a, ends_b)] == ends_b)
        return Alignment(len(a), len(b), len(a) + len(b) - len(cuts), len(cuts), self._groups(a, b, last_a, last_b), pairs, times)

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The ids as text, group by group; ``last`` marks those that close their group."""
        until_a, until_b = np.flatnonzero(last_a) + 1, np.r_[0, np.flatnonzero(last_b) + 1]
        said = np.empty(len(a) + len(b), object)
        said[np.arange(len(a)) + until_b[np.cumsum(last_a) - last_a]] = self.said_a[a + len(self.width_a) * last_a]
        said[np.arange(len(b)) + until_a[np.cumsum(last_b) - last_b]] = self.said_b[b + len(self.width_b) * last_b]
        return "".join(said.tolist())[:-1]


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> TokenAligner:
    """The tokenizers of two files; a Python worker loads them once."""
    return TokenAligner(byte_path, piece_path)


def packed(*columns: np.ndarray) -> bytes:
    """Integer arrays of one length as compressed bytes; the first ascends."""
    return zstandard.compress(np.stack([np.diff(columns[0], prepend=0), *columns[1:]]).astype("<i8").tobytes(), 1)


def unpacked(data: bytes, columns: int) -> np.ndarray:
    found = np.frombuffer(zstandard.decompress(data), "<i8").reshape(columns, -1).copy()
    np.cumsum(found[0], out=found[0])
    return found


def _block_rows(block: int, docs: list[tuple[int, Alignment]], buckets: int) -> pa.RecordBatch:
    """A block's runs, one for each bucket, and its documents with the places of their pairs."""
    every = np.concatenate([a.pairs for _, a in docs])
    pairs, place, count = np.unique(every, return_inverse=True, return_counts=True)
    bucket = (pairs >> 32) % buckets
    order = np.argsort(bucket, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    place = moved[place]
    rows = []
    for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if some.size:
            rows.append({"block": block, "bucket": int(bucket[some[0]]), "run": packed(pairs[some], count[some])})
    end = 0
    for doc_id, found in docs:
        start, end = end, end + len(found.pairs)
        order = np.argsort(place[start:end])
        digest = hashlib.sha256(found.groups.encode()).hexdigest() if found.n_a else ""
        rows.append({"block": block, "run": packed(place[start:end][order], found.times[order]), "doc_id": doc_id,
                     "groups_sha256": digest, **{c: getattr(found, c) for c in COUNTS}})
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("block", pa.int64()), ("bucket", pa.int32()), ("run", pa.binary()), ("doc_id", pa.int64()),
        ("groups_sha256", pa.string()), *((c, pa.int64()) for c in COUNTS)]))


ALIGNED = f"block long, bucket int, run binary, doc_id long, groups_sha256 string, {', '.join(f'{c} long' for c in COUNTS)}"


def _align_partition(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str,
                     buckets: int, block_pairs: int) -> Iterator[pa.RecordBatch]:
    tokens = aligner(byte_path, piece_path)
    block, docs, held = TaskContext.get().partitionId() << 32, [], 0
    for batch in slices(batches):
        for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
            docs.append((doc_id, tokens.align(text)))
            held += len(docs[-1][1].pairs) + 100
            if held >= block_pairs:
                yield _block_rows(block, docs, buckets)
                block, docs, held = block + 1, [], 0
    if docs:
        yield _block_rows(block, docs, buckets)


def merged(runs: list[np.ndarray]) -> np.ndarray:
    """One ascending run of all pairs, the counts of equal ones added up."""
    pairs, counts, last = [], [], None
    for pair, count in heapq.merge(*(zip(*run.tolist()) for run in runs)):
        if pair == last:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
            last = pair
    return np.array([pairs, counts], np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch], fan_in: int) -> Iterator[pa.RecordBatch]:
    """For each run, the corpus-wide count of its pairs, doubled, plus one where no other pair of
    the first id has more. Runs come sorted by bucket, each bucket's twice over."""
    bucket, totals, answers = None, None, None
    runs: list[np.ndarray] = []
    for batch in batches:
        found = []
        for block, own, run, turn in zip(*(c.to_pylist() for c in batch.columns)):
            if own != bucket:
                bucket, totals, answers, runs = own, None, None, []
            run = unpacked(run, 2)
            if turn == 0:
                runs.append(run)
                if len(runs) == fan_in:
                    runs = [merged(runs)]
                continue
            if answers is None:
                totals, runs = merged(runs), []
                starts = np.flatnonzero(np.diff(totals[0] >> 32, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(totals[1], starts), np.diff(np.r_[starts, totals.shape[1]]))
                answers = totals[1] * 2 + (totals[1] == highest)
            found.append((block, own, zstandard.compress(answers[np.searchsorted(totals[0], run[0])].tobytes(), 1)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.binary()))],
                                             ["block", "bucket", "run"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with the counts of their links. A block's answers come before its documents."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    block, parts, answers = None, [], None
    for batch in slices(batches, 2048):
        docs = []
        for row in batch.to_pylist():
            if row["block"] != block:
                block, parts, answers = row["block"], [], None
            if row["bucket"] is not None:
                parts.append(np.frombuffer(zstandard.decompress(row["run"]), "<i8"))
                continue
            if answers is None:
                answers, parts = np.concatenate([*parts, np.empty(0, np.int64)]), []
            place, times = unpacked(row["run"], 2)
            counts = answers[place]
            docs.append(row | {"n_best": int(times[counts % 2 == 1].sum()), "count_sum": int((counts // 2 * times).sum())})
        if docs:
            yield pa.RecordBatch.from_pydict({c: pa.array([d[c] for d in docs], pa.string() if c == "groups_sha256" else pa.int64())
                                              for c in names})


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
                 buckets: int = BUCKETS, block_pairs: int = BLOCK_PAIRS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document on how the ids of two tokenizers correspond.

    ``n_a`` and ``n_b`` tokens fall into ``n_groups`` groups that begin and end together;
    ``groups_sha256`` is the digest of their ids. ``n_links`` pairs of tokens overlap;
    ``n_best`` of them link a first id to one that no other exceeds in the number of
    documents, and ``count_sum`` adds up these numbers over all links.

    A null or empty text, or one whose bytes a tokenizer doesn't keep, has no tokens: zeros
    and an empty digest. Repeated rows count as documents of their own. Ids must be integers
    or null. Other columns are not looked at."""
    found = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_align_partition, byte_path=byte_path, piece_path=piece_path, buckets=buckets, block_pairs=block_pairs),
        ALIGNED), "token-links")
    runs = found.filter("bucket IS NOT NULL").select("block", "bucket", "run", F.explode(F.array(F.lit(0), F.lit(1))).alias("turn"))
    answers = (runs.repartition("bucket").sortWithinPartitions("bucket", "turn", "block")
               .mapInArrow(partial(_count_pairs, fan_in=fan_in), "block long, bucket int, run binary"))
    return (found.filter("bucket IS NULL").unionByName(answers, allowMissingColumns=True)
            .repartition("block").sortWithinPartitions("block", F.col("bucket").asc_nulls_last())
            .mapInArrow(_add_up, RESULT))


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ids of a byte-level and a piece tokenizer correspond in every document."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, folder, "documents"), os.path.join(files, BYTE_TOKENIZER_FILE),
                        os.path.join(files, PIECE_TOKENIZER_FILE))
