"""Removal of passages that repeat earlier text word for word, within a document or
across the corpus.

Every window of ``length`` words must meet the equal ones, and these share their
minimiser: the short word group with the lowest hash in the window. Neighbouring windows
mostly have the same one and travel as a single string to the bucket of that minimiser.
There the windows are sorted by hash, equal ones are compared word for word, and all but
the earliest are reported.

Word groups that are frequent in the corpus rank last, so a window is sent by one of them
only if it holds nothing rarer, and buckets stay even. Of equal strings in one task only
the earliest travels; the others are settled at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.frames import slices, stored, table, texts_of, whole_groups

WINDOW_WORDS = 20
# Words in a minimiser.
GROUP_WORDS = 3
# Text held at a time by a task that cuts it, and words per bucket.
BLOCK_BYTES = 8_000_000
BUCKET_WORDS = 500_000
# Word groups count as frequent from one in so many per shuffle partition.
FREQUENT_PER_PARTITION = 20

LAST_ID = 2**63 - 1
_FREQUENT = np.uint64(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)


class Words:
    """The words of a byte string that one space or line break separates, each with a hash.

    The hash covers the length and up to eight bytes from either end, so longer words can
    share one; whoever needs certainty compares the bytes."""

    def __init__(self, data: bytes):
        octets = np.frombuffer(data, np.uint8)
        gaps = np.flatnonzero((octets == 32) | (octets == 10))
        self.start, self.end = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
        eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        size = self.end - self.start
        head = eights[self.start] & _LOW_BYTES[np.minimum(size, 8)]
        tail = eights[np.maximum(self.end - 8, self.start)] & _LOW_BYTES[np.minimum(size, 8)]
        self.hash = mixed(mixed(head + size.astype(np.uint64) * _MIX) + tail)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(29)


def joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbouring hashes, in their order."""
    power, total, covered = hashes, None, 0
    for bit in range(width.bit_length()):
        if width >> bit & 1:
            rest = power[covered:]
            total = rest if total is None else mixed(total[:len(rest)] * _MIX + rest)
            covered += 1 << bit
        if width >> bit > 1:
            power = mixed(power[:max(0, len(power) - (1 << bit))] * _MIX + power[1 << bit:])
    return total


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


class Block:
    """Documents of one task, earliest first, as one byte string. Only those with a whole
    window are in it."""

    def __init__(self, docs: list[tuple[int, int, bytes]], length: int):
        docs = [d for d in sorted(set(docs)) if d[2].count(b" ") >= length - 1]
        self.ids = np.array([d[0] for d in docs], np.int64)
        self.marks = np.array([d[1] for d in docs], np.int64)
        self.data = b"\n".join(d[2] for d in docs)
        self.words = Words(self.data) if docs else None
        sizes = np.array([d[2].count(b" ") + 1 for d in docs], np.int64)
        self.first_word = np.cumsum(sizes) - sizes
        self.doc = np.repeat(np.arange(len(docs)), sizes)

    def within(self, width: int) -> np.ndarray:
        """Places where ``width`` words of one document begin."""
        return np.flatnonzero(self.doc[:len(self.doc) - width + 1] == self.doc[width - 1:])


def _blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[Block]:
    docs, held = [], 0
    for batch in slices(batches):
        ids = batch.column(0).fill_null(LAST_ID).to_pylist()
        for doc_id, mark, text in zip(ids, batch.column(1).to_pylist(), texts_of(batch.column(2))):
            docs.append((doc_id, mark, b" ".join(text.encode().split())))
            held += len(docs[-1][2])
            if held >= BLOCK_BYTES:
                yield Block(docs, length)
                docs, held = [], 0
    yield Block(docs, length)


def _frequent_groups(batches: Iterator[pa.RecordBatch], length: int, share: int) -> Iterator[pa.RecordBatch]:
    """Word groups that make up one in ``share`` of a block, and under null all groups' number."""
    for block in _blocks(batches, length):
        if block.words:
            groups = joined(block.words.hash, GROUP_WORDS)[block.within(GROUP_WORDS)]
            found, count = np.unique(groups, return_counts=True)
            often = (count > len(groups) / share) & (count > 1)
            yield pa.RecordBatch.from_pydict({"word_group": pa.array([None, *found[often].view(np.int64).tolist()], pa.int64()),
                                              "n": pa.array([len(groups), *count[often].tolist()], pa.int64())})


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[starts, len(values)], pa.int32()), pa.array(values))


STRINGS = "bucket long, ids array<long>, marks array<long>, begins array<long>, ends array<long>, strings binary"


def _dealt(bucket: np.ndarray, block: Block, doc: np.ndarray, begin: np.ndarray, end: np.ndarray,
           strings: list[bytes] | None) -> pa.RecordBatch:
    """One row for each bucket with its share of word ranges, and their strings if they have any."""
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    doc = doc[order]
    data = [None] * len(starts)
    if strings is not None:
        data = [zstandard.compress(b"\n".join([strings[i] for i in some]), 3) for some in np.split(order, starts[1:])]
        end = end[:0]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][starts]), _lists(block.ids[doc], starts), _lists(block.marks[doc], starts),
         _lists(begin[order], starts), _lists(end[order] if strings is None else end, np.minimum(starts, len(end))), pa.array(data, pa.binary())],
        ["bucket", "ids", "marks", "begins", "ends", "strings"])


def _cut(batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The strings of neighbouring windows with one minimiser, by bucket."""
    for block in _blocks(batches, length):
        if not block.words:
            continue
        rank = joined(block.words.hash, GROUP_WORDS)
        often = frequent[np.minimum(np.searchsorted(frequent, rank), len(frequent) - 1)] == rank if len(frequent) else False
        rank = np.where(often, mixed(rank) | _FREQUENT, mixed(rank) & ~_FREQUENT)
        window = block.within(length)
        minimiser = lowest(rank, length - GROUP_WORDS + 1)[window]
        new = np.r_[True, (minimiser[1:] != minimiser[:-1]) | (np.diff(window) != 1)]
        begin = window[new]
        end = window[np.r_[new[1:], True]] + length
        strings = [block.data[a:b] for a, b in zip(block.words.start[begin].tolist(), block.words.end[end - 1].tolist())]
        first: dict[bytes, int] = {}
        known = np.array([first.setdefault(s, i) for i, s in enumerate(strings)])
        sent = np.flatnonzero(known == np.arange(len(known)))
        doc = block.doc[begin]
        bucket = (mixed(minimiser[new]) % np.uint64(buckets)).astype(np.int64)
        begin, end = begin - block.first_word[doc], end - block.first_word[doc]
        yield _dealt(bucket[sent], block, doc[sent], begin[sent], end[sent], [strings[i] for i in sent])
        settled = np.flatnonzero(known != np.arange(len(known)))
        if settled.size:
            # Ranges of one document that touch become one.
            apart = np.r_[True, (np.diff(doc[settled]) != 0) | (begin[settled][1:] > end[settled][:-1])]
            opens, closes = settled[apart], settled[np.r_[apart[1:], True]]
            yield _dealt(opens % buckets, block, doc[opens], begin[opens], end[closes], None)


SPANS = "id long, mark long, begin long, end long"


def repeats(part: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """Document and word range of the windows in a bucket's strings that also occur earlier."""
    ids, marks, begins = (part[c].combine_chunks().flatten().to_numpy() for c in ("ids", "marks", "begins"))
    data = b"\n".join(zstandard.decompress(s) for s in part["strings"].to_pylist())
    words = Words(data)
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10)
    string = np.repeat(np.arange(len(ids)), np.diff(np.r_[0, np.searchsorted(words.start, breaks, "right"), len(words.start)]))
    order = np.lexsort((begins, marks, ids))
    # A row of the table that was there twice sent its strings twice.
    again = np.r_[False, (np.diff(ids[order]) == 0) & (np.diff(marks[order]) == 0) & (np.diff(begins[order]) == 0)]
    turn = np.empty(len(order), np.int64)
    turn[order] = np.where(again, -1, np.arange(len(order)))
    window = np.flatnonzero((string[:len(string) - length + 1] == string[length - 1:]) & (turn[string[:len(string) - length + 1]] >= 0))
    hashes = joined(words.hash, length)[window]
    by_hash = np.argsort(hashes)
    same = np.diff(hashes[by_hash]) == 0
    shared = window[by_hash[np.r_[False, same] | np.r_[same, False]]]
    shared = shared[np.lexsort((shared, turn[string[shared]]))]
    seen: set[bytes] = set()
    later = np.zeros(len(shared), bool)
    for i, (a, b) in enumerate(zip(words.start[shared].tolist(), words.end[shared + length - 1].tolist())):
        text = data[a:b]
        if text in seen:
            later[i] = True
        else:
            seen.add(text)
    found = shared[later]
    new = np.diff(found, prepend=-2) != 1
    opens, closes = found[new], found[np.r_[new[1:], True][:len(new)]]
    own = string[opens]
    first = np.searchsorted(string, own)
    return ids[own], marks[own], begins[own] + opens - first, begins[own] + closes - first + length


def _find(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in whole_groups(batches, "bucket", 1):
        settled = part.filter(part["strings"].is_null())
        if settled.num_rows:
            yield pa.RecordBatch.from_arrays([settled[c].combine_chunks().flatten() for c in ("ids", "marks", "begins", "ends")],
                                             ["id", "mark", "begin", "end"])
        part = part.filter(part["strings"].is_valid())
        buckets = part["bucket"].to_numpy()
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        for start, end in zip(starts, np.r_[starts[1:], len(buckets)]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in repeats(part.slice(start, end - start), length)],
                                             ["id", "mark", "begin", "end"])


def repeated_spans(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Word ranges ``[begin, end)`` of ``docs(id, mark, text)`` that repeat earlier text."""
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = FREQUENT_PER_PARTITION * partitions
    groups = stored(docs.mapInArrow(partial(_frequent_groups, length=length, share=share), "word_group long, n long")
                    .groupBy("word_group").agg(F.sum("n").alias("n")), "word-groups")
    total = (groups.filter("word_group IS NULL").first() or {"n": 0})["n"]
    # At most `share` groups can be that frequent.
    frequent = np.array([r[0] for r in groups.filter(F.col("word_group").isNotNull() & (F.col("n") > total / share)).collect()], np.int64)
    buckets = max(8 * partitions, total // BUCKET_WORDS)
    return (docs.mapInArrow(partial(_cut, length=length, frequent=np.sort(frequent.view(np.uint64)), buckets=buckets), STRINGS)
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(partial(_find, length=length), SPANS))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, n_words, n_removed = [], [], []
        for text, begins, ends in zip(texts_of(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            words = text.encode().split()
            n_words.append(len(words))
            if begins:
                depth = np.bincount(begins, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            n_removed.append(n_words[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()),
                                          pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of every document, ``text`` being the
    words that are left, with single spaces.

    A word goes if it lies in ``length`` neighbouring words that also begin earlier: in a
    document with a smaller id, or before in the same one. Windows are judged on the given
    texts, not on what is left. Words end at ASCII white space and are compared exactly. A null
    text has no words, and a null id comes last. Rows with the same id and text are one
    document, which each of them returns; different texts under one id are told apart. Ids must
    be integers. Other columns are not looked at."""
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    given = given.select("doc_id", F.hash("text").cast("long").alias("mark"), "text")
    spans = (repeated_spans(given, length).groupBy("id", "mark")
             .agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")))
    marked = given.join(spans.hint("shuffle_hash"), (F.coalesce(given["doc_id"], F.lit(LAST_ID)) == spans["id"])
                        & (given["mark"] == spans["mark"]), "left")
    return (marked.select(given["doc_id"], "text", "begins", "ends")
            .mapInArrow(_keep, "doc_id long, text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of the others."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
