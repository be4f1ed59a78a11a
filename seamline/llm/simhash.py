"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles,
linked where few bits differ.

Fingerprints that differ in at most ``max_bits`` bits agree on the other blocks
when their 64 bits are cut into ``max_bits + 2`` blocks, so at least two blocks are
equal. Every distinct fingerprint therefore goes to one bucket per pair of blocks,
and the members of a bucket are arranged in a BK-tree whose children are keyed by
their Hamming distance to the parent: a search follows only the edges within the
radius. Exact copies share a fingerprint and are collapsed before all this, and a
task reports one link per fingerprint, not all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.components import merge_labels, star_components
from seamline.llm.frames import free_name, stored, table, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BIT_VALUES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased, words end at ASCII white space, repeated shingles count
    every time, and a text shorter than a shingle is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in spans], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    value = _BIT_VALUES[set_bits.ravel() * 2 > len(hashes)].sum(dtype=np.uint64)
    return int(value.astype(np.int64))


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


class BKForest:
    """One BK-tree for each run of equal ``keys`` (sorted). Trees are grown and
    searched level by level, all of them together."""

    def __init__(self, keys: np.ndarray, prints: np.ndarray):
        self.prints = prints.view(np.uint64)
        first = np.r_[True, keys[1:] != keys[:-1]]
        self.root = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
        node = np.flatnonzero(~first)
        at = self.root[node]
        edges, children = [], []
        while node.size:
            edge = at * 65 + self._distance(node, at)
            _, new, group = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(edge[new])
            children.append(node[new])
            waiting = np.ones(node.size, bool)
            waiting[new] = False
            at, node = node[new][group][waiting], node[waiting]
        order = np.argsort(edges := np.concatenate(edges or [np.empty(0, np.int64)]))
        self.edges, self.children = edges[order], np.concatenate(children or [order])[order]

    def _distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[a] ^ self.prints[b]).astype(np.int64)

    def groups(self, radius: int, at_once: int = 1 << 20) -> np.ndarray:
        """For each member the smallest member linked to it, directly or through others."""
        labels = np.arange(len(self.prints))
        members = np.arange(len(labels))
        waiting = [(members[i:i + at_once], self.root[i:i + at_once]) for i in range(0, len(labels), at_once)]
        while waiting:
            query, node = waiting.pop()
            if query.size > at_once:
                half = query.size // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = self._distance(query, node)
            near = distance <= radius
            merge_labels(labels, query[near], node[near])
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            if total := int(n.sum()):
                child = np.arange(total) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                waiting.append((np.repeat(query, n), self.children[child]))
        return labels


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for part in whole_groups(batches, "bucket"):
        keys, prints = part["bucket"].to_numpy(), part["print"].to_numpy()
        same = keys[1:] == keys[:-1]
        shared = np.r_[False, same] | np.r_[same, False]
        keys, prints = keys[shared], prints[shared]
        labels = BKForest(keys, prints).groups(radius)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_pydict({"a": prints[linked], "b": prints[labels[linked]]})


def _buckets(max_bits: int) -> Column:
    """One integer for each way to keep two of ``max_bits + 2`` blocks of the fingerprint."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << hi - lo) - 1))
              for lo, hi in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(i), x, y) for i, (x, y) in enumerate(combinations(blocks, 2))))


def near_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``prints(print)`` with at
    most ``max_bits`` differing bits."""
    spread = prints.select(F.explode(_buckets(max_bits)).alias("bucket"), "print")
    return (spread.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(partial(_links, radius=max_bits), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` (tells texts under one id
    apart), ``print`` and ``component_id``, the smallest id in its group.

    A null text counts as empty and texts without words form one group. A null id is
    kept and never names a group that has other ids."""
    prints = stored(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                                fingerprint_column(F.col(text_col), shingle_words).alias("print")), "simhash")
    by_print = stored(prints.groupBy("print").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    linked = star_components(near_prints(by_print, max_bits)).withColumnRenamed("node", "print")
    grouped = (by_print.join(linked, "print", "left")
               .select("print", "low", F.coalesce("component", "print").alias("component")))
    ids = grouped.groupBy("component").agg(F.min("low").alias("component_id"))
    named = grouped.join(ids, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "text_hash", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the
    smallest id, once, even if the table repeats its row."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    winners = (groups.groupBy("component_id")
               .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best"))
               .select(F.col("best.doc_id").alias("best_id"), F.col("best.text_hash").alias("best_hash")))
    own_hash, turn = free_name(docs, "text_hash"), free_name(docs, "copy_number")
    marked = docs.withColumn(own_hash, F.xxhash64(text_col))
    kept = marked.join(winners, marked[id_col].eqNullSafe(winners["best_id"])
                       & (marked[own_hash] == winners["best_hash"]), "left_semi")
    copies = F.expr(f"row_number() OVER (PARTITION BY `{id_col}`, `{own_hash}` ORDER BY `{own_hash}`)")
    return kept.withColumn(turn, copies).filter(F.col(turn) == 1).select(*(F.col(f"`{c}`") for c in docs.columns))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
