"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it catches the vectors that point its way. The directions are
products of small codebooks: one random unit vector for each half of the dimensions,
after a random rotation. That structure lets a vector be decoded to the list of all
filters whose inner product with it comes within a margin of its best one, without
trying them all. Vectors with a high cosine share such a filter, so candidates meet in
the buckets of the filters and their cosines are then computed exactly.

Exact copies are collapsed first. A large bucket is cut into blocks that are compared
in pairs by different tasks. A task reports the number of links and one connection per
vector, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.components import merge_labels, star_components
from seamline.llm.frames import stored, table, whole_groups

MIN_COSINE = 0.98
# Directions per codebook; their square is the number of filters. More of them suit
# larger tables, as buckets get smaller.
CODEBOOK = 128
# Filters within this distance of a vector's best inner product catch it too. For pairs
# with a cosine of 0.98 in 64 dimensions this finds all but about one in 10,000.
MARGIN = 0.05
BLOCK_ROWS = 2048


@lru_cache(maxsize=4)
def _codebooks(dimensions: int, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    rng = np.random.default_rng(dimensions)
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0]
    books = []
    for width in (dimensions - dimensions // 2, dimensions // 2):
        book = rng.normal(size=(size, width))
        books.append((book / np.maximum(np.linalg.norm(book, axis=1, keepdims=True), 1e-300) / np.sqrt(2)).T)
    return rotation, books


def caught_by(unit_vectors: np.ndarray, size: int = CODEBOOK, margin: float = MARGIN) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, filter) for all filters within ``margin`` of each row's best one."""
    rotation, books = _codebooks(unit_vectors.shape[1], size)
    turned = unit_vectors @ rotation
    cut = books[0].shape[0]
    short_of_best = []
    for part, book in zip((turned[:, :cut], turned[:, cut:]), books):
        product = part @ book
        short_of_best.append(product.max(1, keepdims=True) - product)
    row, first = np.nonzero(short_of_best[0] <= margin)
    total = short_of_best[0][row, first][:, None] + short_of_best[1][row]
    which, second = np.nonzero(total <= margin)
    return row[which], first[which] * size + second


def _clean(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null where a vector can't be compared."""
    for batch in batches:
        found = []
        for vec_id, values, label in zip(*(batch.column(i).to_pylist() for i in range(3))):
            ok = vec_id is not None and label is not None and values and None not in values
            vector = np.array(values, kind) if ok else np.zeros(1, kind)
            ok = ok and np.isfinite(vector).all() and vector.any()
            found.append((vector + 0.0).astype(kind).tobytes() if ok else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())],
                                         ["vec_id", "label", "vector"])


def _unit(vectors: list[bytes], kind: str) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _assign(batches: Iterator[pa.RecordBatch], kind: str, size: int, margin: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
            rep, vectors = part.column("rep").to_numpy(), part.column("vector").to_pylist()
            by_width: dict[int, list[int]] = {}
            for i, vector in enumerate(vectors):
                by_width.setdefault(len(vector), []).append(i)
            for rows in map(np.array, by_width.values()):
                row, caught = caught_by(_unit([vectors[i] for i in rows], kind), size, margin)
                yield pa.RecordBatch.from_pydict({"rep": rep[rows[row]], "filter": caught.astype(np.int64)})


def _compare(batches: Iterator[pa.RecordBatch], kind: str, min_cosine: float) -> Iterator[pa.RecordBatch]:
    for part in whole_groups(batches, "task", 20_000):
        keys = part["task"].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        reps, copies, block = (part[c].to_numpy() for c in ("rep", "copies", "block"))
        within = part["within"].to_numpy()
        vectors, filters, filter_ = part["vector"].to_pylist(), part["filters"].to_pylist(), part["filter"].to_numpy()
        out = []
        for start, end in zip(starts, np.r_[starts[1:], len(keys)]):
            rows = slice(start, end)
            out.append(_links(reps[rows], copies[rows], block[rows], _unit(vectors[rows], kind),
                              filters[rows], int(filter_[start]), bool(within[start]), min_cosine))
        rep, links, root = map(np.concatenate, zip(*out))
        yield pa.RecordBatch.from_pydict({"rep": rep, "links": links, "root": root})


def _links(reps, copies, block, unit, filters, own_filter, within, min_cosine):
    """Links within one block of a bucket, or between two of them. A pair that also shares a
    filter with a lower number is counted there."""
    low = np.flatnonzero(block == block.min())
    high = low if within else np.flatnonzero(block != block.min())
    labels, links = np.arange(len(reps)), np.zeros(len(reps), np.int64)
    known, place = np.unique(np.concatenate([np.array(f) for f in filters]), return_inverse=True)
    member = np.zeros((len(reps), len(known)), np.float32)
    member[np.repeat(np.arange(len(reps)), [len(f) for f in filters]), place] = 1
    member = member[:, known < own_filter]
    for start in range(0, len(low), 512):
        some = low[start:start + 512]
        a, b = np.nonzero(unit[some] @ unit[high].T >= min_cosine)
        if within:
            a, b = a[some[a] < high[b]], b[some[a] < high[b]]
        if not a.size:
            continue
        merge_labels(labels, some[a], high[b])
        if member.shape[1]:
            new = (member[some] @ member[high].T)[a, b] == 0
            a, b = a[new], b[new]
        links += np.bincount(some[a], copies[high[b]], len(reps)).astype(np.int64)
        links += np.bincount(high[b], copies[some[a]], len(reps)).astype(np.int64)
    linked = np.flatnonzero((links > 0) | (labels != np.arange(len(reps))))
    return reps[linked], links[linked], reps[labels[linked]]


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 min_cosine: float = MIN_COSINE, codebook: int = CODEBOOK, margin: float = MARGIN,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors of its label with at
    least ``min_cosine``) and ``component_id`` (smallest id reachable by links).

    A vector links with nothing if its id, label, any component or the whole is null, if
    it is empty or zero, or if a component is not finite; vectors of different length are
    never compared. Repeated rows count as vectors of their own."""
    element = vectors.schema[vector_col].dataType.elementType.typeName()
    kind = "<f4" if element == "float" else "<f8"
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"),
                           F.col(label_col).cast("long").alias("label"))
    clean = stored(given.mapInArrow(partial(_clean, kind=kind), "vec_id long, label long, vector binary"), "vectors")
    distinct = stored(clean.filter("vector IS NOT NULL").groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors")
    # The same id may stand for several vectors, so these get numbers of their own.
    distinct = distinct.withColumn("low", F.col("rep")).withColumn("rep", F.xxhash64("label", "vector"))
    caught = stored(distinct.mapInArrow(partial(_assign, kind=kind, size=codebook, margin=margin),
                                        "rep long, filter long"), "filters")
    members = (caught.join(distinct.select("rep", "label", F.length("vector").alias("width")), "rep")
               .withColumn("bucket", F.struct("label", "width", "filter")))
    sizes = members.groupBy("bucket").count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / block_rows))
    # Block i of a bucket meets every block j; the pair is one task's work.
    work = (members.join(sizes, "bucket")
            .withColumn("block", F.pmod(F.hash("rep"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("rep", "filter", "block", (F.col("block") == F.col("other")).alias("within"), F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    lists = caught.groupBy("rep").agg(F.collect_list("filter").alias("filters"))
    found = stored(work.join(distinct.select("rep", "copies", "vector"), "rep").join(lists, "rep")
                   .repartition("task").sortWithinPartitions("task")
                   .mapInArrow(partial(_compare, kind=kind, min_cosine=min_cosine), "rep long, links long, root long"),
                   "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = star_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    named = distinct.join(links, "rep", "left").join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    result = named.join(lowest, "component").select(
        "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (clean.join(result, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is kept."""
    return link_vectors(table(spark, folder, "embeddings")).withColumn("kept", F.expr("vec_id <=> component_id"))
