"""Short codes for vectors: each part of a vector is named by the nearest entry of a
codebook that k-means fits to all vectors.

Every task holds its vectors' parts in metric trees of balls, built middle-out: anchors,
each the point farthest from the ones before, first take the points nearest to them; the
anchors' balls are then joined in pairs, closest first, up to one root, and split the same
way down to small leaves. A ball keeps the sum and number of its points. A round walks
down the trees with the list of entries that may still be nearest. It shrinks from ball
to ball, and as soon as one entry is left it owns the ball, whose sum counts as a whole.

Vectors are integers from the start, so sums are exact in any order.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.frames import slices, stored, table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Keeps squared distances within 64 bits for parts of up to 512 components.
LARGEST = 2**26
TREE_VECTORS = 4096
LEAF_POINTS = 16


class Ball:
    """Some points, with their sum and the smallest sphere around their mean."""

    def __init__(self, points: np.ndarray, members: np.ndarray, children: tuple[Ball, ...] = ()):
        own = points[members]
        self.members, self.children = members, children
        self.total = children[0].total + children[1].total if children else own.sum(0)
        self.centre = self.total / len(members)
        self.radius = np.sqrt(((own - self.centre) ** 2).sum(1).max())


def anchors(points: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """``members`` dealt to about as many anchors as each will own points. An anchor only
    looks at points that can be nearer to it: those at least half as far from their own
    anchor as the two anchors are apart."""
    own = points[members].astype(np.float64)
    chosen, owner = [0], np.zeros(len(own), np.int64)
    away = np.sqrt(((own - own[0]) ** 2).sum(1))
    while len(chosen) ** 2 < len(own) and away.max() > 0:
        new = int(away.argmax())
        apart = np.sqrt(((own[chosen] - own[new]) ** 2).sum(1))
        tried = np.flatnonzero(away >= apart[owner] / 2)
        distance = np.sqrt(((own[tried] - own[new]) ** 2).sum(1))
        nearer = distance < away[tried]
        away[tried[nearer]], owner[tried[nearer]] = distance[nearer], len(chosen)
        chosen.append(new)
    return [members[owner == i] for i in range(len(chosen)) if (owner == i).any()]


def ball_tree(points: np.ndarray, members: np.ndarray) -> Ball:
    """The tree over ``members``; points that are all equal are a leaf however many they are."""
    owned = anchors(points, members) if len(members) > LEAF_POINTS else []
    if len(owned) < 2:
        return Ball(points, members)
    balls = [ball_tree(points, some) for some in owned]
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])

    def spans(i: int) -> np.ndarray:
        """About the size of the ball around ball i and each other one."""
        return np.sqrt(((centres - centres[i]) ** 2).sum(1)) + radii + radii[i]

    size = np.array([spans(i) for i in range(len(balls))])
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        i, j = divmod(int(size.argmin()), len(balls))
        balls[i] = Ball(points, np.concatenate([balls[i].members, balls[j].members]), (balls[i], balls[j]))
        centres[i], radii[i] = balls[i].centre, balls[i].radius
        gone = np.isinf(size[i])
        size[i] = size[:, i] = np.where(gone, np.inf, spans(i))
        size[j] = size[:, j] = np.inf
    return balls[i]


class Tree(NamedTuple):
    """A ball tree as arrays: ball k holds the ``points`` from ``low[k]`` to ``high[k]`` and has
    the children ``left[k]`` and ``right[k]``, or -1. ``place`` is where each point was."""

    points: np.ndarray
    place: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Tree:
        root = ball_tree(points, np.arange(len(points)))
        balls, low, left, right = [root], [0], [], []
        for k, ball in enumerate(balls):  # grows meanwhile
            left.append(len(balls) if ball.children else -1)
            right.append(len(balls) + 1 if ball.children else -1)
            for child in ball.children:
                low.append(low[k] if child is ball.children[0] else low[k] + len(ball.children[0].members))
                balls.append(child)
        low = np.array(low)
        return cls(points[root.members], root.members, np.array([b.centre for b in balls]), np.array([b.radius for b in balls]),
                   np.array([b.total for b in balls]), low, low + [len(b.members) for b in balls], np.array(left), np.array(right))

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of every point, the lower one of equals, and each entry's sum and number of points."""
        nearest = np.empty(len(self.points), np.int64)
        totals, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
        ball, open_ = np.array([0]), np.ones((1, len(entries)), bool)
        while ball.size:
            distance = np.sqrt(((self.centre[ball][:, None] - entries) ** 2).sum(2))
            distance[~open_] = np.inf
            # An entry is out if even the ball's nearest point to it is nearer to another one.
            reach = distance.min(1) + 2 * self.radius[ball]
            open_ = open_ & (distance <= (reach * (1 + 1e-9) + 1e-6)[:, None])
            whole = open_.sum(1) == 1
            leaf = ~whole & (self.left[ball] < 0)
            owner = open_[whole].argmax(1)
            np.add.at(totals, owner, self.total[ball[whole]])
            sizes = self.high[ball] - self.low[ball]
            np.add.at(counts, owner, sizes[whole])
            nearest[self._inside(ball[whole])] = np.repeat(owner, sizes[whole])
            inside = self._inside(ball[leaf])
            for some in np.split(np.arange(len(inside)), range(8192, len(inside), 8192)):
                own = self.points[inside[some]]
                exact = ((own[:, None] - entries) ** 2).sum(2)
                exact[~np.repeat(open_[leaf], sizes[leaf], 0)[some]] = np.iinfo(np.int64).max
                found = exact.argmin(1)
                nearest[inside[some]] = found
                np.add.at(totals, found, own)
                counts += np.bincount(found, minlength=len(entries))
            on = ~whole & ~leaf
            ball, open_ = np.r_[self.left[ball[on]], self.right[ball[on]]], np.r_[open_[on], open_[on]]
        in_place = np.empty_like(nearest)
        in_place[self.place] = nearest
        return in_place, totals, counts

    def _inside(self, balls: np.ndarray) -> np.ndarray:
        """The places of all points of ``balls``."""
        sizes = self.high[balls] - self.low[balls]
        return np.arange(sizes.sum()) + np.repeat(self.low[balls] - np.cumsum(sizes) + sizes, sizes)


def part_ranges(width: int, parts: int) -> list[slice]:
    """Equal consecutive parts, or nearly equal ones where ``width`` can't be divided."""
    cuts = [width * i // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as integers; those with a null or a component that isn't finite are left out."""
    for batch in slices(batches, 4096):
        rows = []
        for vec_id, values, label in zip(*(c.to_pylist() for c in batch.columns)):
            if values and None not in values and np.isfinite(vector := np.array(values, np.float64)).all():
                whole = np.floor(np.clip(vector, -LARGEST / SCALE, LARGEST / SCALE) * SCALE)
                rows.append((vec_id, label, whole.astype("<i4").tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                             ["vec_id", "label", "vector"])


def _plant(batches: Iterator[pa.RecordBatch], ranges: list[slice]) -> Iterator[pa.RecordBatch]:
    """Vectors by the thousand, with a tree for each part."""
    held: list[pa.RecordBatch] = []

    def row() -> pa.RecordBatch:
        whole = pa.Table.from_batches(held)
        vectors = np.frombuffer(b"".join(whole["vector"].to_pylist()), "<i4").reshape(len(whole), -1).astype(np.int64)
        trees = zstandard.compress(pickle.dumps([tuple(Tree.of(vectors[:, r])) for r in ranges]), 1)
        return pa.RecordBatch.from_pydict({"vec_ids": pa.array([whole["vec_id"].to_pylist()], pa.list_(pa.int64())),
                                           "labels": pa.array([whole["label"].to_pylist()], pa.list_(pa.int64())),
                                           "trees": pa.array([trees], pa.binary())})

    for batch in slices(batches, TREE_VECTORS // 4):
        if held and sum(b.num_rows for b in held) + batch.num_rows > TREE_VECTORS:
            yield row()
            held = []
        held.append(batch)
    if held and sum(b.num_rows for b in held):
        yield row()


def _trees(data: bytes) -> list[Tree]:
    return [Tree(*arrays) for arrays in pickle.loads(zstandard.decompress(data))]


def _sum_up(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """What a round gathers: for each part and entry of this task the number of points and their sum."""
    totals, counts = [np.zeros_like(c) for c in codebooks], [np.zeros(len(c), np.int64) for c in codebooks]
    for batch in slices(batches, 1):
        for part, tree in enumerate(_trees(batch.column(0)[0].as_py())):
            _, total, count = tree.assign(codebooks[part])
            totals[part] += total
            counts[part] += count
    rows = [(part, entry, place, int(value), int(counts[part][entry])) for part, total in enumerate(totals)
            for entry, values in enumerate(total) if counts[part][entry] for place, value in enumerate(values)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["part", "entry", "place", "total", "n"])


def _encode(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        codes, errors = [], 0
        for tree, entries in zip(_trees(batch["trees"][0].as_py()), codebooks):
            nearest, _, _ = tree.assign(entries)
            points = np.empty_like(tree.points)
            points[tree.place] = tree.points
            errors = errors + ((points - entries[nearest]) ** 2).sum(1)
            codes.append(nearest)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_ids"].flatten(), batch["labels"].flatten(), pa.array([bytes(c).hex() for c in np.stack(codes, 1).astype(np.uint8)]),
             pa.array(errors)], ["vec_id", "label", "code", "error"])


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks: for each part an array of entries.

    A row has ``vec_id``, ``label``, ``code`` (two hex digits for each part's entry) and
    ``error``, the squared distance from the vector to what its code stands for. Components
    count in steps of 1/4096, rounded down, those beyond ±16,384 as that. The codebooks begin
    with the vectors of the smallest ids, as many as there are entries (256 at most).

    Vectors that are null or empty, hold a null or a component that is not finite, or differ
    in length from the one with the smallest id are left out. Repeated rows count each, and
    null ids come last. An empty table gives no codes and no codebooks."""
    given = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"),
                           F.col(label_col).cast("long").alias("label"))
    whole = stored(given.mapInArrow(_integers, "vec_id long, label long, vector binary"), "integer-vectors")
    first = [np.frombuffer(r.vector, "<i4").astype(np.int64)
             for r in whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return whole.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    width = len(first[0])
    same = whole.filter(F.length("vector") == 4 * width)
    if any(len(v) != width for v in first):
        first = [np.frombuffer(r.vector, "<i4").astype(np.int64)
                 for r in same.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    ranges = part_ranges(width, parts)
    planted = stored(same.mapInArrow(partial(_plant, ranges=ranges), "vec_ids array<long>, labels array<long>, trees binary"),
                     "vector-trees")
    codebooks = [np.array(first)[:, r] for r in ranges]
    for _ in range(rounds):
        sums = (planted.select("trees").mapInArrow(partial(_sum_up, codebooks=codebooks), "part long, entry long, place long, total long, n long")
                .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        codebooks = [c.copy() for c in codebooks]
        for r in sums.collect():  # one row for each component of each entry
            codebooks[r.part][r.entry, r.place] = r.total // r.n
    return planted.mapInArrow(partial(_encode, codebooks=codebooks), "vec_id long, label long, code string, error long"), codebooks


def encoded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The code and error of every embedding, the error of its label's embeddings together, and a
    digest of the codebooks."""
    codes, codebooks = encode_vectors(table(spark, folder, "embeddings"))
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["own"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
