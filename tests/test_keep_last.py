"""keep_last against a plain-Python choice of the last row per key, on random
rows with null keys, repeated keys and tied orders (made up for the test)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seamline.operators.dedup import keep_last


def _rows(rng, n=400):
    keys = ["a", "b", None]
    return [(rng.choice(keys), rng.choice([1, 2, None]), rng.randint(0, 5), rng.randint(0, 3),
             rng.choice(["x", "y", None])) for _ in range(n)]


def _sort_key(v):
    # nulls order first, as in Spark's struct ordering
    return tuple((x is not None, x if x is not None else 0) for x in v)


def test_keep_last_matches_python(spark):
    rng = random.Random(3)
    rows = _rows(rng)
    df = spark.createDataFrame(rows, "k1 string, k2 int, o1 int, o2 int, v string")
    got = {(r.k1, r.k2): (r.o1, r.o2, r.v)
           for r in keep_last(df, ["k1", "k2"], [F.col("o1"), F.col("o2")]).collect()}
    want = {}
    for k1, k2, o1, o2, v in rows:
        best = want.get((k1, k2))
        if best is None or _sort_key((o1, o2, v)) > _sort_key(best):
            want[(k1, k2)] = (o1, o2, v)
    assert got == want
