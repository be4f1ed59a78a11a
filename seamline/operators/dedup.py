"""Keep one row per key, chosen by an order, combined before the shuffle.

``keep_last`` is a hash-partitioned aggregation of ``max(struct(order...,
payload...))``. Unlike a ``row_number`` window it runs a partial aggregate in
every map task, so a key holding a large share of the rows (a promoted article)
is collapsed to one row per task before the shuffle and never lands whole in
one task. Null keys compare equal, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ties on ``order`` are broken by the payload values, so the result is
    deterministic. Returns ``keys`` plus ``payload`` columns (all others by default).
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}")
                  for i, o in enumerate(order)]
    best = F.max(F.struct(*order_cols, *[F.col(c) for c in payload])).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("__best")[c].alias(c) for c in payload])
