"""The previous value in a global time order, without a single-partition window.

A ``lag`` over an unpartitioned window moves every row to one task. Here the
values are bucketed by calendar day: the lag runs per day, and only the first
value of each day looks up the last value of the previous non-empty day, from a
table with one row per day (bounded by the calendar, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_previous(values: DataFrame, col: str, prev_col: str) -> DataFrame:
    """For a DataFrame of distinct timestamps in ``col``, add ``prev_col``: the
    greatest smaller value (null for the earliest)."""
    day = "__day"
    v = values.select(F.col(col)).withColumn(day, F.to_date(F.col(col)))
    in_day = v.withColumn(prev_col, F.lag(col).over(Window.partitionBy(day).orderBy(col)))
    days = v.groupBy(day).agg(F.max(col).alias("__day_last"))
    days = days.withColumn("__prev_day_last",
                           F.lag("__day_last").over(Window.orderBy(day)))
    out = in_day.join(days.select(day, "__prev_day_last"), day, "left")
    return out.select(col, F.coalesce(F.col(prev_col), F.col("__prev_day_last")).alias(prev_col))
