"""Data-quality checks of the catalog history and input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.sources.tables import read_table, table_path

KEY_IDENTITY_CHECK_SQL = """
SELECT scrapy_datetime, count(*) AS n_rows,
       count(*) FILTER (WHERE product_id <> style_id * 1000 + color_id
                        OR color_id < 0 OR color_id > 999) AS n_violations,
       count(DISTINCT product_id) AS n_products, count(DISTINCT style_id) AS n_styles
FROM catalog_history GROUP BY scrapy_datetime
"""


def key_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, rows breaking product_id = style_id * 1000 + color_id."""
    h = read_table(spark, data_dir, "catalog_history")
    expected = F.try_add(F.try_multiply(F.col("style_id"), F.lit(1000)), F.col("color_id"))
    bad = (~F.coalesce(F.col("product_id") == expected, F.lit(False))
           | ~F.coalesce(F.col("color_id").between(0, 999), F.lit(False)))
    return h.groupBy("scrapy_datetime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(bad).alias("n_violations"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("style_id").alias("n_styles"),
    )


DUPLICATE_APPENDS_SQL = """
WITH g AS (SELECT scrapy_datetime, count(*) AS c FROM catalog_history
           GROUP BY product_id, style_id, color_id, product_name, color_name, fit,
                    product_price, size_number, size_model, cotton, polyester, elastane,
                    elasterell, sustainable, scrapy_datetime, product_category)
SELECT scrapy_datetime, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct,
       sum(c) / count(*) AS copies, sum(c) > count(*) AS repeated
FROM g GROUP BY scrapy_datetime
"""


def duplicate_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: rows, distinct rows and how many copies were appended."""
    h = read_table(spark, data_dir, "catalog_history")
    g = h.groupBy(*h.columns).agg(F.count(F.lit(1)).alias("c"))
    out = g.groupBy("scrapy_datetime").agg(F.sum("c").alias("n_rows"),
                                           F.count(F.lit(1)).alias("n_distinct"))
    return out.select("scrapy_datetime", "n_rows", "n_distinct",
                      (F.col("n_rows") / F.col("n_distinct")).alias("copies"),
                      (F.col("n_rows") > F.col("n_distinct")).alias("repeated"))


COMPOSITION_SUM_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM catalog_history),
     s AS (SELECT scrapy_datetime, cotton + polyester + elastane + elasterell AS share_sum FROM d)
SELECT scrapy_datetime, count(*) AS n_rows,
       count(*) FILTER (WHERE share_sum < 0.995 OR share_sum > 1.005) AS n_off,
       max(abs(share_sum - 1)) AS max_gap
FROM s GROUP BY scrapy_datetime
"""


def composition_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, distinct rows whose four fibre shares do not add up to one."""
    d = read_table(spark, data_dir, "catalog_history").distinct()
    s = d.select("scrapy_datetime",
                 (F.col("cotton") + F.col("polyester") + F.col("elastane")
                  + F.col("elasterell")).alias("share_sum"))
    return s.groupBy("scrapy_datetime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((F.col("share_sum") < 0.995) | (F.col("share_sum") > 1.005)).alias("n_off"),
        F.max(F.abs(F.col("share_sum") - F.lit(1.0))).alias("max_gap"),
    )


SHAPE_TABLES = ["crawl_runs", "crawl_pages", "detail_rows", "catalog_history", "snapshot_csv"]

TABLE_SHAPE_SQL = """
SELECT 'crawl_runs' AS table_name, count(*) AS n_rows, 7 AS n_columns FROM crawl_runs
UNION ALL SELECT 'crawl_pages', count(*), 7 FROM crawl_pages
UNION ALL SELECT 'detail_rows', count(*), 20 FROM detail_rows
UNION ALL SELECT 'catalog_history', count(*), 16 FROM catalog_history
UNION ALL SELECT 'snapshot_csv', count(*), 3 FROM snapshot_csv
"""


def table_shape(spark: SparkSession, data_dir: str,
                tables: list[str] | None = None) -> DataFrame:
    """Row and column counts of each input table as its files have them, columns that
    no job reads included (both come from parquet metadata, no data is read)."""
    parts = []
    for name in tables or SHAPE_TABLES:
        t = spark.read.parquet(table_path(data_dir, name))
        parts.append(t.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(t.columns)).cast("int").alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)
