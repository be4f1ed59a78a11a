"""Price analytics over the catalog history.

Every job reads the history table, removes whole-row repeats left by double
appends (a partially aggregated ``distinct``) and aggregates by hash. Exact
medians use Spark's ``median``, whose buffer is a value-to-count map: it grows
with the distinct prices of a group, not with its rows, and merges map-side.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
as the inputs; the tests run it on DuckDB against the Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seamline.sources.tables import catalog_history

# Rows of the history that agree in these columns are copies of one row.
ROW_IDENTITY = ["product_id", "style_id", "color_id", "product_name", "color_name", "fit",
                "product_price", "scrapy_datetime"]

_DISTINCT = "WITH d AS (SELECT DISTINCT * FROM catalog_history)\n"


def history(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """The catalog history with double-appended copies counted once; with
    ``cols``, only those columns of the distinct rows (a narrower shuffle)."""
    h = catalog_history(spark, data_dir)
    if cols is None:
        return h.distinct()
    return h.select(*dict.fromkeys([*ROW_IDENTITY, *cols])).distinct().select(*cols)


MEDIAN_PRICE_SQL = _DISTINCT + """
SELECT count(*) AS n_rows, count(product_price) AS n_priced,
       quantile_cont(product_price, 0.5) AS median_price
FROM d
"""


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested selling price: the median competitor price over all history."""
    return history(spark, data_dir, ["product_price"]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("product_price").alias("n_priced"),
        F.median("product_price").alias("median_price"),
    )


MEDIAN_PRICE_BY_CATEGORY_TYPE_SQL = _DISTINCT + """
SELECT product_category, fit, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products,
       quantile_cont(product_price, 0.5) AS median_price,
       min(product_price) AS min_price, max(product_price) AS max_price
FROM d GROUP BY product_category, fit
"""


def median_price_by_category_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per product category and type (fit); the main pricing answer."""
    cols = ["product_category", "fit", "product_id", "product_price"]
    return history(spark, data_dir, cols).groupBy("product_category", "fit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        F.median("product_price").alias("median_price"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )


MEDIAN_PRICE_BY_FIT_NAME_SQL = _DISTINCT + """
SELECT fit, product_name, count(*) AS n_rows, count(DISTINCT style_id) AS n_styles,
       quantile_cont(product_price, 0.5) AS median_price
FROM d GROUP BY fit, product_name
"""


def median_price_by_fit_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per fit and product name (category and type on catalog columns)."""
    cols = ["fit", "product_name", "style_id", "product_price"]
    return history(spark, data_dir, cols).groupBy("fit", "product_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("style_id").alias("n_styles"),
        F.median("product_price").alias("median_price"),
    )


PRICE_HISTOGRAM_SQL = _DISTINCT + """
SELECT CAST(5 * floor(product_price / 5) AS DOUBLE) AS band_low, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products
FROM d WHERE product_price IS NOT NULL GROUP BY 1
"""


def price_histogram(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Rows and articles per price band of ``width`` dollars."""
    band = (F.lit(width) * F.floor(F.col("product_price") / F.lit(width))).cast("double")
    return (history(spark, data_dir, ["product_price", "product_id"])
            .filter(F.col("product_price").isNotNull())
            .groupBy(band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("product_id").alias("n_products")))


STYLE_PRICE_SPREAD_SQL = _DISTINCT + """
SELECT style_id, count(DISTINCT color_id) AS n_colors,
       count(DISTINCT scrapy_datetime) AS n_snapshots,
       min(product_price) AS min_price, max(product_price) AS max_price,
       quantile_cont(product_price, 0.5) AS median_price
FROM d GROUP BY style_id
"""


def style_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per style, the spread of prices across its colours and snapshots."""
    cols = ["style_id", "color_id", "scrapy_datetime", "product_price"]
    return history(spark, data_dir, cols).groupBy("style_id").agg(
        F.count_distinct("color_id").alias("n_colors"),
        F.count_distinct("scrapy_datetime").alias("n_snapshots"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.median("product_price").alias("median_price"),
    )


SNAPSHOT_SUMMARY_SQL = _DISTINCT + """
SELECT scrapy_datetime, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       count(DISTINCT style_id) AS n_styles,
       quantile_cont(product_price, 0.5) AS median_price,
       min(product_price) AS min_price, max(product_price) AS max_price
FROM d GROUP BY scrapy_datetime
"""


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per catalog snapshot: size, styles and price level."""
    cols = ["scrapy_datetime", "product_id", "style_id", "product_price"]
    return history(spark, data_dir, cols).groupBy("scrapy_datetime").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("style_id").alias("n_styles"),
        F.median("product_price").alias("median_price"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
    )


MONTHLY_MEDIAN_PRICE_SQL = _DISTINCT + """
SELECT strftime(scrapy_datetime, '%Y-%m') AS month, product_category, count(*) AS n_rows,
       quantile_cont(product_price, 0.5) AS median_price
FROM d WHERE product_price IS NOT NULL GROUP BY 1, 2
"""


def monthly_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per month and category, to follow the price level."""
    cols = ["scrapy_datetime", "product_category", "product_price"]
    return (history(spark, data_dir, cols).filter(F.col("product_price").isNotNull())
            .groupBy(F.date_format("scrapy_datetime", "yyyy-MM").alias("month"),
                     "product_category")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.median("product_price").alias("median_price")))


MEDIAN_PRICE_ROLLUP_SQL = _DISTINCT + """
SELECT CASE GROUPING(product_category, fit) WHEN 0 THEN 'category_fit'
            WHEN 1 THEN 'category' ELSE 'all' END AS level,
       product_category, fit, count(product_price) AS n_rows,
       quantile_cont(product_price, 0.5) AS median_price
FROM d GROUP BY ROLLUP (product_category, fit)
"""


def median_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price by category and fit, with category subtotals and a grand total.

    One ``ROLLUP`` aggregation (an ``Expand`` feeding one hash aggregate);
    ``grouping_id`` tells rolled-up nulls from null values in the data.
    """
    cols = ["product_category", "fit", "product_price"]
    agg = history(spark, data_dir, cols).rollup("product_category", "fit").agg(
        F.grouping_id().alias("gid"),
        F.count("product_price").alias("n_rows"),
        F.median("product_price").alias("median_price"),
    )
    level = (F.when(F.col("gid") == 0, "category_fit").when(F.col("gid") == 1, "category")
             .otherwise("all"))
    return agg.select(level.alias("level"), "product_category", "fit", "n_rows",
                      "median_price")


def approx_median_price(spark: SparkSession, data_dir: str,
                        accuracy: int = 10000) -> DataFrame:
    """Approximate median price per category and fit, for very large histories.

    ``percentile_approx`` keeps a bounded quantile summary per group (its rank
    error is at most n / ``accuracy``) and always returns a price of the group.
    """
    cols = ["product_category", "fit", "product_price"]
    return history(spark, data_dir, cols).groupBy("product_category", "fit").agg(
        F.count("product_price").alias("n_priced"),
        F.percentile_approx("product_price", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_styles(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct articles and styles per category over all history.

    HLL sketches (fixed size per group, mergeable map-side); with ``lg_k`` 14
    the standard error is under 1%, and small groups are counted exactly
    because the sketch lists its items until it is full.
    """
    def estimate(c: str) -> F.Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_k))

    return catalog_history(spark, data_dir).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        estimate("product_id").alias("approx_products"),
        estimate("style_id").alias("approx_styles"),
    )


PRICE_OUTLIERS_SQL = _DISTINCT + """
, p AS (SELECT * FROM d WHERE product_price IS NOT NULL)
, m AS (SELECT scrapy_datetime, product_category, fit,
               quantile_cont(product_price, 0.5) AS group_median
        FROM p GROUP BY 1, 2, 3)
SELECT p.product_id, p.scrapy_datetime, p.product_category, p.fit, p.product_price,
       m.group_median, p.product_price / m.group_median AS ratio
FROM p JOIN m ON p.scrapy_datetime = m.scrapy_datetime
  AND p.product_category IS NOT DISTINCT FROM m.product_category
  AND p.fit IS NOT DISTINCT FROM m.fit
WHERE p.product_price > 2 * m.group_median OR p.product_price < 0.5 * m.group_median
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles priced above twice or below half their group's median; the ratio
    is null where that median is zero.

    Group medians are aggregated first (one row per snapshot, category and
    fit), then joined back with null-safe keys; AQE broadcasts that side only
    when its measured size is small, and splits skewed groups otherwise.
    """
    cols = ["product_id", "scrapy_datetime", "product_category", "fit", "product_price"]
    rows = history(spark, data_dir, cols).filter(F.col("product_price").isNotNull())
    keys = ["scrapy_datetime", "product_category", "fit"]
    med = rows.groupBy(*keys).agg(F.median("product_price").alias("group_median"))
    m = med.select(*[F.col(k).alias(f"m_{k}") for k in keys], "group_median")
    cond = [rows[k].eqNullSafe(m[f"m_{k}"]) for k in keys]
    j = rows.join(m, cond, "inner")
    price = F.col("product_price")
    out = j.filter((price > 2 * F.col("group_median")) | (price < 0.5 * F.col("group_median")))
    return out.select("product_id", "scrapy_datetime", "product_category", "fit",
                      "product_price", "group_median",
                      F.try_divide(price, "group_median").alias("ratio"))


PRICE_INDEX_BY_CATEGORY_SQL = _DISTINCT + """
, p AS (SELECT product_category, product_id, date_trunc('month', scrapy_datetime) AS m,
               avg(product_price) AS price
        FROM d WHERE product_price > 0 GROUP BY 1, 2, 3),
  r AS (SELECT c.product_category, c.m, count(*) AS n_matched,
               exp(avg(ln(c.price / q.price))) AS ratio
        FROM p c JOIN p q ON q.product_id = c.product_id
          AND q.product_category IS NOT DISTINCT FROM c.product_category
          AND q.m = c.m - INTERVAL 1 MONTH
        GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS month, product_category, n_matched, ratio,
       100 * exp(sum(ln(ratio)) OVER (PARTITION BY product_category ORDER BY m
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         AS price_index
FROM r
"""


def price_index_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained month-over-month price index per category from matched articles.

    An article's monthly price is its mean price in the month; each month's
    ratio is the geometric mean of the price ratios of the articles listed in
    that month and the month before, so range changes do not move the index.
    The index chains the ratios (100 = the month before the first match). The
    window runs per category over its months only.
    """
    cols = ["product_category", "product_id", "scrapy_datetime", "product_price"]
    d = history(spark, data_dir, cols).filter(F.col("product_price") > 0)
    p = (d.groupBy("product_category", "product_id",
                   F.trunc("scrapy_datetime", "month").alias("m"))
         .agg(F.avg("product_price").alias("price")))
    q = p.select(F.col("product_category").alias("q_cat"), F.col("product_id").alias("q_id"),
                 F.add_months("m", 1).alias("q_next"), F.col("price").alias("q_price"))
    j = p.join(q, (p["product_id"] == q["q_id"]) & p["product_category"].eqNullSafe(q["q_cat"])
               & (p["m"] == q["q_next"]))
    r = j.groupBy("product_category", "m").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.exp(F.avg(F.ln(F.col("price") / F.col("q_price")))).alias("ratio"))
    w = (Window.partitionBy("product_category").orderBy("m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return r.select(F.date_format("m", "yyyy-MM").alias("month"), "product_category",
                    "n_matched", "ratio",
                    (F.lit(100.0) * F.exp(F.sum(F.ln("ratio")).over(w))).alias("price_index"))
