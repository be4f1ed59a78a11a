"""Range and raw-material analytics over the catalog history, and its changes
over time. ``*_SQL`` constants state the same results in plain SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seamline.functions.composition import FIBRES
from seamline.functions.text import has_text
from seamline.operators.sequence import with_previous
from seamline.plans.market import _DISTINCT, history
from seamline.schemas import CATALOG_COLUMNS
from seamline.sources.catalog_table import ROWS_PER_TASK
from seamline.sources.tables import catalog_history


def sorted_join(c: str, sep: str = ",") -> Column:
    """Distinct non-null values joined in ascending code-point order ('' if none).

    The set is bounded by the distinct values of the group (colour names)."""
    return F.array_join(F.array_sort(F.collect_set(c)), sep)


ASSORTMENT_SQL = _DISTINCT + """
SELECT fit, count(*) AS n_rows, count(DISTINCT style_id) AS n_styles,
       count(DISTINCT color_name) AS n_colors,
       coalesce(string_agg(DISTINCT color_name, ',' ORDER BY color_name), '') AS colors
FROM d GROUP BY fit
"""


def assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range per fit: styles, colours and the colour list."""
    cols = ["fit", "style_id", "color_name"]
    return history(spark, data_dir, cols).groupBy("fit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("style_id").alias("n_styles"),
        F.count_distinct("color_name").alias("n_colors"),
        sorted_join("color_name").alias("colors"),
    )


MATERIAL_REQUIREMENTS_SQL = _DISTINCT + """
, u AS (SELECT product_id, 'cotton' AS material, cotton AS share FROM d
        UNION ALL SELECT product_id, 'polyester', polyester FROM d
        UNION ALL SELECT product_id, 'elastane', elastane FROM d
        UNION ALL SELECT product_id, 'elasterell', elasterell FROM d)
SELECT material, count(share) AS n_rows, count(*) FILTER (WHERE share > 0) AS n_above_zero,
       count(DISTINCT product_id) FILTER (WHERE share > 0) AS n_products,
       avg(share) AS mean_share
FROM u GROUP BY material
"""


def material_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fibre: rows with a share, rows above zero, articles using it, mean share."""
    d = history(spark, data_dir, ["product_id"] + FIBRES)
    long = d.unpivot("product_id", FIBRES, "material", "share")
    return long.groupBy("material").agg(
        F.count("share").alias("n_rows"),
        F.count_if(F.col("share") > 0).alias("n_above_zero"),
        F.count_distinct(F.when(F.col("share") > 0, F.col("product_id"))).alias("n_products"),
        F.avg("share").alias("mean_share"),
    )


MATERIAL_BY_FIT_SQL = _DISTINCT + """
SELECT fit, count(*) AS n_rows, avg(cotton) AS cotton, avg(polyester) AS polyester,
       avg(elastane) AS elastane, avg(elasterell) AS elasterell
FROM d GROUP BY fit
"""


def material_by_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fibre mix per fit."""
    return history(spark, data_dir, ["fit"] + FIBRES).groupBy("fit").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(f).alias(f) for f in FIBRES])


COLOR_POPULARITY_SQL = _DISTINCT + """
, c AS (SELECT color_name, count(DISTINCT product_id) AS n_products, count(*) AS n_rows
        FROM d WHERE color_name IS NOT NULL GROUP BY color_name)
SELECT CAST(row_number() OVER (ORDER BY n_products DESC, color_name) AS INTEGER) AS rank,
       color_name, n_products, n_rows
FROM c ORDER BY n_products DESC, color_name LIMIT 10
"""


def color_popularity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` colours offered on the most articles (a top-k report)."""
    per = (history(spark, data_dir, ["color_name", "product_id"])
           .filter(F.col("color_name").isNotNull()).groupBy("color_name")
           .agg(F.count_distinct("product_id").alias("n_products"),
                F.count(F.lit(1)).alias("n_rows")))
    order = [F.col("n_products").desc(), F.col("color_name")]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "color_name", "n_products", "n_rows")


COLORS_PER_STYLE_SQL = """
SELECT style_id, min(product_name) AS product_name, count(DISTINCT color_id) AS n_color_ids,
       count(DISTINCT color_name) AS n_colors,
       coalesce(string_agg(DISTINCT color_name, ',' ORDER BY color_name), '') AS colors
FROM catalog_history GROUP BY style_id
"""


def colors_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour range of each style."""
    return catalog_history(spark, data_dir).groupBy("style_id").agg(
        F.min("product_name").alias("product_name"),
        F.count_distinct("color_id").alias("n_color_ids"),
        F.count_distinct("color_name").alias("n_colors"),
        sorted_join("color_name").alias("colors"),
    )


CATEGORY_ASSORTMENT_SQL = """
SELECT product_category, count(DISTINCT style_id) AS n_styles,
       count(DISTINCT product_id) AS n_products, count(DISTINCT color_name) AS n_colors,
       count(DISTINCT fit) AS n_fits
FROM catalog_history GROUP BY product_category
"""


def category_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range per product category: styles, articles, colours and fits."""
    return catalog_history(spark, data_dir).groupBy("product_category").agg(
        F.count_distinct("style_id").alias("n_styles"),
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct("color_name").alias("n_colors"),
        F.count_distinct("fit").alias("n_fits"),
    )


SUSTAINABLE_SHARE_SQL = _DISTINCT + """
, g AS (SELECT fit, count(DISTINCT product_id) AS n_products,
               count(DISTINCT product_id) FILTER (WHERE regexp_matches(sustainable, '\\S'))
                 AS n_sustainable
        FROM d GROUP BY fit)
SELECT fit, n_products, n_sustainable, n_sustainable / n_products AS share FROM g
"""


def sustainable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of articles per fit that declare more sustainable materials."""
    cols = ["fit", "product_id", "sustainable"]
    g = history(spark, data_dir, cols).groupBy("fit").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.count_distinct(F.when(has_text("sustainable"), F.col("product_id")))
        .alias("n_sustainable"))
    return g.withColumn("share", F.col("n_sustainable") / F.col("n_products"))


MODEL_SIZE_PROFILE_SQL = _DISTINCT + """
SELECT size_model, count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       avg(size_number) AS mean_height
FROM d WHERE size_model IS NOT NULL GROUP BY size_model
"""


def model_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes the models wear, with their mean height."""
    return (history(spark, data_dir, ["size_model", "product_id", "size_number"])
            .filter(F.col("size_model").isNotNull()).groupBy("size_model")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("product_id").alias("n_products"),
                 F.avg("size_number").alias("mean_height")))


NEW_STYLES_PER_MONTH_SQL = """
WITH s AS (SELECT style_id, strftime(min(scrapy_datetime), '%Y-%m') AS month
           FROM catalog_history GROUP BY style_id),
     p AS (SELECT product_id, strftime(min(scrapy_datetime), '%Y-%m') AS month
           FROM catalog_history GROUP BY product_id),
     sm AS (SELECT month, count(*) AS n_new_styles FROM s GROUP BY month),
     pm AS (SELECT month, count(*) AS n_new_products FROM p GROUP BY month)
SELECT sm.month, sm.n_new_styles, coalesce(pm.n_new_products, 0) AS n_new_products
FROM sm LEFT JOIN pm ON sm.month = pm.month
"""


def new_styles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Styles (and articles) entering the range each month, by first snapshot."""
    h = catalog_history(spark, data_dir)
    month = F.date_format(F.min("scrapy_datetime"), "yyyy-MM").alias("month")
    sm = (h.groupBy("style_id").agg(month).groupBy("month")
          .agg(F.count(F.lit(1)).alias("n_new_styles")))
    pm = (h.groupBy("product_id").agg(month).groupBy("month")
          .agg(F.count(F.lit(1)).alias("n_new_products")))
    return sm.join(pm, "month", "left").select(
        "month", "n_new_styles",
        F.coalesce(F.col("n_new_products"), F.lit(0)).cast("long").alias("n_new_products"))


LATEST_CATALOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM catalog_history),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id
             ORDER BY scrapy_datetime DESC, product_price DESC NULLS LAST,
                      color_name ASC NULLS LAST) AS rn FROM d)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""


def latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's row from the most recent snapshot listing it.

    ``row_number() = 1`` is planned as a window group limit, which also runs
    before the shuffle, so each map task sends at most one row per article.
    """
    d = catalog_history(spark, data_dir)
    rest = [c for c in CATALOG_COLUMNS
            if c not in ("product_id", "scrapy_datetime", "product_price", "color_name")]
    w = Window.partitionBy("product_id").orderBy(
        F.col("scrapy_datetime").desc(), F.col("product_price").desc_nulls_last(),
        F.col("color_name").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest])
    return (d.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1)
            .select(*CATALOG_COLUMNS))


PRICE_CHANGES_SQL = """
WITH p AS (SELECT product_id, scrapy_datetime, max(product_price) AS price
           FROM catalog_history WHERE product_price IS NOT NULL GROUP BY 1, 2),
     l AS (SELECT *, lag(scrapy_datetime) OVER w AS prev_datetime,
                  lag(price) OVER w AS prev_price
           FROM p WINDOW w AS (PARTITION BY product_id ORDER BY scrapy_datetime))
SELECT product_id, scrapy_datetime, prev_datetime, prev_price, price,
       price - prev_price AS change
FROM l WHERE prev_datetime IS NOT NULL AND price <> prev_price
"""


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each time an article's price differs from the previous snapshot listing it.

    Prices are first reduced to one per article and snapshot, so the window
    over an article holds one row per snapshot it appears in.
    """
    p = (catalog_history(spark, data_dir).filter(F.col("product_price").isNotNull())
         .groupBy("product_id", "scrapy_datetime").agg(F.max("product_price").alias("price")))
    w = Window.partitionBy("product_id").orderBy("scrapy_datetime")
    l = p.select("product_id", "scrapy_datetime",
                 F.lag("scrapy_datetime").over(w).alias("prev_datetime"),
                 F.lag("price").over(w).alias("prev_price"), "price")
    return (l.filter(F.col("prev_datetime").isNotNull() & (F.col("price") != F.col("prev_price")))
            .withColumn("change", F.col("price") - F.col("prev_price")))


ASSORTMENT_CHANGES_SQL = """
WITH p AS (SELECT DISTINCT scrapy_datetime, product_id FROM catalog_history),
     s AS (SELECT scrapy_datetime, lag(scrapy_datetime) OVER (ORDER BY scrapy_datetime) AS prev
           FROM (SELECT DISTINCT scrapy_datetime FROM p)),
     n AS (SELECT scrapy_datetime, count(*) AS n FROM p GROUP BY 1),
     k AS (SELECT s.scrapy_datetime, count(q.product_id) AS kept
           FROM s JOIN p ON p.scrapy_datetime = s.scrapy_datetime
           LEFT JOIN p q ON q.product_id = p.product_id AND q.scrapy_datetime = s.prev
           GROUP BY 1)
SELECT s.scrapy_datetime, s.prev AS prev_datetime, n.n AS n_products,
       n.n - k.kept AS n_added, np.n - k.kept AS n_removed
FROM s JOIN n ON n.scrapy_datetime = s.scrapy_datetime
JOIN n np ON np.scrapy_datetime = s.prev
JOIN k ON k.scrapy_datetime = s.scrapy_datetime
"""


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles added and dropped between consecutive snapshots.

    With K the articles present in both a snapshot and the one before it,
    added = |S| - K and removed = |S_prev| - K. An article counts for K if the last
    snapshot that listed it is the one before. So its rows meet in one task, and the number of
    tasks follows that of the rows: Spark would choose it by their compressed size, which is
    a small fraction of what they take in memory.
    """
    rows = catalog_history(spark, data_dir).select("scrapy_datetime", "product_id")
    p = rows.repartition(1 + rows.count() // ROWS_PER_TASK, "product_id").distinct()
    last = F.lag("scrapy_datetime").over(Window.partitionBy("product_id").orderBy("scrapy_datetime"))
    listed = (p.withColumn("last_datetime", F.when(F.col("product_id").isNotNull(), last))
              .groupBy("scrapy_datetime", "last_datetime").agg(F.count(F.lit(1)).alias("n")))
    seq = with_previous(rows.select("scrapy_datetime").distinct(), "scrapy_datetime", "prev_datetime")
    sizes = (listed.join(seq.filter(F.col("prev_datetime").isNotNull()), "scrapy_datetime")
             .groupBy("scrapy_datetime", "prev_datetime")
             .agg(F.sum("n").alias("n_products"),
                  F.sum(F.when(F.col("last_datetime") == F.col("prev_datetime"), F.col("n")).otherwise(0)).alias("kept")))
    prev_sizes = listed.groupBy(F.col("scrapy_datetime").alias("prev_datetime")).agg(F.sum("n").alias("n_prev"))
    return sizes.join(prev_sizes, "prev_datetime").select(
        "scrapy_datetime", "prev_datetime", "n_products",
        (F.col("n_products") - F.col("kept")).alias("n_added"),
        (F.col("n_prev") - F.col("kept")).alias("n_removed"))


FIT_SHARE_BY_CATEGORY_SQL = _DISTINCT + """
, f AS (SELECT scrapy_datetime, product_category, fit, count(DISTINCT product_id) AS n_products
        FROM d GROUP BY 1, 2, 3),
  c AS (SELECT scrapy_datetime, product_category, count(DISTINCT product_id) AS n_category
        FROM d GROUP BY 1, 2)
SELECT f.scrapy_datetime, f.product_category, f.fit, f.n_products, c.n_category,
       f.n_products / c.n_category AS share
FROM f JOIN c ON f.scrapy_datetime = c.scrapy_datetime
  AND f.product_category IS NOT DISTINCT FROM c.product_category
"""


def fit_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and category, each fit's share of the category's articles,
    to follow how the range shifts between types over time."""
    d = history(spark, data_dir, ["scrapy_datetime", "product_category", "fit", "product_id"])
    keys = ["scrapy_datetime", "product_category"]
    per_fit = d.groupBy(*keys, "fit").agg(F.count_distinct("product_id").alias("n_products"))
    per_cat = d.groupBy(*keys).agg(F.count_distinct("product_id").alias("n_category"))
    c = per_cat.select(*[F.col(k).alias(f"c_{k}") for k in keys], "n_category")
    j = per_fit.join(c, [per_fit[k].eqNullSafe(c[f"c_{k}"]) for k in keys])
    return j.select(*keys, "fit", "n_products", "n_category",
                    (F.col("n_products") / F.col("n_category")).alias("share"))


ARTICLE_VERSIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY product_id, scrapy_datetime
             ORDER BY product_price DESC NULLS LAST, color_name NULLS LAST, product_name NULLS LAST,
                      fit NULLS LAST, style_id NULLS LAST, color_id NULLS LAST) AS rn FROM catalog_history),
     s AS (SELECT *, (product_name, color_name, fit, product_price, product_category) AS now FROM r WHERE rn = 1),
     c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND now IS NOT DISTINCT FROM lag(now) OVER w
                          THEN 0 ELSE 1 END AS changed
           FROM s WINDOW w AS (PARTITION BY product_id ORDER BY scrapy_datetime)),
     v AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY product_id ORDER BY scrapy_datetime) AS INT) AS version
           FROM c)
SELECT product_id, version, min(scrapy_datetime) AS valid_from,
       lead(min(scrapy_datetime)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       count(*) AS n_snapshots, product_name, color_name, fit, product_price, product_category
FROM v GROUP BY product_id, version, product_name, color_name, fit, product_price, product_category
"""

VERSIONED = ["product_name", "color_name", "fit", "product_price", "product_category"]


def _first_of_ties() -> list[Column]:
    """Which of several rows of one article and snapshot counts."""
    return [F.col("product_price").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in ("color_name", "product_name", "fit", "style_id", "color_id",
                                                  "product_category")]]


def current_articles(catalog: DataFrame) -> DataFrame:
    """The row of each article in the last snapshot that lists it."""
    last = Window.partitionBy("product_id").orderBy(F.col("scrapy_datetime").desc(), *_first_of_ties())
    return catalog.withColumn("n", F.row_number().over(last)).filter(F.col("n") == 1).drop("n")


def versions(catalog: DataFrame) -> DataFrame:
    """The periods in which an article's name, colour, fit, price and category stayed the
    same, for lookups as of a moment. A snapshot that omits the article ends no period.

    The windows over an article hold one row per snapshot."""
    one = Window.partitionBy("product_id", "scrapy_datetime").orderBy(*_first_of_ties())
    rows = catalog.withColumn("n", F.row_number().over(one)).filter(F.col("n") == 1)
    in_time = Window.partitionBy("product_id").orderBy("scrapy_datetime")
    now = F.struct(*VERSIONED)
    changed = F.when(now.eqNullSafe(F.lag(now).over(in_time)), 0).otherwise(1)
    periods = (rows.withColumn("changed", changed)
               .withColumn("version", F.sum("changed").over(in_time).cast("int"))
               .groupBy("product_id", "version", *VERSIONED)
               .agg(F.min("scrapy_datetime").alias("valid_from"), F.count(F.lit(1)).alias("n_snapshots")))
    until = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("version"))
    return periods.select("product_id", "version", "valid_from", until.alias("valid_to"), "n_snapshots", *VERSIONED)


def article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged values of every article in the catalog history."""
    return versions(catalog_history(spark, data_dir))
