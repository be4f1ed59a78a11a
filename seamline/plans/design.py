"""Planning a range of one's own: the materials of a design, the price it can ask, and the
colours to start with."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seamline.functions import text as T
from seamline.functions.composition import FIBRES
from seamline.plans.assortment import current_articles
from seamline.plans.market import history
from seamline.session import checkpoint_dir
from seamline.sources.tables import catalog_history, detail_rows

MATERIAL = r"^\s*(\S.*?)\s+(\d+(?:\.\d+)?)%\s*$"
SAME_MATERIAL = {"elasterell-p": "elasterell", "recycled cotton": "cotton"}

BILL_OF_MATERIALS_SQL = r"""
WITH r AS (
  SELECT CAST(product_id AS BIGINT) AS product_id, lower(replace(fit, ' ', '_')) AS fit, composition_raw,
         scrapy_datetime = max(scrapy_datetime) OVER (PARTITION BY CAST(product_id AS BIGINT)) AS latest
  FROM detail_rows WHERE regexp_full_match(product_id, '[0-9]+')),
lines AS (
  SELECT DISTINCT product_id, fit, composition_raw, strpos(composition_raw, ': ') AS colon
  FROM r WHERE latest AND composition_raw IS NOT NULL),
tokens AS (
  SELECT product_id, fit, composition_raw,
         CASE WHEN colon > 0 THEN lower(composition_raw[:colon - 1]) ELSE 'shell' END AS part,
         unnest(string_split(CASE WHEN colon > 0 THEN composition_raw[colon + 2:] ELSE composition_raw END, ',')) AS token
  FROM lines),
m AS (
  SELECT product_id, fit, part, composition_raw,
         lower(regexp_extract(token, '^\s*(\S.*?)\s+(\d+(\.\d+)?)%\s*$', 1)) AS name,
         CAST(regexp_extract(token, '^\s*(\S.*?)\s+(\d+(\.\d+)?)%\s*$', 2) AS DOUBLE) / 100 AS share
  FROM tokens WHERE regexp_matches(token, '^\s*(\S.*?)\s+(\d+(\.\d+)?)%\s*$')),
n AS (SELECT fit, part, count(DISTINCT (product_id, composition_raw)) AS n_lines FROM m GROUP BY fit, part)
SELECT m.fit, m.part,
       CASE name WHEN 'elasterell-p' THEN 'elasterell' WHEN 'recycled cotton' THEN 'cotton' ELSE name END AS material,
       count(DISTINCT product_id) AS n_articles, sum(share) / any_value(n_lines) AS mean_share
FROM m JOIN n ON m.fit IS NOT DISTINCT FROM n.fit AND m.part = n.part
GROUP BY 1, 2, 3
"""


def materials_by_part(raw: DataFrame) -> DataFrame:
    """Per fit, garment part and material: the articles that use it and its mean share.

    Each article counts as last scraped. Raw rows are first reduced to the different
    lines of an article, so a promoted article is as small as any other."""
    stamp = F.max(T.parse_stamp("scrapy_datetime")).alias("stamp")
    lines = (raw.filter(T.is_digits("product_id"))
             .groupBy(F.col("product_id").try_cast("long").alias("product_id"),
                      T.normalize_fit("fit").alias("fit"), "composition_raw").agg(stamp))
    newest = F.max("stamp").over(Window.partitionBy("product_id"))
    lines = (lines.withColumn("newest", newest).filter(F.col("stamp").eqNullSafe(F.col("newest")))
             .filter(F.col("composition_raw").isNotNull()))
    labelled = F.col("composition_raw").contains(": ")
    part = F.when(labelled, F.lower(F.substring_index("composition_raw", ": ", 1))).otherwise("shell")
    body = F.when(labelled, F.expr("substr(composition_raw, instr(composition_raw, ': ') + 2)")).otherwise(
        F.col("composition_raw"))

    def material(token):
        name = F.lower(F.regexp_extract(token, MATERIAL, 1))
        for other, usual in SAME_MATERIAL.items():
            name = F.when(name == other, usual).otherwise(name)
        return F.struct(name.alias("material"),
                        (F.regexp_extract(token, MATERIAL, 2).try_cast("double") / 100).alias("share"))

    found = F.transform(F.filter(F.split(body, ","), lambda t: t.rlike(MATERIAL)), material)
    # One more entry without a name counts the line itself.
    line = F.array(F.struct(F.lit(None).cast("string").alias("material"), F.lit(1.0).alias("share")))
    entries = (lines.select("product_id", "fit", part.alias("part"), found.alias("found"))
               .filter(F.size("found") > 0)
               .select("product_id", "fit", "part", F.inline(F.concat("found", line))))
    totals = entries.groupBy("fit", "part", "material").agg(
        F.count_distinct("product_id").alias("n_articles"), F.sum("share").alias("total"))
    n_lines = F.max(F.when(F.col("material").isNull(), F.col("total"))).over(Window.partitionBy("fit", "part"))
    return (totals.withColumn("n_lines", n_lines).filter(F.col("material").isNotNull())
            .select("fit", "part", "material", "n_articles", (F.col("total") / F.col("n_lines")).alias("mean_share")))


def bill_of_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw materials that each type of jeans needs, by garment part."""
    return materials_by_part(detail_rows(spark, data_dir))


def fitted_prices(rows: DataFrame) -> DataFrame:
    """Mean and fitted price of each combination of category, fit and fibre shares.

    The price is a least-squares sum of a constant, an effect of the category, one of the
    fit, and a linear effect of each fibre. Spark sums the products of all pairs of terms;
    the equations left to solve are as many as there are categories and fits. Combinations
    with a null share have no fitted price, and rows without a price do not take part."""
    design = ["product_category", "fit", *FIBRES]
    price = F.col("product_price")
    cells = rows.groupBy(*design).agg(F.count(F.lit(1)).alias("n_rows"), F.count(price).alias("n_priced"),
                                      F.sum(price).alias("total"), F.avg(price).alias("mean_price"))

    def term(kind: str, value, amount):
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"),
                        amount.cast("double").alias("amount"))

    none, one = F.lit(None), F.lit(1.0)
    terms = F.array(term("constant", none, one), term("category", F.col("product_category"), one),
                    term("fit", F.col("fit"), one), *[term(f, none, F.col(f)) for f in FIBRES])
    whole = cells.filter(F.col("n_priced") > 0).dropna(subset=FIBRES).select("n_priced", "total", terms.alias("terms"))
    left = whole.select("*", F.explode("terms").alias("a"))
    target = F.struct(F.lit("price").alias("kind"), none.cast("string").alias("value"),
                      (F.col("total") / F.col("n_priced")).alias("amount"))
    pairs = left.select("n_priced", "a", F.explode(F.concat("terms", F.array(target))).alias("b"))
    sums = pairs.groupBy("a.kind", "a.value", F.col("b.kind").alias("kind_b"), F.col("b.value").alias("value_b")).agg(
        F.sum(F.col("n_priced") * F.col("a.amount") * F.col("b.amount")).alias("total")).collect()

    places = {key: i for i, key in enumerate(dict.fromkeys((s.kind, s.value) for s in sums))}
    products, prices = np.zeros((len(places), len(places))), np.zeros(len(places))
    for s in sums:
        if s.kind_b == "price":
            prices[places[s.kind, s.value]] = s.total
        else:
            products[places[s.kind, s.value], places[s.kind_b, s.value_b]] = s.total
    # Terms of equal size keep the equations well conditioned.
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
    effects = np.linalg.lstsq(products / np.outer(scale, scale), prices / scale, rcond=1e-11)[0] / scale
    effect = {key: float(effects[i]) for key, i in places.items()}

    fitted = F.lit(effect.get(("constant", None)))
    for fibre in FIBRES:
        fitted = fitted + F.lit(effect.get((fibre, None))) * F.col(fibre)
    for kind, column in (("category", "product_category"), ("fit", "fit")):
        table = rows.sparkSession.createDataFrame(
            [(value, e) for (k, value), e in effect.items() if k == kind], f"{kind}_value string, {kind}_effect double")
        cells = cells.join(table, F.col(column).eqNullSafe(F.col(f"{kind}_value")), "left")
        fitted = fitted + F.col(f"{kind}_effect")
    return cells.select(*design, "n_rows", "mean_price", fitted.alias("suggested_price"))


def price_for_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested price of a design, from what competitors charged over the whole history."""
    return fitted_prices(history(spark, data_dir, ["product_category", "fit", *FIBRES, "product_price"]))


def color_steps(catalog: DataFrame) -> DataFrame:
    """Per fit, the order of adding colours that each time meets the most styles on offer
    that have none of the colours chosen before.

    Styles with the same colours are counted together. Each step is a distributed count for
    all fits at once, so there are as many jobs as the longest list has colours."""
    checkpoint_dir(catalog.sparkSession)
    left = (current_articles(catalog).filter(F.col("color_name").isNotNull())
            .groupBy("fit", "style_id").agg(F.array_sort(F.collect_set("color_name")).alias("colors"))
            .groupBy("fit", "colors").agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    steps = []
    for step in count(1):
        offered = left.select("fit", "n", F.explode("colors").alias("color_name")).groupBy("fit", "color_name").agg(F.sum("n").alias("met"))
        best = F.min(F.struct((-F.col("met")).alias("minus_met"), "color_name"))
        steps.append(offered.groupBy("fit").agg(best.alias("best")).select(
            "fit", F.lit(step).alias("step"), F.col("best.color_name").alias("color_name"), (-F.col("best.minus_met")).alias("n_new"))
            .checkpoint())
        if steps[-1].isEmpty():
            break
        chosen = steps[-1].select(F.col("fit").alias("chosen_fit"), "color_name")
        left = (left.join(chosen, F.col("fit").eqNullSafe(F.col("chosen_fit")) & ~F.array_contains("colors", F.col("color_name")))
                .select("fit", "colors", "n").checkpoint())
    of_fit = Window.partitionBy("fit")
    share = F.sum("n_new").over(of_fit.orderBy("step")) / F.sum("n_new").over(of_fit)
    return reduce(DataFrame.union, steps).withColumn("share_met", share)


def launch_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which colours a first range should have, and how many, per type of jeans."""
    return color_steps(catalog_history(spark, data_dir))
