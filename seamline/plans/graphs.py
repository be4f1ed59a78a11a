"""Graphs of the crawl: colour-variant families and crawl depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions import text as T
from seamline.operators.graph import bfs_depth, connected_components
from seamline.plans.crawl import run_seeds
from seamline.session import checkpoint_dir
from seamline.sources.page_index import latest, update_index
from seamline.sources.pages import PRODUCT_PREFIX, is_ok, parse_pages
from seamline.sources.tables import crawl_pages

PRODUCT_URL_CODE = r"/productpage\.([^/?#]+)\.html$"


def swatch_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)``: a product page's code and each non-null swatch code on it,
    over the successful fetches of all runs."""
    pages = crawl_pages(spark, data_dir).filter(is_ok())
    pages = pages.withColumn("code", F.regexp_extract("url", PRODUCT_URL_CODE, 1)).filter(
        F.col("code") != "")
    parsed = parse_pages(pages, ["code"])
    e = parsed.select(F.col("code").alias("src"),
                      F.explode("page.swatches.product_id").alias("dst"))
    return e.filter(F.col("dst").isNotNull())


def variant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article codes linked through colour swatches, grouped into families.

    ``component_id`` is the smallest code of the family; ``same_style`` tells
    whether every code of the family shares its style prefix."""
    comps = connected_components(swatch_edges(spark, data_dir))
    style = F.expr("substring(node, 1, greatest(char_length(node) - 3, 0))")
    stats = comps.groupBy("component").agg(
        F.count(F.lit(1)).alias("component_size"),
        (F.count_distinct(style) == 1).alias("same_style"))
    return comps.join(stats, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"),
        "component_size", "same_style")


def crawl_edges(index: DataFrame, seeds: DataFrame, prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Links a crawl follows from each stored page: the landing total to the
    full listing, listing cards and swatches to product pages."""
    totals = latest(index, "total_text").filter(F.col("total_text").isNotNull())
    total = (totals.join(seeds, totals["run_id"] == seeds["r_run_id"])
             .select("run_id", F.col("url").alias("src"),
                     T.listing_url("seed_url", F.col("total_text")).alias("dst")))
    cards = latest(index, "cards").select("run_id", F.col("url").alias("src"), F.explode("cards.product_id").alias("code"))
    swatches = latest(index, "variants").select("run_id", F.col("url").alias("src"),
                                                F.explode("variants.product_id").alias("code"))
    products = (cards.unionByName(swatches).filter(F.col("code").isNotNull())
                .select("run_id", "src", T.product_url(prefix, "code").alias("dst")))
    return total.unionByName(products)


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, each URL reached from the seed, its fewest hops and whether the
    run stored it."""
    checkpoint_dir(spark)
    index = update_index(spark, data_dir)
    seeds = run_seeds(spark, data_dir)
    starts = seeds.select(F.col("r_run_id").alias("run_id"), F.col("seed_url").alias("url"))
    reached = bfs_depth(starts, crawl_edges(index, seeds), ["run_id"])
    stored = latest(index).withColumn("stored", F.lit(True))
    return reached.join(stored, ["run_id", "url"], "left").select(
        "run_id", "url", F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"))
