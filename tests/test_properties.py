"""Properties of the cleaning: results do not depend on partitioning or input
order, and the article-code identity holds on every cleaned row."""

from __future__ import annotations

from pyspark.sql import functions as F

from seamline.plans.cleaning import clean_catalog
from seamline.plans import market
from seamline.sources.tables import catalog_history, detail_rows


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_independent_of_partitioning(spark, sf_tiny):
    raw = detail_rows(spark, sf_tiny)
    base = _bag(clean_catalog(raw))
    shuffled = raw.repartition(5, F.rand(7)).orderBy(F.rand(3))
    assert _bag(clean_catalog(shuffled)) == base
    assert _bag(clean_catalog(raw.coalesce(1), "positional")) == base


def test_code_identity_on_clean_rows(spark, sf_tiny):
    out = clean_catalog(detail_rows(spark, sf_tiny))
    bad = out.filter(F.col("style_id").isNotNull() & F.col("color_id").isNotNull()
                     & (F.col("product_id") != F.col("style_id") * 1000 + F.col("color_id")))
    assert bad.count() == 0


def test_history_dedup_matches_full_distinct(spark, sf_tiny):
    cols = ["product_category", "fit", "product_id", "product_price"]
    narrow = _bag(market.history(spark, sf_tiny, cols))
    full = _bag(catalog_history(spark, sf_tiny).distinct().select(*cols))
    assert narrow == full
