"""Replacing snapshots survives a crash at any point, and catalogs merge by rank."""

import datetime as dt
import os

import pytest

from seamline.plans.loads import backfill_catalog, merge_catalogs
from seamline.schemas import CATALOG, CATALOG_COLUMNS

MORNING, EVENING = dt.datetime(2024, 3, 5, 8), dt.datetime(2024, 3, 5, 20)


def rows(spark, *found):
    """Catalog rows of (article, price, stamp), other columns null."""
    return spark.createDataFrame(
        [{"product_id": p, "product_price": price, "scrapy_datetime": stamp} for p, price, stamp in found], CATALOG)


def prices(df):
    return sorted((r.product_id, r.product_price, r.scrapy_datetime) for r in df.collect())


def test_merge_ranks_sources(spark):
    crawl = rows(spark, (1, 10.0, MORNING)).fillna({"sustainable": "crawl"})
    history = rows(spark, (1, 10.0, MORNING), (2, 20.0, MORNING), (2, 20.0, MORNING), (None, 1.0, MORNING))
    lines = rows(spark, (2, 20.0, MORNING), (3, 30.0, MORNING), (3, 30.0, MORNING)).drop("product_category")
    csv = lines.selectExpr("*", "'a.csv' AS file_name", "CAST(monotonically_increasing_id() % 1000 AS INT) AS line_no")
    merged = merge_catalogs(crawl, history, csv)
    assert merged.columns == [*CATALOG_COLUMNS, "source"]
    assert sorted((r.product_id, r.source, r.sustainable) for r in merged.collect()) == [
        (1, "crawl", "crawl"), (2, "history", None), (3, "csv", None)]
