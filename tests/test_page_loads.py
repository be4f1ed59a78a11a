"""The page index and the scheduled load: however pages are spread over starts, and wherever
one is broken off, the result is that of a single load of everything."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seamline.plans import crawl, loads
from seamline.schemas import CRAWL_PAGES
from seamline.sources.pages import without_superseded
from seamline.sources.tables import crawl_pages
from tests import pages_fixture as P


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def deliver(spark, folder, rows):
    """Another file of pages in ``folder``."""
    spark.createDataFrame(rows, CRAWL_PAGES).coalesce(1).write.mode("append").parquet(os.path.join(folder, "crawl_pages.parquet"))


@pytest.fixture()
def arriving(spark, workdir):
    """A folder with the runs of the hand-made crawl, but none of its pages yet."""
    whole = P.write_tables(spark, os.path.join(workdir, "whole"))
    spark.read.parquet(f"{whole}/crawl_runs.parquet").write.parquet(f"{workdir}/arriving/crawl_runs.parquet")
    return os.path.join(workdir, "arriving")


def test_superseded_fetches(spark):
    # Made-up fetches: URL a succeeds twice, then fails; b's second one has no body.
    at = dt.datetime(2024, 1, 1)
    rows = [(1, 1, "a", None, 200, at, "x"), (2, 1, "a", None, 200, at, "y"), (3, 1, "a", None, 503, at + dt.timedelta(1), None),
            (4, 1, "b", None, 200, at, "x"), (5, 1, "b", None, 200, at + dt.timedelta(1), None), (6, 2, "a", None, 200, at, "x")]
    kept = without_superseded(spark.createDataFrame(rows, CRAWL_PAGES))
    assert sorted(r.page_id for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert without_superseded(spark.createDataFrame(rows[5:], CRAWL_PAGES)).count() == 1
