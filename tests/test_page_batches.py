"""What is parsed from many pages is handed on in small batches."""

from __future__ import annotations

import pyarrow as pa

from seamline.functions import html as H
from seamline.schemas import TABLE_SCHEMAS
from seamline.sources.pages import parse_pages

PAGES = 100


def _batch(**more):
    return pa.RecordBatch.from_pydict({"page_id": list(range(PAGES)), "html": ["<h1>Jeans</h1>"] * PAGES, **more})


def _handed_on_in_parts(batches):
    batches = list(batches)
    assert [i for b in batches for i in b["page_id"].to_pylist()] == list(range(PAGES))
    assert max(b.num_rows for b in batches) < PAGES / 2


def test_category_pages():
    _handed_on_in_parts(H.layout_batches([_batch(layout=[None] * PAGES)], ["page_id"]))


def test_crawl_pages():
    _handed_on_in_parts(H.page_batches([_batch()], ["page_id"], with_text=False))
    _handed_on_in_parts(H.select_batches([_batch()], "h1", None, None))


def test_crawl_pages_reach_python_in_small_batches(spark, capsys):
    """As for category pages, also if several fields of a page are read."""
    parsed = parse_pages(spark.createDataFrame([], TABLE_SCHEMAS["crawl_pages"]), ["page_id"])
    parsed.filter("page.has_headline").select("page_id", "page.headline", "page.price_text").explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan
