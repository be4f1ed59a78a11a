"""Stored crawl pages: successful fetches, those replaced by later ones, and the
HTML pass.

The HTML pass runs in Python, in the scan's own tasks: every page is parsed
once, all selectors are evaluated in that parse, and ``html`` is replaced by a
compact ``page`` struct before any shuffle, so page bodies never cross the
network. Parallelism comes from the file splits of the pages table.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from seamline.functions import html as H
from seamline.schemas import PARSED_PAGE
from seamline.session import checkpoint_dir

# The HTML helper only needs the standard library and pyarrow; shipping it by
# value lets executors run it without installing this package.
cloudpickle.register_pickle_by_value(H)

# Product pages live at PRODUCT_PREFIX + article code + '.html'.
PRODUCT_PREFIX = "https://www.shop-example.test/en_us/productpage."
# Up to so many pages' ids are sent to every task; more are joined.
SENT_IDS = 1_000_000


def is_ok():
    """A successful fetch: HTTP 200 with a stored body."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull()


def parse_pages(pages: DataFrame, keep: list[str], with_text: bool = False) -> DataFrame:
    """``keep`` columns plus ``page``, the struct of everything the jobs read
    from each page's HTML. Rows with null html get a null ``page``.

    Pages go to Python row by row, as their bodies would fill its memory in batches of thousands."""
    # A deterministic function might be called a second time, to filter by its result.
    page = F.udf(lambda html: H.extract_page(html, with_text), PARSED_PAGE, useArrow=False).asNondeterministic()
    return pages.select(*keep, page("html").alias("page"))


def select_elements(pages: DataFrame, tag: str, cls: str | None,
                    attr: str | None) -> DataFrame:
    """``(page_id, values)``: the values of the matching elements of each page."""
    schema = StructType([StructField("page_id", pages.schema["page_id"].dataType),
                         StructField("values", ArrayType(StringType()))])

    def run(batches):
        return H.select_batches(batches, tag, cls, attr)

    return pages.select("page_id", "html").mapInArrow(run, schema)


def without_superseded(pages: DataFrame) -> DataFrame:
    """``pages`` without the fetches that a later successful one of the same run and URL
    replaces (of equal times the one with the greatest page id stays).

    The few URLs fetched again are found from narrow columns; bodies are only looked at to
    tell which of these fetches succeeded."""
    checkpoint_dir(pages.sparkSession)
    repeated = (pages.filter(F.col("http_status") == 200).groupBy("run_id", "url")
                .agg(F.count("*").alias("n")).filter(F.col("n") > 1).checkpoint())
    n = repeated.agg(F.sum("n")).first()[0] or 0
    if n == 0:
        return pages
    sent = F.broadcast if n <= SENT_IDS else (lambda df: df)
    fetched = (pages.join(sent(repeated), ["run_id", "url"], "left_semi").filter(is_ok())
               .select("run_id", "url", "fetched_at", "page_id").checkpoint())
    last = F.max(F.struct("fetched_at", "page_id"))["page_id"]
    old = fetched.join(fetched.groupBy("run_id", "url").agg(last.alias("page_id")), "page_id", "left_anti").select("page_id")
    return pages.join(sent(old), "page_id", "left_anti")
