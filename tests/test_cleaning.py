"""Cleaning of raw detail rows against its SQL statement, on the sf0.01 and odd
tables, plus hand-made composition cases."""

from __future__ import annotations

import os

import pytest

from seamline.plans import cleaning as CL

from tests.compare import assert_same

CASES = [
    (CL.clean_catalog_job, CL.CLEAN_CATALOG_SQL),
    (CL.clean_catalog_named_job, CL.CLEAN_CATALOG_NAMED_SQL),
    (CL.parse_compositions, CL.PARSE_COMPOSITIONS_SQL),
    (CL.fibre_tokens, CL.FIBRE_TOKENS_SQL),
    (CL.count_distinct_products, CL.COUNT_DISTINCT_PRODUCTS_SQL),
    (CL.late_arrivals, CL.LATE_ARRIVALS_SQL),
    (CL.most_listed_articles, CL.MOST_LISTED_ARTICLES_SQL),
    (CL.preview, CL.PREVIEW_SQL),
    (CL.quarantine_detail_rows, CL.QUARANTINE_DETAIL_ROWS_SQL),
    (CL.run_clean_stats, CL.RUN_CLEAN_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
