"""Catalog-history analytics against their SQL statements, on the sf0.01 tables
and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime
import os
import re

import pytest

from seamline.plans import assortment as A
from seamline.plans import checks as C
from seamline.plans import design as D
from seamline.plans import market as M

from tests.compare import assert_same

CASES = [
    (M.median_price, M.MEDIAN_PRICE_SQL),
    (M.median_price_by_category_type, M.MEDIAN_PRICE_BY_CATEGORY_TYPE_SQL),
    (M.median_price_by_fit_name, M.MEDIAN_PRICE_BY_FIT_NAME_SQL),
    (M.price_histogram, M.PRICE_HISTOGRAM_SQL),
    (M.style_price_spread, M.STYLE_PRICE_SPREAD_SQL),
    (M.snapshot_summary, M.SNAPSHOT_SUMMARY_SQL),
    (M.monthly_median_price, M.MONTHLY_MEDIAN_PRICE_SQL),
    (M.median_price_rollup, M.MEDIAN_PRICE_ROLLUP_SQL),
    (M.price_outliers, M.PRICE_OUTLIERS_SQL),
    (M.price_index_by_category, M.PRICE_INDEX_BY_CATEGORY_SQL),
    (A.assortment, A.ASSORTMENT_SQL),
    (A.material_requirements, A.MATERIAL_REQUIREMENTS_SQL),
    (A.material_by_fit, A.MATERIAL_BY_FIT_SQL),
    (A.color_popularity, A.COLOR_POPULARITY_SQL),
    (A.colors_per_style, A.COLORS_PER_STYLE_SQL),
    (A.category_assortment, A.CATEGORY_ASSORTMENT_SQL),
    (A.sustainable_share, A.SUSTAINABLE_SHARE_SQL),
    (A.model_size_profile, A.MODEL_SIZE_PROFILE_SQL),
    (A.new_styles_per_month, A.NEW_STYLES_PER_MONTH_SQL),
    (A.latest_catalog, A.LATEST_CATALOG_SQL),
    (A.price_changes, A.PRICE_CHANGES_SQL),
    (A.assortment_changes, A.ASSORTMENT_CHANGES_SQL),
    (A.fit_share_by_category, A.FIT_SHARE_BY_CATEGORY_SQL),
    (A.article_versions, A.ARTICLE_VERSIONS_SQL),
    (D.bill_of_materials, D.BILL_OF_MATERIALS_SQL),
    (C.key_identity_check, C.KEY_IDENTITY_CHECK_SQL),
    (C.duplicate_appends, C.DUPLICATE_APPENDS_SQL),
    (C.composition_sum_check, C.COMPOSITION_SUM_CHECK_SQL),
    (C.table_shape, C.TABLE_SHAPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_tasks_of_assortment_changes_follow_the_rows(spark, tmp_path, monkeypatch):
    """A task holds a bounded number of rows, and what it holds does not change the result."""
    monkeypatch.setattr(A, "ROWS_PER_TASK", 4)
    days = [datetime.datetime(2024, 3, day) for day in (1, 2, 5)]
    listed = [(days[0], 1), (days[0], 2), (days[0], 3), (days[1], 2), (days[1], 2), (days[1], 4), (days[2], 1), (days[2], 2), (days[2], 5)]
    spark.createDataFrame(listed, "scrapy_datetime timestamp_ntz, product_id long").write.parquet(f"{tmp_path}/catalog_history.parquet")
    changes = A.assortment_changes(spark, str(tmp_path))
    assert sorted(map(tuple, changes.collect())) == [(days[1], days[0], 2, 1, 2), (days[2], days[1], 3, 2, 1)]
    plan = changes._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[product_id#\d+L\], 3", plan)
