"""Market comparison, materials and suggested prices on small made-up tables, against
expected rows written out by hand."""

import datetime as dt

import pytest

from seamline.plans import design
from seamline.plans.assortment import versions
from seamline.schemas import CATALOG, DETAIL_ROWS

DAY = [dt.datetime(2024, 1, d) for d in range(1, 10)]


def table(spark, schema, *rows):
    return spark.createDataFrame([{**dict.fromkeys(schema.names), **row} for row in rows], schema)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_materials_by_part(spark):
    def line(article, text, stamp="2024-01-02 00:00:00", fit="Slim fit"):
        return dict(product_id=article, composition_raw=text, scrapy_datetime=stamp, fit=fit)

    raw = table(spark, DETAIL_ROWS,
                line("001", "Shell: Polyester 60%, Recycled cotton 30%, Cotton 10%"),
                line("001", "Shell: Polyester 60%, Recycled cotton 30%, Cotton 10%"),
                line("001", "Wool 100%", stamp="2024-01-01 00:00:00"),
                line("2", "Cotton 99.5%, Elasterell-P 0.5%"), line("2", "Pocket: unknown"), line("2", None),
                line("x", "Cotton 100%"), line(None, "Cotton 100%"), line("3", "Pocket: Cotton 100%", fit=None))
    assert bag(design.materials_by_part(raw)) == [
        ("slim_fit", "shell", "cotton", 2, pytest.approx(0.6975)), ("slim_fit", "shell", "elasterell", 1, 0.0025),
        ("slim_fit", "shell", "polyester", 1, 0.3), (None, "pocket", "cotton", 1, 1.0)]


def test_fitted_prices(spark):
    def row(category, fit, price, cotton=1.0):
        return dict(product_category=category, fit=fit, product_price=price, cotton=cotton, polyester=1 - cotton,
                    elastane=0.0, elasterell=0.0)

    # Prices that are an exact sum of effects, but for two that differ within one combination.
    rows = table(spark, CATALOG, row("a", "x", 10.0), row("a", None, 12.0), row("b", "x", 20.0), row(None, "x", 5.0),
                 row("b", None, 21.0), row("b", None, 23.0), row("a", "x", 14.0, cotton=0.5))
    got = {(r.product_category, r.fit, r.cotton): (r.n_rows, r.mean_price, round(r.suggested_price, 9))
           for r in design.fitted_prices(rows).collect()}
    assert got == {("a", "x", 1.0): (1, 10.0, 10.0), ("a", None, 1.0): (1, 12.0, 12.0), ("b", "x", 1.0): (1, 20.0, 20.0),
                   (None, "x", 1.0): (1, 5.0, 5.0), ("b", None, 1.0): (2, 22.0, 22.0), ("a", "x", 0.5): (1, 14.0, 14.0)}
    assert design.fitted_prices(rows.limit(0)).count() == 0


def test_versions(spark):
    def row(day, price, color="blue"):
        return dict(product_id=1, scrapy_datetime=DAY[day], product_price=price, color_name=color)

    catalog = table(spark, CATALOG, row(0, 10.0), row(0, 10.0), row(0, 9.0), row(2, 10.0), row(3, 10.0, None),
                    row(4, 10.0, None), row(6, 10.0))
    assert bag(versions(catalog).select("version", "valid_from", "valid_to", "n_snapshots", "color_name")) == [
        (1, DAY[0], DAY[3], 2, "blue"), (2, DAY[3], DAY[6], 2, None), (3, DAY[6], None, 1, "blue")]
