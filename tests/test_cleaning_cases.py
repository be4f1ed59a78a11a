"""Scalar parsing and composition cases on hand-made raw detail rows (all
values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seamline.functions import text as T
from seamline.plans.cleaning import clean_catalog
from seamline.schemas import DETAIL_ROWS


def test_scalars(spark):
    df = spark.createDataFrame(
        [("$ 24.50 $ 30.00", "\n\tLoose__Cargo Jeans ", "Ink blue/Worn-in", "Loose Fit",
          "Model is 185cm/6ft and wears 33/34", "2024-01-05 10:00:00"),
         ("$ 1,299.00", None, None, None, "Model is 185cm and wears M", "2024-02-30 10:00:00"),
         ("$ 5", "Slim  Jeans", "Black", "Slim fit", "One size", "2024-01-05")],
        "p string, n string, c string, f string, s string, t string")
    got = df.select(T.extract_price("p"), T.normalize_name("n"), T.normalize_color("c"),
                    T.normalize_fit("f"), T.size_number("s"), T.size_model("s"),
                    T.parse_stamp("t")).collect()
    assert [tuple(r) for r in got] == [
        ("24.50", "loose_cargo_jeans", "ink_blue_worn-in", "loose_fit", 185, "33/34",
         dt.datetime(2024, 1, 5, 10, 0)),
        ("299.00", None, None, None, 185, None, None),
        (None, "slim__jeans", "black", "slim_fit", None, None, None),
    ]
    style, color = T.split_code(F.lit("0123456007"))
    assert tuple(spark.range(1).select(style, color).first()) == ("0123456", "007")


# Each case: composition lines of one product, in page order, and the shares
# (cotton, polyester, elastane, elasterell) by position and by name.
CASES = [
    (["Cotton 100%"], (1, 0, 0, 0), (1, 0, 0, 0)),
    (["Cotton 97%, Elastane 3%"], (0.97, 0, 0.03, 0), (0.97, 0, 0.03, 0)),
    (["Cotton 80%, Polyester 18%, Elastane 2%"], (0.8, 0.18, 0.02, 0), (0.8, 0.18, 0.02, 0)),
    (["Cotton 91%, Elasterell-P 7%, Elastane 2%"], (0.91, 0, 0.02, 0.07),
     (0.91, 0, 0.02, 0.07)),
    (["Shell: Cotton 99%, Elastane 1%", "Pocket lining: Polyester 60%, Cotton 40%"],
     (0.6, 0, 0, 0), (0.99, 0, 0.01, 0)),
    (["Cotton 98%, Elastane 2%", "Pocket: Cotton 100%"], (0.98, 0, 0.02, 0),
     (0.98, 0, 0.02, 0)),
    (["Cotton 70%, Polyester 20%, Modal 9%, Elastane 1%"], (0.7, 0.2, 0.09, 0),
     (0.7, 0.2, 0.01, 0)),
    ([None], (0, 0, 0, 0), (None, None, None, None)),
    (["Cotton 79%, Recycled cotton 20%, Elastane 1%"], (0.79, 0, 0.01, 0), (0.99, 0, 0.01, 0)),
    (["Pocket lining: Polyester 100%"], (1.0, 0, 0, 0), (None, None, None, None)),
]


def _raw_rows():
    rows = []
    for case, (lines, _, _) in enumerate(CASES):
        code = f"{1000000 + case}001"
        for pos, line in enumerate(lines):
            stripped = None if line is None else (
                line.replace("Pocket lining: ", "").replace("Shell: ", "")
                .replace("Lining: ", ""))
            rows.append((1, case, 0, pos, code, code, "men_jeans", "Jeans", "$ 19.99", "Black",
                         line, stripped, "Slim fit", None, None, None, code[:-3], code[-3:],
                         "2024-01-01 00:00:00", dt.datetime(2024, 1, 1, 1)))
    return rows


@pytest.mark.parametrize("mode", ["positional", "named"])
def test_composition_modes(spark, mode):
    raw = spark.createDataFrame(_raw_rows(), DETAIL_ROWS)
    out = {r.product_id: (r.cotton, r.polyester, r.elastane, r.elasterell)
           for r in clean_catalog(raw, mode).collect()}
    for case, (_, positional, named) in enumerate(CASES):
        want = positional if mode == "positional" else named
        got = out[int(f"{1000000 + case}001")]
        for g, w in zip(got, want):
            assert (g is None and w is None) or abs(g - w) < 1e-9, (case, got, want)


def test_keep_last_in_crawl_order(spark):
    base = _raw_rows()[0]
    rows = [base[:3] + (0,) + base[4:10] + ("Cotton 50%", "Cotton 50%") + base[12:],
            base[:3] + (1,) + base[4:10] + ("Cotton 60%", "Cotton 60%") + base[12:],
            base]
    raw = spark.createDataFrame(rows, DETAIL_ROWS)
    got = clean_catalog(raw).collect()
    assert len(got) == 1 and abs(got[0].cotton - 0.6) < 1e-9


def test_bad_ids_are_dropped(spark):
    base = list(_raw_rows()[0])
    bad = [tuple(base[:5] + [v] + base[6:]) for v in (None, "12a4", " 123")]
    raw = spark.createDataFrame(bad, DETAIL_ROWS)
    assert clean_catalog(raw).count() == 0
