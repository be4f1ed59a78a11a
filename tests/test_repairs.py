"""Corrected fibre shares and recognised page layouts, on made-up rows with the results written
out, and on stored tables against a plain reading of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import re

from seamline.plans import loads
from seamline.schemas import CATALOG, DETAIL_ROWS

DAYS = [dt.datetime(2024, 3, d, 8) for d in range(1, 8)]


def line(product_id, day, composition, line_pos=0):
    return {"run_id": day, "listing_pos": 0, "variant_pos": 0, "line_pos": line_pos, "product_id": product_id,
            "composition_raw": composition, "scrapy_datetime": f"2024-03-0{day + 1} 08:00:00"}


def test_shares_come_from_the_nearest_crawl(spark):
    raw = spark.createDataFrame([
        line("0000001001", 1, "Shell: Cotton 90%, Elastane 10%"), line("0000001001", 1, "Lining: Polyester 100%", 1),
        line("0000001001", 3, "Polyester 65%, Cotton 35%"), line("0000001001", 3, "Polyester 65%, Cotton 35%"),
        line("0000001001", 5, None), line("x", 1, "Cotton 1%"), {**line("0000001001", 4, "Cotton 1%"), "scrapy_datetime": "soon"}], DETAIL_ROWS)
    stored = spark.createDataFrame(
        [{"product_id": p, "scrapy_datetime": DAYS[d], "cotton": 0.65} for p, d in
         [(1001, 0), (1001, 1), (1001, 2), (1001, 2), (1001, 3), (1001, 6), (2001, 3)]], CATALOG)
    repaired = loads.with_named_shares(stored, raw)
    found = sorted((r.product_id, r.scrapy_datetime.day, r.cotton, r.polyester, r.elastane, r.shares_from and r.shares_from.day)
                   for r in repaired.collect())
    assert found == [(1001, 1, 0.9, 0.0, 0.1, 2), (1001, 2, 0.9, 0.0, 0.1, 2), (1001, 3, 0.9, 0.0, 0.1, 2),
                     (1001, 4, 0.35, 0.65, 0.0, 4), (1001, 7, 0.35, 0.65, 0.0, 4), (2001, 4, 0.65, None, None, None)]
    again = loads.with_named_shares(repaired, raw)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, repaired.collect()))
