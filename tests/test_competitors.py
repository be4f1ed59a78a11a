"""Launch colours, matched products and watched prices against plain Python, on small rows
made up for the test and on the given tables."""

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import median

import pytest

from seamline.plans import assortment, design
from seamline.schemas import CATALOG
from seamline.sources.tables import catalog_history


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def steps_of(rows):
    """Colour steps of (fit, style, colour) rows, one choice at a time."""
    offers = defaultdict(lambda: defaultdict(set))
    for fit, style, color in rows:
        offers[fit][color].add(style)
    out = []
    for fit, colors in offers.items():
        styles, met = set().union(*colors.values()), set()
        for step in range(1, len(colors) + 1):
            if met == styles:
                break
            color = min(colors, key=lambda c: (-len(colors[c] - met), c))
            n_new = len(colors[color] - met)
            met |= colors[color]
            out.append((fit, step, color, n_new, pytest.approx(len(met) / len(styles))))
    return sorted(out, key=lambda r: repr(r[:4]))


def test_color_steps(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]

    def row(article, color, fit="slim", stamp=day[1], price=10.0):
        return {**dict.fromkeys(CATALOG.names), "product_id": article, "style_id": article // 10, "color_name": color,
                "fit": fit, "scrapy_datetime": stamp, "product_price": price}

    rows = [row(11, "blue"), row(12, "red"), row(21, "blue"), row(31, "red"), row(41, "grey"), row(41, "grey"),
            row(51, "pink", stamp=day[0]), row(51, None), row(61, "white", None), row(61, "black", None, price=9.0)]
    assert bag(design.color_steps(spark.createDataFrame(rows, CATALOG))) == [
        ("slim", 1, "blue", 2, 0.5), ("slim", 2, "grey", 1, 0.75), ("slim", 3, "red", 1, 1.0), (None, 1, "white", 1, 1.0)]
    assert design.color_steps(spark.createDataFrame([], CATALOG)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_color_steps_of_the_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    now = assortment.current_articles(catalog_history(spark, data_dir)).filter("color_name IS NOT NULL")
    want = steps_of(tuple(r) for r in now.select("fit", "style_id", "color_name").collect())
    got = design.launch_colors(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=lambda r: repr(r[:4])) == want


def matches_of(cards):
    """Closest names of (sweep, retailer, code, name, price) rows, by trying every pair."""
    lowest = {}
    for *key, price in cards:
        lowest[tuple(key)] = min(price, lowest.get(tuple(key), price))
    names = defaultdict(list)
    for (sweep, shop, _, name), price in lowest.items():
        names[sweep, shop, name].append(price)

    def words(name):
        return set(name.split("_")) - {""}

    out = []
    for (sweep, shop, name), prices in names.items():
        for other in {s for w, s, _ in names if w == sweep} - {shop}:
            alike = {n: len(words(name) & words(n)) / len(words(name) | words(n))
                     for w, s, n in names if (w, s) == (sweep, other) and words(name) & words(n)}
            best = [n for n in alike if alike[n] == max(alike.values())]
            if best:
                out.append((sweep, shop, name, other, max(alike.values()), len(best), median(prices),
                            median(p for n in best for p in names[sweep, other, n])))
    return sorted(out, key=repr)
