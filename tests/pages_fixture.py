"""A small crawl written by hand: one run's landing, listing and product pages,
with the awkward cases the crawl jobs must handle. All pages, codes and prices
are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from seamline.schemas import CRAWL_PAGES, CRAWL_RUNS

SEED = "https://www.shop-example.test/en_us/men/products/jeans.html"
PREFIX = "https://www.shop-example.test/en_us/productpage."

LANDING = """<html><body><div><h2 class="load-more-heading extra" data-total="3">Showing 3
</h2><p>Men &amp; jeans</div></body></html>"""

LISTING = """<html><head><script>var t = "<a class='link'>fake</a>";</script></head><body>
<ul class="products-listing small">
<li><article class="hm-product-item" data-articlecode="0123456001" data-category="men_jeans_slim">
<div class="image-container"><a href="/en_us/productpage.0123456001.html"><img src="x.jpg"></a></div>
<h3><a class="link" href="#">Slim &amp; Jeans</a></h3>
<strong><span class="price regular">$ 24.99</span></strong></article></li>
<li><article class="hm-product-item" data-articlecode="0123456002" data-category="men_jeans_slim">
<div class="image-container"><img src="y.jpg"></div>
<h3><a class="link" href="#">Slim Jeans <b>Black</a></h3>
<strong><span class="price">$ 24.99</span></strong></article></li>
<li><article class="hm-product-item" data-articlecode="0999999001" data-category="men_jeans_loose">
<div class="image-container"><a>no link</a></div>
<h3><a class="link" href="#">Loose Jeans</a></h3>
<strong><span class="price sale">$ 14.99</span><span class="price regular">$ 1,019.99</span></strong>
</article></li>
</ul></body></html>"""


def product(code: str, swatches: list[tuple[str, str, bool]], headline: str | None,
            blocks: list[tuple[str, list[str]]], price: str = "$ 24.99") -> str:
    sw = "".join(
        f'<li><a class="filter-option miniature{" active" if active else ""}" '
        f'data-articlecode="{c}" data-color="{color}" href="#"><img src="s.jpg"></a></li>'
        for c, color, active in swatches)
    head = "" if headline is None else f'<h1 class="primary product-item-headline">{headline}</h1>'
    bl = "".join('<div class="pdp-description-list-item">\n<dt>' + label + "</dt>\n"
                 + "".join(f"<dd>{v}</dd>\n" for v in values) + "</div>\n"
                 for label, values in blocks)
    return (f"<!DOCTYPE html><html><head><title>{code}</title>"
            f"<script>var x = '<div class=\"pdp-description-list-item\">x</div>';</script>"
            f"</head><body><header><a href='/'>Home</a><br><p>Free shipping</header>"
            f'<div class="product-colors"><ul>{sw}</ul></div>{head}'
            f'<div class="primary-row product-item-price"><span>{price}</span></div>'
            f'<div class="description"><b>Details</div>{bl}</body></html>')


SWATCHES_1 = [("0123456002", "Black", False), ("0123456001", "Denim blue/Worn-in", True),
              ("0123456003", "Gray", False)]
SWATCHES_2 = [("0123456002", "Black", True), ("0123456001", "Denim blue/Worn-in", False)]

PAGE_1 = product("0123456001", SWATCHES_1, "\n\t\tSlim__Jeans &#174; ", [
    ("Art. No.", ["0123456001"]),
    ("Composition", ["Shell: Cotton 99%, Elastane 1%", "Pocket lining: Polyester 60%, Cotton 40%"]),
    ("Fit", ["Slim fit"]),
    ("Care instructions", ["Machine wash"]),
    ("Concept", []),
    ("More sustainable materials", ["Recycled cotton 20%"]),
])
PAGE_2 = product("0123456002", SWATCHES_2, "Slim Jeans", [
    ("Art. No.", ["0123456002"]),
    ("Composition", ["Cotton 100%"]),
    ("Fit", ["Slim fit"]),
    ("Size", ["Model is 185cm/6ft and wears 33/34"]),
], price="$ 22.99 $ 30.00")
PAGE_3 = product("0999999001", [("0999999001", "Blue", True)], None,
                 [("Art. No.", ["0999999001"])])

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)
RUN = 7000000000001


def rows():
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    return [
        (1, RUN, SEED, "landing", 200, at(0), LANDING),
        (2, RUN, SEED + "?page-size=3", "listing", 200, at(1), LISTING),
        (3, RUN, PREFIX + "0123456001.html", "product", 503, at(2), None),
        (4, RUN, PREFIX + "0123456001.html", "product", 200, at(3), PAGE_1),
        (5, RUN, PREFIX + "0123456002.html", "product", 200, at(4), PAGE_2),
        (6, RUN, PREFIX + "0999999001.html", "product", 200, at(5), PAGE_3),
        (7, RUN, PREFIX + "0123456003.html", "product", 404, at(6), None),
    ]


def write_tables(spark, folder: str) -> str:
    runs = [(RUN, "shop-example", SEED, T0, T0 + dt.timedelta(hours=1), " OK", 3)]
    spark.createDataFrame(runs, CRAWL_RUNS).write.mode("overwrite").parquet(
        os.path.join(folder, "crawl_runs.parquet"))
    spark.createDataFrame(rows(), CRAWL_PAGES).write.mode("overwrite").parquet(
        os.path.join(folder, "crawl_pages.parquet"))
    return folder
