"""The HTML pass and the crawl joins on hand-made pages."""

from __future__ import annotations

import pytest

from seamline.functions import html as H
from seamline.plans import crawl as C
from seamline.plans import graphs as G

from tests import pages_fixture as P


@pytest.fixture(scope="module")
def crawl_dir(spark, tmp_path_factory):
    return P.write_tables(spark, str(tmp_path_factory.mktemp("crawl")))


def test_parser_is_lenient():
    page = H.extract_page(P.LISTING)
    assert page["has_listing"]
    assert [c["product_id"] for c in page["cards"]] == ["0123456001", "0123456002", "0999999001"]
    # the unclosed <b> inside the second name stays inside its link
    assert page["link_texts"] == ["Slim & Jeans", "Slim Jeans Black", "Loose Jeans"]
    assert page["regular_prices"] == ["$ 24.99", "$ 1,019.99"]
    assert page["image_links"] == ["/en_us/productpage.0123456001.html", None, None]
    assert page["cards"][1]["price_regular"] is None
    product = H.extract_page(P.PAGE_1)
    assert product["headline"] == "\n\t\tSlim__Jeans ® "
    assert [s["product_id"] for s in product["swatches"]] == ["0123456001", "0123456002",
                                                               "0123456003"]
    labels = [b["label"] for b in product["blocks"]]
    assert labels == ["Art. No.", "Composition", "Fit", "Care instructions", "Concept",
                      "More sustainable materials"]
    assert product["blocks"][4]["values"] == []


def test_class_rules():
    root = H.parse('<div class="a b"><span class="price regular x">1</span>'
                   '<span class="price regular">2</span><SPAN CLASS="b">3</SPAN></div>')
    assert [H.text_of(e) for e in H.select(root, "span", "price regular")] == ["2"]
    assert [H.text_of(e) for e in H.select(root, "span", "regular")] == ["1", "2"]
    assert H.select_values('<a class="link" HREF="x">t</a>', "A", "link", "href") == ["x"]


def test_listing_total_and_cards(spark, crawl_dir):
    t = C.listing_total(spark, crawl_dir).collect()
    assert [(r.page_id, r.total_text, r.total, r.listing_url) for r in t] == [
        (1, "3", 3, P.SEED + "?page-size=3")]
    cards = sorted(C.listing_cards(spark, crawl_dir).collect(), key=lambda r: r.listing_pos)
    # positional pairing: the card without a regular price shifts the next price up
    assert [r.product_price for r in cards] == ["$ 24.99", "$ 1,019.99", None]
    listed = sorted(C.collect_listing(spark, crawl_dir).collect(), key=lambda r: r.listing_pos)
    assert [r.product_price for r in listed] == ["$ 24.99", None, "$ 1,019.99"]


def test_collect_details(spark, crawl_dir):
    got = sorted((r.listing_pos, r.variant_pos, r.line_pos, r.product_id, r.color_name,
                  r.composition, r.fit, r.sustainable, r.style_id, r.color_id,
                  r.product_price, r.scrapy_datetime)
                 for r in C.collect_details(spark, crawl_dir).collect())
    stamp = "2024-03-05 10:06:00"
    assert got == [
        (0, 0, 0, "0123456001", "Denim blue/Worn-in", "Cotton 99%, Elastane 1%", "Slim fit",
         "Recycled cotton 20%", "0123456", "001", "24.99", stamp),
        (0, 0, 1, "0123456001", "Denim blue/Worn-in", "Polyester 60%, Cotton 40%", "Slim fit",
         "Recycled cotton 20%", "0123456", "001", "24.99", stamp),
        (0, 1, 0, "0123456002", "Black", "Cotton 100%", "Slim fit", None, "0123456", "002",
         "22.99", stamp),
        (1, 0, 0, "0123456002", "Black", "Cotton 100%", "Slim fit", None, "0123456", "002",
         "22.99", stamp),
        (1, 1, 0, "0123456001", "Denim blue/Worn-in", "Cotton 99%, Elastane 1%", "Slim fit",
         "Recycled cotton 20%", "0123456", "001", "24.99", stamp),
        (1, 1, 1, "0123456001", "Denim blue/Worn-in", "Polyester 60%, Cotton 40%", "Slim fit",
         "Recycled cotton 20%", "0123456", "001", "24.99", stamp),
    ]


def test_page_attributes_ragged(spark, crawl_dir):
    rows = sorted(C.page_attributes(spark, crawl_dir).filter("page_id = 4").collect(),
                  key=lambda r: r.line_pos)
    assert [(r.line_pos, r.product_id, r.fit, r.size) for r in rows] == [
        (0, "0123456001", "Slim fit", None), (1, "0123456001", "Slim fit", None)]


def test_diagnostics(spark, crawl_dir):
    drift = {r.label: (r.n_blocks, r.n_pages, r.n_empty)
             for r in C.attribute_drift(spark, crawl_dir).collect()}
    assert drift == {"Care instructions": (1, 1, 0), "Concept": (1, 1, 1)}
    sale = C.sale_prices(spark, crawl_dir).collect()
    assert [(r.product_id, r.sale_price, r.regular_price) for r in sale] == [
        ("0999999001", 14.99, 1019.99)]
    reasons = {r.page_id: r.reason for r in C.invalid_pages(spark, crawl_dir).collect()}
    assert reasons == {3: "fetch_error", 6: "no_headline", 7: "fetch_error"}
    missing = C.missing_variant_pages(spark, crawl_dir).collect()
    assert [(r.product_id, r.n_parents) for r in missing] == [("0123456003", 1)]
    mismatch = C.listing_field_mismatch(spark, crawl_dir).collect()
    assert [(r.n_cards, r.n_names, r.n_prices, r.n_cards_without_price, r.aligned)
            for r in mismatch] == [(3, 3, 2, 1, False)]
    header = {r.page_id: r.price for r in C.product_header(spark, crawl_dir).collect()}
    assert header[5] == "22.99"
    lookup = {r.url: (r.page_id, r.n_fetches)
              for r in C.page_lookup(spark, crawl_dir).collect()}
    assert lookup[P.PREFIX + "0123456001.html"] == (4, 2)
    assert lookup[P.PREFIX + "0123456003.html"] == (None, 1)


def test_graphs(spark, crawl_dir):
    comps = {r.product_id: (r.component_id, r.component_size, r.same_style)
             for r in G.variant_components(spark, crawl_dir).collect()}
    assert comps == {"0123456001": ("0123456001", 3, True),
                     "0123456002": ("0123456001", 3, True),
                     "0123456003": ("0123456001", 3, True),
                     "0999999001": ("0999999001", 1, True)}
    depth = {r.url: (r.depth, r.stored) for r in G.crawl_depth(spark, crawl_dir).collect()}
    assert depth == {P.SEED: (0, True), P.SEED + "?page-size=3": (1, True),
                     P.PREFIX + "0123456001.html": (2, True),
                     P.PREFIX + "0123456002.html": (2, True),
                     P.PREFIX + "0999999001.html": (2, True),
                     P.PREFIX + "0123456003.html": (3, False)}


def test_sale_depth(spark, crawl_dir):
    got = {r.product_category: (r.n_cards, r.n_on_sale, r.share_on_sale, r.mean_discount)
           for r in C.sale_depth_by_category(spark, crawl_dir).collect()}
    assert got["men_jeans_slim"] == (2, 0, 0.0, None)
    n, k, share, disc = got["men_jeans_loose"]
    assert (n, k, share) == (1, 1, 1.0) and abs(disc - (1 - 14.99 / 1019.99)) < 1e-12


def test_html_select_and_variants(spark, crawl_dir):
    links = {(r.page_id, r.pos): r.value for r in C.html_select(spark, crawl_dir).collect()}
    assert links[(2, 0)] == "Slim & Jeans" and links[(2, 2)] == "Loose Jeans"
    assert all(v != "fake" for v in links.values())
    hrefs = C.html_select(spark, crawl_dir, "a", "filter-option", "href").filter("page_id = 4")
    assert hrefs.count() == 3
    sw = sorted((r.variant_pos, r.product_id, r.color_name)
                for r in C.color_variants(spark, crawl_dir).filter("page_id = 4").collect())
    assert sw == [(0, "0123456001", "Denim blue/Worn-in"), (1, "0123456002", "Black"),
                  (2, "0123456003", "Gray")]


def test_listing_detail_price_gap(spark, crawl_dir):
    got = {r.product_id: (r.listing_price, r.page_price, r.differs)
           for r in C.listing_detail_price_gap(spark, crawl_dir).collect()}
    assert got == {"0123456001": (24.99, 24.99, False),
                   "0999999001": (1019.99, 24.99, True)}


def test_prefilter_keeps_pages_with_encoded_classes(spark, tmp_path):
    import datetime as dt
    import os
    from seamline.schemas import CRAWL_PAGES
    # made-up pages: the class name is written with a character reference
    rows = [(1, 1, "u1", "landing", 200, dt.datetime(2024, 1, 1),
             '<h2 class="load&#45;more-heading" data-total="5">x</h2>'),
            (2, 1, "u2", "landing", 200, dt.datetime(2024, 1, 1),
             '<h2 class="other">load-more-heading</h2>'),
            (3, 1, "u3", "product", 200, dt.datetime(2024, 1, 1), "<p>nothing here</p>")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, CRAWL_PAGES).write.parquet(
        os.path.join(folder, "crawl_pages.parquet"))
    got = [(r.page_id, r.total) for r in C.listing_total(spark, folder).collect()]
    assert got == [(1, 5)]
