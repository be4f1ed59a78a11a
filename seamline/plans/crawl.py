"""Jobs over stored crawl pages: element extraction, the listing and detail
crawl joins, and crawl diagnostics.

Every job parses a page at most once; the crawl's nested loops (listing -> product
page -> swatches -> variant pages) become equi-joins on ``(run_id, url)`` between
columns of the page index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.functions import composition as comp
from seamline.functions import text as T
from seamline.session import scratch_path
from seamline.sources.page_index import latest, update_index
from seamline.sources.pages import PRODUCT_PREFIX, is_ok, parse_pages, select_elements
from seamline.sources.tables import crawl_pages, crawl_runs, detail_rows

# Description labels and the columns they become, in template order.
TEMPLATE = [("Art. No.", "product_id"), ("Composition", "composition"), ("Fit", "fit"),
            ("Product safety", "product_safety"), ("Size", "size"),
            ("More sustainable materials", "sustainable")]
TEMPLATE_LABELS = [label for label, _ in TEMPLATE]

# Any price number: digits with optional decimals, read after commas are removed.
NUMBER_PATTERN = r"\d+(\.\d+)?"


def _with_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_pages(spark, data_dir).filter(F.col("html").isNotNull())


# A class attribute value holding a character reference, quoted or not; such a
# page could match a class without containing the class name literally.
_ENCODED_CLASS = r"(?i)class\s*=\s*(\"[^\"]*&|'[^']*&|[^\s>\"']*&)"


def might_hold(html: Column, markers: list[str]) -> Column:
    """False only for pages that cannot hold an element with any of the
    ``markers`` classes: the class text is absent and no class attribute uses
    character references. A plain substring scan in the JVM, so pages that
    cannot match skip the Python parse."""
    cond = html.rlike(_ENCODED_CLASS)
    for m in markers:
        cond = cond | html.contains(m)
    return cond


def _parsed_all(spark: SparkSession, data_dir: str, keep: list[str],
                markers: list[str] | None = None) -> DataFrame:
    """Every stored page (any status, non-null html), parsed once; with
    ``markers``, only pages that might hold one of those classes."""
    pages = _with_html(spark, data_dir)
    if markers:
        pages = pages.filter(might_hold(F.col("html"), markers))
    return parse_pages(pages, keep)


# ---------------------------------------------------------------- page lookup

PAGE_LOOKUP_SQL = """
WITH g AS (
  SELECT run_id, url, count(*) AS n_fetches,
         arg_max(page_id, (fetched_at, page_id))
           FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS page_id
  FROM crawl_pages GROUP BY run_id, url)
SELECT g.run_id, g.url, g.page_id, p.html, g.n_fetches
FROM g LEFT JOIN crawl_pages p ON p.page_id = g.page_id
"""


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crawled (run, url) resolved to the body of its latest successful fetch.

    The winner is chosen on small columns first; only the winners' bodies are
    then joined back by ``page_id``.
    """
    pages = crawl_pages(spark, data_dir)
    best = F.max(F.when(is_ok(), F.struct("fetched_at", "page_id")))
    g = pages.groupBy("run_id", "url").agg(F.count(F.lit(1)).alias("n_fetches"),
                                           best.alias("best"))
    g = g.select("run_id", "url", F.col("best.page_id").alias("page_id"), "n_fetches")
    bodies = pages.filter(is_ok()).select("page_id", "html")
    return (g.join(bodies, "page_id", "left")
            .select("run_id", "url", "page_id", "html", "n_fetches"))


# ---------------------------------------------------------- element selectors

def html_select(spark: SparkSession, data_dir: str, tag: str = "a", cls: str | None = "link",
                attr: str | None = None) -> DataFrame:
    """Per page, the elements matching ``tag`` and ``cls`` in document order,
    yielding attribute ``attr`` or, when it is None, their text."""
    pages = _with_html(spark, data_dir)
    if cls:
        pages = pages.filter(might_hold(F.col("html"), [cls]))
    sel = select_elements(pages, tag, cls, attr)
    return sel.select("page_id", F.posexplode("values").alias("pos", "value"))


def listing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item total a landing page announces, and the full-listing URL."""
    p = _parsed_all(spark, data_dir, ["page_id", "url"], ["load-more-heading"])
    p = p.filter(F.col("page.has_total_heading"))
    total_text = F.col("page.total_text")
    return p.select("page_id", "url", total_text.alias("total_text"),
                    total_text.try_cast("int").alias("total"),
                    T.listing_url("url", total_text).alias("listing_url"))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card fields of each listing page paired by position across the page.

    Codes, categories, names and regular prices are four separate lists; row n
    pairs their n-th items and short lists give null, so a card without a price
    shifts every later price up one row (the legacy behaviour)."""
    p = _parsed_all(spark, data_dir, ["page_id"], ["products-listing small"]).filter(
        F.col("page.has_listing"))
    cards = F.col("page.cards")
    z = F.arrays_zip(
        F.transform(cards, lambda c: c["product_id"]).alias("product_id"),
        F.transform(cards, lambda c: c["product_category"]).alias("product_category"),
        F.col("page.link_texts").alias("product_name"),
        F.col("page.regular_prices").alias("product_price"))
    e = p.select("page_id", F.posexplode(z).alias("listing_pos", "z"))
    return e.select("page_id", "listing_pos",
                    *[F.col("z")[c].alias(c) for c in
                      ["product_id", "product_category", "product_name", "product_price"]])


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first link inside each card image container, as written."""
    p = _parsed_all(spark, data_dir, ["page_id"], ["image-container"])
    return p.select("page_id", F.posexplode("page.image_links").alias("pos", "href"))


def swatches_of(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Colour swatches of parsed pages, active swatch first, as rows."""
    e = parsed.select(*keep, F.posexplode("page.swatches").alias("variant_pos", "s"))
    return e.select(*keep, "variant_pos", F.col("s.product_id").alias("product_id"),
                    F.col("s.color_name").alias("color_name"))


def color_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour swatches of each product page: article code and colour name."""
    parsed = _parsed_all(spark, data_dir, ["page_id", "url"], ["filter-option miniature"])
    return swatches_of(parsed, ["page_id", "url"])


def product_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline name and price text of each page, with the price number."""
    p = _parsed_all(spark, data_dir, ["page_id"])
    return header_columns(p)


def header_columns(parsed: DataFrame) -> DataFrame:
    """``(page_id, name, price_text, price)`` of parsed pages."""
    return parsed.select("page_id", F.col("page.headline").alias("name"),
                         F.col("page.price_text").alias("price_text"),
                         T.extract_price(F.col("page.price_text")).alias("price"))


def description_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description blocks of each page: a label and its value lines."""
    p = _parsed_all(spark, data_dir, ["page_id"], ["pdp-description-list-item"])
    return blocks_of(p)


def blocks_of(parsed: DataFrame) -> DataFrame:
    """``(page_id, block_pos, label, values)`` rows of parsed pages."""
    e = parsed.select("page_id", F.posexplode("page.blocks").alias("block_pos", "b"))
    return e.select("page_id", "block_pos", F.col("b.label").alias("label"),
                    F.col("b.values").alias("values"))


def _label_is(label: str):
    def test(b: Column) -> Column:
        return b["label"] == F.lit(label)
    return test


def attribute_rows(blocks: Column, values: str = "values") -> Column:
    """Array of per-line structs of the six template attributes (legacy pivot); ``values``
    names the field with a block's lines.

    With V the most values any block holds, line n takes value min(n, k-1) of a
    block with k values; an empty or missing block gives null."""
    firsts = {name: F.get(F.filter(blocks, _label_is(label)), 0) for label, name in TEMPLATE}
    n_lines = F.coalesce(F.array_max(F.transform(blocks, lambda b: F.size(b[values]))),
                         F.lit(0))

    def value_at(vals: Column, n: Column) -> Column:
        return F.when(F.size(vals) > 0, F.get(vals, F.least(n, F.size(vals) - 1)))

    lines = F.when(n_lines > 0, F.sequence(F.lit(0), n_lines - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(lines, lambda n: F.struct(
        n.alias("line_pos"),
        *[value_at(firsts[name][values], n).alias(name) for _, name in TEMPLATE]))


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the six template attributes per product page."""
    p = _parsed_all(spark, data_dir, ["page_id"], ["pdp-description-list-item"])
    e = p.select("page_id", F.explode(attribute_rows(F.col("page.blocks"))).alias("r"))
    return e.select("page_id", "r.*")


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description labels outside the template, with how often they occur."""
    b = description_blocks(spark, data_dir)
    return unknown_labels(b)


def unknown_labels(blocks: DataFrame) -> DataFrame:
    """Per label outside the template: blocks, pages and blocks without values."""
    b = blocks.filter(F.col("label").isNotNull() & ~F.col("label").isin(TEMPLATE_LABELS))
    return b.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_distinct("page_id").alias("n_pages"),
        F.count_if(F.size("values") == 0).alias("n_empty"),
    )


# ------------------------------------------------------------- crawl joins

def listing_pages(index: DataFrame, runs: DataFrame, *fields: str) -> DataFrame:
    """``run_id`` and ``fields`` of each run's full listing page, found through its
    landing page's item total."""
    landing = (latest(index, "total_text").filter(F.col("total_text").isNotNull())
               .join(runs, (F.col("run_id") == F.col("r_run_id")) & (F.col("url") == F.col("seed_url")))
               .select(F.col("run_id").alias("l_run_id"), T.listing_url("seed_url", F.col("total_text")).alias("listing_url")))
    return latest(index, *fields).join(landing, (F.col("run_id") == F.col("l_run_id"))
                                       & (F.col("url") == F.col("listing_url"))).select("run_id", *fields)


def listing_from_index(index: DataFrame, runs: DataFrame) -> DataFrame:
    """Cards of each run's full listing page."""
    e = listing_pages(index, runs, "cards").select("run_id", F.posexplode("cards").alias("listing_pos", "c"))
    return e.select("run_id", "listing_pos", "c.*")


def run_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's id (as ``r_run_id``) and seed URL."""
    return crawl_runs(spark, data_dir).select(F.col("run_id").alias("r_run_id"), "seed_url")


def collect_listing(spark: SparkSession, data_dir: str, index_root: str | None = None) -> DataFrame:
    """One row per product card of each run's full listing page. The page index at
    ``index_root`` saves parsing pages that it holds."""
    index = update_index(spark, data_dir, index_root)
    return listing_from_index(index, run_seeds(spark, data_dir))


def details_from_index(index: DataFrame, cards: DataFrame, stamps: DataFrame,
                       prefix: str = PRODUCT_PREFIX) -> DataFrame:
    """Raw detail rows: card -> parent product page -> swatches -> variant pages.

    Every join is an equi-join on (run_id, url) against the page index, of which it
    reads its own fields only; every parent-variant edge is kept, since colour and
    category come from the parent."""
    parents = latest(index, "variants").select(F.col("run_id").alias("p_run_id"), F.col("url").alias("p_url"),
                                               F.col("variants").alias("parent_swatches"))
    c = cards.filter(F.col("product_id").isNotNull()).select(
        "run_id", "listing_pos", F.col("product_id").alias("parent_id"), "product_category",
        T.product_url(prefix, "product_id").alias("parent_url"))
    cp = c.join(parents, (c["run_id"] == parents["p_run_id"])
                & (c["parent_url"] == parents["p_url"]))
    sw = cp.select("run_id", "listing_pos", "parent_id", "product_category", "parent_swatches",
                   F.posexplode("parent_swatches").alias("variant_pos", "s"))
    sw = sw.filter(F.col("s.product_id").isNotNull()).withColumn(
        "variant_url", T.product_url(prefix, F.col("s.product_id")))
    variants = (latest(index, "name", "price_text", "blocks").filter(F.col("name").isNotNull() & (F.size("blocks") > 0))
                .select(F.col("run_id").alias("v_run_id"), F.col("url").alias("v_url"),
                        F.col("name").alias("product_name"),
                        T.extract_price(F.col("price_text")).alias("product_price"),
                        attribute_rows(F.col("blocks"), "lines").alias("lines")))
    sv = sw.join(variants, (sw["run_id"] == variants["v_run_id"])
                 & (sw["variant_url"] == variants["v_url"]))
    rows = sv.select("run_id", "listing_pos", "variant_pos", "parent_id", "product_category",
                     "product_name", "product_price", "parent_swatches",
                     F.explode("lines").alias("r"))
    colors = F.transform(
        F.filter(F.col("parent_swatches"), lambda s: s["product_id"] == F.col("r.product_id")),
        lambda s: s["color_name"])
    rows = rows.select("*", F.explode_outer(colors).alias("color_name"))
    style, color = T.split_code(F.col("r.product_id"))
    out = rows.join(stamps, "run_id", "left")
    return out.select(
        "run_id", "listing_pos", "variant_pos", F.col("r.line_pos").alias("line_pos"),
        "parent_id", F.col("r.product_id").alias("product_id"), "product_category",
        "product_name", "product_price", "color_name",
        F.col("r.composition").alias("composition_raw"),
        comp.strip_labels(F.col("r.composition")).alias("composition"),
        F.col("r.fit").alias("fit"), F.col("r.product_safety").alias("product_safety"),
        F.col("r.size").alias("size"), F.col("r.sustainable").alias("sustainable"),
        style.alias("style_id"), color.alias("color_id"), "scrapy_datetime")


def run_stamps(pages: DataFrame) -> DataFrame:
    """Each run's snapshot stamp: its latest fetched_at as 'yyyy-MM-dd HH:mm:ss'."""
    return pages.groupBy("run_id").agg(
        F.date_format(F.max("fetched_at"), T.STAMP_FORMAT).alias("scrapy_datetime"))


def index_blocks(index: DataFrame) -> DataFrame:
    """``(page_id, label, values)`` of every description block in a page index."""
    return index.select("page_id", F.explode("blocks").alias("b")).select("page_id", "b.label", F.col("b.lines").alias("values"))


def collect_details(spark: SparkSession, data_dir: str, report_path: str | None = None,
                    index_root: str | None = None) -> DataFrame:
    """Raw detail rows per listed card, colour variant and description line.

    Description labels outside the template are written to ``report_path``
    (default: a fresh folder under the checkpoint folder). The page index at
    ``index_root`` saves parsing pages that it holds."""
    index = update_index(spark, data_dir, index_root)
    unknown_labels(index_blocks(index)).write.mode("append").parquet(
        report_path or scratch_path(spark, "attribute_drift"))
    cards = listing_from_index(index, run_seeds(spark, data_dir))
    return details_from_index(index, cards, run_stamps(crawl_pages(spark, data_dir)))


# ----------------------------------------------------------- diagnostics

def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing cards showing a sale price next to the regular one; the discount on a
    regular price of zero is null."""
    p = _parsed_all(spark, data_dir, ["page_id"], ["products-listing small"]).filter(
        F.col("page.has_listing"))
    e = p.select("page_id", F.posexplode("page.cards").alias("listing_pos", "c"))
    e = e.filter(F.col("c.price_sale").isNotNull() & F.col("c.has_regular"))
    sale = price_number(F.col("c.price_sale"))
    regular = price_number(F.col("c.price_regular"))
    return e.select("page_id", "listing_pos", F.col("c.product_id").alias("product_id"),
                    sale.alias("sale_price"), regular.alias("regular_price"),
                    (F.lit(1.0) - F.try_divide(sale, regular)).alias("discount"))


def price_number(c: Column) -> Column:
    """The first number in a price text, commas removed, as a double."""
    return F.regexp_substr(F.replace(c, F.lit(","), F.lit("")),
                           F.lit(NUMBER_PATTERN)).try_cast("double")


def listing_detail_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-card price against the price on the article's own page, per run."""
    index = update_index(spark, data_dir)
    cards = listing_from_index(index, run_seeds(spark, data_dir)).filter(
        F.col("product_id").isNotNull())
    first_card = cards.groupBy("run_id", "product_id").agg(
        F.min_by("product_price", "listing_pos").alias("card_price"))
    pages = latest(index, "price_text").select(
        F.col("run_id").alias("g_run_id"), F.col("url").alias("g_url"),
        T.extract_price(F.col("price_text")).try_cast("double").alias("page_price"))
    j = first_card.join(pages, (first_card["run_id"] == pages["g_run_id"])
                        & (T.product_url(PRODUCT_PREFIX, first_card["product_id"])
                           == pages["g_url"]))
    j = j.select("run_id", "product_id", price_number(F.col("card_price")).alias("listing_price"),
                 "page_price")
    j = j.filter(F.col("listing_price").isNotNull() & F.col("page_price").isNotNull())
    gap = F.col("page_price") - F.col("listing_price")
    return j.select("run_id", "product_id", "listing_price", "page_price", gap.alias("gap"),
                    (gap != 0).alias("differs"))


def invalid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pages a detail crawl must skip, with the reason."""
    pages = crawl_pages(spark, data_dir).filter(F.col("url").contains("/productpage."))
    ok = pages.withColumn("ok", is_ok())
    parsed = parse_pages(ok.withColumn("html", F.when(F.col("ok"), F.col("html"))),
                         ["page_id", "run_id", "url", "ok"])
    reason = (F.when(~F.col("ok"), "fetch_error")
              .when(~F.col("page.has_headline"), "no_headline")
              .when(F.size("page.blocks") == 0, "no_blocks"))
    return (parsed.select("page_id", "run_id", "url", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def missing_variant_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swatches whose own page the same run never stored successfully."""
    pages = crawl_pages(spark, data_dir)
    candidates = pages.filter(is_ok() & might_hold(F.col("html"), ["filter-option miniature"]))
    parsed = parse_pages(candidates, ["page_id", "run_id"])
    sw = swatches_of(parsed, ["page_id", "run_id"]).filter(F.col("product_id").isNotNull())
    sw = sw.withColumn("url", T.product_url(PRODUCT_PREFIX, "product_id"))
    stored = pages.filter(is_ok()).select("run_id", "url")
    missing = sw.join(stored, ["run_id", "url"], "left_anti")
    return missing.groupBy("run_id", "product_id").agg(
        F.count_distinct("page_id").alias("n_parents"))


def listing_field_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing pages whose card fields would be mispaired by position."""
    p = _parsed_all(spark, data_dir, ["page_id"], ["products-listing small"]).filter(
        F.col("page.has_listing"))
    n_cards = F.size("page.cards").cast("long")
    n_names = F.size("page.link_texts").cast("long")
    n_prices = F.size("page.regular_prices").cast("long")
    no_price = F.size(F.filter("page.cards", lambda c: ~c["has_regular"])).cast("long")
    return p.select("page_id", n_cards.alias("n_cards"), n_names.alias("n_names"),
                    n_prices.alias("n_prices"), no_price.alias("n_cards_without_price"),
                    ((n_cards == n_names) & (n_names == n_prices)).alias("aligned"))


REPEATED_FETCHES_SQL = """
SELECT run_id, url, count(*) AS n_fetches,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS n_ok,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM crawl_pages GROUP BY run_id, url HAVING count(*) > 1
"""


def repeated_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs fetched more than once within a run."""
    pages = crawl_pages(spark, data_dir).select(
        "run_id", "url", "fetched_at", is_ok().alias("ok"))
    g = pages.groupBy("run_id", "url").agg(
        F.count(F.lit(1)).alias("n_fetches"), F.count_if("ok").alias("n_ok"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))
    return g.filter(F.col("n_fetches") > 1)


CRAWL_RUN_REPORT_SQL = """
WITH p AS (SELECT run_id, count(*) AS n_pages,
                  count(*) FILTER (WHERE http_status <> 200 OR html IS NULL) AS n_failed
           FROM crawl_pages GROUP BY run_id),
     d AS (SELECT run_id, count(*) AS n_detail_rows, count(DISTINCT product_id) AS n_products
           FROM detail_rows GROUP BY run_id)
SELECT r.run_id, lower(trim(r.status)) AS status,
       CAST(floor(date_diff('microsecond', r.started_at, r.finished_at) / 1000000) AS BIGINT)
         AS duration_s,
       coalesce(p.n_pages, 0) AS n_pages, coalesce(p.n_failed, 0) AS n_failed,
       coalesce(d.n_detail_rows, 0) AS n_detail_rows, coalesce(d.n_products, 0) AS n_products
FROM crawl_runs r LEFT JOIN p ON p.run_id = r.run_id LEFT JOIN d ON d.run_id = r.run_id
"""


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health line per crawl run."""
    runs = crawl_runs(spark, data_dir)
    p = crawl_pages(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pages"), F.count_if(~is_ok()).alias("n_failed"))
    d = detail_rows(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_detail_rows"),
        F.count_distinct("product_id").alias("n_products"))
    out = runs.join(p, "run_id", "left").join(d, "run_id", "left")
    duration = F.floor(F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
                       / F.lit(1000000)).cast("long")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
         for c in ["n_pages", "n_failed", "n_detail_rows", "n_products"]]
    return out.select("run_id", F.lower(F.trim("status")).alias("status"),
                      duration.alias("duration_s"), *z)


def sale_depth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and category of its full listing: cards, cards on sale, their
    share and mean discount, to see how hard competitors discount each category."""
    index = update_index(spark, data_dir)
    listing = listing_pages(index, run_seeds(spark, data_dir), "cards", "sale_prices")
    cards = listing.select("run_id", F.explode(F.arrays_zip("cards", "sale_prices")).alias("c"))
    sale = price_number(F.col("c.sale_prices"))
    regular = price_number(F.col("c.cards.product_price"))
    on_sale = sale.isNotNull() & regular.isNotNull()
    discount = F.when(on_sale, F.lit(1.0) - F.try_divide(sale, regular))
    return cards.groupBy("run_id", F.col("c.cards.product_category").alias("product_category")).agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.count_if(on_sale).alias("n_on_sale"),
        (F.count_if(on_sale) / F.count(F.lit(1))).alias("share_on_sale"),
        F.avg(discount).alias("mean_discount"))
