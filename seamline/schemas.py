"""Declared schemas of the input tables, the catalog and the parsed pages."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRAWL_RUNS = _schema(
    ("run_id", LongType()), ("retailer", StringType()), ("seed_url", StringType()),
    ("started_at", TimestampNTZType()), ("finished_at", TimestampNTZType()),
    ("status", StringType()), ("items_total", IntegerType()),
)

CRAWL_PAGES = _schema(
    ("page_id", LongType()), ("run_id", LongType()), ("url", StringType()),
    ("page_kind", StringType()), ("http_status", IntegerType()),
    ("fetched_at", TimestampNTZType()), ("html", StringType()),
)

# Raw detail rows: one per listed card x colour variant x description line,
# all text as scraped, plus the positions that give crawl order.
DETAIL_ROWS = _schema(
    ("run_id", LongType()), ("listing_pos", IntegerType()), ("variant_pos", IntegerType()),
    ("line_pos", IntegerType()), ("parent_id", StringType()), ("product_id", StringType()),
    ("product_category", StringType()), ("product_name", StringType()),
    ("product_price", StringType()), ("color_name", StringType()),
    ("composition_raw", StringType()), ("composition", StringType()), ("fit", StringType()),
    ("product_safety", StringType()), ("size", StringType()), ("sustainable", StringType()),
    ("style_id", StringType()), ("color_id", StringType()), ("scrapy_datetime", StringType()),
    ("exported_at", TimestampNTZType()),
)

# The clean catalog in sink order, plus the parent card's category.
CATALOG = _schema(
    ("product_id", LongType()), ("style_id", LongType()), ("color_id", LongType()),
    ("product_name", StringType()), ("color_name", StringType()), ("fit", StringType()),
    ("product_price", DoubleType()), ("size_number", IntegerType()),
    ("size_model", StringType()), ("cotton", DoubleType()), ("polyester", DoubleType()),
    ("elastane", DoubleType()), ("elasterell", DoubleType()), ("sustainable", StringType()),
    ("scrapy_datetime", TimestampNTZType()), ("product_category", StringType()),
)
CATALOG_COLUMNS = CATALOG.fieldNames()

# Rows that are equal in these columns are one catalog entry; the cleaning
# keeps the last such row in crawl order.
CATALOG_KEY = ["product_id", "product_name", "product_price", "scrapy_datetime",
               "style_id", "color_id", "color_name", "fit"]

SNAPSHOT_CSV = _schema(
    ("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()),
)

# Markup of each retailer's category pages: the elements holding a card, its name and its price.
LISTING_LAYOUTS = _schema(
    ("layout_id", LongType()), ("retailer", StringType()), ("card_tag", StringType()),
    ("card_class", StringType()), ("code_attr", StringType()), ("name_tag", StringType()),
    ("name_class", StringType()), ("price_tag", StringType()), ("price_class", StringType()),
)

CATEGORY_PAGES = _schema(
    ("page_id", LongType()), ("sweep_id", LongType()), ("layout_id", LongType()),
    ("category", StringType()), ("url", StringType()), ("http_status", IntegerType()),
    ("fetched_at", TimestampNTZType()), ("html", StringType()),
)

TABLE_SCHEMAS = {
    "crawl_runs": CRAWL_RUNS,
    "crawl_pages": CRAWL_PAGES,
    "detail_rows": DETAIL_ROWS,
    "catalog_history": CATALOG,
    "snapshot_csv": SNAPSHOT_CSV,
    "listing_layouts": LISTING_LAYOUTS,
    "category_pages": CATEGORY_PAGES,
}

# What the HTML pass extracts from one page, in one parse.
CARD = StructType([
    StructField("product_id", StringType()), StructField("product_category", StringType()),
    StructField("product_name", StringType()), StructField("price_regular", StringType()),
    StructField("price_sale", StringType()), StructField("has_regular", BooleanType()),
])
SWATCH = StructType([
    StructField("product_id", StringType()), StructField("color_name", StringType()),
])
BLOCK = StructType([
    StructField("label", StringType()), StructField("values", ArrayType(StringType())),
])
PARSED_PAGE = StructType([
    StructField("has_total_heading", BooleanType()),
    StructField("total_text", StringType()),
    StructField("has_listing", BooleanType()),
    StructField("cards", ArrayType(CARD)),
    StructField("link_texts", ArrayType(StringType())),
    StructField("regular_prices", ArrayType(StringType())),
    StructField("image_links", ArrayType(StringType())),
    StructField("swatches", ArrayType(SWATCH)),
    StructField("headline", StringType()),
    StructField("has_headline", BooleanType()),
    StructField("price_text", StringType()),
    StructField("blocks", ArrayType(BLOCK)),
    StructField("visible_text", StringType()),
])
