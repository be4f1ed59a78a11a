"""Loads into the catalog table: the end-to-end crawl load, appends, snapshot
replacement and compaction.

Each job takes the input folder and, optionally, the catalog table root; with
no root a fresh table is made under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from seamline.functions import composition as comp
from seamline.functions import text as T
from seamline.operators.dedup import keep_last
from seamline.plans import crawl
from seamline.plans.cleaning import CRAWL_ORDER, clean_catalog
from seamline.schemas import CATALOG_COLUMNS, CATALOG_KEY
from seamline.session import checkpoint_dir, scratch_path
from seamline.sources import catalog_table as ct
from seamline.sources.csv_snapshots import load_snapshot_csv
from seamline.sources.page_index import update_index
from seamline.sources.tables import catalog_history, detail_rows


def _root(spark: SparkSession, table_root: str | None, name: str) -> str:
    return table_root or scratch_path(spark, name)


def run_etl(spark: SparkSession, data_dir: str, table_root: str | None = None,
            report_root: str | None = None, index_root: str | None = None) -> DataFrame:
    """Stored crawl pages to cleaned catalog rows appended to the catalog table.

    Pages are parsed once into the page index, which is kept for later loads if
    ``index_root`` is given; the listing and detail crawls are joins on that index; the
    cleaning is one partially aggregated shuffle. Unknown description labels are written
    to a report table. Returns the cleaned rows of this load.
    """
    root = _root(spark, table_root, "catalog")
    reports = report_root or root.rstrip("/") + "_reports"
    checkpoint_dir(spark)
    index = update_index(spark, data_dir, index_root)
    drift = crawl.unknown_labels(crawl.index_blocks(index))
    drift.write.mode("append").parquet(reports + "/attribute_drift")
    cleaned = clean_runs(index, crawl.run_seeds(spark, data_dir)).checkpoint(eager=True)
    ct.append_snapshot(spark, cleaned, root)
    return cleaned


def clean_runs(index: DataFrame, seeds: DataFrame) -> DataFrame:
    """The catalog rows of all runs in a page index; ``seeds`` has their seed URLs."""
    cards = crawl.listing_from_index(index, seeds)
    return clean_catalog(crawl.details_from_index(index, cards, crawl.run_stamps(index)), "positional")


def reload_runs(index: DataFrame, added_in: int, seeds: DataFrame, table_root: str) -> None:
    """Bring the catalog table up to date with the pages that load ``added_in`` put into the
    page index. Doing it again changes nothing.

    A run that got pages is loaded as a whole, in place of the snapshot it had before, also
    where its stamp has moved; so are other runs that share one of these stamps."""
    spark = index.sparkSession
    checkpoint_dir(spark)
    stamp = lambda latest: T.parse_stamp(F.date_format(latest, T.STAMP_FORMAT))
    before = F.max(F.when(F.col("added_in") < added_in, F.col("fetched_at")))
    runs = index.groupBy("run_id").agg(stamp(F.max("fetched_at")).alias("stamp"), stamp(before).alias("stamp_before"),
                                       F.max("added_in").alias("changed_in")).checkpoint()
    stamps = (runs.filter(F.col("changed_in") >= added_in).select(F.explode(F.array("stamp", "stamp_before")).alias("scrapy_datetime"))
              .filter(F.col("scrapy_datetime").isNotNull()).distinct().checkpoint())
    again = runs.join(stamps, runs["stamp"] == stamps["scrapy_datetime"], "left_semi").select("run_id")
    part = scratch_path(spark, "changed-runs")
    index.join(again, "run_id", "left_semi").write.parquet(part)
    cleaned = clean_runs(spark.read.schema(index.schema).parquet(part), seeds).checkpoint()
    ct.replace_snapshots(spark, cleaned, table_root, stamps)


def append_snapshot(spark: SparkSession, data_dir: str,
                    table_root: str | None = None) -> DataFrame:
    """Append the history rows as a new batch (no key check) and return the table."""
    root = _root(spark, table_root, "catalog")
    ct.append_snapshot(spark, catalog_history(spark, data_dir), root)
    return ct.read_catalog(spark, root)


def catalog_compaction(spark: SparkSession, data_dir: str,
                       table_root: str | None = None) -> DataFrame:
    """Rewrite the catalog table without double-append copies, atomically.

    With no table root, the history is first loaded into a fresh table."""
    root = table_root
    if root is None:
        root = _root(spark, None, "catalog")
        ct.append_snapshot(spark, catalog_history(spark, data_dir), root)
    ct.compact_catalog(spark, root)
    return ct.read_catalog(spark, root).select(*CATALOG_COLUMNS)


def upsert_snapshots(spark: SparkSession, data_dir: str,
                     table_root: str | None = None) -> DataFrame:
    """Reload the runs of the raw detail rows: each freshly cleaned snapshot
    replaces the stored snapshot with the same stamp.

    With no table root, the history is first loaded into a fresh table. The
    new batch is materialised once; applying it again leaves the table as is.
    """
    root = table_root
    if root is None:
        root = _root(spark, None, "catalog")
        ct.append_snapshot(spark, catalog_history(spark, data_dir), root)
    checkpoint_dir(spark)
    batch = clean_catalog(detail_rows(spark, data_dir), "positional").checkpoint(eager=True)
    ct.replace_snapshots(spark, batch, root)
    return ct.read_catalog(spark, root).select(*CATALOG_COLUMNS)


def merge_catalogs(crawl_rows: DataFrame, history: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """One row per catalog key from three sources, and where it came from. Freshly cleaned
    rows win over the history, and that over CSV rows, of which the last line wins; no
    value is taken from a losing row. Rows without an article code are left out."""
    sources = [(csv_rows.withColumn("product_category", F.lit(None).cast("string")), "csv"),
               (history, "history"), (crawl_rows, "crawl")]
    every = None
    for rank, (rows, name) in enumerate(sources):
        rows = rows.filter(F.col("product_id").isNotNull()).withColumns(
            {"rank": F.lit(rank), "source": F.lit(name)})
        every = rows if every is None else every.unionByName(rows, allowMissingColumns=True)
    rest = [c for c in CATALOG_COLUMNS if c not in CATALOG_KEY]
    return keep_last(every, CATALOG_KEY, ["rank", "file_name", "line_no"], [*rest, "source"]).select(
        *CATALOG_COLUMNS, "source")


def backfill_catalog(spark: SparkSession, data_dir: str, table_root: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """One catalog from the old table, the exported CSV snapshots and the raw crawl rows.

    The merged rows become the whole catalog table, so that a second run changes nothing;
    CSV lines that do not parse are appended to the quarantine table."""
    checkpoint_dir(spark)
    merged = merge_catalogs(clean_catalog(detail_rows(spark, data_dir)), catalog_history(spark, data_dir),
                            load_snapshot_csv(spark, data_dir, quarantine_path)).checkpoint(eager=True)
    ct.replace_catalog(spark, merged, _root(spark, table_root, "catalog"))
    return merged


def with_named_shares(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """The distinct rows of ``catalog`` with fibre shares by name, and ``shares_from``, the stamp
    of the crawl that they come from.

    An article's shares are read from its last main composition line in the latest crawl that is
    not after the row, or else in its first crawl. An article that was never crawled keeps the
    stored shares. A crawl counts once per article before rows are compared, so an article has
    no more rows in one task than there are snapshots."""
    lines = (raw.filter(F.col("composition_raw").isNotNull() & ~comp.is_part_line("composition_raw") & T.is_digits("product_id"))
             .select(F.col("product_id").try_cast("long").alias("product_id"), T.parse_stamp("scrapy_datetime").alias("scrapy_datetime"),
                     *CRAWL_ORDER, "composition_raw")
             .filter(F.col("product_id").isNotNull() & F.col("scrapy_datetime").isNotNull()))
    crawled = keep_last(lines, ["product_id", "scrapy_datetime"], CRAWL_ORDER, ["composition_raw"]).select(
        "product_id", "scrapy_datetime", F.struct("scrapy_datetime", "composition_raw").alias("source"))
    rows = catalog.select(*CATALOG_COLUMNS).distinct().withColumn("stored", F.lit(True))
    article = Window.partitionBy("product_id")
    until_now = article.orderBy("scrapy_datetime", F.col("stored").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    source = F.coalesce(F.last("source", ignorenulls=True).over(until_now), F.min("source").over(article))
    matched = rows.unionByName(crawled, allowMissingColumns=True).withColumn("source", source).filter("stored")
    shares = comp.named_shares("source.composition_raw")
    return matched.select(*[F.coalesce(shares[c], F.col(c)).alias(c) if c in shares else F.col(c) for c in CATALOG_COLUMNS],
                          F.col("source.scrapy_datetime").alias("shares_from"))


def repair_shares(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Correct the fibre shares that old loads misread by position, and write the corrected
    catalog as the table's next version."""
    checkpoint_dir(spark)
    repaired = with_named_shares(catalog_history(spark, data_dir), detail_rows(spark, data_dir)).checkpoint()
    ct.replace_catalog(spark, repaired, _root(spark, table_root, "catalog"))
    return repaired


APPEND_SNAPSHOT_SQL = """
SELECT *, CAST(scrapy_datetime AS DATE) AS snapshot_date FROM catalog_history
"""

CATALOG_COMPACTION_SQL = "SELECT DISTINCT * FROM catalog_history"


def _upsert_sql() -> str:
    from seamline.plans.cleaning import CLEAN_CATALOG_SQL
    return f"""
WITH new AS (SELECT * FROM ({CLEAN_CATALOG_SQL}))
SELECT h.* FROM catalog_history h
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.scrapy_datetime = h.scrapy_datetime)
UNION ALL SELECT * FROM new
"""


UPSERT_SNAPSHOTS_SQL = _upsert_sql()
