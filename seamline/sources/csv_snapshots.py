"""Catalog snapshots as CSV files: export one file per snapshot, and load
exported lines back into typed rows with a quarantine for lines that do not
parse.

Export builds each CSV line with built-in expressions (RFC 4180 quoting:
fields holding a comma, quote or line break are quoted, quotes doubled; null
is an empty field) and writes text files partitioned by snapshot, so every
snapshot's rows land in one file behind its header. Loading parses lines with
``from_csv`` against a declared schema; a field-count or type failure marks the
line bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampNTZType
from pyspark.sql.window import Window

from seamline.functions.text import STAMP_FORMAT
from seamline.session import checkpoint_dir, scratch_path
from seamline.sources.tables import catalog_history, snapshot_csv

# Column order of exported files; the first, unnamed column is a row index.
CSV_COLUMNS = ["product_id", "fit", "sustainable", "product_name", "product_price",
               "color_name", "style_id", "color_id", "scrapy_datetime", "size_number",
               "size_model", "cotton", "polyester", "elastane", "elasterell"]
HEADER = "," + ",".join(CSV_COLUMNS)

LINE_SCHEMA = ("row_index STRING, product_id BIGINT, fit STRING, sustainable STRING, "
               "product_name STRING, product_price DOUBLE, color_name STRING, "
               "style_id BIGINT, color_id BIGINT, scrapy_datetime TIMESTAMP_NTZ, "
               "size_number INT, size_model STRING, cotton DOUBLE, polyester DOUBLE, "
               "elastane DOUBLE, elasterell DOUBLE, bad_record STRING")
# Stands for an empty field while a line is parsed, so that a quoted empty text stays one.
NULL_MARK = "\x00"
CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "bad_record",
               "quote": '"', "escape": '"', "nullValue": NULL_MARK, "emptyValue": "",
               "timestampNTZFormat": STAMP_FORMAT}

EXPORT_COLUMNS = ["scrapy_datetime", "row_index", "product_id", "style_id", "color_id",
                  "product_name", "color_name", "fit", "product_price", "size_number",
                  "size_model", "cotton", "polyester", "elastane", "elasterell", "sustainable"]
LOADED_COLUMNS = ["file_name", "line_no"] + CSV_COLUMNS


def csv_field(c: Column, dtype) -> Column:
    """One CSV field: null is empty; empty text and text with a comma, quote or line
    break is quoted with quotes doubled."""
    if isinstance(dtype, TimestampNTZType):
        text = F.date_format(c, STAMP_FORMAT)
    elif isinstance(dtype, DoubleType):
        text = c.cast("string")
    else:
        text = c.cast("string")
    if isinstance(dtype, StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike('[,"\r\n]') | (text == ""), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def number_rows(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``df`` with ``row_index``, which counts the rows of each ``group`` from 0 in ``order``
    (``order`` begins with the group).

    The rows are sorted over all tasks by ranges; a row's number is its place in the task
    plus the group's rows in the tasks before, so a large group is no single task's work."""
    placed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftright("place", 33)
    parts = placed.groupBy(F.col(group).alias("of_group"), task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # One row for each group and task.
    before = F.sum("n").over(Window.partitionBy("of_group").orderBy("task")) - F.col("n")
    parts = parts.select("of_group", "task", (before - F.col("first")).alias("shift"))
    return placed.join(parts, placed[group].eqNullSafe(parts["of_group"]) & (task == parts["task"])).withColumn(
        "row_index", F.col("place") + F.col("shift")).select(*df.columns, "row_index")


def export_snapshot_csv(df: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV file per snapshot under ``out_dir`` (a ``snapshot=`` folder
    each; the folder must not exist yet) and return the exported rows with
    their row index.

    Rows are numbered within their snapshot by any number of tasks; only the file itself
    is written by one."""
    checkpoint_dir(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in ["scrapy_datetime", *CSV_COLUMNS]]
    indexed = number_rows(df, "scrapy_datetime", order).select(*EXPORT_COLUMNS).checkpoint(eager=True)
    types = {f.name: f.dataType for f in indexed.schema.fields}
    line = F.concat_ws(",", F.col("row_index").cast("string"),
                       *[csv_field(F.col(c), types[c]) for c in CSV_COLUMNS])
    snapshot = F.date_format("scrapy_datetime", "yyyyMMdd'T'HHmmss")
    body = indexed.select(snapshot.alias("snapshot"), F.col("row_index").alias("n"),
                          line.alias("value"))
    headers = (indexed.select(snapshot.alias("snapshot")).distinct()
               .select("snapshot", F.lit(-1).cast("long").alias("n"),
                       F.lit(HEADER).alias("value")))
    lines = body.unionByName(headers)
    (lines.repartition("snapshot").sortWithinPartitions("snapshot", "n")
     .select("snapshot", "value").write.mode("errorifexists").partitionBy("snapshot")
     .text(out_dir))
    return indexed


def classify_lines(lines: DataFrame) -> DataFrame:
    """Snapshot-CSV lines with ``kind`` (header, blank, good, bad) and, for good
    lines, the parsed fields in struct ``r``."""
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r$", "")
    parsed = lines.withColumn("clean", clean).withColumn(
        "r", F.when((F.col("clean") != "") & (F.col("clean") != HEADER),
                    F.from_csv(F.col("clean"), LINE_SCHEMA, CSV_OPTIONS)))
    kind = (F.when(F.col("clean") == HEADER, "header").when(F.col("clean") == "", "blank")
            .when(F.col("r.bad_record").isNull(), "good").otherwise("bad"))
    return parsed.withColumn("kind", kind)


def load_lines(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Typed catalog rows from ``(file_name, line_no, line)`` rows; bad lines go
    to (are appended to) the quarantine table at ``quarantine_path`` when it is given."""
    c = classify_lines(lines)
    if quarantine_path is not None:
        (c.filter(F.col("kind") == "bad").select("file_name", "line_no", "line")
         .write.mode("append").parquet(quarantine_path))
    good = c.filter(F.col("kind") == "good")
    return good.select("file_name", "line_no", *[F.col("r")[k].alias(k) for k in CSV_COLUMNS])


def load_snapshot_csv(spark: SparkSession, data_dir: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Typed catalog rows from the exported CSV lines of ``data_dir``; with no
    quarantine path, bad lines go to a fresh table in the checkpoint folder."""
    path = quarantine_path or scratch_path(spark, "csv_quarantine")
    return load_lines(snapshot_csv(spark, data_dir), path)


def export_catalog_history(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Export every snapshot of the catalog history as a CSV file."""
    return export_snapshot_csv(catalog_history(spark, data_dir),
                               out_dir or scratch_path(spark, "snapshot_csv"))


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file: lines, headers, blanks, loaded and quarantined lines."""
    c = classify_lines(snapshot_csv(spark, data_dir))
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == "header").alias("n_headers"),
        F.count_if(F.col("kind") == "blank").alias("n_blank"),
        F.count_if(F.col("kind") == "good").alias("n_good"),
        F.count_if(F.col("kind") == "bad").alias("n_bad"),
    )


def read_exported_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Exported files as ``(file_name, line_no, line)`` rows, for reloading. A record
    whose quoted text holds line breaks is one row, numbered by its first line."""
    text = (spark.read.option("lineSep", "\n").text(out_dir)
            .withColumn("file_name", F.input_file_name()).withColumn("at", F.monotonically_increasing_id()))
    w = Window.partitionBy("file_name").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = text.select("file_name", "value", F.row_number().over(w).cast("int").alias("n"),
                        (F.sum(quotes).over(w) - quotes).alias("quotes_before"))
    # A line begins a record when all quotes before it are closed.
    begins = F.when(F.col("quotes_before") % 2 == 0, F.col("n"))
    lines = lines.withColumn("line_no", F.max(begins).over(Window.partitionBy("file_name").orderBy("n")))
    return lines.groupBy("file_name", "line_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "value"))), lambda x: x["value"]), "\n").alias("line"))


EXPORT_SNAPSHOT_CSV_SQL = """
SELECT scrapy_datetime,
       row_number() OVER (PARTITION BY scrapy_datetime ORDER BY
         product_id NULLS FIRST, fit NULLS FIRST, sustainable NULLS FIRST,
         product_name NULLS FIRST, product_price NULLS FIRST, color_name NULLS FIRST,
         style_id NULLS FIRST, color_id NULLS FIRST, scrapy_datetime NULLS FIRST,
         size_number NULLS FIRST, size_model NULLS FIRST, cotton NULLS FIRST,
         polyester NULLS FIRST, elastane NULLS FIRST, elasterell NULLS FIRST) - 1 AS row_index,
       product_id, style_id, color_id, product_name, color_name, fit, product_price,
       size_number, size_model, cotton, polyester, elastane, elasterell, sustainable
FROM catalog_history
"""
