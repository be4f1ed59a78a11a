"""Read the input tables with declared schemas (never inferred)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seamline.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` (``<name>.parquet``) with its declared schema.

    The parquet scan keeps predicate pushdown and column pruning: callers select
    and filter, Catalyst pushes both into the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crawl run."""
    return read_table(spark, data_dir, "crawl_runs")


def crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages of every fetch."""
    return read_table(spark, data_dir, "crawl_pages")


def detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw detail rows exported by crawl runs."""
    return read_table(spark, data_dir, "detail_rows")


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned snapshots appended by earlier loads."""
    return read_table(spark, data_dir, "catalog_history")


def snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of exported snapshot CSV files."""
    return read_table(spark, data_dir, "snapshot_csv")
