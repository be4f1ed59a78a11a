"""Replacing partitions of a parquet table so that a crash at any point loses nothing.

The new content of the partitions is first written to a change folder of its own beside the
table. Once Spark has marked that write as done the change holds, whether or not it was
swapped in; a swap that was broken off is made up for by the next writer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Beside a table's folder: its changes, and the marker of one that was swapped in.
CHANGES = "-changes"
APPLIED = "_APPLIED"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_change(path: str) -> str:
    """Where to write the next change of the table at ``path``."""
    return f"{path}{CHANGES}/{uuid.uuid4().hex}"


def open_changes(spark: SparkSession, path: str) -> list[str]:
    """Changes of a table that hold but were not wholly swapped in."""
    fs, folder = filesystem(spark, path + CHANGES)
    if not fs.exists(folder):
        return []
    child = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = [status.getPath() for status in fs.listStatus(folder)]
    return [p.toString() for p in found
            if fs.exists(child(p, "_SUCCESS")) and not fs.exists(child(p, APPLIED))]


def swap_in(rows: DataFrame, change: str, path: str, partitions: list[str]) -> None:
    """Put ``rows``, those of ``change``, in place of their partitions; doing it again changes nothing."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)
    fs, marker = filesystem(rows.sparkSession, f"{change}/{APPLIED}")
    fs.create(marker).close()


def forget(spark: SparkSession, change: str) -> None:
    """Remove a change that the caller has written and swapped in."""
    fs, folder = filesystem(spark, change)
    fs.delete(folder, True)
