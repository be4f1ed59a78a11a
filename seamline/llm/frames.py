"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seamline.session import scratch_path
from seamline.sources.changes import filesystem


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back, so that
    later steps neither recompute it nor depend on a lost executor."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: Callable[[], DataFrame], spark: SparkSession, folder: str) -> DataFrame:
    """What ``df()`` returns, written to ``folder`` and read back; if an earlier run has finished
    that, its table is read instead. An unfinished one is left alone."""
    fs, path = filesystem(spark, folder)
    tables = [status.getPath().toString() for status in fs.listStatus(path)] if fs.exists(path) else []
    done = [t for t in tables if fs.exists(filesystem(spark, f"{t}/_SUCCESS")[1])]
    if not done:
        done = [f"{folder}/{uuid.uuid4().hex}"]
        df().write.parquet(done[0])
    return spark.read.parquet(done[0])


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[str]:
    """The texts of an Arrow column; a null counts as an empty text."""
    return [t or "" for t in column.to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` into tables of about
    ``rows`` rows (more where one group is larger) that never split a group."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.num_rows
        if size < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(keys.searchsorted(keys[-1]))
        if last == 0 and held[0].column(key)[0].as_py() == keys[-1]:
            continue  # still inside one group
        if last == 0:
            whole = pa.Table.from_batches(held)
            last = int(whole[key].to_numpy().searchsorted(keys[-1]))
            yield whole.slice(0, last)
            held = whole.slice(last).to_batches()
        else:
            held[-1] = batch.slice(0, last)
            yield pa.Table.from_batches(held)
            held = [batch.slice(last)]
        size = sum(b.num_rows for b in held)
    if held:
        yield pa.Table.from_batches(held)
