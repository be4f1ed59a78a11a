"""Labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, 0 to ``folds`` - 1, the same on every run; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(-1))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int | None = None) -> DataFrame:
    """``(text, label)`` of the labelled documents outside the held-out fold, or of ``rows`` of them.

    Which ones is decided by a hash of the id. Of several labels for one document the
    largest counts; null labels are ignored, as are repeated rows of a document."""
    chosen = (labels.filter(F.col(label).isin(0, 1) & (fold("doc_id", folds) != held_out))
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    if rows is not None:
        # At most ``rows`` pairs of two numbers, so the broadcast is bounded.
        chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = docs.select("doc_id", "text").join(chosen, "doc_id")
    return found.groupBy("doc_id").agg(F.first("text").alias("text"), F.first("label").alias("label")).select("text", "label")
