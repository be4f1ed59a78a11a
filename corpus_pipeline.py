"""Prepares a table of documents for language-model training.

Bad and toxic texts go, one text of each near-duplicate group stays, personal data is
masked, and what remains is packed into training sequences with their token ids. Every stage
reads what the one before has written. Given a folder for that, a run that was broken off
goes on after its last finished stage.

Empty tables pass all stages. Each stage keeps repeated rows or not as its operator says, and
columns of other names as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm import packing, personal_data, quality_rules, simhash, toxicity
from seamline.llm.frames import kept, stored, table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects short, repetitive and probably bad texts."""
    return quality_rules.keep_good_texts(docs)


def toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects probably toxic texts, by what the labelled documents of ``folder`` teach."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks personal data; ``n_chars`` follows the new text."""
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences: one row per piece, with its token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), with_ids=True)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxic),
    ("near duplicates", near_duplicates),
    ("personal data", personal),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All stages over the documents of ``folder``. What each stage returns is kept in a folder of
    its own under ``out``, from which a later call reads the finished ones; without ``out`` it
    goes to the session's scratch folder."""
    docs = table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        step = f"{number}-{name.replace(' ', '-')}"
        if out is None:
            docs = stored(stage(spark, docs, folder), step)
        else:
            docs = kept(lambda: stage(spark, docs, folder), spark, f"{out}/{step}")
    return docs
