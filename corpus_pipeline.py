"""From raw documents to token ids: drop toxic texts, exact copies and near copies,
mix the sources to their target weights, and encode what is left.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before it
kept; all but the last return the columns of ``docs``. ``folder`` holds the tables
``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesift.llm import exact_dedup, mixing, near_dedup, piece_encoding, toxicity
from tablesift.llm.text import stored
from tablesift.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return piece_encoding.encode(docs, piece_encoding.read_model())


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode as pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``. Each result is written to the session's
    checkpoint folder and read again by the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
