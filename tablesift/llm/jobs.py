"""Corpus jobs over a folder with ``documents.parquet`` and ``labels.parquet``.

Each takes ``(spark, folder)`` and returns one row per document. The models that
some jobs learn leave out a fixed share of the documents, by a checksum of their
id, on which the predictions can be measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesift.llm import (exact_dedup, language_id, mixing, near_dedup, packing, personal_data,
                           piece_encoding, quality, substring_dedup, token_counts, toxicity)
from tablesift.session import read_table


def _checksum(parts: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def exact_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of those with equal text."""
    return (exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept",
                    F.lower(F.hex("digest")).alias("text_sha256")))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words seen earlier."""
    cut = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, and all spans in one line."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    fixed = personal_data.KINDS[:-1]
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in fixed],
                        F.sha2(personal_data.listing(*fixed), 256).alias("base_sha256"),
                        personal_data.listing(*personal_data.KINDS).alias("spans"),
                        F.size("id").cast("long").alias("n_id"),
                        F.size(F.concat(*personal_data.KINDS)).cast("long").alias("n_spans"))


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its component of near copies on two-word shingles."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"), width=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    return (mixing.mix(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its failing lines, with quality counts and verdict."""
    found = quality.clean_lines(read_table(spark, folder, "documents"))
    return found.select(*[c for c in found.columns if c not in ("n_kept_words", "clean_text")], "n_kept_words", "clean_text")


def token_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.read_pieces())


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _checksum(5) == 0
    model = toxicity.fit(docs.select("doc_id", "text"), read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_segments")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _checksum(4) == 2
    network = language_id.fit(docs.filter(~held_out))
    return (language_id.identify(docs, network)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return piece_encoding.encode(read_table(spark, folder, "documents"), piece_encoding.read_model())


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
