"""Preprocess raw documents into training tokens.

The pipeline filters toxic documents, deduplicates lines, keeps one document per near-duplicate
cluster, drops documents contaminated with benchmark text, and tokenizes the rest. Each stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``. All stages except
the last preserve their input columns, including any extra ones.

Null and empty texts pass through every stage and produce no tokens. Rows with a null or duplicate
ID are filtered by their text like any other, so duplicate rows that contain words collapse to one.
A document whose lines are all removed is kept with empty text. Empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.llm import bpe, decontamination, jaccard_join, line_dedup, toxicity
from cargorisk.llm.documents import materialize
from cargorisk.llm.queries import read_table, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate lines retained by a later document and recompute ``n_chars`` if present."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first document in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(docs, bpe.Tokenizer.from_file())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
