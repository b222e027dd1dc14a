"""Queries that run the corpus operators on a data directory and return one summary row per input.

Each query takes ``(spark, data_dir)``. Texts and token lists are reported as digests, which is
enough to compare two runs; the operators themselves return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.llm import (
    bpe,
    decontamination,
    hamming_search,
    jaccard_join,
    line_dedup,
    repeats,
    toxicity,
    url_filter,
    warc,
)
from cargorisk.llm.url_filter import ALLOW, BLOCK, Rule
from cargorisk.sources.scratch import new_scratch_path

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the evaluation holdout: a third of documents, excluding null ids."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, excluding the holdout."""
    return toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents; the largest id retains them."""
    return line_dedup.deduplicate_lines(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.measure(*tables).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS ARRAY<STRING>))), 256) AS items_sha256",
        "contaminated",
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by sign-code Hamming distance.

    Embeddings whose dimension differs from the most common one are excluded.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    dimensions = F.nullif(F.array_size("embedding"), F.lit(0))
    num_bits = vectors.agg(F.mode(dimensions, deterministic=True)).first()[0] or 1
    codes = vectors.select(
        F.col("vec_id").alias("id"),
        hamming_search.sign_code("embedding", num_bits).alias("code"),
    )
    return hamming_search.find_nearest_codes(
        codes, codes.filter("id % 20 = 0"), num_bits
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_join.find_components(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(spark, docs, data_dir).score(spark)
    return docs.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in shared scratch storage and read back its metadata."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return a summary per document."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(docs, bpe.Tokenizer.from_file(), with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL as allowed or blocked by ``URL_RULES`` or similarity to URLs they match."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    ).drop("url")
