"""End-to-end tests for the corpus pipeline, using synthetic documents with one case per stage."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import to_multiset, documents, random_text, table


def write_inputs(spark, folder, docs, labels, benchmark_items) -> str:
    documents(spark, docs).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, published_encoder):
    rng = random.Random(0)
    footer = random_text(rng, 8)
    question = random_text(rng, 20)
    clean = [(n, random_text(rng, 80)) for n in range(150)]
    toxic = [
        (n, f"{random_text(rng, 40)} stupid idiot loser {random_text(rng, 40)}")
        for n in range(200, 240)
    ]
    labels = [(n, 0) for n, _ in clean[:120]] + [(n, 1) for n, _ in toxic[:30]]
    edge_cases = [
        (300, None),
        (301, ""),
        (None, random_text(rng, 30)),
        (302, random_text(rng, 100_000)),
    ]
    docs = (
        [(n, f"{text}\n{footer}") for n, text in clean[:3]]
        + clean[3:]
        + toxic
        + edge_cases
    )
    docs += [
        (400, f"{clean[9][1]} again"),
        clean[10],
        (401, f"{random_text(rng, 50)} {question}"),
    ]

    folder = write_inputs(spark, tmp_path, docs, labels, [(1, question)])
    rows = corpus_pipeline.run(spark, folder).collect()
    actual = Counter(
        (row.doc_id, published_encoder.decode(row.token_ids)) for row in rows
    )
    assert actual == Counter(
        (n, text or "") for n, text in [*clean[:2], docs[2], *clean[3:], *edge_cases]
    )


def test_recomputes_n_chars_after_line_dedup(spark):
    docs = documents(spark, [(n, "é\na line that all of them have") for n in range(3)])
    deduped_df = corpus_pipeline.drop_shared_lines(
        spark, docs.withColumn("n_chars", F.lit(30)), ""
    )
    assert to_multiset(deduped_df, "doc_id", "n_chars") == Counter(
        [(0, 1), (1, 1), (2, 30)]
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, [], [], [])
    ).isEmpty()
