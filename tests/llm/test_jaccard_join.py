"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cargorisk.llm import jaccard_join
from cargorisk.llm.jaccard_join import SimilarityConfig
from tests.llm.corpus import to_multiset, documents, random_text, retained_docs, words

SMALL_TASK_CONFIG = SimilarityConfig(rows_per_block=8, entries_per_task=1500)


def shingles(text: str) -> frozenset:
    tokens = text.encode().lower().split()
    return frozenset(
        tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))
    )


def links(shingle_sets: dict) -> dict:
    return {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build near and exact duplicates, a transitive chain, and pairs around the threshold."""
    rng = random.Random(4)
    base, chain, passage, at_threshold, below_threshold = (
        words(rng, count) for count in (90, 260, 40, 14, 13)
    )
    texts = [
        [rng.choice("xyz") if rng.random() < 0.025 else w for w in base]
        for _ in range(90)
    ]
    texts += [chain[start : start + 60] for start in range(0, 200, 5)]
    texts += [passage + words(rng, rng.randint(2, 30)) for _ in range(40)]
    texts += [base] * 30 + [
        at_threshold,
        at_threshold[:-2],
        below_threshold,
        below_threshold[:-2],
        ["Two", "WORDS"],
        ["two\twords"],
    ]
    texts += [["two"], ["É"], ["é"], [], []]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_TASK_CONFIG])
def test_connected_components_match_brute_force(spark, corpus, similarity):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in corpus}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for pair in links(shingle_sets):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    )
    assert (
        to_multiset(jaccard_join.find_components(documents(spark, corpus), similarity))
        == expected
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark, corpus):
    pairs_df, members_df = jaccard_join.find_similar_pairs(
        documents(spark, corpus), SMALL_TASK_CONFIG
    )
    first_doc_by_set = {
        row.set: row.doc_id for row in sorted(members_df.collect(), reverse=True)
    }
    actual = [
        (tuple(sorted(first_doc_by_set[set_id] for set_id in row[:2])), row.jaccard)
        for row in pairs_df.collect()
    ]
    assert len(first_doc_by_set) == len({shingles(text) for _, text in corpus})
    assert sorted(actual) == sorted(
        links(
            {
                doc_id: shingles(corpus[doc_id][1])
                for doc_id in sorted(first_doc_by_set.values())
            }
        ).items()
    )


def test_similar_document_counts_include_exact_duplicates(spark, corpus):
    degrees = Counter(
        doc_id
        for pair in links({n: shingles(text) for n, text in corpus})
        for doc_id in pair
    )
    counts_df = jaccard_join.count_similar_documents(
        documents(spark, corpus), SMALL_TASK_CONFIG
    )
    assert to_multiset(counts_df) == Counter(
        (doc_id, degrees[doc_id]) for doc_id, _ in corpus
    )


def test_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    long_text, a, b, c = (random_text(rng, count) for count in (200_000, 30, 30, 30))
    expected = [
        (1, long_text),
        (5, a),
        (5, b),
        (None, c),
        (6, None),
        (6, None),
        (7, ""),
        (None, " "),
    ]
    duplicates = [(2, f"{long_text} more"), (5, a), (None, a), (9, b), (None, c)]
    deduped_df = jaccard_join.drop_near_duplicates(
        documents(spark, duplicates + expected)
    )
    assert retained_docs(deduped_df) == Counter(expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    base = words(rng, 100)
    variants = (
        base[:pos] + [f"edit{pos}-{n}"] + base[pos + 1 :]
        for pos in range(100)
        for n in range(9)
    )
    rows = list(enumerate(map(" ".join, [base, *variants])))
    original_tiles = jaccard_join._tiles
    tile_counts = []

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", spy_on_tiles)
    components_df = jaccard_join.find_components(
        documents(spark, rows), SimilarityConfig(rows_per_block=16)
    )
    assert to_multiset(components_df, "component_id") == {
        (0,): 901
    } and tile_counts == [0]


def test_empty_input(spark):
    assert jaccard_join.find_components(documents(spark, [])).isEmpty()


def test_tile_overlaps_with_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = rng.random((2, 120, 300)) < np.linspace(0, 0.6, 300) ** 2
    weights = rng.integers(1, 9, 300)

    def to_sparse_entries(block):
        return pa.array(
            [[{"c": c, "w": weights[c]} for c in np.flatnonzero(row)] for row in block]
        )

    overlaps = jaccard_join.compute_overlaps(
        to_sparse_entries(left), to_sparse_entries(right)
    )
    assert (overlaps == (left * weights) @ right.T).all()
