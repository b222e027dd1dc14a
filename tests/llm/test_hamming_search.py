"""Tests for Hamming nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cargorisk.llm.hamming_search import find_nearest_codes, sign_code
from tests.llm.corpus import to_multiset, table


def create_codes_df(spark, rows, bits):
    def to_int64_words(code):
        return [
            ((code >> shift) + 2**63) % 2**64 - 2**63 for shift in range(0, bits, 64)
        ]

    rows = [
        (id, to_int64_words(code) if isinstance(code, int) else code)
        for id, code in rows
    ]
    return table(spark, rows, "id bigint, code array<bigint>")


def brute_force_top_k(items, queries, k):
    def find_nearest(query):
        return sorted(((query ^ code).bit_count(), id) for id, code in items)[:k]

    return Counter(
        (query_id, rank, id, distance)
        for query_id, query in queries
        for rank, (distance, id) in enumerate(find_nearest(query), start=1)
    )


@pytest.mark.parametrize(("bits", "codes_per_cell"), [(64, 16_384), (72, 40)])
def test_results_are_exact_with_ties_duplicates_and_skew(spark, bits, codes_per_cell):
    rng = random.Random(bits)
    centre = rng.getrandbits(bits)
    codes = [rng.getrandbits(bits) for _ in range(1200)] + [centre] * 300
    codes += [
        centre ^ 1 << rng.randrange(bits) ^ 1 << rng.randrange(bits) for _ in range(500)
    ]
    rng.shuffle(codes)
    items = list(enumerate(codes))
    queries = [*items[::20], (-1, centre ^ 2**bits - 1)]
    input_dfs = create_codes_df(spark, items, bits), create_codes_df(
        spark, queries, bits
    )
    assert to_multiset(
        find_nearest_codes(*input_dfs, bits, 7, codes_per_cell)
    ) == brute_force_top_k(items, queries, 7)


def test_fewer_than_k_items_with_duplicate_and_invalid_rows(spark):
    items = [(1, 0b000), (2, 0b111), (3, 0b001)]
    codes_df = create_codes_df(
        spark, [*items, items[0], (None, 0), (4, None), (5, [None]), (6, [0, 0])], 3
    )
    assert to_multiset(find_nearest_codes(codes_df, codes_df, 3)) == brute_force_top_k(
        items, items, 10
    )


def test_empty_items_or_queries(spark):
    codes_df = create_codes_df(spark, [(1, 1)], 1)
    empty_df = create_codes_df(spark, [], 1)
    assert (
        find_nearest_codes(codes_df, empty_df, 1).isEmpty()
        and find_nearest_codes(empty_df, codes_df, 1).isEmpty()
    )


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, float("nan"), None] + [2.0] * 60, [1.0], [], None]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    codes = [row[0] for row in vectors_df.select(sign_code("vector", 65)).collect()]
    assert codes == [[~0b11110, 1], None, None, None]
