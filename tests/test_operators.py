"""Tests for the generic operators, checked against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargorisk.operators import keyed, ranking, skew
from cargorisk.operators.components import connected_components
from cargorisk.operators.keyed import first_per_key, last_per_key, upsert, with_outcome
from tests.builders import rows_of

_TEXT = st.sampled_from([None, "", "a", "A", "a "])
_KEY = st.integers(0, 30)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(_KEY, st.tuples(_TEXT, _TEXT), min_size=15),
    st.dictionaries(_KEY, _TEXT),
)
def test_upsert_writes_only_supplied_columns(spark, existing, changes):
    expected = []
    for key in sorted({*existing, *changes}):
        name, note = existing.get(key, (None, None))
        new_name = changes.get(key, name)
        outcome = "updated" if new_name != name else "unchanged"
        outcome = outcome if key in existing else "inserted"
        expected.append((key, new_name, note, outcome))

    rows = [(key, *values) for key, values in existing.items()]
    before_df = spark.createDataFrame(rows, "id INT, name STRING, note STRING")
    after_df = upsert(
        before_df, spark.createDataFrame(changes.items(), "id INT, name STRING"), ["id"]
    )
    assert rows_of(with_outcome(after_df, before_df, ["id"])) == expected


def test_first_and_last_per_key_return_whole_rows(spark):
    df = spark.sql(
        "VALUES (1, 2, 'b', NULL), (1, 1, NULL, 'y'), (1, 3, 'a', 'z'), "
        "(NULL, NULL, 'c', 'x'), (NULL, 0, NULL, NULL) AS rows(key, turn, one, other)"
    )
    first_df, last_df = (
        dedupe(df, ["key"], ["turn"]) for dedupe in (first_per_key, last_per_key)
    )
    assert rows_of(first_df) == [(None, None, "c", "x"), (1, 1, None, "y")]
    assert rows_of(last_df) == [(None, 0, None, None), (1, 3, "a", "z")]


@pytest.mark.parametrize("most_to_broadcast", [1, 2])
def test_orphan_flags_match_with_and_without_broadcast(
    spark, monkeypatch, most_to_broadcast
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", most_to_broadcast)
    df = spark.sql(f"VALUES (1), (1), (NULL), (-7), (-7), ({2**63 - 1}) AS rows(id)")
    flagged_df = keyed.with_is_orphan(df, spark.range(5), "id", spread_by="id")
    assert [is_orphan for _, is_orphan in rows_of(flagged_df)] == [True] * 3 + [
        False
    ] * 2 + [True]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_join_matches_plain_join_and_salts_hot_and_null_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "MAX_SPLIT_KEYS", 2)
    key_expr = "CASE WHEN id < 1000 THEN 0 WHEN id >= 2000 THEN id % 20 END"
    skewed_df = spark.range(4000).selectExpr("id", f"{key_expr} AS key")
    small_df = spark.range(45).selectExpr("id AS day", "nullif(id % 15, 7) AS key")

    joined_df = skew.HotKeys(skewed_df, ["key"], rows_per_shard=50).join(
        skewed_df, small_df, "id", how=how
    )
    rows = rows_of(joined_df, "id", "day", "key", "shard")

    assert [row[:2] for row in rows] == rows_of(
        skewed_df.join(small_df, "key", how), "id", "day"
    )
    assert max(Counter(row[2:] for row in rows).values()) <= 300


def test_positions_are_contiguous_across_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "IF(id < 400, 'big', NULL) AS kind", "id * 7 % 500 AS value"
    )
    ranked_rows = rows_of(ranking.with_position(df, [F.desc("value")], ["kind"]))
    for kind, size in (("big", 400), (None, 100)):
        assert [row[2] for row in ranked_rows if row[0] == kind] == list(
            range(size, 0, -1)
        )


@pytest.mark.parametrize("skip", [0, 30, ranking.TOP_K_DEPTH, 59_995, 60_000])
def test_sorted_slice_is_correct_at_any_offset(spark, skip):
    rows = ranking.sorted_slice(
        spark.range(60_000), [F.desc("id")], skip, take=15
    ).collect()
    positions = range(1, 60_001)[skip : skip + 15]
    assert rows == [(60_000 - position, position) for position in positions]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(-300, 0)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(220)
    ]
    edges += [(5000, 5000), (5001, 5002), (5002, 5001)]
    expected: list[set[int]] = []
    for edge in edges:
        overlapping = [group for group in expected if not group.isdisjoint(edge)]
        expected = [group for group in expected if group.isdisjoint(edge)]
        expected.append(set(edge).union(*overlapping))

    labels_df = connected_components(
        spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )

    assert sorted(nodes for _, nodes in actual) == sorted(
        sorted(g) for g in expected if len(g) > 1
    )
