"""Compare queries with their SQL equivalents on the sample tables and check two physical plans."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from cargorisk.llm import documents, queries
from cargorisk.plain_sql import plain_sql
from cargorisk.sources.scratch import written
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL_EQUIVALENT = [
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.nearest_sign_codes,
    queries.near_duplicate_components,
    queries.archived_pages,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL_EQUIVALENT)
def test_query_matches_sql_equivalent(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), plain_sql(query.__name__), sample_dir)


@pytest.mark.parametrize(
    ("query", "steps"),
    [
        (
            queries.deduplicated_lines,
            r"Window \[dense_rank(?:(?!Exchange).)*Exchange range",
        ),
        (
            queries.benchmark_contamination,
            r"BroadcastHashJoin \[hash(?:(?!Exchange).)*FileScan",
        ),
    ],
)
def test_plan_uses_expected_native_operators(
    spark, sample_dir, monkeypatch, query, steps
):
    """Line ranking reuses the range shuffle, and text windows are joined before any shuffle."""

    def print_plan(df):
        df.explain()
        return df

    monkeypatch.setattr(documents, "written", lambda df: written(print_plan(df)))
    with redirect_stdout(StringIO()) as plans:
        print_plan(query(spark, sample_dir))
    assert re.search(steps, plans.getvalue(), re.DOTALL)
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans.getvalue()
    )
