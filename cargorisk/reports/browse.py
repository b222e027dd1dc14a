"""Helpers for interactive report clients: filter choices, pagination and the action legend."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.risk import score_to_action, score_to_level
from cargorisk.operators.keyed import union_by_name
from cargorisk.operators.ranking import sorted_slice, with_position
from cargorisk.reports.views import ALL_COUNT_COLUMNS, Views

PAGE_SIZE = 15

_NAMED_DIMENSIONS = ("warehouse_name", "cargo_name", "regulatory_body")


def filter_choices(views: Views) -> DataFrame:
    """Return the distinct values for each report filter, numbered in code point order."""
    dates_df = views.daily_forecast.selectExpr("forecast_date").distinct()
    stack_args = ", ".join(f"'{name}', {name}" for name in _NAMED_DIMENSIONS)
    choices = [
        dates_df.selectExpr(
            "'forecast_date' AS dimension", "CAST(forecast_date AS STRING) AS value"
        ),
        views.assessed_holdings.selectExpr(
            f"stack({len(_NAMED_DIMENSIONS)}, {stack_args}) AS (dimension, value)"
        ),
    ]
    return with_position(
        union_by_name(choices).dropna().distinct(), ["value"], group=["dimension"]
    )


def detail_page(
    views: Views,
    conditions: Iterable[Column | str] = (),
    sort_by: str = "risk_score",
    descending: bool = True,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page (1-based) of the detail rows that match all conditions.

    Nulls sort last and ties are broken by the assessment key, so pages never overlap or skip a
    row. Each row includes its ``position`` and ``total_rows``, the number of matching rows.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    conditions = list(conditions)
    df = counts_df = _apply_filters(views.detail, conditions).withColumn(
        "assessments", F.lit(1)
    )
    # Count from the pre-aggregated table unless a condition references a warehouse-level column.
    tokens = set(re.findall(r"\w+", " ".join(map(str, conditions)).lower()))
    if tokens.isdisjoint(set(views.detail.columns) - set(views.tally.columns)):
        counts_df = _apply_filters(views.tally, conditions)
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    sort_keys = [direction(sort_by), *views.DETAIL_KEY]
    page_df = sorted_slice(
        df.drop("assessments"), sort_keys, (page - 1) * page_size, page_size
    )
    total_df = counts_df.selectExpr("coalesce(sum(assessments), 0)")
    return page_df.withColumn("total_rows", total_df.scalar())


def action_legend(views: Views) -> DataFrame:
    """Return each risk level with its recommended action and assessment count."""
    counts = ", ".join(
        f"coalesce(sum({name}), 0)" for _, name in sorted(ALL_COUNT_COLUMNS.items())
    )
    return (
        views.counted_forecasts.selectExpr(f"array({counts}) AS counts")
        .selectExpr("posexplode(counts) AS (score, assessments)")
        .select(
            score_to_level("score").alias("risk_level"),
            score_to_action("score").alias("recommended_action"),
            "assessments",
        )
    )


def _apply_filters(df: DataFrame, conditions: Iterable[Column | str]) -> DataFrame:
    return reduce(lambda acc, condition: acc.filter(condition), conditions, df)
