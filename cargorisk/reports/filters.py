"""Filters shared by the report pages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.sources.scratch import checkpoint

Day = dt.date | str


def filter_date_range(rows: DataFrame, start: Day | None, end: Day | None) -> DataFrame:
    """Filter to dates from ``start`` to ``end``, inclusive. A missing bound is ignored."""
    if start:
        rows = rows.filter(F.col("forecast_date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.filter(F.col("forecast_date") <= F.lit(end).cast("date"))
    return rows


def filter_by_values(rows: DataFrame, **choices: Collection) -> DataFrame:
    """Filter to rows where every column in ``choices`` has one of its allowed values.

    An empty collection disables that column's filter. Nulls never match an active filter.
    """
    for column, values in choices.items():
        if values:
            rows = rows.filter(F.col(column).isin(list(values)))
    return rows


def sort_by_date(rows: DataFrame) -> DataFrame:
    """Sort rows by date for a chart or an export.

    The hash is a secondary sort key only so that one date can span multiple partitions.
    """
    return rows.orderBy("forecast_date", F.xxhash64(*rows.columns))


def get_max_date(rows: DataFrame) -> dt.date | None:
    """Return the latest forecast date in the data. Reports use this, never the current date."""
    return rows.selectExpr("max(forecast_date)").first()[0]


def filter_by_date(rows: DataFrame, forecast_date: dt.date | None) -> DataFrame:
    """Filter to a single date; ``None`` matches no rows.

    Comparing with a literal allows predicate pushdown through joins to the scans.
    """
    return rows.filter(F.col("forecast_date") == F.lit(forecast_date))


def get_latest_day(
    rows: DataFrame, forecasts_df: DataFrame
) -> tuple[dt.date | None, DataFrame]:
    """Return the latest date in ``rows``, which derives from ``forecasts_df``, and that date's rows.

    Computing the max date from ``rows`` would score the full history. It nearly always equals the
    latest forecast date, so try that first and fall back to a full scan only if it has no rows.
    """
    latest_date = get_max_date(forecasts_df)
    latest_df = checkpoint(filter_by_date(rows, latest_date))
    if latest_date is not None and latest_df.isEmpty():
        latest_date = get_max_date(rows)
        latest_df = checkpoint(filter_by_date(rows, latest_date))
    return latest_date, latest_df
