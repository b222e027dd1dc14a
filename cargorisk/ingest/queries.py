"""Ingestion steps exposed as queries over a directory of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cargorisk.ingest import csv_files, payloads
from cargorisk.schema import (
    CSV_FILES,
    DAY_KEY,
    FORECAST_PAYLOADS,
    LOCATIONS,
    WEATHER_COLUMNS,
)
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def expand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload's time axis and five arrays into rows in local time."""
    return payloads.expand_series(Dataset(spark, data_dir).read(FORECAST_PAYLOADS))


def normalize_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each payload to the storage schema: one row per local day, with rounded values."""
    days = payloads.normalize_days(Dataset(spark, data_dir).read(FORECAST_PAYLOADS))
    return days.selectExpr(
        "payload_id", "forecast_date", "location_id", *WEATHER_COLUMNS
    )


def forecast_preview(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Preview the first rows that a load would write, without running the load."""
    dataset = Dataset(spark, data_dir)
    batch = payloads.select_first_daily_forecasts(
        dataset.read(FORECAST_PAYLOADS), dataset.read(LOCATIONS)
    )
    return (
        batch.selectExpr(*DAY_KEY, "payload_id", *WEATHER_COLUMNS)
        .orderBy(*DAY_KEY)
        .limit(rows)
    )


def read_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved forecast CSV files into typed rows, regardless of column order."""
    lines = csv_files.parse_forecast_lines(Dataset(spark, data_dir).read(CSV_FILES))
    return lines.selectExpr("file_id", "line_no", *csv_files.FORECAST_FILE_COLUMNS)


def resolve_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each forecast file's location by city and state, and log the unmatched count."""
    dataset = Dataset(spark, data_dir)
    file_locations = checkpoint(
        csv_files.resolve_file_locations(
            dataset.read(CSV_FILES), dataset.read(LOCATIONS)
        )
    )
    if unmatched_count := file_locations.filter("matches = 0").count():
        log.critical(
            "%d forecast files match no location and cannot be loaded", unmatched_count
        )
    return file_locations
