"""Load forecast days into the append-only history with first-write-wins semantics."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from cargorisk.functions.expressions import json_literal, aliased_columns
from cargorisk.ingest.csv_files import parse_forecast_lines
from cargorisk.ingest.payloads import FETCH_ORDER
from cargorisk.operators.keyed import first_per_key
from cargorisk.quality.codes import add_placeholders
from cargorisk.quality.forecasts import (
    REJECTED_FILES,
    PayloadCounts,
    PayloadReview,
    validate_files,
)
from cargorisk.schema import DAILY_FORECASTS, DAY_KEY, LOCATIONS, WEATHER_COLUMNS, Table
from cargorisk.session import run_concurrently
from cargorisk.sources.scratch import checkpoint, written
from cargorisk.sources.store import Store, Transform, count_rows_by_date
from cargorisk.sources.text_files import write_csv

log = logging.getLogger(__name__)

# The latest validated batch, saved as CSV for people and tools outside Spark.
FORECAST_SNAPSHOT = Table(
    "forecast_snapshot",
    {
        "location_id": "BIGINT",
        "forecast_date": "DATE",
        "payload_id": "BIGINT",
        **WEATHER_COLUMNS,
    },
    key=DAY_KEY,
)


class Batch:
    """Validated forecast days, one per location and date, materialized once per load.

    The distinct weather ``codes`` (16-bit, so low cardinality) are collected while ``materialize``
    saves the days.
    """

    def __init__(self, days: DataFrame, materialize: Transform = checkpoint):
        observation = Observation()
        self.days = materialize(
            days.observe(
                observation, *aliased_columns(codes="collect_set(weather_code_id)")
            )
        )
        code = F.explode(json_literal(observation.get["codes"], "ARRAY<BIGINT>")).alias(
            "weather_code_id"
        )
        self.codes = days.sparkSession.range(0, 1, numPartitions=1).select(code)
        counts_by_date = count_rows_by_date(self.days)
        self.dates: list[dt.date] = sorted(counts_by_date)
        self.size: int = sum(counts_by_date.values())

    def preview(self, limit: int = 3) -> list[Row]:
        """Return the first ``limit`` rows, ordered by location and date."""
        return FORECAST_SNAPSHOT.conform(self.days).orderBy(*DAY_KEY).take(limit)

    def save_snapshot(self, store: Store) -> None:
        """Overwrite the store's CSV snapshot with this batch."""
        write_csv(
            FORECAST_SNAPSHOT.conform(self.days),
            store.path(FORECAST_SNAPSHOT),
            "overwrite",
        )


@dataclass(frozen=True)
class AppendResult:
    """Counts of a batch's forecast days that were inserted or skipped as already stored."""

    inserted: int
    skipped: int


def ingest_payloads(
    store: Store,
    payloads: DataFrame,
    locations: DataFrame,
    order: Sequence[str] = FETCH_ORDER,
) -> tuple[Batch, PayloadCounts]:
    """Build a batch of the first forecast per location and date; quarantine rejected payloads."""
    review, days = PayloadReview.with_first_days(payloads, locations, order)
    batch, counts, _ = run_concurrently(
        store.spark,
        partial(Batch, days, written),
        review.report,
        partial(review.keep_refused, store),
    )
    return batch, counts


def append_forecasts(store: Store, batch: Batch) -> AppendResult:
    """Append the batch's new forecast days regardless of age. Existing days are never updated."""
    inserted = (
        store.append_absent(DAILY_FORECASTS, batch.days, batch.dates)
        if batch.size
        else 0
    )
    log.info(
        "%d forecast days inserted, %d already stored", inserted, batch.size - inserted
    )
    return AppendResult(inserted, batch.size - inserted)


def stored_days(
    store: Store, batch: Batch, match: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Return the stored rows for a batch's days. Previously loaded days have their original values.

    Add a lineage column to ``match`` to get only the rows that came from this batch.
    """
    return store.read(DAILY_FORECASTS, batch.dates).join(
        batch.days, list(match), "left_semi"
    )


def load_forecast_files(store: Store, files: DataFrame) -> AppendResult:
    """Append new days from valid forecast files, keeping the earliest saved version of each.

    A file that fails a check or matches no location is rejected in full and quarantined with its
    reasons.
    """
    validation_results = checkpoint(validate_files(files, store.read(LOCATIONS)))
    rejected_files = files.join(
        validation_results.filter("size(reasons) > 0"), "file_id"
    )
    valid_lines = parse_forecast_lines(files).join(
        validation_results.filter("size(reasons) = 0"), "file_id"
    )
    order = ("saved_at", "file_id")
    days = first_per_key(
        valid_lines.selectExpr(*DAY_KEY, *order, *WEATHER_COLUMNS), DAY_KEY, order
    )
    batch, _ = run_concurrently(
        store.spark,
        partial(Batch, days),
        partial(store.append_absent, REJECTED_FILES, rejected_files),
    )
    add_placeholders(store, batch.codes)
    return append_forecasts(store, batch)
