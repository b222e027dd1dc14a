"""Validation of forecasts from API payloads and saved CSV files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.expressions import (
    aliased_columns,
    matching_condition_names,
    sql_array,
    sum_columns,
)
from cargorisk.functions.readings import (
    is_implausible_humidity,
    has_implausible_temperature,
    is_finite,
)
from cargorisk.ingest.csv_files import (
    FORECAST_FILE_COLUMNS,
    parse_forecast_lines,
    resolve_file_locations,
)
from cargorisk.ingest.payloads import (
    REJECTION_REASONS,
    HAS_WARNING,
    VALIDATION_COLUMNS,
    deduplicate_payloads,
    validate_payloads,
    split_by_validity,
)
from cargorisk.policy import HORIZON_DAYS
from cargorisk.schema import CSV_FILES, FORECAST_PAYLOADS, VARIABLES, Table
from cargorisk.sources.scratch import checkpoint
from cargorisk.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_PAYLOADS = Table(
    "refused_payloads",
    {**FORECAST_PAYLOADS.columns, "fault": "STRING"},
    FORECAST_PAYLOADS.key,
)
REJECTED_FILES = Table(
    "refused_files", {**CSV_FILES.columns, "reasons": "ARRAY<STRING>"}, CSV_FILES.key
)

RANGE_CHECKS = {
    "temperature_range": has_implausible_temperature("temp_max_f", "temp_min_f"),
    "humidity_range": is_implausible_humidity("humidity_avg_pct"),
}

# Per-payload SQL expressions that are summed to produce the totals.
_PAYLOAD_TOTALS = {
    "accepted": "int(accepted)",
    "warned": "int(accepted AND warned)",
    "steps": "IF(accepted, steps, 0)",
    **{reason: f"int(fault = '{reason}')" for reason in REJECTION_REASONS},
}

_FILE_FAULTS = {
    "missing_columns": "size(missing_columns) > 0",
    "null_values": "null_values > 0",
    "duplicate_dates": "duplicate_dates > 0",
    "unknown_location": "location_id IS NULL",
}


@dataclass(frozen=True)
class PayloadCounts:
    """Validation counts for the distinct payloads of a load."""

    accepted: int
    accepted_with_warnings: int
    accepted_steps: int
    faults: dict[str, int]

    @property
    def refused(self) -> int:
        """The number of rejected payloads."""
        return sum(self.faults.values())

    def failures(self) -> list[str]:
        """Return one message per critical failure type. Empty input counts as a failure."""
        if not self.accepted and not self.refused:
            return [f"{FORECAST_PAYLOADS.name} is empty"]
        return [
            f"{reason} in {count} payloads" for reason, count in self.faults.items()
        ]


class PayloadOutcome:
    """A load's validation outcome: the rejected payloads, and totals across all payloads.

    ``min_landed_at`` is the earliest landing time of the rejected payloads.
    """

    def __init__(
        self,
        rejected_df: DataFrame,
        min_landed_at: Column,
        get_totals: Callable[[], Mapping[str, int | None]],
    ):
        self._refused = rejected_df
        self._since = min_landed_at
        self._totals = get_totals

    def keep_refused(self, store: Store) -> None:
        """Quarantine each rejected payload once, unchanged and with its rejection reason."""
        # Duplicates have the same landing time, so older quarantine files can be pruned.
        is_recent = F.col("landed_at") >= self._since
        store.append_absent(REJECTED_PAYLOADS, self._refused, scope=is_recent)

    def report(self) -> PayloadCounts:
        """Return the validation counts, logging rejections and warnings without raising."""
        raw_totals = self._totals()
        totals = {name: raw_totals[name] or 0 for name in _PAYLOAD_TOTALS}
        rejection_counts = {
            reason: totals[reason] for reason in REJECTION_REASONS if totals[reason]
        }
        counts = PayloadCounts(
            totals["accepted"], totals["warned"], totals["steps"], rejection_counts
        )
        if rejection_counts:
            log.warning("%d payloads refused: %s", counts.refused, rejection_counts)
        if counts.accepted_with_warnings:
            log.warning("%d payloads load with warnings", counts.accepted_with_warnings)
        return counts


class PayloadReview(PayloadOutcome):
    """Validation results for each distinct payload, computed once and shared across steps."""

    # Only rejected payloads keep their arrays through the deduplication shuffle.
    _COLUMNS = (
        *VALIDATION_COLUMNS,
        "landed_at",
        "steps",
        f"IF(accepted, NULL, struct({', '.join(REJECTED_PAYLOADS.columns)})) AS refusal",
    )

    def __init__(self, validated_df: DataFrame):
        flagged_df = validated_df.selectExpr("*", f"{HAS_WARNING} AS warned")
        totals_df = flagged_df.select(*aliased_columns(**_PAYLOAD_TOTALS)).agg(
            *sum_columns(*_PAYLOAD_TOTALS)
        )
        rejected_df = validated_df.filter("NOT accepted").selectExpr("refusal.*")
        super().__init__(
            rejected_df,
            rejected_df.selectExpr("min(landed_at)").scalar(),
            totals_df.first,
        )
        self._judged = validated_df

    @classmethod
    def of(cls, payloads: DataFrame, locations_df: DataFrame) -> PayloadReview:
        """Validate and deduplicate the payloads, and checkpoint the results."""
        validated_df = validate_payloads(payloads, locations_df).selectExpr(
            *cls._COLUMNS
        )
        return cls(checkpoint(deduplicate_payloads(validated_df)))

    @staticmethod
    def with_first_days(
        payloads: DataFrame, locations_df: DataFrame, order_by: Sequence[str]
    ) -> tuple[PayloadOutcome, DataFrame]:
        """Validate payloads and select the first forecast per location and date in one pass."""
        forecasts_df, rejected_df, totals = split_by_validity(
            payloads, locations_df, order_by, _PAYLOAD_TOTALS
        )
        min_landed_at = F.timestamp_micros(
            F.lit(totals["refused_since"]).cast("BIGINT")
        )
        return PayloadOutcome(rejected_df, min_landed_at, lambda: totals), forecasts_df

    @property
    def verdicts(self) -> DataFrame:
        """One row per payload with its ``accepted`` flag, rejection reason and warnings."""
        return self._judged.selectExpr(*VALIDATION_COLUMNS)

    @property
    def landings(self) -> DataFrame:
        """The landing time and ``accepted`` flag of each payload."""
        return self._judged.selectExpr("payload_id", "landed_at", "accepted")


def find_out_of_range_days(forecasts_df: DataFrame) -> DataFrame:
    """Return one row per daily forecast and failed range check, named in ``check_name``."""
    return forecasts_df.selectExpr(
        "*", f"explode({matching_condition_names(RANGE_CHECKS)}) AS check_name"
    )


def profile_payloads(payloads: DataFrame) -> DataFrame:
    """Profile each payload to verify that a landing directory was read without data loss."""
    arrays_sql = ", ".join(f"coalesce(daily.{name}, array())" for name in VARIABLES)
    finite_predicate = f"value -> {is_finite('value')}"
    profiles_df = payloads.selectExpr(
        "payload_id",
        "location_id",
        "fetched_at",
        "timezone",
        "daily.time_start",
        "daily.time_end",
        "daily.interval_s",
        f"CAST(size(concat({arrays_sql})) AS BIGINT) AS list_values",
        f"CAST(size(filter(concat({arrays_sql}), {finite_predicate})) AS BIGINT) AS finite_values",
        f"array_max(filter(daily.temperature_2m_max, {finite_predicate})) AS highest_temp",
    )
    key, *profile_columns = profiles_df.columns
    return (
        profiles_df.groupBy(key, *profile_columns)
        .count()
        .selectExpr(key, "count AS copies", *profile_columns)
    )


def check_files(files_df: DataFrame) -> DataFrame:
    """Run all checks on each forecast file: columns, nulls, duplicate dates, ranges and horizon.

    A missing column, a null or a duplicate date fails the file; the rest are warnings.
    """
    expected_columns_sql = sql_array(FORECAST_FILE_COLUMNS)
    null_count_sql = " + ".join(
        f"IF({name} IS NULL AND array_contains(header, '{name}'), 1, 0)"
        for name in FORECAST_FILE_COLUMNS
    )
    aggregates = {
        "data_lines": "count(line_no)",
        "null_values": f"sum(IF(line_no IS NULL, 0, {null_count_sql}))",
        "duplicate_dates": "count(forecast_date) - count(DISTINCT forecast_date)",
        "temp_warnings": f"count_if({RANGE_CHECKS['temperature_range']})",
        "humidity_warnings": f"count_if({RANGE_CHECKS['humidity_range']})",
    }
    return (
        parse_forecast_lines(files_df, keep_empty_files=True)
        .groupBy("file_id", "header")
        .agg(*aliased_columns(**aggregates))
        .selectExpr(
            "file_id",
            f"sort_array(array_except({expected_columns_sql}, header)) AS missing_columns",
            f"sort_array(array_except(header, {expected_columns_sql})) AS extra_columns",
            *aggregates,
            f"data_lines <> {HORIZON_DAYS} AS horizon_warning",
        )
        .selectExpr(
            "*", "size(missing_columns) + null_values + duplicate_dates = 0 AS passed"
        )
    )


def validate_files(files_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each forecast file's location and rejection ``reasons`` (empty for valid files)."""
    return (
        check_files(files_df)
        .join(resolve_file_locations(files_df, locations_df), "file_id")
        .selectExpr(
            "file_id",
            "location_id",
            f"{matching_condition_names(_FILE_FAULTS)} AS reasons",
        )
    )
