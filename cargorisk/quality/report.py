"""Summary report of the data quality checks for a load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.ingest.payloads import (
    CODES,
    REJECTION_REASONS,
    VALIDATION_COLUMNS,
    validate_and_select_forecasts,
)
from cargorisk.operators.keyed import find_missing_keys, union_by_name
from cargorisk.quality.audit import run_aggregate_checks
from cargorisk.quality.deliveries import DELIVERY_FAULTS, Deliveries
from cargorisk.schema import (
    FORECAST_PAYLOADS,
    LOCATIONS,
    WEATHER_CODES,
    WEATHER_COLUMNS,
    TableSource,
)
from cargorisk.session import run_concurrently
from cargorisk.sources.scratch import checkpoint

_PAYLOAD_CHECKS = [
    *(
        ("payload_fault", reason, f"count_if(fault = '{reason}')")
        for reason in REJECTION_REASONS
    ),
    *(("forecast_nulls", name, f"sum(null_{name})") for name in WEATHER_COLUMNS),
    ("payload_warning", "temp_warnings", "sum(temp_warnings)"),
    ("payload_warning", "humidity_warnings", "sum(humidity_warnings)"),
    ("payload_warning", "horizon_warning", "count_if(horizon_warning)"),
]
_DELIVERY_CHECKS = [
    *(("delivery_fault", name, f"sum({name})") for name in DELIVERY_FAULTS),
    ("delivery_warning", "empty_files", "sum(empty_files)"),
]
_CODE_CHECKS = [("unlisted_codes", "weather_code_id", "count(*)")]

_CRITICAL = "check_name IN ('payload_fault', 'forecast_nulls', 'delivery_fault')"


def load_quality(source: TableSource) -> DataFrame:
    """Run all data quality checks on a load's input and return one row per check, pass or fail."""
    payloads_df = source.read(FORECAST_PAYLOADS)
    locations_df = source.read(LOCATIONS)
    deliveries = Deliveries(source, locations_df)
    columns = [*VALIDATION_COLUMNS, *(f"null_{name}" for name in WEATHER_COLUMNS)]
    (validation_df, batch_df), delivery_counts_df = run_concurrently(
        source.spark,
        lambda: validate_and_select_forecasts(
            payloads_df, locations_df, columns, variables=[CODES]
        ),
        lambda: checkpoint(
            run_aggregate_checks(deliveries.verdicts(), _DELIVERY_CHECKS)
        ),
    )
    unknown_codes_df = find_missing_keys(
        batch_df, source.read(WEATHER_CODES), "weather_code_id"
    )
    check_results = [
        run_aggregate_checks(validation_df, _PAYLOAD_CHECKS),
        delivery_counts_df,
        run_aggregate_checks(unknown_codes_df, _CODE_CHECKS),
    ]
    return union_by_name(check_results).selectExpr(
        "check_name",
        "subject",
        f"IF({_CRITICAL}, 'critical', 'warning') AS severity",
        "violations",
        "violations = 0 AS passed",
    )
