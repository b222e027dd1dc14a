"""Data quality checks exposed as queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargorisk.ingest.payloads import (
    CODES,
    select_first_daily_forecasts,
    get_days_with_warnings,
)
from cargorisk.operators.keyed import with_is_new
from cargorisk.quality.audit import (
    audit_constraints,
    audit_references,
    find_unscored_pairs,
)
from cargorisk.quality.codes import add_placeholders
from cargorisk.quality.deliveries import Deliveries, DeliveryReview
from cargorisk.quality.forecasts import (
    PayloadReview,
    check_files,
    find_out_of_range_days,
)
from cargorisk.quality.reconciliation import reconcile
from cargorisk.quality.report import load_quality
from cargorisk.schema import (
    CSV_FILES,
    DAILY_FORECASTS,
    FORECAST_PAYLOADS,
    LOCATIONS,
    MASTER_TABLES,
    WEATHER_CODES,
)
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.scratch import checkpoint
from cargorisk.sources.store import Store


def payload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all payloads and quarantine rejected ones with their reason for inspection."""
    dataset = Dataset(spark, data_dir)
    review = PayloadReview.of(dataset.read(FORECAST_PAYLOADS), dataset.read(LOCATIONS))
    review.keep_refused(Store.working_copy(dataset))
    return review.verdicts


def check_forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily forecasts with out-of-range temperature or humidity."""
    forecasts_df = get_days_with_warnings(
        Dataset(spark, data_dir).read(FORECAST_PAYLOADS)
    )
    return find_out_of_range_days(forecasts_df).selectExpr(
        "payload_id",
        "forecast_date",
        "check_name",
        "location_id",
        "temp_max_f",
        "temp_min_f",
        "humidity_avg_pct",
    )


def check_forecast_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast checks on every saved CSV file."""
    return check_files(Dataset(spark, data_dir).read(CSV_FILES))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in required master data columns, per delivery."""
    return Deliveries(Dataset(spark, data_dir)).missing_values()


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate warehouse and cargo ids within each delivery."""
    return Deliveries(Dataset(spark, data_dir)).duplicate_keys()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids referenced by pairs but absent from the delivery's warehouse or cargo file."""
    return Deliveries(Dataset(spark, data_dir)).missing_ids()


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered values that violate target table constraints."""
    return Deliveries(Dataset(spark, data_dir)).broken_constraints()


def delivery_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each delivery's validation result; ``strict`` raises if any delivery is rejected."""
    deliveries = Deliveries(Dataset(spark, data_dir))
    if not strict:
        return deliveries.verdicts().drop("reasons")
    review = DeliveryReview(deliveries)
    review.raise_if_refused()
    return review.verdicts.drop("reasons")


def repair_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholders for unknown weather codes in the new batch and return the code table."""
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset, WEATHER_CODES)
    batch_df = select_first_daily_forecasts(
        dataset.read(FORECAST_PAYLOADS), dataset.read(LOCATIONS), variables=[CODES]
    )
    add_placeholders(store, checkpoint(batch_df.select("weather_code_id").distinct()))
    repaired_df = with_is_new(
        store.read(WEATHER_CODES), dataset.read(WEATHER_CODES), WEATHER_CODES.key
    )
    return repaired_df.withColumnRenamed("is_new", "is_placeholder")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all checks of a load as critical failures and warnings."""
    return load_quality(Dataset(spark, data_dir))


def check_store_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the foreign keys between the stored tables."""
    return audit_references(Dataset(spark, data_dir), *MASTER_TABLES, DAILY_FORECASTS)


def reconcile_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate, orphaned, missing or mismatched assessments in the store."""
    return reconcile(Dataset(spark, data_dir))


def check_unscored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse-cargo pairs that cannot be scored, with the reason for each."""
    return find_unscored_pairs(Dataset(spark, data_dir))


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored tables' keys, required values, text lengths and plausible ranges."""
    return audit_constraints(Dataset(spark, data_dir), *MASTER_TABLES, DAILY_FORECASTS)
