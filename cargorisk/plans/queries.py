"""Load jobs exposed as queries over a directory of tables.

The input directory is never modified. Each query copies the tables it needs into a new store
in the shared scratch directory, runs the load there, and reads the result from that store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import astuple, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.ingest.payloads import select_first_daily_forecasts
from cargorisk.operators.keyed import with_is_new, with_outcome
from cargorisk.plans import master_data
from cargorisk.plans.backfill import backfill
from cargorisk.plans.constrained import load_constrained
from cargorisk.plans.daily import RunSummary, run_daily_load, create_dry_run_store
from cargorisk.plans.extract import SUMMARY_EXTRACT, refresh_extract
from cargorisk.plans.forecasts import (
    FORECAST_SNAPSHOT,
    Batch,
    append_forecasts,
    ingest_payloads,
    load_forecast_files,
    stored_days,
)
from cargorisk.quality.deliveries import Deliveries, DeliveryReview
from cargorisk.schema import (
    ASSESSMENT_KEY,
    CARGO_TYPES,
    CSV_FILES,
    DAILY_FORECASTS,
    DAY_KEY,
    FEEDS,
    FORECAST_PAYLOADS,
    INVENTORY_TABLES,
    LEVEL_COLUMNS,
    LOCATIONS,
    MASTER_TABLES,
    PAIR_KEY,
    RISK_ASSESSMENTS,
    WAREHOUSE_CARGO,
    WAREHOUSES,
    WEATHER_CODES,
    WEATHER_COLUMNS,
    Table,
)
from cargorisk.scoring.inventory import Inventory
from cargorisk.session import run_concurrently
from cargorisk.sources.database import Constraints, Database
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store
from cargorisk.sources.text_files import read_exported_csv

# Default date at which two-step load queries split the history.
SECOND_STEP_FROM = dt.date(2024, 9, 1)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load end to end and return the stored risk assessments."""
    dataset = Dataset(spark, data_dir)
    store = create_dry_run_store(dataset)
    run_daily_load(dataset, store)
    return store.read(RISK_ASSESSMENTS).selectExpr(
        *ASSESSMENT_KEY, "location_id", *LEVEL_COLUMNS, "recommended_action"
    )


def daily_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load twice on one store and summarise each run to show idempotency."""
    dataset = Dataset(spark, data_dir)
    store = create_dry_run_store(dataset)
    runs = [
        (run_no, *astuple(run_daily_load(dataset, Store(spark, store.root))))
        for run_no in (1, 2)
    ]
    summary_schema = ", ".join(f"{field.name} BIGINT" for field in fields(RunSummary))
    return spark.createDataFrame(runs, f"run_no INT, {summary_schema}")


def backfill_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived payloads with one run per landing date, and report what each run added."""
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset, *MASTER_TABLES, DAILY_FORECASTS)
    return backfill(store, dataset.read(FORECAST_PAYLOADS))


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid payloads as a batch of daily forecasts, save it as CSV and read it back."""
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset)
    batch, _ = ingest_payloads(
        store, dataset.read(FORECAST_PAYLOADS), dataset.read(LOCATIONS)
    )
    batch.save_snapshot(store)
    return read_exported_csv(spark, store.path(FORECAST_SNAPSHOT), FORECAST_SNAPSHOT)


def append_new_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new daily forecasts and return the full forecast history."""
    dataset = Dataset(spark, data_dir)
    store, batch = run_concurrently(
        spark,
        partial(Store.working_copy, dataset, DAILY_FORECASTS),
        partial(_build_batch, dataset),
    )
    append_forecasts(store, batch)
    return store.read(DAILY_FORECASTS).selectExpr(
        *DAY_KEY, "forecast_id", *WEATHER_COLUMNS, "payload_id IS NOT NULL AS is_new"
    )


def forecast_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the forecast CSV files saved by sites and return the inserted daily forecasts."""
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset, LOCATIONS, WEATHER_CODES, DAILY_FORECASTS)
    load_forecast_files(store, dataset.read(CSV_FILES))
    inserted_df = store.read(DAILY_FORECASTS).filter("file_id IS NOT NULL")
    return inserted_df.selectExpr(*DAY_KEY, "file_id", *WEATHER_COLUMNS)


def constrained_load(
    spark: SparkSession, data_dir: str, references: bool = True, strict: bool = False
) -> DataFrame:
    """Load all tables and feeds into an empty store, rejecting rows that violate a constraint."""
    dataset = Dataset(spark, data_dir)
    return load_constrained(dataset, Store.working_copy(dataset), references, strict)


def master_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge valid deliveries into the store and return each warehouse's cargo types."""
    dataset = Dataset(spark, data_dir)
    dataset.require(*FEEDS, *MASTER_TABLES)
    store = Store.working_copy(dataset, *MASTER_TABLES)
    master_data.load_master_data(store, dataset)
    return (
        store.read(WAREHOUSE_CARGO)
        .join(store.read(WAREHOUSES), "warehouse_id")
        .join(store.read(CARGO_TYPES), "cargo_type_id")
        .selectExpr(
            *PAIR_KEY,
            "warehouse_name",
            "location_id",
            "cargo_name",
            "temp_max_f",
            "humidity_max_pct",
            "regulatory_body",
        )
    )


def upsert_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered warehouses and return each warehouse with its merge outcome."""
    return _upsert_delivered(Dataset(spark, data_dir), WAREHOUSES)


def upsert_cargo_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered cargo types and their revised limits."""
    return _upsert_delivered(Dataset(spark, data_dir), CARGO_TYPES)


def upsert_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered weather code descriptions, preserving columns absent from the files."""
    return _upsert_delivered(Dataset(spark, data_dir), WEATHER_CODES)


def insert_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new warehouse-cargo pairs and return all pairs."""
    dataset = Dataset(spark, data_dir)
    store, review = _prepare_store_and_review(dataset, WAREHOUSE_CARGO)
    master_data.append_new_pairs(store, review)
    return with_is_new(
        store.read(WAREHOUSE_CARGO), dataset.read(WAREHOUSE_CARGO), PAIR_KEY
    )


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert locations from CSV files, updating only the columns present in each file."""
    dataset = Dataset(spark, data_dir)
    store = Store.working_copy(dataset, LOCATIONS)
    master_data.merge_location_files(store, dataset.read(CSV_FILES))
    return with_is_new(store.read(LOCATIONS), dataset.read(LOCATIONS), LOCATIONS.key)


def _build_batch(dataset: Dataset) -> Batch:
    return Batch(
        select_first_daily_forecasts(
            dataset.read(FORECAST_PAYLOADS), dataset.read(LOCATIONS)
        )
    )


def _prepare_store_and_review(
    dataset: Dataset, *tables: Table
) -> tuple[Store, DeliveryReview]:
    dataset.require(*FEEDS, LOCATIONS, *tables)
    store, review = run_concurrently(
        dataset.spark,
        partial(Store.working_copy, dataset, *tables),
        partial(DeliveryReview, Deliveries(dataset)),
    )
    return store, review


def _upsert_delivered(dataset: Dataset, table: Table) -> DataFrame:
    store, review = _prepare_store_and_review(dataset, table)
    master_data.merge_table(store, table, review)
    merged_df = store.read(table).selectExpr(*table.data_columns)
    return with_outcome(merged_df, dataset.read(table), table.key)
