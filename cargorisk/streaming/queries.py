"""Query entry points that run the streaming jobs against a dataset folder.

Each query replays archived data through a landing folder in several batches, writes to a new store
in the shared scratch folder, and returns the job's output table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cargorisk.schema import (
    ASSESSMENT_KEY,
    DAILY_FORECASTS,
    DAY_KEY,
    FORECAST_PAYLOADS,
    INVENTORY_TABLES,
    LEVEL_COLUMNS,
    LOCATIONS,
    MASTER_TABLES,
    RISK_ASSESSMENTS,
    WAREHOUSE_FEED,
    WAREHOUSES,
    Table,
)
from cargorisk.scoring.inventory import Inventory
from cargorisk.session import run_concurrently
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store
from cargorisk.streaming import loads, monitors, risk
from cargorisk.streaming.runner import LandingStream, in_waves

# SQL expression giving the original arrival order of each archived table.
ARRIVAL_ORDER = {FORECAST_PAYLOADS: "unix_micros(landed_at)", WAREHOUSE_FEED: "line_id"}


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payloads incrementally and return the assessments for newly inserted forecasts."""
    store = _replay(
        spark,
        data_dir,
        FORECAST_PAYLOADS,
        loads.load_payloads,
        *MASTER_TABLES,
        DAILY_FORECASTS,
    )
    new_forecasts = (
        store.read(DAILY_FORECASTS).selectExpr(*DAY_KEY, "payload_id").dropna()
    )
    new_assessments = Inventory.of(store).hubs.join(
        store.read(RISK_ASSESSMENTS),
        new_forecasts,
        spread_by="warehouse_id",
        also_on=["forecast_date"],
    )
    return new_assessments.selectExpr(
        *ASSESSMENT_KEY, "location_id", "payload_id", *LEVEL_COLUMNS
    )


def stream_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of warehouse feed lines into the warehouse table."""
    job = loads.merge_warehouse_lines
    return _replay(spark, data_dir, WAREHOUSE_FEED, job, LOCATIONS, WAREHOUSES).read(
        WAREHOUSES
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert as soon as a forecast puts a cargo type at Very High risk at a location."""
    store = _replay(
        spark,
        data_dir,
        FORECAST_PAYLOADS,
        risk.raise_alerts,
        LOCATIONS,
        *INVENTORY_TABLES,
    )
    return store.read(risk.RISK_ALERTS)


def stream_latest_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each warehouse's week-ahead risk outlook from its location's latest forecast."""
    store = _replay(
        spark,
        data_dir,
        FORECAST_PAYLOADS,
        risk.update_outlook,
        LOCATIONS,
        *INVENTORY_TABLES,
    )
    return store.read(risk.OUTLOOK_BOARD)


def stream_payload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads, late arrivals and warnings by fetch hour and validation outcome."""
    store = _replay(
        spark, data_dir, FORECAST_PAYLOADS, monitors.count_outcomes, LOCATIONS
    )
    return store.read(monitors.HOURLY_QUALITY)


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than two days between a location's successful fetches."""
    store = _replay(
        spark, data_dir, FORECAST_PAYLOADS, monitors.track_outages, LOCATIONS
    )
    return monitors.outages(store)


def _replay(
    spark: SparkSession,
    data_dir: str,
    source_table: Table,
    job: Callable[[Store, DataFrame], None],
    *seed_tables: Table,
) -> Store:
    dataset = Dataset(spark, data_dir)
    store, batches = run_concurrently(
        spark,
        partial(Store.working_copy, dataset, *seed_tables),
        partial(in_waves, dataset.read(source_table), ARRIVAL_ORDER[source_table]),
    )
    LandingStream.in_scratch(spark, source_table).replay(batches, partial(job, store))
    return store
