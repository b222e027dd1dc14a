"""Query entry points that run each analysis on the tables in a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cargorisk.analytics import (
    anomalies,
    exposure,
    geography,
    revisions,
    risk_model,
    sequences,
)
from cargorisk.plans.master_data import merged
from cargorisk.quality.deliveries import Deliveries, DeliveryReview
from cargorisk.schema import (
    CARGO_TYPES,
    DAILY_FORECASTS,
    FORECAST_PAYLOADS,
    LOCATIONS,
    WAREHOUSES,
)
from cargorisk.scoring.inventory import Inventory
from cargorisk.sources.dataset import Dataset


def _read_inventory_and_forecasts(dataset: Dataset) -> tuple[Inventory, DataFrame]:
    return Inventory.of(dataset), dataset.read(DAILY_FORECASTS)


def _read_payloads_and_locations(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return dataset.read(FORECAST_PAYLOADS), dataset.read(LOCATIONS)


def closest_to_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warehouses nearest each cargo type's temperature limit on the latest day."""
    return exposure.closest_to_limit(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def dominant_risk_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether temperature or humidity is the dominant risk factor for each warehouse."""
    return exposure.dominant_factor(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def covered_loading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each warehouse requires covered loading, with the next dry day."""
    return exposure.covered_loading_days(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def below_minimum_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which temperature or humidity falls below a cargo's minimum limits."""
    return exposure.find_days_below_minimum(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def rolling_week_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day totals of elevated assessments and excess heat per warehouse."""
    return exposure.compute_rolling_exposure(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def monthly_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk by month, state and regulator with subtotals, for compliance review."""
    dataset = Dataset(spark, data_dir)
    return exposure.compute_monthly_rollup(
        *_read_inventory_and_forecasts(dataset), dataset.read(LOCATIONS)
    )


def top_exposed_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most exposed warehouses in each state over the full history."""
    dataset = Dataset(spark, data_dir)
    return exposure.rank_exposed_warehouses_by_state(
        *_read_inventory_and_forecasts(dataset), dataset.read(LOCATIONS)
    )


def limit_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how historical risk levels would change under the incoming cargo limits."""
    dataset = Dataset(spark, data_dir)
    new_cargo_types = merged(dataset, CARGO_TYPES, DeliveryReview(Deliveries(dataset)))
    return exposure.limit_change_impact(
        *_read_inventory_and_forecasts(dataset), new_cargo_types
    )


def approx_excess_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 of excess temperature over each cargo type's limit."""
    return exposure.compute_excess_quantiles(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def approx_exposed_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct warehouses at elevated risk per regulator, by day, week and month."""
    return exposure.estimate_exposed_warehouses(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def very_high_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cargo that stays at Very High risk for a week or longer and may need other storage."""
    return sequences.very_high_streaks(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def risk_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which cargo risk becomes elevated, for staging backup cooling."""
    return sequences.find_escalations(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def risk_transition_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict risk level probabilities per cargo type for a week beyond the forecast horizon."""
    return sequences.forecast_risk_transitions(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def forecast_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each location's history and count the resulting missed assessments."""
    return sequences.find_coverage_gaps(
        *_read_inventory_and_forecasts(Dataset(spark, data_dir))
    )


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of forecast revisions by location and lead time."""
    return revisions.compute_revision_drift(
        *_read_payloads_and_locations(Dataset(spark, data_dir))
    )


def outdated_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assessments whose risk level differs between a day's first and latest forecast."""
    dataset = Dataset(spark, data_dir)
    return revisions.find_changed_risk_levels(
        Inventory.of(dataset), *_read_payloads_and_locations(dataset)
    )


def forecast_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear bias correction for maximum temperatures forecast one to six days ahead."""
    return revisions.fit_temperature_bias_model(
        *_read_payloads_and_locations(Dataset(spark, data_dir))
    )


def elevated_risk_model(
    spark: SparkSession, data_dir: str, split_date: dt.date = dt.date(2024, 11, 11)
) -> DataFrame:
    """Predict from a day's first forecast the probability that final cargo risk is elevated."""
    dataset = Dataset(spark, data_dir)
    return risk_model.backtest(
        Inventory.of(dataset), *_read_payloads_and_locations(dataset), split_date
    )


def forecast_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payloads that pass the range checks against their location's weather baseline."""
    dataset = Dataset(spark, data_dir)
    return anomalies.score_payloads(
        *_read_payloads_and_locations(dataset), dataset.read(DAILY_FORECASTS)
    )


def heat_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regional heat events and count the warehouses affected by each."""
    dataset = Dataset(spark, data_dir)
    return geography.detect_heat_events(
        *map(dataset.read, (DAILY_FORECASTS, LOCATIONS, WAREHOUSES))
    )


def location_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into five climate profiles, for planning similar sites together."""
    return geography.cluster_climate_profiles(
        Dataset(spark, data_dir).read(DAILY_FORECASTS)
    )
