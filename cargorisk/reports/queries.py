"""Query entry points for views, panels and full pages over a directory of tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cargorisk.operators.keyed import union_by_name
from cargorisk.reports import browse, stacked
from cargorisk.reports.filters import sort_by_date
from cargorisk.reports.pages import CargoPage, ExecutivePage, WarehousePage
from cargorisk.reports.views import StoredViews, Views
from cargorisk.schema import DAILY_FORECASTS, INVENTORY_TABLES, WEATHER_CODES
from cargorisk.scoring.inventory import Inventory
from cargorisk.session import run_concurrently
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store


def _views(spark: SparkSession, data_dir: str) -> Views:
    return Views(Dataset(spark, data_dir))


def vw_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored daily forecasts enriched with weather code descriptions and attributes."""
    return _views(spark, data_dir).daily_forecast


def vw_risk_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every assessment with its warehouse, cargo thresholds, forecast values and weather."""
    return _views(spark, data_dir).risk_assessments


def vw_warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cargo type counts by risk level, and the worst level, per date and warehouse name."""
    return _views(spark, data_dir).warehouse_summary


def vw_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather and assessment counts by risk level for each location and date."""
    return _views(spark, data_dir).executive_kpis


def executive_report(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """Return the union of the four executive page panels; see ``stacked.executive_report``."""
    return stacked.executive_report(_views(spark, data_dir), **filters)


def warehouse_report(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """Return the union of the warehouse page panels; see ``stacked.warehouse_report``."""
    return stacked.warehouse_report(_views(spark, data_dir), **filters)


def cargo_report(spark: SparkSession, data_dir: str, **filters: Any) -> DataFrame:
    """Return the union of the five cargo page panels; see ``stacked.cargo_report``."""
    return stacked.cargo_report(_views(spark, data_dir), **filters)


def stored_assessment_report(
    spark: SparkSession, data_dir: str, **filters: Mapping[str, Any]
) -> DataFrame:
    """Build the report pages, filter choices and one detail page from stored assessments.

    Levels are not recomputed, so those scored under older thresholds appear alongside the current
    thresholds. Pass each report's arguments under its name, e.g. ``detail_page={"page": 1}``.
    """
    if unknown_reports := filters.keys() - stacked.REPORTS.keys():
        raise ValueError(f"No such report: {', '.join(sorted(unknown_reports))}")
    views = StoredViews(Dataset(spark, data_dir))

    def build_report(name: str) -> DataFrame:
        report_df = stacked.REPORTS[name](views, **filters.get(name, {}))
        return report_df.selectExpr(f"'{name}' AS report", "*")

    reports = run_concurrently(
        spark, *(partial(build_report, name) for name in stacked.REPORTS)
    )
    return union_by_name(reports).select(*stacked.ALL_COLUMNS)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's KPIs for the latest date: weather, worst level and percent elevated."""
    return ExecutivePage(_views(spark, data_dir)).headline_kpis()


def risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assessments per date and risk level across all locations, sorted by date."""
    return sort_by_date(ExecutivePage(_views(spark, data_dir)).risk_timeline())


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest date's assessments for all five risk levels."""
    return ExecutivePage(_views(spark, data_dir)).risk_distribution()


def weather_risk_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted weather values and the worst risk level per location and date."""
    return ExecutivePage(_views(spark, data_dir)).weather_risk_strip()


def risk_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level per warehouse name and cargo name for the latest date."""
    return WarehousePage(_views(spark, data_dir)).risk_matrix_cells()


def risk_matrix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense warehouse-by-cargo risk matrix for the latest date."""
    return WarehousePage(_views(spark, data_dir)).risk_matrix_pivot()


def warehouse_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessment counts per warehouse and risk level for the latest date."""
    return WarehousePage(_views(spark, data_dir)).warehouse_level_counts()


def threshold_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's forecast temperatures with each cargo's maximum safe temperature."""
    return WarehousePage(_views(spark, data_dir)).threshold_proximity()


def action_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's actionable assessments, most severe first."""
    return WarehousePage(_views(spark, data_dir)).action_queue()


def cargo_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum risk score per date and cargo over the full history."""
    return CargoPage(_views(spark, data_dir)).cargo_risk_history()


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count elevated temperature and humidity assessments per cargo on the latest date."""
    return CargoPage(_views(spark, data_dir)).risk_drivers()


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean precipitation probability and most frequent precipitation risk per date."""
    return CargoPage(_views(spark, data_dir)).daily_precipitation()


def temp_humidity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct temperature, humidity and risk values per cargo for the latest date."""
    return CargoPage(_views(spark, data_dir)).temp_humidity_points()


def assessment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full assessment detail across all dates, most severe first."""
    return CargoPage(_views(spark, data_dir)).assessment_detail()


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted choices for the report filters: dates, warehouses, cargo and regulators."""
    return browse.filter_choices(_views(spark, data_dir))


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk level with its recommended action and assessment count."""
    return browse.action_legend(_views(spark, data_dir))


def detail_page(spark: SparkSession, data_dir: str, **choices: Any) -> DataFrame:
    """Return one filtered and sorted page of the assessment detail; see ``stacked.detail_page``."""
    return stacked.detail_page(_views(spark, data_dir), **choices)
