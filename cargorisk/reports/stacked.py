"""Build each report page as a single DataFrame, with default filters that callers can override."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame

from cargorisk.reports import browse
from cargorisk.reports.filters import Day
from cargorisk.reports.pages import (
    CargoPage,
    ExecutivePage,
    WarehousePage,
    union_panels,
)
from cargorisk.reports.views import Views
from cargorisk.schema import ASSESSMENT_KEY

# Union of the output columns of all reports.
ALL_COLUMNS = (
    *(
        "report",
        "panel",
        "location_id",
        "forecast_date",
        "warehouse_id",
        "cargo_type_id",
    ),
    *(
        "warehouse_name",
        "cargo_name",
        "risk_level",
        "risk_score",
        "risk_type",
        "assessments",
    ),
    *("worst_level", "elevated_pct", "max_temp_text", "actual_temp", "actual_humidity"),
    *("cargo_temp_threshold", "mean_precip_prob", "precip_risk"),
    *("dimension", "value", "position", "total_rows"),
)


def executive_report(
    views: Views,
    start: Day | None = "2024-08-01",
    end: Day | None = "2024-09-30",
    levels: Collection[str] = ("Moderate", "High"),
) -> DataFrame:
    """Apply the filters and union the four executive page panels."""
    page = ExecutivePage(views, start, end, levels)
    columns = (
        "risk_level",
        "assessments",
        "worst_level",
        "elevated_pct",
        "max_temp_text",
    )
    return union_panels(page.panels(), ("location_id", "forecast_date", *columns))


def warehouse_report(
    views: Views,
    names: Collection[str] = (),
    levels: Collection[str] = ("Low", "Moderate", "High"),
) -> DataFrame:
    """Apply the filters and union the warehouse page panels, with the risk matrix in long format."""
    page = WarehousePage(views, names, levels, by_severity=False)
    panels = page.panels()
    del panels["risk_matrix_pivot"]
    columns = ("risk_level", "assessments", "actual_temp", "cargo_temp_threshold")
    return union_panels(panels, ("warehouse_name", "cargo_name", *columns))


def cargo_report(
    views: Views,
    names: Collection[str] = (),
    regulators: Collection[str] = ("Orvane Food Board", "Telmar Medicines Council"),
    levels: Collection[str] = ("Moderate", "High", "Very High"),
) -> DataFrame:
    """Apply the filters and union the five cargo page panels."""
    page = CargoPage(views, names, regulators, levels, by_severity=False)
    columns = (
        "forecast_date",
        "warehouse_name",
        "cargo_name",
        "risk_level",
        "risk_score",
        "risk_type",
        "assessments",
        "actual_temp",
        "actual_humidity",
        "mean_precip_prob",
        "precip_risk",
    )
    return union_panels(page.panels(), columns)


def detail_page(
    views: Views,
    conditions: Iterable[Column | str] = (
        "actual_temp > 70",
        "contains(regulatory_body, 'Board')",
    ),
    sort_by: str = "actual_humidity",
    descending: bool = True,
    page: int = 3,
) -> DataFrame:
    """Return one page of assessment detail, filtered by ``conditions`` and sorted by ``sort_by``."""
    page_df = browse.detail_page(views, conditions, sort_by, descending, page)
    return page_df.selectExpr(
        "position",
        *ASSESSMENT_KEY,
        "warehouse_name",
        "cargo_name",
        "actual_temp",
        "actual_humidity",
        "risk_level",
        "total_rows",
    )


REPORTS = {
    "executive_report": executive_report,
    "warehouse_report": warehouse_report,
    "cargo_report": cargo_report,
    "filter_domains": browse.filter_choices,
    "detail_page": detail_page,
}
