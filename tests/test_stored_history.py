"""Tests for reports and reconciliation over stored assessments with data quality issues."""

from __future__ import annotations

import re
import uuid

import pytest
from cargorisk.quality.reconciliation import reconcile
from cargorisk.reports.browse import detail_page, filter_choices
from cargorisk.reports.pages import ExecutivePage, WarehousePage
from cargorisk.reports.views import StoredViews
from tests.builders import day, rows_of

FIRST = day("2024-03-01")
SECOND = day("2024-03-02")


@pytest.fixture(scope="module")
def history(dataset):
    """Build an inconsistent assessment history. All forecasts score Low under the current limit."""
    assessments = [
        (1, 1, 1, FIRST, "Low"),
        (3, 1, 2, SECOND, "Low"),
        (2, 1, 2, SECOND, "Very High"),
        (4, 2, 1, FIRST, "Moderate"),
        (5, 2, 1, SECOND, "High"),
        (6, 404, 2, SECOND, "High"),
        (7, 3, 3, FIRST, "Low"),
    ]
    return dataset(
        weather_codes=[(0, "Clear")],
        cargo_types=[(1, "Tea", None, 90)],
        warehouses=[
            (1, "Depot", None, 1),
            (2, "Depot ", None, 1),
            (3, "No code"),
            (4, "New", None, 2),
        ],
        warehouse_cargo=[(1, 1), (2, 1), (4, 1)],
        daily_forecasts=[
            (1, 1, FIRST, 0, 50),
            (2, 1, SECOND, 0, 60),
            (3, 2, FIRST, None, 50),
        ],
        stored_assessments=[
            (
                risk_id,
                warehouse_id,
                1,
                forecast_id,
                date,
                level,
                "Unknown",
                "Unknown",
                level,
                "As then",
            )
            for risk_id, warehouse_id, forecast_id, date, level in assessments
        ],
    )


def test_reconcile_classifies_each_discrepancy(history):
    assert rows_of(reconcile(history).drop("cargo_type_id")) == [
        (1, SECOND, "duplicate", 2, 2, "Very High", "Low"),
        (2, FIRST, "outdated", 1, 4, "Moderate", "Low"),
        (2, SECOND, "other_forecast", 1, 5, "High", "Low"),
        (3, FIRST, "unexpected", 1, 7, "Low", None),
        (4, FIRST, "missing", 0, None, None, "Low"),
        (404, SECOND, "orphan", 1, 6, "High", None),
    ]


def test_filter_choices_exclude_warehouses_missing_from_detail_view(history):
    names_df = filter_choices(StoredViews(history)).filter(
        "dimension = 'warehouse_name'"
    )
    assert rows_of(names_df, "value") == [("Depot",), ("Depot ",)]


def test_timeline_counts_by_forecast_date_and_kpis_count_detail_rows(history):
    page = ExecutivePage(StoredViews(history))
    high_risk_df = page.risk_timeline().filter("risk_level = 'High'")
    assert rows_of(high_risk_df, "forecast_date", "assessments") == [
        (FIRST, 1),
        (SECOND, 1),
    ]
    assert rows_of(page.headline_kpis(), "elevated_pct", "assessments") == [(67, 5)]


def test_duplicate_assessments_break_ties_by_lowest_risk_id(history):
    views = StoredViews(history)
    cells = rows_of(
        WarehousePage(views).risk_matrix_cells(), "warehouse_name", "risk_level"
    )
    assert cells == [("Depot", "Very High"), ("Depot ", "High")]
    for condition, total in (("warehouse_name = 'Depot'", 3), ("actual_temp > 0", 5)):
        page_df = detail_page(views, [condition], "actual_temp", page_size=2)
        assert rows_of(page_df, "position", "risk_id", "total_rows") == [
            (1, 2, total),
            (2, 3, total),
        ]


def test_location_filter_uses_forecast_location(history):
    summary_df = StoredViews(history, location_ids=[2]).warehouse_summary
    assert rows_of(summary_df, "warehouse_name") == [("No code",)]
