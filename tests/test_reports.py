"""Tests for filtered report pages, checked against hand-computed values."""

from __future__ import annotations

import pytest
from cargorisk.policy import LEVELS
from cargorisk.reports.browse import action_legend, detail_page, filter_choices
from cargorisk.reports.pages import CargoPage, ExecutivePage, WarehousePage
from cargorisk.reports.views import Views
from cargorisk.schema import DAILY_FORECASTS, MASTER_TABLES
from tests import edge_week
from tests.builders import day, rows_of
from tests.edge_week import DATES


@pytest.fixture(scope="module")
def views(dataset):
    return Views(dataset(**edge_week.build_stored_tables()))


def test_headline_kpis_use_latest_date_in_range(views):
    assert rows_of(ExecutivePage(views).headline_kpis()) == [
        (1, DATES[6], "49.2°F", "58%", "0%", "Sky 2", "Very High", 50, 84)
    ]
    assert rows_of(
        ExecutivePage(views, end=DATES[4], levels=["Low"]).headline_kpis()
    ) == [(1, DATES[4], "56.4°F", "80%", "80%", "🌨 Sleet", "N/A", 0, 20)]


def test_level_filter_applies_to_risk_strip_but_not_timeline(views):
    page = ExecutivePage(views, start="2024-03-06", end="2024-03-06", levels=["Low"])
    assert rows_of(page.risk_timeline().filter("assessments > 0")) == [
        (DATES[5], "Very High", 12)
    ]
    assert rows_of(page.weather_risk_strip("None"), "risk_level") == [("None",)]
    assert page.risk_distribution().isEmpty()


def test_elevated_pct_rounds_half_to_even(dataset):
    counts = {1: (1, 8), 2: (23, 40)}
    holdings = [
        (loc, n, n < elevated)
        for loc, (elevated, total) in counts.items()
        for n in range(total)
    ]
    data = dataset(
        weather_codes=[(0, "Clear")],
        cargo_types=[(0, "Hardy", 0, 90), (1, "Tender", 0, 10)],
        warehouses=[(loc * 100 + n, None, None, loc) for loc, n, _ in holdings],
        warehouse_cargo=[
            (loc * 100 + n, int(is_elevated)) for loc, n, is_elevated in holdings
        ],
        daily_forecasts=[(loc, loc, day("2024-03-01"), 0, 50) for loc in counts],
    )
    kpis_df = ExecutivePage(Views(data)).headline_kpis()
    assert rows_of(kpis_df, "location_id", "elevated_pct") == [(1, 12), (2, 57)]


def test_alphabetical_worst_level_differs_from_worst_by_score(views):
    df = views.warehouse_summary.filter(
        "warehouse_name = 'Depot 2' AND day(forecast_date) = 2"
    )
    assert rows_of(df, "worst_risk_level", "worst_level_by_score") == [("Low", "High")]


def test_latest_date_is_computed_after_filtering(views):
    page = WarehousePage(views, names=["Depot 1", "Depot 2"], levels=["Low"])
    assert rows_of(page.risk_matrix_pivot()) == [
        ("Depot 2", ["Dairy", "Fresh Produce"], [1, 1], ["Low", "Low"])
    ]
    assert rows_of(page.warehouse_level_counts().filter("assessments > 0")) == [
        ("Depot 1", "High", 2),
        ("Depot 2", "Low", 2),
        ("Depot 2", "Very High", 1),
    ]


def test_all_cargo_filters_apply_together(views):
    names = ["Frozen Goods", "dairy", "Fresh Produce", "Pharmaceuticals"]
    page = CargoPage(views, names, regulators=["FDA"])
    assert rows_of(page.risk_drivers()) == [("Frozen Goods", "Temp Risk", 2)]


def test_reports_are_sorted_by_descending_severity(views):
    reports_by_row_count = {
        12: WarehousePage(views).action_queue(),
        84: CargoPage(views).assessment_detail(),
        5: ExecutivePage(views).risk_distribution(),
    }
    for expected_count, df in reports_by_row_count.items():
        scores = [LEVELS.index(row.risk_level) for row in df.collect()]
        assert len(scores) == expected_count and scores == sorted(scores, reverse=True)


def test_pagination_has_no_duplicates_or_gaps(views):
    filters = ["cargo_name = 'Pharmaceuticals'"]
    rows = [
        row
        for page in (1, 2, 3)
        for row in detail_page(views, filters, page=page).collect()
    ]
    assert [(row.position, row.total_rows) for row in rows] == [
        (n, 21) for n in range(1, 22)
    ]
    assert len({(row.warehouse_id, row.forecast_date) for row in rows}) == 21
    with pytest.raises(ValueError):
        detail_page(views, page=0)
