"""Tests that compare query output on small edge-case datasets with hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pytest import approx

from cargorisk.cli import discover_queries
from tests.builders import day, utc_timestamp, payload, rows_of

QUERIES = discover_queries()

# Tea is safe at 40-50 °F and 30-60% humidity. The daily highs below produce each risk level.
TEA_PRODUCT = (1, "Tea", 40, 50, 30, 60, "Board")
LOW = 50
MODERATE = 60
HIGH = 70
VERY_HIGH = 70.01
UNKNOWN = None
NO_ROW = object()


def march_date(day_number: int):
    return day("2024-03-01", day_number - 1)


def days(*readings, location: int = 1, first: int = 1) -> list[tuple]:
    """Build consecutive daily forecasts from highs or (high, low, humidity, precipitation) tuples."""
    return [
        (
            location * 100 + n,
            location,
            march_date(n),
            1,
            *(reading if isinstance(reading, tuple) else (reading,)),
        )
        for n, reading in enumerate(readings, start=first)
        if reading is not NO_ROW
    ]


@pytest.fixture
def run(spark, dataset):
    """Return a query runner. By default, warehouse n is at ``location_ids[n - 1]`` and holds tea."""

    def run_query(name: str, *columns: str, location_ids=(1,), **tables) -> list[tuple]:
        default_tables = {
            "locations": [(1, "Ashby", "North"), (2, "Byford", None)],
            "weather_codes": [(1, "Clear")],
            "cargo_types": [TEA_PRODUCT],
            "warehouses": [
                (n, "Depot", None, location_id)
                for n, location_id in enumerate(location_ids, start=1)
            ],
            "warehouse_cargo": [(n + 1, 1) for n in range(len(location_ids))],
        }
        return rows_of(
            QUERIES[name](spark, dataset(**default_tables | tables).folder), *columns
        )

    return run_query


def test_duplicate_warehouse_cargo_pair_is_scored_once(run):
    tables = {"warehouse_cargo": [(1, 1), (1, 1)], "daily_forecasts": days(HIGH)}
    assert run("vw_risk_assessments", "risk_level", **tables) == [("High",)]
    assert run("vw_executive_kpis", "total_assessments", **tables) == [(1,)]
    assert run("insert_new_pairs", **tables) == [(1, 1, False)]


def test_closest_to_limit(run):
    forecasts = [
        *days(50, 49.5),
        *days(0, (50, 0, 61), location=2),
        *days(49, 50.01, location=3),
    ]
    assert run(
        "closest_to_limit", location_ids=[3, *[1] * 10, 2], daily_forecasts=forecasts
    ) == [
        (1, 1, 12, 0, "Moderate"),
        *((1, n, n, 0.5, "Unknown") for n in range(2, 11)),
    ]


def test_dominant_risk_factor(run):
    forecasts = [
        *days((HIGH, 0, 70.01), (HIGH, 0, 70), UNKNOWN),
        *days((MODERATE, 0, 81), location=2),
        *days(HIGH, (LOW, 0, 71), location=3),
        *days(MODERATE, location=4),
    ]
    assert run(
        "dominant_risk_factor", location_ids=[1, 2, 3, 4, 5], daily_forecasts=forecasts
    ) == [
        (1, 3, 2, 1, 1, "temperature"),
        (2, 1, 0, 1, 0, "humidity"),
        (3, 2, 1, 1, 0, "both"),
        (4, 1, 0, 0, 0, "none"),
    ]


def test_covered_loading_days(run):
    precip_probs = [80, 79.99, None, 40, 39.99]
    forecasts = days(
        *((HIGH, 0, 0, prob) for prob in precip_probs), NO_ROW, (LOW, 0, 0, 100)
    )
    assert run("covered_loading_days", daily_forecasts=forecasts) == [
        (1, march_date(1), 80, 1, 1, march_date(5)),
        (1, march_date(7), 100, 1, 0, None),
    ]


def test_below_minimum_exposure(run):
    forecasts = [
        *days((LOW, 40, 30), (LOW, 37.5, 29), (HIGH, 39.99, None), UNKNOWN),
        *days((LOW, None, 29.99), location=2),
        *days((LOW, 40, 30), location=3),
    ]
    assert run(
        "below_minimum_exposure", location_ids=[1, 2, 3], daily_forecasts=forecasts
    ) == [
        (1, 1, 2, 1, 1, 2.5),
        (2, 1, 0, 1, 1, None),
    ]


def test_rolling_week_exposure(run):
    forecasts = days(VERY_HIGH, 20, *[NO_ROW] * 4, UNKNOWN, 50.25)
    assert run("rolling_week_exposure", daily_forecasts=forecasts) == [
        (1, march_date(1), 1, 1, 1, Decimal("20.01")),
        (1, march_date(2), 2, 2, 1, Decimal("20.01")),
        (1, march_date(7), 3, 3, 1, Decimal("20.01")),
        (1, march_date(8), 3, 3, 0, 0.25),
    ]


def test_monthly_risk_rollup(run):
    forecasts = [*days(HIGH, UNKNOWN, first=31), *days(LOW, LOW, location=2)]
    april = march_date(32)
    assert run(
        "monthly_risk_rollup", location_ids=[1, 1, 2], daily_forecasts=forecasts
    ) == [
        (0, None, None, None, 6, 2, 2, 3, approx(1 / 3)),
        (1, march_date(1), None, None, 4, 2, 0, 3, 0.5),
        (1, april, None, None, 2, 0, 2, 2, 0),
        (2, march_date(1), None, None, 2, 0, 0, 1, 0),
        (2, march_date(1), "North", None, 2, 2, 0, 2, 1),
        (2, april, "North", None, 2, 0, 2, 2, 0),
        (3, march_date(1), None, "Board", 2, 0, 0, 1, 0),
        (3, march_date(1), "North", "Board", 2, 2, 0, 2, 1),
        (3, april, "North", "Board", 2, 0, 2, 2, 0),
    ]


def test_top_exposed_warehouses(run):
    forecasts = [
        *days(HIGH, LOW),
        *days(HIGH, location=2),
        *days(VERY_HIGH, location=404),
    ]
    forecasts += days(MODERATE, location=5)
    location_ids = [*[1] * 11, 2, 404, 5]
    assert run(
        "top_exposed_warehouses", location_ids=location_ids, daily_forecasts=forecasts
    ) == [
        (None, 1, 13, "Depot", 1, 1, 1),
        (None, 2, 12, "Depot", 1, 1, 0),
        *(("North", n, n, "Depot", 2, 1, 0) for n in range(1, 11)),
    ]


def test_limit_change_impact(run):
    accepted = (1, 1, 1, "Tea", None, 60, None, 60)
    rejected = (2, 2, 1, None, None, 0, None, 0)
    tables = {
        "cargo_feed": [accepted, rejected],
        "daily_forecasts": days(LOW, 55, 60, HIGH, 81),
    }
    assert run("limit_change_impact", location_ids=[1, 1], **tables) == [
        (1, "High", "Moderate", 2, 2),
        (1, "Moderate", "Low", 4, 2),
    ]


def test_approx_excess_quantiles(run):
    forecasts = [*days(45, 48, UNKNOWN), *days(51, 52, 53, 80, location=2)]
    quantiles = run(
        "approx_excess_quantiles", location_ids=[1, 1, 1, 2], daily_forecasts=forecasts
    )
    assert quantiles == [(1, 10, -2, 3, 30)]


def test_very_high_streaks(run):
    six_days = [VERY_HIGH] * 6
    seven_days = [VERY_HIGH] * 7
    forecasts = days(
        *six_days, HIGH, *seven_days, NO_ROW, *six_days, UNKNOWN, *seven_days
    )
    assert run("very_high_streaks", daily_forecasts=forecasts) == [
        (1, 1, march_date(8), march_date(14), 7, False),
        (1, 1, march_date(23), march_date(29), 7, True),
    ]


def test_risk_escalations(run):
    escalating_readings = [
        MODERATE,
        HIGH,
        VERY_HIGH,
        LOW,
        (HIGH, 0, 81),
        LOW,
        (HIGH, 0, 80),
    ]
    forecasts = days(*escalating_readings, UNKNOWN, HIGH, LOW, NO_ROW, HIGH)
    assert run("risk_escalations", daily_forecasts=forecasts) == [
        (1, 1, march_date(2), "Moderate", "High", "temperature"),
        (1, 1, march_date(5), "Low", "Very High", "humidity"),
        (1, 1, march_date(7), "Low", "High", "both"),
    ]


def test_risk_transition_outlook(run):
    forecasts = days(LOW, LOW, HIGH, UNKNOWN, MODERATE, NO_ROW, LOW)
    assert run("risk_transition_outlook", daily_forecasts=forecasts) == [
        (1, "Low", days_ahead, level, prob)
        for days_ahead in range(1, 8)
        for level, prob in zip(
            ("High", "Low", "Moderate", "Very High"),
            (1 - 0.5**days_ahead, 0.5**days_ahead, 0, 0),
        )
    ]


def test_forecast_coverage_gaps(run):
    forecasts = [
        *days(LOW, NO_ROW, NO_ROW, UNKNOWN, LOW),
        *days(LOW, location=2, first=4),
    ]
    assert run(
        "forecast_coverage_gaps", location_ids=[1, 1, 3], daily_forecasts=forecasts
    ) == [
        (1, march_date(2), march_date(3), 2, False, 4),
        (2, march_date(5), march_date(5), 1, True, 0),
    ]


def test_forecast_revision_drift(run):
    first = payload(9, steps=2, high=[0, 63], humidity=40)
    tied, final = (
        payload(n, "2024-03-02", steps=1, high=high) for n, high in ((1, 58), (2, 60))
    )
    others = [payload(8, steps=2, high=[0, 59]), payload(3, "2024-03-02", high=None)]
    payloads = [first, first, tied, final, *others]
    assert run("forecast_revision_drift", forecast_payloads=payloads) == [
        (1, 0, 2, -1, 1, 5),
        (1, 1, 2, 1, 2, 5),
    ]


def test_outdated_risk_levels(run):
    payloads = [
        payload(1, steps=4, high=[LOW, HIGH, LOW, HIGH], landed="2024-03-09"),
        payload(2, steps=3, high=99),
        payload(3, steps=3, high=[HIGH, MODERATE, 20]),
    ]
    assert run("outdated_risk_levels", forecast_payloads=payloads) == [
        (1, 1, march_date(1), "Low", "High", 3, True),
        (1, 1, march_date(2), "High", "Moderate", 3, False),
    ]


def test_forecast_bias_model(run):
    payloads = [
        payload(1, "2024-03-01", steps=3, high=[0, 50, 70]),
        payload(2, "2024-03-02", steps=2, high=[51, 60]),
        payload(3, "2024-03-03", steps=1, high=67),
        payload(4, "2024-03-03", steps=1, high=130.01),
    ]
    assert run("forecast_bias_model", forecast_payloads=payloads) == [
        approx((1, 2, 1.6, -29, 5, 0), abs=1e-6),
        (2, 1, None, None, 3, None),
    ]


def test_backfill_run_ledger(run):
    payloads = [
        *[payload(1, steps=2, landed="2024-03-01T23:59")] * 2,
        payload(2, "2024-03-02", steps=2),
        payload(3, "2024-03-02", location_id=404),
        payload(4, "2024-02-01", steps=1, landed="2024-03-09"),
    ]
    tables = {"forecast_payloads": payloads, "daily_forecasts": days(LOW)}
    assert run("backfill_run_ledger", location_ids=[1, 1], **tables) == [
        (march_date(1), 1, 0, 2, 1, 1, 2, 2),
        (march_date(2), 2, 1, 2, 1, 1, 3, 2),
        (march_date(9), 1, 0, 1, 1, 0, 4, 2),
    ]


def test_quality_report(run):
    payloads = [
        *[payload(1, steps=2, code=[1, 7], high=[130, 130.01])] * 2,
        payload(2, code=8, humidity=[None, float("nan"), 101, 0, 0, 0, 100]),
        payload(3, code=9, location_id=None),
    ]
    null_name_duplicates = [(1, 1, 5, None), (2, 1, 5, None)]
    report = run(
        "quality_report",
        forecast_payloads=payloads,
        warehouse_feed=null_name_duplicates,
    )
    assert len(report) == 20
    assert [row[:4] for row in report if not row[4]] == [
        ("delivery_fault", "duplicate_keys", "critical", 1),
        ("delivery_fault", "null_values", "critical", 2),
        ("delivery_warning", "empty_files", "warning", 2),
        ("forecast_nulls", "humidity_avg_pct", "critical", 2),
        ("payload_fault", "missing_value", "critical", 1),
        ("payload_fault", "unknown_location", "critical", 1),
        ("payload_warning", "horizon_warning", "warning", 1),
        ("payload_warning", "humidity_warnings", "warning", 1),
        ("payload_warning", "temp_warnings", "warning", 1),
        ("unlisted_codes", "weather_code_id", "warning", 1),
    ]


def test_upsert_locations(run):
    earlier_csv = (
        "location_id,city,latitude\n1,Old,1.234565\n3,Corby,north\nx,Skipped,0"
    )
    later_csv = "city,location_id\nFirst,1\n Last ,1\n,2"
    files = [
        (2, "locations", None, None, utc_timestamp("2024-03-01"), earlier_csv),
        (1, "locations", None, None, utc_timestamp("2024-03-02"), later_csv),
    ]
    assert run(
        "upsert_locations", "* EXCEPT (longitude, timezone)", csv_files=files
    ) == [
        (1, "Last", "North", Decimal("1.23457"), False),
        (2, None, None, None, False),
        (3, "Corby", None, None, True),
    ]


def test_daily_precipitation(run):
    dry, wet, unknown = ((LOW, 0, 0, prob) for prob in (10, 70, None))
    forecasts = [
        *days(dry, dry, unknown),
        *days(wet, wet, location=2),
        *days(wet, location=3),
    ]
    assert run(
        "daily_precipitation", location_ids=[1, 1, 2, 3], daily_forecasts=forecasts
    ) == [
        (march_date(1), 40, "High"),
        (march_date(2), 30, "Low"),
        (march_date(3), None, "Unknown"),
    ]


def test_check_unscored_pairs(run):
    tables = {
        "cargo_types": [
            TEA_PRODUCT,
            (2, "Salt", 0, None, 0, None),
            (3, "Flour", None, None, None, 60),
        ],
        "warehouse_cargo": [
            (1, 1),
            (1, 2),
            (1, 3),
            (1, 404),
            (2, 1),
            (3, 2),
            (404, 404),
        ],
        "daily_forecasts": days(LOW),
    }
    assert run("check_unscored_pairs", location_ids=[1, None, 2], **tables) == [
        (1, 2, 1, "no_limits"),
        (1, 404, 1, "unknown_cargo_type"),
        (2, 1, None, "no_location"),
        (3, 2, 2, "no_forecast"),
        (404, 404, None, "unknown_warehouse"),
    ]
