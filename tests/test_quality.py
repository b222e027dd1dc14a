"""Tests for data quality validation, quarantine tables and store constraint checks."""

from __future__ import annotations

import json

import pytest

from cargorisk.plans.forecasts import load_forecast_files
from cargorisk.quality import queries
from cargorisk.quality.deliveries import (
    REJECTED_LINES,
    Deliveries,
    DeliveryReview,
    QualityError,
)
from cargorisk.quality.forecasts import REJECTED_FILES, REJECTED_PAYLOADS, PayloadReview
from cargorisk.schema import CSV_FILES, FORECAST_PAYLOADS, LOCATIONS, WEATHER_CODES
from tests import edge_week
from tests.awkward import build_edge_case_rows
from tests.builders import day, rows_of


@pytest.fixture(scope="module")
def awkward(dataset):
    return dataset(**build_edge_case_rows())


@pytest.fixture(scope="module")
def deliveries(awkward):
    return DeliveryReview(Deliveries(awkward))


def test_rejected_payloads_are_quarantined_once_and_unchanged(awkward, store):
    payloads_df = awkward.read(FORECAST_PAYLOADS)
    review = PayloadReview.of(payloads_df.union(payloads_df), awkward.read(LOCATIONS))
    review.keep_refused(store)
    review.keep_refused(store)

    rejected = store.read(REJECTED_PAYLOADS).drop("fault").collect()
    assert len(rejected) == review.report().refused == 22
    assert set(map(repr, rejected)) <= set(map(repr, payloads_df.collect()))


def test_all_lines_of_rejected_delivery_are_quarantined_with_reasons(deliveries, store):
    deliveries.keep_refused(store)
    deliveries.keep_refused(store)

    rejected = rows_of(store.read(REJECTED_LINES), "delivery_id", "line", "reasons")
    assert [delivery_id for delivery_id, *_ in rejected] == [
        -6,
        -6,
        -4,
        -4,
        -3,
        -3,
        -2,
        -2,
        -2,
        -2,
    ]
    _, line, reasons = rejected[4]
    assert json.loads(line)["warehouse_name"] == "Twice"
    assert reasons == ["warehouse_feed.warehouse_id.duplicate_key"]


def test_strict_mode_raises_one_error_listing_all_failures(deliveries):
    with pytest.raises(QualityError) as exc_info:
        deliveries.raise_if_refused()
    assert len(exc_info.value.failures) == 17
    assert rows_of(exc_info.value.refused, "delivery_id") == [
        (-6,),
        (-4,),
        (-3,),
        (-2,),
    ]
    for failure in (
        "warehouse_feed.warehouse_id.duplicate_key in 2 deliveries, first in -3",
        "warehouse_feed.location_id.unknown_reference",
        "cargo_feed.cargo_name.missing_value",
        "cargo_feed.temp_min_f.out_of_range",
        "pair_feed.cargo_type_id.missing_id",
        "code_feed.description.too_long",
    ):
        assert failure in str(exc_info.value)


def test_strict_mode_does_not_raise_on_warnings(spark, dataset):
    data = dataset(**edge_week.build_input_tables(pair_feed=[]))
    results_df = queries.delivery_gate(spark, data.folder, strict=True)
    assert rows_of(results_df, "empty_files", "accepted") == [(1, True)]


def test_rejected_files_are_quarantined_and_new_codes_get_placeholders(awkward, store):
    store.import_tables(awkward, LOCATIONS)

    assert load_forecast_files(store, awkward.read(CSV_FILES)).inserted == 4

    reasons = dict(rows_of(store.read(REJECTED_FILES), "file_id", "reasons"))
    assert sorted(reasons) == [3, 4, 5, 6, 8, 9, 10, 20, 21]
    assert reasons[3] == ["null_values", "duplicate_dates"]
    assert reasons[6] == ["missing_columns"]
    assert reasons[20] == ["unknown_location"]
    assert rows_of(store.read(WEATHER_CODES), "weather_code_id") == [(-32768,), (7,)]


def test_store_audit_reports_each_constraint_violation(spark, dataset):
    date = day("2024-03-01")
    data = dataset(
        locations=[(1, "c" * 100, "s" * 51), (1,), (1,), (None,)],
        weather_codes=[(1, None)],
        warehouse_cargo=[(1, 1), (1, 1), (1, 2)],
        daily_forecasts=[
            (1, 1, date, 1, 130.01, -31, 100),
            (1, 2, date),
            (2, 2, date, 1, 130, -30, -1),
        ],
    )
    violations_df = queries.check_store_constraints(spark, data.folder).filter(
        "NOT passed"
    )
    assert rows_of(violations_df.drop("passed")) == [
        ("daily_forecasts", "plausible", "humidity_range", "warning", 1),
        ("daily_forecasts", "plausible", "temperature_range", "warning", 1),
        ("daily_forecasts", "unique", "forecast_id", "critical", 1),
        ("daily_forecasts", "unique", "location_id, forecast_date", "critical", 1),
        ("locations", "fits", "state", "critical", 1),
        ("locations", "not_null", "location_id", "critical", 1),
        ("locations", "unique", "location_id", "critical", 2),
        ("warehouse_cargo", "unique", "warehouse_id, cargo_type_id", "critical", 1),
        ("weather_codes", "not_null", "description", "critical", 1),
    ]
