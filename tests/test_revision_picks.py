"""Tests that forecast revision selection is exact at boundary values and avoids a full sort."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cargorisk.analytics.revisions import get_revised_days
from cargorisk.ingest import payloads
from cargorisk.plans.forecasts import ingest_payloads
from cargorisk.quality.forecasts import REJECTED_PAYLOADS, PayloadCounts, PayloadReview
from cargorisk.schema import FORECAST_PAYLOADS, LOCATIONS, MEASURES
from cargorisk.sources.scratch import written
from tests.builders import day, payload, rows_of
from tests.test_physical_plans import get_physical_plan

LEAST, GREATEST = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def responses(dataset):
    """Return inputs where a microsecond gap overrides ID order (location 1) or times tie (2)."""
    data = dataset(
        locations=[(1,), (2,)],
        forecast_payloads=[
            payload(LEAST, steps=1, fetched="2024-03-01 00:00:00.000001"),
            payload(
                GREATEST,
                steps=1,
                code=-32768.9,
                high=999.99,
                low=-999.99,
                humidity=-0.01,
            ),
            *[payload(8, steps=1, location_id=2, high=70)] * 2,
            payload(7, steps=1, location_id=2, code=32767.9),
            payload(6, steps=1, location_id=2, low=[None]),
        ],
    )
    return data.read(FORECAST_PAYLOADS), data.read(LOCATIONS)


def test_first_forecast_selection_avoids_sort_aggregate(responses):
    daily_df = payloads.select_first_daily_forecasts(*responses)
    assert rows_of(daily_df, "payload_id", "unix_seconds(fetched_at)", *MEASURES) == [
        (7, 1_709_251_200, 60, 45, 50, 10),
        (
            GREATEST,
            1_709_251_200,
            Decimal("999.99"),
            Decimal("-999.99"),
            Decimal("-0.01"),
            10,
        ),
    ]
    assert "SortAggregate" not in get_physical_plan(daily_df)


def test_selection_with_validation_results_avoids_sort_aggregate(
    responses, monkeypatch
):
    monkeypatch.setattr(payloads, "written", lambda df: df)
    validated_df, daily_df = payloads.validate_and_select_forecasts(
        *responses, ["payload_id", "fault"]
    )
    assert rows_of(validated_df) == [
        (LEAST, None),
        (6, "missing_value"),
        (7, None),
        (8, None),
        (GREATEST, None),
    ]
    assert rows_of(daily_df, "location_id", "payload_id") == [(1, GREATEST), (2, 7)]
    assert "SortAggregate" not in get_physical_plan(daily_df)


def test_selecting_only_weather_codes_avoids_sort_aggregate(responses):
    daily_df = payloads.select_first_daily_forecasts(
        *responses, variables=[payloads.CODES]
    )
    assert rows_of(daily_df, "weather_code_id") == [(-32768,), (32767,)]
    assert "SortAggregate" not in get_physical_plan(
        daily_df.select("weather_code_id").distinct()
    )


def test_first_and_final_forecast_selection_avoids_sort_aggregate(responses):
    revised_df = get_revised_days(*responses)
    assert rows_of(revised_df.drop("forecast_date")) == [
        (1, 0, LEAST, Decimal("999.99"), 60, Decimal("-0.01"), 50),
        (2, 0, 8, 60, 70, 50, 50),
    ]
    assert "SortAggregate" not in get_physical_plan(revised_df)


def test_load_validates_once_and_skips_dates_covered_by_previous_fetch(
    dataset, monkeypatch
):
    daily_payloads = [payload(n, str(day("2024-03-01", n))) for n in range(10)]
    data = dataset(locations=[(1,)], forecast_payloads=daily_payloads * 2)
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(written(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(payloads, "written", materialize_and_record)
    review, daily_df = PayloadReview.with_first_days(
        data.read(FORECAST_PAYLOADS), data.read(LOCATIONS), payloads.FETCH_ORDER
    )

    assert [df.count() for df in materialized_dfs] == [16]
    assert "forecast_payloads" not in get_physical_plan(daily_df)
    assert rows_of(daily_df, "payload_id") == [(0,)] * 7 + [(n,) for n in range(1, 10)]
    assert review.report() == PayloadCounts(10, 0, 70, {})


@pytest.mark.parametrize("order", [payloads.FETCH_ORDER, payloads.ARRIVAL_ORDER])
def test_load_selects_first_forecasts_from_irregular_and_skewed_payloads(
    dataset, store, order
):
    irregular = [
        payload(1, interval=2 * 86_400, high=range(7)),
        payload(
            2, fetched="2024-03-02", code=-32768.9, low=-999.99, high=range(10, 17)
        ),
        payload(3, "2024-03-08", low=[None] * 7),
        payload(4, "2024-03-09", steps=16, high=range(16), landed="2024-04-01"),
        payload(5, "2024-03-10", steps=1),
        payload(6, "2024-03-11", steps=48, interval=3600, high=range(48)),
        payload(7, "2024-02-25", fetched="2024-03-20"),
        payload(8, location_id=None),
        payload(9, location_id=9),
    ]
    skewed = [
        payload(10 + n, str(day("2024-03-01", n % 9)), location_id=2)
        for n in range(2500)
    ]
    data = dataset(locations=[(1,), (2,)], forecast_payloads=(irregular + skewed) * 2)
    inputs = data.read(FORECAST_PAYLOADS), data.read(LOCATIONS)

    batch, counts = ingest_payloads(store, *inputs, order)

    assert rows_of(batch.days) == rows_of(
        payloads.select_first_daily_forecasts(*inputs, order)
    )
    fault_counts = {"missing_value": 1, "unknown_location": 2}
    assert counts == PayloadCounts(2506, 4, 2503 * 7 + 16 + 1 + 48, fault_counts)
    assert rows_of(store.read(REJECTED_PAYLOADS), "payload_id") == [(3,), (8,), (9,)]
