"""Tests that loads limit the rows they scan without losing data. All input is synthetic."""

from __future__ import annotations

from functools import partial

import pytest

from cargorisk.ingest.payloads import FETCH_ORDER
from cargorisk.plans.forecasts import Batch, ingest_payloads
from cargorisk.quality.codes import add_placeholders
from cargorisk.quality.forecasts import REJECTED_PAYLOADS, PayloadReview
from cargorisk.schema import (
    DAILY_FORECASTS,
    FORECAST_PAYLOADS,
    LOCATIONS,
    MASTER_TABLES,
    RISK_ASSESSMENTS,
    WAREHOUSES,
    WEATHER_CODES,
)
from cargorisk.streaming.loads import load_payloads
from tests import edge_week
from tests.builders import day, dying_before_commit, payload, rows_of, count_rows_read

NUM_WAREHOUSES = 500


def make_skewed_master_data() -> dict[str, list]:
    """Build master data with all cargo at location 1 and an empty warehouse at location 2."""
    return {
        "locations": [(1,), (2,)],
        "weather_codes": edge_week.CODES,
        "cargo_types": edge_week.CARGO,
        "warehouses": [
            (n, "Depot", None, 1 if n < NUM_WAREHOUSES else 2)
            for n in range(NUM_WAREHOUSES + 1)
        ],
        "warehouse_cargo": [(n, 1) for n in range(NUM_WAREHOUSES)],
    }


def test_micro_batch_skips_reading_earlier_assessments(spark, dataset, store):
    store.import_tables(dataset(**make_skewed_master_data()), *MASTER_TABLES)
    first_df, second_df = (
        dataset(forecast_payloads=[payload(n, f"2024-03-0{n}")]).read(FORECAST_PAYLOADS)
        for n in (1, 2)
    )
    load_payloads(store, first_df)

    overlap_row_count = 6 * NUM_WAREHOUSES
    assert (
        0
        < count_rows_read(spark, partial(load_payloads, store, second_df))
        < overlap_row_count
    )
    assert store.read(RISK_ASSESSMENTS).count() == 8 * NUM_WAREHOUSES


def test_micro_batch_with_replayed_and_invalid_payloads_scores_each_day_once(
    dataset, store
):
    def load_batch(*payloads: dict) -> None:
        load_payloads(
            store, dataset(forecast_payloads=payloads).read(FORECAST_PAYLOADS)
        )

    store.import_tables(dataset(**edge_week.build_stored_tables()), *MASTER_TABLES)
    scored, unscored, new = (payload(n, f"2024-03-0{n}") for n in (1, 2, 3))
    load_batch(scored)
    with dying_before_commit(RISK_ASSESSMENTS):
        load_batch(unscored)
    load_batch(scored, unscored, new, new, payload(4, location_id=None))
    load_batch(payload(5))
    load_batch()

    assert rows_of(store.read(DAILY_FORECASTS), "payload_id") == [(1,)] * 7 + [
        (2,),
        (3,),
    ]
    daily_counts_df = store.read(RISK_ASSESSMENTS).groupBy("forecast_date").count()
    assert rows_of(daily_counts_df) == [
        (day("2024-03-01", offset), 12) for offset in range(9)
    ]
    assert rows_of(store.read(REJECTED_PAYLOADS), "payload_id") == [(4,)]


def test_placeholders_are_added_without_rescanning_batch(spark, dataset, store):
    codes = [1, 66, None, -32768]
    data = dataset(
        weather_codes=edge_week.CODES,
        daily_forecasts=[(n, n, day("2024-03-01"), codes[n % 4]) for n in range(200)],
    )
    store.import_tables(data, WEATHER_CODES)
    batch = Batch(data.read(DAILY_FORECASTS))

    assert (
        0
        < count_rows_read(spark, partial(add_placeholders, store, batch.codes))
        < batch.size
    )
    added_df = store.read(WEATHER_CODES).exceptAll(data.read(WEATHER_CODES))
    assert rows_of(added_df, "weather_code_id") == [(-32768,), (66,)]
    assert add_placeholders(store, Batch(DAILY_FORECASTS.empty(spark)).codes) == []


def test_rejected_payloads_are_quarantined_in_one_pass(spark, dataset, store):
    rejected = [payload(n, location_id=None) for n in range(2)]
    data = dataset(
        locations=[(1,)], forecast_payloads=[*rejected, payload(2, steps=100)]
    )
    inputs = data.read(FORECAST_PAYLOADS), data.read(LOCATIONS)
    review, daily_df = PayloadReview.with_first_days(*inputs, FETCH_ORDER)
    review.keep_refused(store)

    assert (
        0
        < count_rows_read(spark, partial(review.keep_refused, store))
        < 2 * daily_df.count()
    )
    assert rows_of(store.read(REJECTED_PAYLOADS), "payload_id") == [(0,), (1,)]


def test_rejected_payloads_are_deduplicated_across_loads(dataset, store):
    early = payload(1, location_id=None, landed="2024-03-01 00:00:00.000001")
    late = payload(2, low=None, landed="2024-03-05")
    no_landed_at = {**payload(3, location_id=9), "landed_at": None}
    for payloads in (
        [early, early],
        [late, early, late],
        [late],
        [no_landed_at],
        [payload(4)],
        [],
    ):
        data = dataset(locations=[(1,)], forecast_payloads=payloads)
        ingest_payloads(store, data.read(FORECAST_PAYLOADS), data.read(LOCATIONS))
    assert rows_of(store.read(REJECTED_PAYLOADS), "payload_id") == [(1,), (2,), (3,)]
