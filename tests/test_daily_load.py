"""Test the daily load over several days, starting from an empty store."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from cargorisk.plans.daily import RunSummary, run_daily_load
from cargorisk.plans.extract import SUMMARY_EXTRACT, refresh_extract
from cargorisk.plans.forecasts import FORECAST_SNAPSHOT
from cargorisk.plans.master_data import load_master_data
from cargorisk.quality.constraints import get_quarantine_table
from cargorisk.quality.deliveries import QualityError
from cargorisk.quality.forecasts import REJECTED_PAYLOADS
from cargorisk.schema import (
    ASSESSMENT_KEY,
    DAILY_FORECASTS,
    LOCATIONS,
    RISK_ASSESSMENTS,
    STORE_TABLES,
)
from cargorisk.sources.store import Store
from cargorisk.sources.text_files import read_csv
from tests import edge_week
from tests.builders import get_parquet_mtimes, day, payload, rows_of

EIGHTH_DAY = day("2024-03-08")


def copy_store(store: Store, folder: Path, without: str = "") -> Store:
    shutil.copytree(
        store.root, folder / "store", ignore=shutil.ignore_patterns(without)
    )
    return Store(store.spark, str(folder / "store"))


def read_risk_levels(store: Store) -> list[tuple]:
    return rows_of(
        store.read(RISK_ASSESSMENTS), *ASSESSMENT_KEY, "precip_risk", "risk_level"
    )


@pytest.fixture(scope="module")
def first_day(spark, dataset, tmp_path_factory):
    """Run the initial load and return the store and run summary."""
    store = Store(spark, str(tmp_path_factory.mktemp("first")))
    return store, run_daily_load(dataset(**edge_week.build_input_tables()), store)


def test_initial_load_scores_full_week(first_day):
    store, summary = first_day
    assert summary == RunSummary(1, 0, 0, 0, 0, 7, 1, 84)
    assert read_risk_levels(store) == edge_week.expected_levels()


def test_rerun_writes_no_tables(first_day, dataset, tmp_path):
    store = copy_store(first_day[0], tmp_path)
    mtimes_before = get_parquet_mtimes(store.root)
    assert run_daily_load(
        dataset(**edge_week.build_input_tables()), store
    ) == RunSummary(1, 0, 0, 0, 7)
    assert get_parquet_mtimes(store.root) == mtimes_before
    for table in STORE_TABLES:
        assert rows_of(store.read(table)) == rows_of(first_day[0].read(table))


def test_crash_recovery_scores_forecasts_from_stored_values(
    first_day, dataset, tmp_path
):
    store = copy_store(first_day[0], tmp_path, without=RISK_ASSESSMENTS.name)
    run_daily_load(
        dataset(
            **edge_week.build_input_tables(forecast_payloads=[payload(2, high=120)])
        ),
        store,
    )
    assert read_risk_levels(store) == edge_week.expected_levels()
    assert rows_of(store.read(DAILY_FORECASTS)) == rows_of(
        first_day[0].read(DAILY_FORECASTS)
    )


@pytest.fixture(scope="module")
def later_delivery(dataset):
    """Build inputs with a new warehouse-cargo pair, a moved warehouse and raised cargo limits."""
    return dataset(
        **edge_week.build_input_tables(
            pair_feed=[(1, 2)],
            warehouse_feed=[edge_week.WAREHOUSES[0], (2, "Moved away")],
            cargo_feed=[(1, "Pharmaceuticals", 35.6, 99, 30, 99), edge_week.CARGO[1]],
        )
    )


def test_run_without_accepted_payloads_preserves_snapshot(
    spark, first_day, dataset, tmp_path
):
    store = copy_store(first_day[0], tmp_path)
    run_daily_load(
        dataset(
            **edge_week.build_input_tables(forecast_payloads=[payload(2, low=None)])
        ),
        store,
    )
    snapshot_df = read_csv(spark, store.path(FORECAST_SNAPSHOT), FORECAST_SNAPSHOT)
    assert rows_of(snapshot_df, "payload_id") == [(1,)] * 7


def test_location_exceeding_max_string_length_is_rejected(dataset, store):
    inputs = dataset(
        **edge_week.build_input_tables(locations=[*edge_week.LOCATIONS, (2, "x" * 101)])
    )
    with pytest.raises(QualityError, match="locations.city.too_long"):
        run_daily_load(inputs, store, strict=True)
    assert store.read(LOCATIONS).isEmpty()

    assert run_daily_load(inputs, store).assessments_added == 84
    assert rows_of(store.read(LOCATIONS), "location_id") == [(1,)]
    assert rows_of(store.read(get_quarantine_table(LOCATIONS)), "location_id") == [(2,)]


def test_run_without_accepted_payloads_loads_nothing(dataset, store):
    inputs = dataset(
        **edge_week.build_input_tables(forecast_payloads=[payload(1, humidity=None)])
    )
    assert run_daily_load(inputs, store) == RunSummary(0, 1, 0, 0)
    assert all(store.read(table).isEmpty() for table in STORE_TABLES)
    assert rows_of(store.read(REJECTED_PAYLOADS), "payload_id", "fault") == [
        (1, "missing_value")
    ]


def test_strict_load_reports_all_failures_and_loads_nothing(dataset, store):
    payloads = [payload(1), payload(2, location_id=9)]
    inputs = dataset(
        **edge_week.build_input_tables(
            forecast_payloads=payloads, pair_feed=[(9, 1), (1, 9)]
        )
    )
    with pytest.raises(QualityError) as exc_info:
        run_daily_load(inputs, store, strict=True)
    assert [failure.split()[0] for failure in exc_info.value.failures] == [
        "unknown_location",
        "pair_feed.cargo_type_id.missing_id",
        "pair_feed.warehouse_id.missing_id",
    ]
    assert all(store.read(table).isEmpty() for table in STORE_TABLES)


@pytest.mark.parametrize("bad_id", [1, None])
def test_duplicate_or_null_location_id_fails_before_any_write(dataset, store, bad_id):
    inputs = dataset(
        **edge_week.build_input_tables(
            locations=[*edge_week.LOCATIONS, (bad_id, "Byford")]
        )
    )
    with pytest.raises(ValueError, match="null or repeated key"):
        run_daily_load(inputs, store)
    assert not Path(store.root).exists()


def test_missing_input_fails_before_any_write(dataset, store):
    inputs = dataset(**edge_week.build_input_tables())
    Path(inputs.folder, "pair_feed.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="pair_feed"):
        run_daily_load(inputs, store)
    assert not Path(store.root).exists()
