"""Tests for store write costs and read consistency after simulated write failures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from cargorisk.plans.compaction import compact, compact_and_report, files_per_date
from cargorisk.schema import (
    DAILY_FORECASTS,
    MASTER_TABLES,
    RISK_ASSESSMENTS,
    WAREHOUSES,
)
from cargorisk.sources import store as store_module
from tests.builders import get_parquet_mtimes, day, dying_before_commit, rows_of


def test_append_skips_other_partitions_and_keeps_ids_unique_after_crash(dataset, store):
    def make_batch(date):
        df = dataset(daily_forecasts=[(None, 1, date), (None, 2, date)]).read(
            DAILY_FORECASTS
        )
        return df.drop("forecast_id"), [date]

    store.append_absent(DAILY_FORECASTS, *make_batch(day("2024-03-01")))
    original_contents = {
        file: file.read_bytes() for file in get_parquet_mtimes(store.root)
    }
    for file in original_contents:
        file.write_bytes(b"unreadable")
    with dying_before_commit(DAILY_FORECASTS):
        store.append_absent(DAILY_FORECASTS, *make_batch(day("2024-03-02")))
    for date in ("2024-03-03", "2024-03-02"):
        assert store.append_absent(DAILY_FORECASTS, *make_batch(day(date))) == 2

    for file, content in original_contents.items():
        file.write_bytes(content)
    ids = rows_of(store.read(DAILY_FORECASTS), "forecast_id")
    assert len(ids) == len(set(ids)) == 6


def test_merge_writes_deltas_then_compacts_them_then_rewrites_base(
    dataset, store, monkeypatch
):
    monkeypatch.setattr(store_module, "_MAX_CHANGE_FOLDERS", 3)
    names = dict.fromkeys(range(40), "first")
    store.import_tables(dataset(warehouses=list(names.items())), WAREHOUSES)

    def merge_and_get_write_stats(changes: dict) -> tuple[int, int]:
        mtimes = get_parquet_mtimes(store.root)
        names.update(changes)
        store.merge(
            WAREHOUSES, dataset(warehouses=list(changes.items())).read(WAREHOUSES)
        )
        assert rows_of(store.read(WAREHOUSES), "warehouse_id", "warehouse_name") == [
            *names.items()
        ]
        new_files = get_parquet_mtimes(store.root).keys() - mtimes.keys()
        rows_written = sum(pq.read_metadata(file).num_rows for file in new_files)
        return rows_written, len(store.manifest(WAREHOUSES).folders)

    assert merge_and_get_write_stats({}) == (0, 1)
    assert merge_and_get_write_stats({7: "second"}) == (1, 2)
    assert merge_and_get_write_stats({7: None}) == (1, 3)
    assert merge_and_get_write_stats({40: "new"}) == (1 + 2, 2)
    assert merge_and_get_write_stats(dict.fromkeys(range(8), "third")) == (8 + 41, 1)
    assert set(rows_of(store.read(WAREHOUSES, version=1), "warehouse_name")) == {
        ("first",)
    }


@pytest.fixture
def scattered(dataset, store):
    """Append three batches to the March 1 and null partitions; only the first includes March 2."""
    dates = [day("2024-03-01"), None, day("2024-03-02")]
    for batch in range(3):
        ids = range(batch * 90, batch * 90 + 90)
        rows = [(n, n % 5, dates[n % (2 if batch else 3)], None, n / 4) for n in ids]
        store.append(
            DAILY_FORECASTS, dataset(daily_forecasts=rows).read(DAILY_FORECASTS)
        )
    return store


def test_compaction_preserves_rows_even_when_interrupted(scattered):
    rows = rows_of(scattered.read(DAILY_FORECASTS))
    mtimes = get_parquet_mtimes(scattered.root)
    with dying_before_commit(DAILY_FORECASTS):
        compact(scattered, DAILY_FORECASTS)
    assert rows_of(scattered.read(DAILY_FORECASTS)) == rows

    report_df = compact_and_report(scattered, DAILY_FORECASTS).drop(
        "table_name", "bytes_before"
    )
    assert rows_of(report_df) == [
        (None, 120, 1, 269, 3, 1),
        (day("2024-03-01"), 120, 0, 268, 3, 1),
        (day("2024-03-02"), 30, 2, 89, 1, 1),
    ]
    assert rows_of(scattered.read(DAILY_FORECASTS)) == rows
    (unchanged_file,) = scattered.read(
        DAILY_FORECASTS, [day("2024-03-02")]
    ).inputFiles()
    assert Path.from_uri(unchanged_file) in mtimes
    assert compact(scattered, DAILY_FORECASTS) == []


def test_compaction_splits_oversized_partition_and_is_idempotent(scattered):
    def get_march_first_stats():
        return rows_of(files_per_date(scattered, DAILY_FORECASTS), "*")[1][1:]

    target_bytes = get_march_first_stats()[1] - 1
    assert day("2024-03-01") in compact(scattered, DAILY_FORECASTS, target_bytes)
    file_count, size_bytes = get_march_first_stats()
    assert file_count == 2 and size_bytes < target_bytes
    assert compact(scattered, DAILY_FORECASTS, target_bytes) == []
    assert compact(scattered, RISK_ASSESSMENTS) == []
