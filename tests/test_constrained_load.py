"""Test loading with row-level constraints and from CSV folders with mixed schemas."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from cargorisk.ingest.master_files import SeedFolder
from cargorisk.plans.constrained import load_constrained
from cargorisk.plans.master_data import load_master_data
from cargorisk.quality.constraints import get_quarantine_table
from cargorisk.quality.deliveries import QualityError
from cargorisk.schema import (
    LOCATIONS,
    MASTER_TABLES,
    RISK_ASSESSMENTS,
    WAREHOUSE_FEED,
    WAREHOUSES,
    WEATHER_CODES,
)
from tests import edge_week
from tests.builders import get_parquet_mtimes, day, rows_of
from tests.test_physical_plans import get_physical_plan, extract_shuffle_keys


@pytest.fixture(scope="module")
def inputs(dataset):
    """Build inputs where location 2's name is one character too long, orphaning dependent rows."""
    date, levels = day("2024-03-01"), ["Low"] * 4
    return dataset(
        locations=[(1, "😀" * 100), (2, "x" * 101)],
        weather_codes=[(0, "Clear", "☀")],
        code_feed=[(2, 1, 0, "Sunny"), (1, 1, 0, "Fair"), (3, 1, 0, None)],
        cargo_types=[(1, "Tea")],
        cargo_feed=[(1, 1, 2, "Ice", -1000), (2, 1, None, "x" * 256)],
        warehouses=[(1, "Near", None, 1), (2, "Far", None, 2), (3, "Nowhere")],
        warehouse_cargo=[(1, 1), (2, 1)],
        pair_feed=[(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 3, 1)],
        daily_forecasts=[(1, 1, date), (2, 2, date, 0)],
        stored_assessments=[(n, 1, 1, max(n, 1), date, *levels) for n in range(3)],
    )


def test_rejections_cascade_and_load_is_idempotent(inputs, store):
    assert rows_of(load_constrained(inputs, store).filter("outcome <> 'accepted'")) == [
        ("cargo_feed", "not_null", 1, 1),
        ("cargo_feed", "out_of_range", 1, 1),
        ("code_feed", "not_null", 1, 1),
        ("daily_forecasts", "unknown_reference", 1, 1),
        ("locations", "too_long", 1, 1),
        ("pair_feed", "unknown_reference", 1, 2),
        ("stored_assessments", "unknown_reference", 1, 2),
        ("warehouse_cargo", "unknown_reference", 1, 2),
        ("warehouses", "unknown_reference", 1, 2),
    ]
    assert rows_of(store.read(WEATHER_CODES), "description", "icon") == [("Sunny", "☀")]
    quarantine_df = store.read(get_quarantine_table(LOCATIONS))
    assert rows_of(quarantine_df, "city", "reasons") == [("x" * 101, ["city.too_long"])]

    mtimes_before = get_parquet_mtimes(store.root)
    load_constrained(inputs, store)
    assert get_parquet_mtimes(store.root) == mtimes_before


def test_strict_load_without_foreign_keys_reports_other_failures_and_writes_nothing(
    inputs, store
):
    with pytest.raises(QualityError) as exc_info:
        load_constrained(inputs, store, references=False, strict=True)
    assert [failure.split()[0] for failure in exc_info.value.failures] == [
        "locations.city.too_long",
        "code_feed.description.not_null",
        "cargo_feed.cargo_name.too_long",
        "cargo_feed.cargo_type_id.not_null",
        "cargo_feed.temp_min_f.out_of_range",
    ]
    assert not Path(store.root).exists()


def test_each_csv_file_overwrites_only_its_own_columns(dataset, store):
    data = dataset(**edge_week.build_stored_tables())
    store.import_tables(data, *MASTER_TABLES)
    Path(data.folder, "warehouse_feed.parquet").unlink()
    (folder := Path(data.folder, "warehouse_feed.csv")).mkdir()
    files = {
        "warehouse_name": "1,1,1,Renamed",
        "street_address": "2,2,1,New Quay",
        "warehouse_name,street_address,location_id": "3,3,2,Cleared,,",
    }
    for file_index, (columns, line) in enumerate(files.items()):
        header = f"line_id,delivery_id,warehouse_id,{columns}"
        (folder / f"{file_index}.csv").write_text(f"{header}\n{line}\n")

    load_master_data(store, data, strict=True)

    assert rows_of(store.read(WAREHOUSES))[:2] == [
        (1, "Renamed", "New Quay", 1, 2),
        (2, "Cleared", None, None, 3),
    ]


def test_seed_line_ids_are_consecutive_across_files(spark, tmp_path):
    (folder := tmp_path / "warehouses.csv").mkdir()
    (folder / "a.csv").write_text("warehouse_id\n9\n")
    (folder / "b.csv").write_text("warehouse_id,warehouse_name\n8,Second\n7,Third\n")
    for delivery_id in (1, 3):
        feed_df = SeedFolder(spark, str(tmp_path), delivery_id).read(WAREHOUSE_FEED)
        numbered_rows = rows_of(
            feed_df, f"line_id - {delivery_id << 32}", "warehouse_id"
        )
        assert numbered_rows == [(1, 9), (2, 8), (3, 7)]


@pytest.mark.parametrize("ids", [(1, 2), (1, 2, 2, None, None)])
def test_only_assessments_with_duplicate_ids_are_shuffled_by_risk_id(
    dataset, store, ids
):
    data = dataset(
        stored_assessments=[(n, 1, 1, 1, day("2024-03-01"), *["Low"] * 4) for n in ids]
    )
    with patch.object(store, "append_absent", wraps=store.append_absent) as append_spy:
        load_constrained(data, store, references=False)

    assert rows_of(store.read(RISK_ASSESSMENTS), "risk_id") == [(1,), (2,)]
    plan = get_physical_plan(append_spy.call_args.args[1])
    has_duplicates = len(set(ids)) < len(ids)
    assert (
        ("LeftSemi" in plan)
        == ("risk_id" in extract_shuffle_keys(plan))
        == has_duplicates
    )
