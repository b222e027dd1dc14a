"""Tests for shuffle behavior in the summary extract refresh and its upstream appends."""

from __future__ import annotations

import re
from unittest.mock import patch

from cargorisk.plans import extract
from cargorisk.schema import DAILY_FORECASTS, RISK_ASSESSMENTS, WAREHOUSES
from tests.builders import day, rows_of
from tests.test_physical_plans import get_physical_plan, extract_shuffle_keys

FIRST = day("2024-03-01")
SECOND = day("2024-03-02")


def test_refresh_aggregates_by_name_and_sizes_files_in_one_shuffle(
    dataset, store, monkeypatch
):
    pairs = [(1, 1), (2, 1), (2, 100), (3, 1), (4, 2)]
    data = dataset(
        warehouses=[(1, "Depot"), (2, "Depot"), (3, None), (4, None)],
        stored_assessments=[
            (n, *pair, 1, FIRST, *["High"] * 4) for n, pair in enumerate(pairs)
        ],
    )
    store.import_tables(data, WAREHOUSES, RISK_ASSESSMENTS)
    monkeypatch.setattr(extract, "_WAREHOUSES_PER_FILE", 1, raising=False)

    with patch.object(store, "replace_dates", wraps=store.replace_dates) as write_spy:
        assert extract.refresh_extract(store) == [FIRST]

    summary_df = store.read(extract.SUMMARY_EXTRACT)
    counts = rows_of(summary_df, "warehouse_name", "cargo_types_stored", "high_count")
    assert counts == [(None, 2, 2), ("Depot", 2, 3)]
    assert extract_shuffle_keys(get_physical_plan(write_spy.call_args.args[1])) == [
        "forecast_date, file"
    ]


def test_append_absent_checks_keys_only_for_existing_partitions(dataset, store):
    store.import_tables(dataset(daily_forecasts=[(1, 1, FIRST)]), DAILY_FORECASTS)
    incoming = dataset(
        daily_forecasts=[(2, 1, FIRST), (3, 2, FIRST), (4, 1, SECOND), (5, 1, None)]
    )

    with patch.object(store, "append", wraps=store.append) as write_spy:
        store.append_absent(
            DAILY_FORECASTS, incoming.read(DAILY_FORECASTS), [FIRST, SECOND]
        )

    assert rows_of(store.read(DAILY_FORECASTS), "forecast_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    pushed_filters = " ".join(
        re.findall("PushedFilters.*", get_physical_plan(write_spy.call_args.args[1]))
    )
    assert "EqualTo(forecast_date,2024-03-01)" in pushed_filters
