"""Test the CLI end to end, from CSV seed files and a JSON response to a report."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cargorisk.cli import main, discover_queries
from cargorisk.plans.extract import SUMMARY_EXTRACT
from tests import edge_week
from tests.awkward import HEADER
from tests.builders import TABLES, arrow_table, utc_timestamp, payload

CSV_LINE = "2024-03-08,1,50,40,60,10"


def values(folder: Path) -> list[tuple]:
    return [tuple(row.values()) for row in pq.read_table(folder).to_pylist()]


@pytest.fixture(scope="module")
def loaded_store(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("seeds")
    store_dir = str(tmp_path_factory.mktemp("store"))
    seeds = {
        "locations": edge_week.LOCATIONS,
        "warehouses": edge_week.WAREHOUSES,
        "cargo_types": edge_week.CARGO,
        "warehouse_cargo": edge_week.PAIRS,
        "weather_codes": [*edge_week.CODES, (2, "Reworded further down")],
    }
    for name, rows in seeds.items():
        with open(input_dir / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [TABLES[name].data_columns[: len(rows[0])], *rows]
            )
    (response,) = edge_week.build_input_tables()["forecast_payloads"]
    (input_dir / "forecast_payloads.json").write_text(json.dumps(response, default=str))

    options = ["--input", str(input_dir), "--store", store_dir, "--seed-delivery", "1"]
    assert main(["daily-load", *options]) == 0
    return store_dir


def test_parameterized_sql_can_query_views(loaded_store, tmp_path):
    statement = """SELECT count(*) AS found, max(weather_description) AS weather
                   FROM vw_risk_assessments WHERE risk_level = :level AND forecast_date = :day"""
    options = ["--store", loaded_store, "--output", str(tmp_path / "out")]
    assert (
        main(
            ["sql", statement, *options, "--parameters", "level=High", "day=2024-03-07"]
        )
        == 0
    )
    assert values(tmp_path / "out") == [(4, "Reworded further down")]


def test_report_writes_one_table_per_panel(loaded_store, tmp_path):
    options = ["--store", loaded_store, "--output", str(tmp_path), "--names", "Depot 1"]
    assert main(["report", "warehouse", *options]) == 0
    assert len(list(tmp_path.iterdir())) == 5
    assert values(tmp_path / "risk_matrix_pivot") == [
        (
            "Depot 1",
            ["Pharmaceuticals", "Vaccines & Biologics"],
            [2, 2],
            ["Moderate", "Moderate"],
        )
    ]


def test_filter_choices_and_detail_pagination(loaded_store, tmp_path):
    assert (
        main(
            ["choices", "--store", loaded_store, "--output", str(tmp_path / "choices")]
        )
        == 0
    )
    assert values(tmp_path / "choices")[0] == ("cargo_name", "Dairy", 1)
    options = [
        "--where",
        "cargo_name='Pharmaceuticals'",
        "--sort-by",
        "actual_temp",
        "--page",
        "2",
    ]
    assert (
        main(
            [
                "detail",
                "--store",
                loaded_store,
                "--output",
                f"{tmp_path}/page",
                *options,
            ]
        )
        == 0
    )
    assert [row[:2] for row in values(tmp_path / "page")] == [
        (n, 21) for n in range(16, 22)
    ]


def test_view_output_is_sorted_by_date(loaded_store, tmp_path):
    options = [
        "--store",
        loaded_store,
        "--output",
        str(tmp_path / "out"),
        "--start",
        "2024-03-03",
    ]
    assert main(["view", "executive_kpis", *options]) == 0
    assert [row[1] for row in values(tmp_path / "out")] == edge_week.DATES[2:]


def test_maintenance_commands_end_to_end(spark, dataset, store, tmp_path):
    saved_file = (
        1,
        "forecast",
        "Ashby",
        "Mereland",
        utc_timestamp("2024-03-08"),
        f"{HEADER}\n{CSV_LINE}",
    )
    delivery = edge_week.build_input_tables(
        forecast_payloads=[payload(1, "2024-03-09", steps=1)], pair_feed=[(1, 2)]
    )
    input_dir = dataset(
        **{**edge_week.build_stored_tables(), **delivery}, csv_files=[saved_file]
    ).folder
    (tmp_path / "landing").mkdir()
    landing_table = arrow_table(
        "forecast_payloads", [payload(2, "2024-03-10", steps=1)]
    )
    pq.write_table(landing_table, tmp_path / "landing" / "1.parquet")

    for command in (
        f"init --input {input_dir}",
        f"load-files --input {input_dir}",
        "assess --start 2024-03-07",
        f"load-master-data --input {input_dir} --strict",
        "repair --start 2024-03-08",
        f"backfill --input {input_dir}",
        f"stream load --landing {tmp_path}/landing --checkpoint {tmp_path}/progress",
        "compact",
        "reconcile",
        "refresh-extract",
    ):
        assert main([*command.split(), "--store", store.root]) == 0, command

    daily_df = (
        store.read(SUMMARY_EXTRACT).groupBy("forecast_date").sum("cargo_types_stored")
    )
    assert {date.day: count for date, count in daily_df.collect()} == {
        7: 12,
        8: 12,
        9: 13,
        10: 13,
    }


def test_failures_return_exit_code_one(spark, dataset, tmp_path, caplog):
    store_dir = str(tmp_path / "store")
    assert main(["daily-load", "--input", str(tmp_path), "--store", store_dir]) == 1
    assert main(["query", "no_such_query", "--input", str(tmp_path)]) == 1
    assert main(["load-database", "--store", store_dir]) == 1
    assert main(["report", "cargo", "--store", store_dir, "--end", "2024-03-01"]) == 1
    assert "The cargo page has no filter --end" in caplog.text

    orphaned_pair = dataset(warehouse_cargo=[(1, 1)])
    assert main(["init", "--input", orphaned_pair.folder, "--store", store_dir]) == 0
    assert main(["audit", "--store", store_dir]) == 1
    assert "warehouse_cargo(cargo_type_id) fails 'refers' in 1 rows" in caplog.text


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []
