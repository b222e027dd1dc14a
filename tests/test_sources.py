"""Tests for the store, input datasets, text file I/O and the checkpoint directory."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from cargorisk.ingest.master_files import read_feeds
from cargorisk.schema import (
    CARGO_TYPES,
    DAILY_FORECASTS,
    FORECAST_PAYLOADS,
    LOCATIONS,
    STORE_TABLES,
    WAREHOUSE_FEED,
)
from cargorisk.sources import scratch, text_files
from cargorisk.sources.dataset import Dataset
from tests import edge_week
from tests.builders import get_parquet_mtimes, day, rows_of


def test_create_missing_adds_typed_tables_and_preserves_existing(spark, dataset, store):
    store.import_tables(dataset(**edge_week.build_stored_tables()), LOCATIONS)
    store.create_missing()
    mtimes = get_parquet_mtimes(store.root)
    store.create_missing()

    assert get_parquet_mtimes(store.root) == mtimes
    for table in STORE_TABLES:
        assert store.read(table).dtypes == table.empty(spark).dtypes
        assert store.read(table).isEmpty() == (table is not LOCATIONS)
    with pytest.raises(FileExistsError, match="locations"):
        store.import_tables(store, LOCATIONS)


def test_failed_write_leaves_previous_version_readable(dataset, store):
    store.import_tables(dataset(**edge_week.build_stored_tables()), LOCATIONS)
    failing_df = store.read(LOCATIONS).selectExpr(
        "* EXCEPT (city)", "raise_error('disk full') AS city"
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(LOCATIONS, failing_df)
    assert rows_of(store.read(LOCATIONS), "city") == [("Ashby",)]

    store.replace(LOCATIONS, store.read(LOCATIONS).replace("Ashby", "Byford"))
    assert rows_of(store.read(LOCATIONS), "city") == [("Byford",)]


def test_append_assigns_unique_ids_without_rewriting_files(dataset, store):
    store.import_tables(
        dataset(daily_forecasts=[(2**40, 1, day("2024-03-01"))]), DAILY_FORECASTS
    )
    rows = [
        (None, loc, day("2024-03-01", offset))
        for loc in (1, 2)
        for offset in (-1, 0, 1)
    ]
    incoming_df = (
        dataset(daily_forecasts=rows).read(DAILY_FORECASTS).drop("forecast_id")
    )
    mtimes = get_parquet_mtimes(store.root)

    assert store.append_absent(DAILY_FORECASTS, incoming_df) == 5
    assert store.append_absent(DAILY_FORECASTS, incoming_df) == 0

    ids = [
        forecast_id
        for (forecast_id,) in rows_of(store.read(DAILY_FORECASTS), "forecast_id")
    ]
    assert ids[0] == 2**40 and len(set(ids)) == 6
    assert mtimes.items() <= get_parquet_mtimes(store.root).items()
    assert store.dates(DAILY_FORECASTS, end=day("2024-02-29")) == [day("2024-02-29")]
    pruned_df = store.read(DAILY_FORECASTS, [day("2024-03-02"), day("2030-01-01")])
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        "forecast_date=2024-03-02"
    }


def test_csv_round_trip_preserves_all_strings_except_empty(spark, dataset, tmp_path):
    # Synthetic strings covering edge cases that commonly break CSV parsing.
    texts = [
        " a ",
        " ",
        '"',
        '""',
        'a"b,c',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
    ]
    texts += ["#c", "\N{BOM}d", "null", "\\N", "\t", "抹茶 😀", "x" * 70_000, None, ""]
    data = dataset(
        warehouse_feed=[(n, 1, None, text, text) for n, text in enumerate(texts)]
    )
    columns = ("street_address", "line_id", "warehouse_name")

    text_files.write_csv(
        data.read(WAREHOUSE_FEED).select(*columns), str(tmp_path / "feed")
    )
    reloaded_df = text_files.read_csv(spark, str(tmp_path / "feed"), WAREHOUSE_FEED)

    assert rows_of(reloaded_df) == [
        (n, text or None, text or None) for n, text in enumerate(texts)
    ]


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("cargo_type_id,temp_max_f,temp_min_f\n1,40,30\n")
    reordered = "\N{BOM}temp_min_f,note,cargo_type_id,temp_max_f\r\n5,x,2,9\r\n"
    (tmp_path / "b [new].csv").write_text(reordered, encoding="utf-8")
    (tmp_path / "c.csv").write_text("")

    df = text_files.read_csv(spark, str(tmp_path), CARGO_TYPES)

    assert df.columns == ["cargo_type_id", "temp_min_f", "temp_max_f"]
    assert rows_of(df) == [(1, Decimal(30), Decimal(40)), (2, Decimal(5), Decimal(9))]


def test_json_round_trip_is_lossless(spark, awkward_dir, tmp_path):
    payloads_df = Dataset(spark, awkward_dir).read(FORECAST_PAYLOADS)
    text_files.write_json(payloads_df, str(tmp_path / "forecast_payloads.json"))
    reloaded_df = Dataset(spark, str(tmp_path)).read(FORECAST_PAYLOADS)
    assert sorted(map(repr, reloaded_df.collect())) == sorted(
        map(repr, payloads_df.collect())
    )


def test_error_message_lists_missing_inputs(spark, tmp_path):
    (tmp_path / "cargo_feed.csv").write_text("line_id\n")
    with pytest.raises(FileNotFoundError, match="warehouse_feed, pair_feed, code_feed"):
        read_feeds(Dataset(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError, match="landing"):
        text_files.read_json(spark, str(tmp_path / "landing"), FORECAST_PAYLOADS)


def test_missing_column_raises_and_extra_column_warns(spark, tmp_path, caplog):
    df = LOCATIONS.empty(spark).withColumnRenamed("city", "town")
    df.write.parquet(str(tmp_path / "locations.parquet"))
    with pytest.raises(ValueError, match="lacks the columns city"):
        Dataset(spark, str(tmp_path)).check_columns(LOCATIONS)
    assert "town" in caplog.text


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in file for file in scratch.written(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
