"""Tests for streaming jobs, covering late-arriving data, batch replay and crash recovery."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cargorisk.quality.deliveries import REJECTED_LINES
from cargorisk.schema import (
    DAILY_FORECASTS,
    FORECAST_PAYLOADS,
    MASTER_TABLES,
    RISK_ASSESSMENTS,
    WAREHOUSE_FEED,
    WAREHOUSES,
)
from cargorisk.streaming import loads, monitors, risk
from cargorisk.streaming.runner import LandingStream, in_waves
from tests import edge_week
from tests.builders import get_parquet_mtimes, day, utc_timestamp, payload, rows_of


@pytest.fixture
def town(dataset, store):
    """A store with master data and no forecasts."""
    store.import_tables(dataset(**edge_week.build_stored_tables()), *MASTER_TABLES)
    return store


@pytest.fixture
def batch_of(dataset):
    return lambda *payloads: dataset(forecast_payloads=payloads).read(FORECAST_PAYLOADS)


def test_restart_recovers_from_crash_between_appends(
    spark, town, batch_of, monkeypatch
):
    stream = replace(
        LandingStream.in_scratch(spark, FORECAST_PAYLOADS), file_format="json"
    )
    job = partial(loads.load_payloads, town)

    def simulate_crash(*_):
        raise OSError("power cut")

    stream.land(batch_of(payload(5, high=100)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(loads, "assess_new_days", simulate_crash)
        stream.catch_up(job)
    assert (
        town.read(DAILY_FORECASTS).count() == 7
        and town.read(RISK_ASSESSMENTS).isEmpty()
    )

    stream.land(batch_of(payload(4, "2024-02-29", landed="2024-03-09")))
    stream.catch_up(job)

    assert rows_of(town.read(DAILY_FORECASTS), "payload_id") == [(4,)] + [(5,)] * 7
    daily_counts_df = town.read(RISK_ASSESSMENTS).groupBy("forecast_date").count()
    assert rows_of(daily_counts_df) == [
        (day("2024-02-29", offset), 12) for offset in range(8)
    ]


def test_restart_reads_only_new_files_and_batches_use_aqe(spark, batch_of):
    stream = LandingStream.in_scratch(spark, FORECAST_PAYLOADS)
    processed_batches = []

    def record_batch(batch_df):
        aqe_enabled = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        processed_batches.append((rows_of(batch_df, "payload_id"), aqe_enabled))

    stream.replay([batch_of(payload(1)), batch_of(payload(2))], record_batch)
    stream.catch_up(record_batch)
    assert processed_batches == [([(1,)], "true"), ([(2,)], "true")]


def test_staged_batch_is_not_read_until_delivered(spark, batch_of):
    stream = LandingStream.in_scratch(spark, FORECAST_PAYLOADS)
    first, second = stream.stage([batch_of(payload(1)), batch_of(payload(2))])
    processed_batches = []
    for staged in (second, first):
        stream.deliver(staged)
        stream.catch_up(
            lambda batch_df: processed_batches.append(rows_of(batch_df, "payload_id"))
        )
    assert processed_batches == [[(2,)], [(1,)]]


def test_large_landing_file_has_multiple_row_groups_for_parallel_reads(spark):
    stream = LandingStream.in_scratch(spark, FORECAST_PAYLOADS)
    stream.land(spark.range(0, 100_000, numPartitions=1).toDF("payload_id"))
    (metadata,) = map(pq.read_metadata, Path(stream.folder).glob("*.parquet"))
    assert (metadata.num_rows, metadata.num_row_groups) == (100_000, 5)


def test_replay_batches_cover_archive_in_order(spark):
    archive_df = spark.range(900).selectExpr("id DIV 100 AS hour")
    batches = [rows_of(batch_df) for batch_df in in_waves(archive_df, "hour")]
    assert len(batches) == 3
    assert sum(batches, []) == rows_of(archive_df)


def test_merge_ignores_stale_updates_and_deduplicates_rejected_lines(town, dataset):
    newer = [
        (20, 1, 1, "Newer", None, None),
        (21, 1, 2, None),
        (22, 1, 9, "Far", None, 404),
    ]
    older = [(10, 1, 1, "Older", "Old Street", 1), (11, 1, 8, "New site", None, 1)]
    for lines in (newer, older, newer):
        loads.merge_warehouse_lines(
            town, dataset(warehouse_feed=lines).read(WAREHOUSE_FEED)
        )

    assert rows_of(town.read(WAREHOUSES).filter("warehouse_id NOT IN (3, 4, 5)")) == [
        (1, "Newer", None, None, 20),
        (2, "Depot 2", "2 Quay", 1, None),
        (8, "New site", None, 1, 11),
    ]
    assert rows_of(town.read(REJECTED_LINES), "line_id", "reasons") == [
        (21, ["warehouse_feed.warehouse_name.missing_value"]),
        (22, ["warehouse_feed.location_id.unknown_reference"]),
    ]


def test_alerts_are_not_duplicated_or_retracted(town, batch_of):
    warm, cold, hot = (
        payload(n, steps=1, high=high) for n, high in ((3, 30), (2, -5), (1, 60))
    )
    for batch in ([warm], [cold, hot, warm]):
        risk.raise_alerts(town, batch_of(*batch))
    alerts = rows_of(
        town.read(risk.RISK_ALERTS), "cargo_type_id", "payload_id", "warehouse_count"
    )
    assert alerts == [(2, 1, 2), (3, 3, 2), (4, 1, 2)]


def test_outlook_ignores_stale_and_rejected_payloads(town, batch_of):
    latest_payload = payload(1, "2024-03-05", steps=2, high=[40, 60])
    for batch in (
        [latest_payload],
        [payload(2, high=99), payload(3, "2024-03-09", low=None)],
    ):
        risk.update_outlook(town, batch_of(*batch))
    outlook_df = (
        town.read(risk.OUTLOOK_BOARD).filter("warehouse_id = 1").drop("fetched_at")
    )
    assert rows_of(outlook_df) == [(1, 1, 4, 2, "High", day("2024-03-06"))]


def test_hourly_quality_counts_each_payload_once_by_fetch_time(town, batch_of):
    on_time = payload(1, fetched="2024-03-01T05:10")
    late = payload(2, fetched="2024-03-01T05:59", landed="2024-04-01", steps=6)
    for batch in (
        [on_time, payload(3, "2024-03-02", location_id=None)],
        [late, on_time],
        [late],
    ):
        monitors.count_outcomes(town, batch_of(*batch))
    hourly_df = town.read(monitors.HOURLY_QUALITY)
    counts = rows_of(hourly_df, "unix_seconds(hour_start)", "* EXCEPT (hour_start)")
    assert counts == [
        (utc_timestamp("2024-03-01T05:00").timestamp(), "accepted", 2, 1, 1),
        (utc_timestamp("2024-03-02T00:00").timestamp(), "unknown_location", 1, 0, 0),
    ]


def test_late_payloads_split_and_remove_outages(town, batch_of):
    def ingest_and_get_outage_hours(*days_of_march: int) -> list[int]:
        payloads = (payload(n, f"2024-03-{n:02}") for n in days_of_march)
        monitors.track_outages(town, batch_of(*payloads))
        return [outage_hours for *_, outage_hours in rows_of(monitors.outages(town))]

    assert ingest_and_get_outage_hours(1, 8) == [168]
    assert ingest_and_get_outage_hours(4, 8) == [72, 96]
    assert ingest_and_get_outage_hours(2, 6) == []


@pytest.mark.parametrize(
    "job", [loads.merge_warehouse_lines, risk.update_outlook, monitors.track_outages]
)
def test_single_key_batch_writes_one_row_and_replay_is_noop(dataset, store, job):
    location_ids = range(20)
    initial_dataset = dataset(
        locations=[(n,) for n in location_ids],
        cargo_types=[(1, "Tea")],
        warehouses=[(n, "Depot", None, n) for n in location_ids],
        warehouse_cargo=[(n, 1) for n in location_ids],
        forecast_payloads=[payload(n, location_id=n) for n in location_ids],
    )
    single_key_dataset = dataset(
        warehouse_feed=[(1, 1, 7, "Renamed")],
        forecast_payloads=[payload(99, "2024-03-09")],
    )
    landing_table = (
        WAREHOUSE_FEED if job is loads.merge_warehouse_lines else FORECAST_PAYLOADS
    )
    store.import_tables(initial_dataset, *MASTER_TABLES)
    job(store, initial_dataset.read(landing_table))

    for expected_row_counts in ([1], []):
        mtimes_before = get_parquet_mtimes(store.root)
        job(store, single_key_dataset.read(landing_table))
        written_files = get_parquet_mtimes(store.root).items() - mtimes_before.items()
        assert [
            pq.read_metadata(file).num_rows for file, _ in written_files
        ] == expected_row_counts
