"""Tests for physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pytest

from cargorisk.analytics import exposure
from cargorisk.ingest import payloads
from cargorisk.reports.pages import CargoPage, ExecutivePage
from cargorisk.reports.views import StoredViews, Views
from cargorisk.schema import DAILY_FORECASTS, LOCATIONS
from cargorisk.scoring.inventory import WAREHOUSES_PER_SHARD, Inventory
from cargorisk.sources.dataset import Dataset
from tests.builders import day, rows_of


def get_physical_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    plan = buffer.getvalue()
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    return plan


def extract_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.fixture(scope="module")
def big(spark, sample_dir):
    """Return the sample with auto-broadcast and AQE coalescing disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Dataset(session, sample_dir)


def test_scoring_distributes_skewed_location_across_tasks(big, dataset):
    num_warehouses = 100 * WAREHOUSES_PER_SHARD
    skewed = dataset(
        cargo_types=[(1, "Tea")],
        warehouses=[(n, None, None, 0 if n % 10 else n) for n in range(num_warehouses)],
        warehouse_cargo=[(n, 1) for n in range(num_warehouses)],
        daily_forecasts=[(n, n, day("2024-03-01")) for n in range(num_warehouses)],
    )
    data = Dataset(big.spark, skewed.folder)
    scored_df = Inventory.of(data).assess(data.read(DAILY_FORECASTS))
    task_counts_df = (
        scored_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in rows_of(task_counts_df)]
    assert (
        sum(partition_sizes) == num_warehouses
        and max(partition_sizes) < num_warehouses / 4
    )


def test_date_filter_is_pushed_down(big):
    plan = get_physical_plan(
        ExecutivePage(Views(big), "2024-08-01", "2024-08-07").risk_timeline()
    )
    (scan,) = (node for node in plan.split("\n\n") if "daily_forecasts.parquet" in node)
    assert "GreaterThanOrEqual(forecast_date,2024-08-01)" in scan


def test_detail_view_filters_are_pushed_down_and_preserve_ids(big):
    view_df = Views(big).risk_assessments
    filtered_df = view_df.where("forecast_date = '2024-09-01' AND warehouse_name > 'A'")
    pushed_filters = " ".join(
        re.findall("PushedFilters.*", get_physical_plan(filtered_df))
    )
    assert "EqualTo(forecast_date,2024-09-01)" in pushed_filters
    assert "GreaterThan(warehouse_name,A)" in pushed_filters
    assert set() < set(filtered_df.collect()) < set(view_df.collect())


def test_unused_columns_are_pruned(big):
    views = Views(big)
    unused_columns = "temp_min_f|precipitation_prob_pct|warehouse_name"
    for panel in (
        ExecutivePage(views).risk_timeline,
        CargoPage(views).cargo_risk_history,
    ):
        assert not re.search(
            f"ReadSchema.*({unused_columns})", get_physical_plan(panel())
        )


def test_rolling_exposure_does_not_shuffle_assessments(big):
    plan = get_physical_plan(
        exposure.compute_rolling_exposure(Inventory.of(big), big.read(DAILY_FORECASTS))
    )
    join_keys = {"warehouse_id", "cargo_type_id", "location_id", "location_id, shard"}
    assert set(extract_shuffle_keys(plan)) == join_keys


def test_top_n_applies_partial_limit_before_shuffle(big):
    forecasts_df = big.read(DAILY_FORECASTS)
    locations_df = big.read(LOCATIONS)
    top_df = exposure.rank_exposed_warehouses_by_state(
        Inventory.of(big), forecasts_df, locations_df
    )
    assert re.search(r"row_number\(\), 10, Partial", get_physical_plan(top_df))


def test_ingest_scans_validates_and_shuffles_payloads_once(big):
    raw_df = big.spark.read.parquet(f"{big.folder}/forecast_payloads.parquet")
    plan = get_physical_plan(
        payloads.select_first_daily_forecasts(raw_df, big.read(LOCATIONS))
    )
    assert (
        plan.count("forecast_payloads.parquet") == plan.count("from_utc_timestamp") == 1
    )
    assert plan.index("partial_min") < plan.index("hashpartitioning")
    assert extract_shuffle_keys(plan) == [
        "location_id, forecast_date",
        "location_id",
        "location_id",
    ]


def test_stored_assessments_shuffle_once_for_counts_and_never_for_filter_choices(big):
    session = big.spark.newSession()
    max_lookup_bytes = max(
        Path(big.folder, f"{name}.parquet").stat().st_size
        for name in ("cargo_types", "weather_codes")
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", max_lookup_bytes)
    views = StoredViews(Dataset(session, big.folder))
    assert extract_shuffle_keys(get_physical_plan(views.tally)) == [
        "forecast_id",
        "forecast_id",
    ]
    assert not any(
        "forecast_id" in key
        for key in extract_shuffle_keys(get_physical_plan(views.assessed_holdings))
    )
    assert rows_of(views.tally, "sum(assessments)") == [(views.detail.count(),)]
