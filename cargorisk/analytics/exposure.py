"""Historical risk exposure metrics for warehouses and cargo types.

Where possible, daily rows are pre-aggregated by location and cargo type before being joined to
warehouses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns, sum_columns
from cargorisk.functions.risk import score_to_level
from cargorisk.operators.ranking import top_k_per_group
from cargorisk.policy import (
    ELEVATED,
    LOW,
    MODERATE,
    PRECIPITATION_BANDS,
    UNKNOWN,
    VERY_HIGH,
)
from cargorisk.reports.filters import get_latest_day
from cargorisk.schema import PAIR_KEY, SITE_KEY
from cargorisk.scoring.inventory import WAREHOUSE_GROUP, Inventory, overall_score

_IS_ELEVATED = f"risk_score >= {ELEVATED}"
_EXCESS_TEMP_SQL = "temp_max_f - cargo_temp_threshold"

# 2^14 registers give a standard error under 1%, in at most 16 KB per sketch.
_SKETCH_BITS = 14


def closest_to_limit(
    inventory: Inventory, forecasts: DataFrame, top_k: int = 10
) -> DataFrame:
    """Rank warehouses within each cargo type's limit by smallest margin on the latest day."""
    assessments = inventory.assess(forecasts).selectExpr(
        *PAIR_KEY,
        "forecast_date",
        "temp_score",
        "humidity_score",
        f"-({_EXCESS_TEMP_SQL}) AS margin_f",
    )
    within_limit = get_latest_day(assessments, forecasts)[1].filter(
        f"temp_score = {LOW}"
    )
    closest = top_k_per_group(
        within_limit, ["cargo_type_id"], ["margin_f", "warehouse_id"], top_k
    )
    return closest.select(
        "cargo_type_id",
        "position",
        "warehouse_id",
        "margin_f",
        score_to_level("humidity_score").alias("humidity_risk"),
    )


def dominant_factor(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Determine whether temperature or humidity risk is elevated more often at each warehouse."""
    count_exprs = {
        "assessments": "count(*)",
        "temp_elevated": f"count_if(temp_score >= {ELEVATED})",
        "humidity_elevated": f"count_if(humidity_score >= {ELEVATED})",
        "both_elevated": f"count_if(least(temp_score, humidity_score) >= {ELEVATED})",
    }
    site_counts = (
        inventory.assess_sites(forecasts)
        .groupBy(*SITE_KEY)
        .agg(*aliased_columns(**count_exprs))
    )
    warehouse_counts = (
        inventory.to_warehouses(site_counts)
        .groupBy(*WAREHOUSE_GROUP)
        .agg(*sum_columns(*count_exprs))
    )
    return warehouse_counts.selectExpr(
        "warehouse_id",
        *count_exprs,
        """CASE WHEN temp_elevated > humidity_elevated THEN 'temperature'
                WHEN temp_elevated < humidity_elevated THEN 'humidity'
                WHEN temp_elevated = 0 THEN 'none'
                ELSE 'both' END AS dominant_factor""",
    )


def rank_exposed_warehouses_by_state(
    inventory: Inventory, forecasts: DataFrame, locations: DataFrame, top_k: int = 10
) -> DataFrame:
    """Rank each state's warehouses by elevated assessment count; unknown states form one group."""
    count_exprs = {
        "assessments": "count(*)",
        "elevated": f"count_if({_IS_ELEVATED})",
        "very_high": f"count_if(risk_score = {VERY_HIGH})",
    }
    site_counts = (
        inventory.assess_sites(forecasts)
        .groupBy(*SITE_KEY)
        .agg(*aliased_columns(**count_exprs))
    )
    warehouse_counts = (
        inventory.to_warehouses(_with_state(site_counts, locations))
        .groupBy(*WAREHOUSE_GROUP, "warehouse_name", "state")
        .agg(*sum_columns(*count_exprs))
    )
    order_by = [
        warehouse_counts.elevated.desc(),
        warehouse_counts.very_high.desc(),
        "warehouse_id",
    ]
    return top_k_per_group(
        warehouse_counts.filter("elevated > 0"), ["state"], order_by, top_k
    ).selectExpr("state", "position", "warehouse_id", "warehouse_name", *count_exprs)


def find_days_below_minimum(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Count days below a cargo's minimum temperature or humidity, which risk scoring ignores."""
    is_cold = "temp_min_f < cargo_temp_floor"
    is_dry = "humidity_avg_pct < cargo_humidity_floor"
    count_exprs = {
        "cold_days": f"count_if({is_cold})",
        "dry_days": f"count_if({is_dry})",
        "rated_low_days": f"count_if(({is_cold} OR {is_dry}) AND risk_score = {LOW})",
    }
    shortfall_sql = f"max(cargo_temp_floor - temp_min_f) FILTER (WHERE {is_cold})"
    affected_sites = (
        inventory.assess_sites(forecasts)
        .groupBy(*SITE_KEY)
        .agg(*aliased_columns(**count_exprs, shortfall=shortfall_sql))
        .filter("cold_days + dry_days > 0")
    )
    return (
        inventory.to_warehouses(affected_sites)
        .groupBy(*WAREHOUSE_GROUP, "cargo_type_id")
        .agg(
            *sum_columns(*count_exprs),
            *aliased_columns(worst_shortfall_f="max(shortfall)"),
        )
        .selectExpr(*PAIR_KEY, *count_exprs, "worst_shortfall_f")
    )


def covered_loading_days(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Return each warehouse's near-certain precipitation days and the next dry day for dispatch."""
    dry_date_sql = f"IF(precipitation_prob_pct < {PRECIPITATION_BANDS[MODERATE]}, forecast_date, NULL)"
    # A PRECEDING frame over descending dates is linear; a FOLLOWING frame rescans for every row.
    wet_days = forecasts.selectExpr(
        "*",
        f"min({dry_date_sql}) OVER (PARTITION BY location_id ORDER BY unix_date(forecast_date) DESC "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_dry_date",
    ).filter(f"precipitation_prob_pct >= {PRECIPITATION_BANDS[VERY_HIGH]}")
    day_cols = ("forecast_date", "precipitation_prob_pct")
    return (
        inventory.assess(wet_days)
        .groupBy(*WAREHOUSE_GROUP, *day_cols, "next_dry_date")
        .agg(
            *aliased_columns(
                assessments="count(*)", elevated=f"count_if({_IS_ELEVATED})"
            )
        )
        .selectExpr(
            "warehouse_id", *day_cols, "assessments", "elevated", "next_dry_date"
        )
    )


def compute_rolling_exposure(
    inventory: Inventory, forecasts: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute rolling totals of elevated assessments and excess degree days per warehouse.

    The daily aggregation and the window both reuse the partitioning of the scoring join.
    """
    daily_totals = (
        inventory.assess(forecasts)
        .groupBy(*WAREHOUSE_GROUP, "forecast_date")
        .agg(
            *aliased_columns(
                assessments="count(*)",
                elevated=f"count_if({_IS_ELEVATED})",
                excess=f"CAST(sum(greatest({_EXCESS_TEMP_SQL}, 0.00)) * 100 AS BIGINT)",
            )
        )
    )
    window_sql = (
        f"OVER (PARTITION BY {', '.join(WAREHOUSE_GROUP)} ORDER BY unix_date(forecast_date) "
        f"RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW)"
    )
    return daily_totals.selectExpr(
        "warehouse_id",
        "forecast_date",
        f"count(*) {window_sql} AS days",
        f"sum(assessments) {window_sql} AS assessments",
        f"sum(elevated) {window_sql} AS elevated",
        f"CAST(sum(excess) {window_sql} * 0.01 AS DECIMAL(18,2)) AS excess_degree_days",
    )


def compute_monthly_rollup(
    inventory: Inventory, forecasts: DataFrame, locations: DataFrame
) -> DataFrame:
    """Roll up risk by month, state and regulator; ``depth`` counts the active grouping columns."""
    count_exprs = {
        "assessments": "count(*)",
        "elevated": f"count_if({_IS_ELEVATED})",
        "unknown_count": f"count_if(risk_score = {UNKNOWN})",
    }
    site_counts = (
        inventory.assess_sites(forecasts)
        .selectExpr("*", "trunc(forecast_date, 'month') AS month_start")
        .groupBy(*SITE_KEY, "month_start", "regulatory_body")
        .agg(*aliased_columns(**count_exprs))
    )
    rollup_cols = ("month_start", "state", "regulatory_body")
    return (
        inventory.to_warehouses(_with_state(site_counts, locations))
        .rollup(*rollup_cols)
        .agg(
            *sum_columns(*count_exprs),
            *aliased_columns(
                warehouse_count="count(DISTINCT warehouse_id)",
                depth=f"{len(rollup_cols)} - bit_count(grouping_id())",
            ),
        )
        .filter("assessments > 0")
        .selectExpr(
            "depth",
            *rollup_cols,
            *count_exprs,
            "warehouse_count",
            "elevated / assessments AS elevated_share",
        )
    )


def limit_change_impact(
    inventory: Inventory, forecasts: DataFrame, new_cargo_types: DataFrame
) -> DataFrame:
    """Count historical assessments whose risk level would change under new cargo limits."""
    new_limits = new_cargo_types.selectExpr(
        "cargo_type_id",
        "temp_max_f AS new_temp_limit",
        "humidity_max_pct AS new_humidity_limit",
    )
    changed_sites = inventory.sites.join(new_limits, "cargo_type_id").filter(
        """NOT (new_temp_limit <=> cargo_temp_threshold
                AND new_humidity_limit <=> cargo_humidity_threshold)"""
    )
    measure_cols = ("temp_max_f", "humidity_avg_pct")
    score_exprs = {
        "old_score": overall_score(*measure_cols),
        "new_score": overall_score(
            *measure_cols, "new_temp_limit", "new_humidity_limit"
        ),
    }
    days_per_site = (
        forecasts.join(changed_sites.hint("merge"), "location_id")
        .withColumns(score_exprs)
        .groupBy(*SITE_KEY, *score_exprs)
        .count()
        .filter("old_score <> new_score")
    )
    level_cols = (
        score_to_level("old_score").alias("old_level"),
        score_to_level("new_score").alias("new_level"),
    )
    return (
        inventory.to_warehouses(days_per_site)
        .groupBy("cargo_type_id", *level_cols)
        .agg(
            *aliased_columns(
                assessments="sum(count)", warehouse_count="count(DISTINCT warehouse_id)"
            )
        )
    )


def compute_excess_quantiles(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of temperature minus limit for each cargo type.

    Temperatures have precision 5 and scale 2, so each cargo type's histogram has under 200,000
    bins regardless of history length. It is bounded in size like a sketch, but exact.
    """
    histogram = (
        inventory.assess_sites(forecasts)
        .selectExpr("cargo_type_id", f"{_EXCESS_TEMP_SQL} AS excess", "warehouse_count")
        .filter("excess IS NOT NULL")
        .groupBy("cargo_type_id", "excess")
        .agg(*aliased_columns(weight="sum(warehouse_count)"))
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(weight) OVER (PARTITION BY cargo_type_id ORDER BY excess) AS reached",
        "sum(weight) OVER (PARTITION BY cargo_type_id) AS assessments",
    )
    percentile_exprs = {
        f"p{percentile}": f"min(excess) FILTER (WHERE reached * 100 >= assessments * {percentile})"
        for percentile in (50, 90, 99)
    }
    return cumulative.groupBy("cargo_type_id", "assessments").agg(
        *aliased_columns(**percentile_exprs)
    )


def estimate_exposed_warehouses(
    inventory: Inventory, forecasts: DataFrame
) -> DataFrame:
    """Estimate distinct warehouses at elevated risk per regulator, by day, week and month.

    Assessments are scanned once into daily HyperLogLog sketches, then merged for longer periods.
    """
    daily_sketches = (
        inventory.assess(forecasts)
        .filter(_IS_ELEVATED)
        .groupBy("regulatory_body", "forecast_date")
        .agg(
            *aliased_columns(
                assessments="count(*)",
                sketch=f"hll_sketch_agg(warehouse_id, {_SKETCH_BITS})",
            )
        )
    )
    periods_sql = """stack(3, 'day', forecast_date, 'week', trunc(forecast_date, 'week'),
                          'month', trunc(forecast_date, 'month')) AS (period, period_start)"""
    return (
        daily_sketches.selectExpr("*", periods_sql)
        .groupBy("regulatory_body", "period", "period_start")
        .agg(
            *sum_columns("assessments"),
            *aliased_columns(
                warehouse_count="hll_sketch_estimate(hll_union_agg(sketch))"
            ),
        )
    )


def _with_state(df: DataFrame, locations: DataFrame) -> DataFrame:
    return df.join(locations.selectExpr("location_id", "state"), "location_id", "left")
