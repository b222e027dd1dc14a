"""Patterns over consecutive days: streaks, escalations, transitions and gaps.

Windows are partitioned by location, or by location and cargo type, so each partition has at most
one row per day. Warehouses at the same location share risk levels and are joined in afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns
from cargorisk.functions.risk import score_to_level
from cargorisk.policy import ELEVATED, HORIZON_DAYS, LOW, VERY_HIGH
from cargorisk.schema import ASSESSMENT_KEY, PAIR_KEY, SITE_KEY
from cargorisk.scoring.inventory import Inventory

_SITE_WINDOW_SQL = f"OVER (PARTITION BY {', '.join(SITE_KEY)} ORDER BY forecast_date)"
_KNOWN_SCORES = range(LOW, VERY_HIGH + 1)


def very_high_streaks(
    inventory: Inventory, forecasts: DataFrame, min_days: int = HORIZON_DAYS
) -> DataFrame:
    """Find consecutive days at Very High risk; streaks to the last assessed day are ``ongoing``."""
    # Gaps and islands: the date minus the running count of Very High days is constant in a streak.
    streak_id_sql = f"unix_date(forecast_date) - count_if(risk_score = {VERY_HIGH}) {_SITE_WINDOW_SQL}"
    agg_exprs = {
        "start_date": "min(forecast_date)",
        "end_date": "max(forecast_date)",
        "days": "count(*)",
        "ongoing": "bool_or(is_last)",
    }
    streaks = (
        inventory.assess_sites(forecasts)
        .selectExpr(
            "*",
            f"{streak_id_sql} AS run",
            f"lead(forecast_date) {_SITE_WINDOW_SQL} IS NULL AS is_last",
        )
        .filter(f"risk_score = {VERY_HIGH}")
        .groupBy(*SITE_KEY, "run")
        .agg(*aliased_columns(**agg_exprs))
        .filter(f"days >= {min_days}")
    )
    return inventory.to_warehouses(streaks).selectExpr(*PAIR_KEY, *agg_exprs)


def find_escalations(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Find days when risk becomes elevated after a Low or Moderate day, with the driving factor."""
    escalations = (
        _with_previous_score(inventory, forecasts)
        .filter(
            f"risk_score >= {ELEVATED} AND previous_score BETWEEN {LOW} AND {ELEVATED - 1}"
        )
        .selectExpr(
            *SITE_KEY,
            "forecast_date",
            "previous_score",
            "risk_score",
            """CASE WHEN temp_score > humidity_score THEN 'temperature'
                    WHEN temp_score < humidity_score THEN 'humidity'
                    ELSE 'both' END AS driver""",
        )
    )
    return inventory.to_warehouses(escalations).select(
        *ASSESSMENT_KEY,
        score_to_level("previous_score").alias("previous_level"),
        score_to_level("risk_score").alias("risk_level"),
        "driver",
    )


def forecast_risk_transitions(
    inventory: Inventory, forecasts: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each cargo type's risk level probabilities with a Markov chain fitted to its history.

    A level with no observed outgoing transitions is treated as an absorbing state.
    """

    def build_transition_counts(from_score: int) -> str:
        condition_prefix = f"previous_score = {from_score} AND risk_score"
        count_exprs = (
            f"sum(IF({condition_prefix} = {to_score}, weight, 0))"
            for to_score in _KNOWN_SCORES
        )
        return f"array({', '.join(count_exprs)})"

    def sum_array(array_sql: str) -> str:
        return f"aggregate({array_sql}, 0L, (sum, count) -> sum + count)"

    def one_hot_encode(state: str) -> str:
        return f"transform(moves, (_, other) -> IF(other = {state}, 1D, 0D))"

    transition_matrix_sql = (
        f"transform(moves, (row, state) -> IF({sum_array('row')} = 0, {one_hot_encode('state')}, "
        f"transform(row, cell -> try_divide(cell, {sum_array('row')}))))"
    )
    next_prob_sql = " + ".join(
        f"chances[{i}] * one_day[{i}][state]" for i in range(len(_KNOWN_SCORES))
    )
    distribution_sql = (
        f"aggregate(sequence(1, days_ahead), {one_hot_encode('start')}, "
        f"(chances, day) -> transform(chances, (_, state) -> {next_prob_sql}))"
    )
    predictions = (
        _with_previous_score(inventory, forecasts)
        .groupBy("cargo_type_id", "previous_score", "risk_score")
        .agg(*aliased_columns(weight="sum(warehouse_count)"))
        .groupBy("cargo_type_id")
        .agg(
            *aliased_columns(
                moves=f"array({', '.join(map(build_transition_counts, _KNOWN_SCORES))})"
            )
        )
        .selectExpr(
            "*",
            f"{transition_matrix_sql} AS one_day",
            "posexplode(moves) AS (start, departures)",
        )
        .filter(f"{sum_array('departures')} > 0")
        .selectExpr("*", f"explode(sequence(1, {horizon_days})) AS days_ahead")
        .selectExpr("*", f"posexplode({distribution_sql}) AS (end, probability)")
    )
    return predictions.select(
        "cargo_type_id",
        score_to_level(predictions.start + LOW).alias("from_level"),
        "days_ahead",
        score_to_level(predictions.end + LOW).alias("to_level"),
        "probability",
    )


def find_coverage_gaps(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Find date gaps between each location's first forecast and the latest date in the history."""
    next_date_sql = (
        "lead(forecast_date) OVER (PARTITION BY location_id ORDER BY forecast_date)"
    )
    gaps = (
        forecasts.selectExpr(
            "location_id", "forecast_date", f"{next_date_sql} AS next_date"
        )
        .withColumn("history_end", forecasts.selectExpr("max(forecast_date)").scalar())
        .selectExpr(
            "location_id",
            "forecast_date + 1 AS gap_start",
            "coalesce(next_date - 1, history_end) AS gap_end",
            "next_date IS NULL AS open_ended",
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1L AS days")
        .filter("days > 0")
    )
    return gaps.join(inventory.pairs_per_location, "location_id", "left").selectExpr(
        "location_id",
        "gap_start",
        "gap_end",
        "days",
        "open_ended",
        "days * coalesce(pair_count, 0) AS missed_assessments",
    )


def _with_previous_score(inventory: Inventory, forecasts: DataFrame) -> DataFrame:
    """Return site assessments with ``previous_score``, null if the prior calendar day is absent."""
    is_consecutive = f"lag(forecast_date) {_SITE_WINDOW_SQL} = forecast_date - 1"
    return inventory.assess_sites(forecasts).selectExpr(
        "*",
        f"IF({is_consecutive}, lag(risk_score) {_SITE_WINDOW_SQL}, NULL) AS previous_score",
    )
