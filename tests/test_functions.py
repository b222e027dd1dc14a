"""Tests for scalar expressions, checked against plain Python equivalents."""

from __future__ import annotations

import datetime as dt
import random
import zoneinfo
from decimal import Decimal

from pyspark.sql import functions as F

from cargorisk.functions import clock, readings, risk
from cargorisk.functions.display import format_measure
from cargorisk.policy import ACTIONS, LEVELS


def create_all_decimals_df(spark):
    """All 199,999 values of DECIMAL(5,2) as ``value``, in hundredths as ``id``."""
    unscaled_df = spark.range(-99_999, 100_000)
    return unscaled_df.selectExpr("id", "CAST(id * 0.01 AS DECIMAL(5,2)) AS value")


def evaluate_expression(spark, expression, data_type: str, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def get_band_boundaries(spark, score) -> dict:
    bands_df = (
        create_all_decimals_df(spark)
        .groupBy(risk.score_to_level(score))
        .agg(F.min("id"), F.max("id"))
    )
    return {level: (lower, upper) for level, lower, upper in bands_df.collect()}


def test_excess_bands_include_upper_bound(spark):
    assert get_band_boundaries(
        spark, risk.excess_score(F.col("value"), F.lit(Decimal("46.40")))
    ) == {
        "Low": (-99_999, 4640),
        "Moderate": (4641, 5640),
        "High": (5641, 6640),
        "Very High": (6641, 99_999),
    }


def test_precipitation_bands_include_lower_bound(spark):
    assert get_band_boundaries(spark, risk.precipitation_score(F.col("value"))) == {
        "Low": (-99_999, 3999),
        "Moderate": (4000, 5999),
        "High": (6000, 7999),
        "Very High": (8000, 99_999),
    }


def test_missing_and_non_numeric_values_are_unknown(spark):
    levels = F.array(
        risk.classify_excess(F.col("value"), F.lit("50")),
        risk.classify_precipitation(F.col("value")),
    )
    unknown = ["Unknown"] * 2
    very_high = ["Very High"] * 2
    string_results = evaluate_expression(
        spark, levels, "STRING", [None, "abc", "", "60", "1000"]
    )
    assert string_results == [
        unknown,
        unknown,
        unknown,
        ["Moderate", "High"],
        very_high,
    ]
    assert evaluate_expression(spark, levels, "DOUBLE", [float("nan"), 80.0]) == [
        unknown,
        very_high,
    ]


def test_level_score_and_action_mappings_are_consistent(spark):
    score = risk.level_to_score("value")
    result_col = F.struct(
        score, risk.score_to_level(score), risk.score_to_action(score)
    )
    results = evaluate_expression(spark, result_col, "STRING", [*LEVELS, "low", None])
    assert [tuple(row) for row in results] == [
        (LEVELS.index(level), level, ACTIONS[level])
        for level in (*LEVELS, "Unknown", "Unknown")
    ]


def test_format_measure_matches_python_formatting(spark):
    formatted_df = create_all_decimals_df(spark).select(
        "id",
        format_measure("value", 1, "°F").alias("tenths"),
        format_measure("value", 0).alias("whole"),
    )
    for row in formatted_df.toArrow().to_pylist():
        value = row["id"] / 100
        assert (row["tenths"], row["whole"]) == (f"{value:.1f}°F", f"{value:.0f}")
    assert evaluate_expression(
        spark, format_measure("value", 1, "°F"), "DECIMAL(5,2)", [None]
    ) == ["N/A"]


def test_measures_are_rounded_half_to_even(spark):
    rng = random.Random(1)
    values = [rng.randrange(-1_100_000, 1_100_000, 5) / 1000 for _ in range(3000)]
    hundredths = [round(value * 100) for value in values]
    expected = [Decimal(n) / 100 if abs(n) < 100_000 else None for n in hundredths]
    assert (
        evaluate_expression(
            spark, F.expr(readings.to_measure("value")), "DOUBLE", values
        )
        == expected
    )


def test_accepted_time_zones_match_zoneinfo_offsets(spark):
    timestamp = 1_600_000_000
    names = sorted(
        zoneinfo.available_timezones() | {"+01:00", "PST", "SystemV/EST5", "utc"}
    )
    wall_clock = clock.wall_clock_seconds(str(timestamp), "value")
    offset = F.expr(
        f"IF({clock.is_iana_zone_name(spark, 'value')}, {wall_clock} - {timestamp}, NULL)"
    )
    offsets = dict(
        zip(names, evaluate_expression(spark, offset, "STRING", names), strict=True)
    )

    assert [offsets[name] for name in ("+01:00", "PST", "SystemV/EST5", "utc")] == [
        None
    ] * 4
    accepted = {
        name: seconds for name, seconds in offsets.items() if seconds is not None
    }
    assert len(accepted) > 580
    for name, seconds in accepted.items():
        local_time = dt.datetime.fromtimestamp(timestamp, zoneinfo.ZoneInfo(name))
        assert seconds == local_time.utcoffset().total_seconds(), name
