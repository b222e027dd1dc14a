"""Anomaly detection for forecast payloads that pass the static range checks.

A week at 20 degrees Celsius reported as 20 degrees Fahrenheit is within range, yet makes all cargo
look safe. It can only be detected against a seasonal baseline for that location.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cargorisk.functions.clock import wall_clock_date
from cargorisk.functions.expressions import aliased_columns
from cargorisk.ingest import payloads as responses
from cargorisk.quality.forecasts import RANGE_CHECKS
from cargorisk.schema import VARIABLES
from cargorisk.sources.scratch import checkpoint


@dataclass(frozen=True)
class Feature:
    """An anomaly detection feature: the mean of one weather variable in a payload.

    ``least_spread`` is a lower bound on the spread, avoiding false positives at low-variance
    locations.
    """

    name: str
    variable: str
    least_spread: float

    def deviation(self, conversion_sql: str = "") -> str:
        """Return SQL for the mean's absolute robust z-score, after an optional unit conversion."""
        return f"abs(mean_{self.name} {conversion_sql} - normal_{self.name}) / spread_{self.name}"


HIGH = Feature("high_f", responses.HIGHS, least_spread=4)
LOW = Feature("low_f", responses.LOWS, least_spread=4)
HUMIDITY = Feature("humidity_pct", responses.HUMIDITIES, least_spread=9)
FEATURES = (HIGH, LOW, HUMIDITY)

# Each weekly baseline includes this many weeks on either side, so it tracks seasonality while
# staying robust to a week or two of bad data.
_BASELINE_RADIUS_WEEKS = 2

# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349

_CELSIUS_TO_FAHRENHEIT_SQL = "* 1.8 + 32"


def score_payloads(
    payloads: DataFrame,
    locations: DataFrame,
    history: DataFrame,
    threshold: float = 5.0,
) -> DataFrame:
    """Score each accepted payload without range warnings against its location's baseline.

    ``anomaly_score`` is the largest absolute robust z-score of the mean high, low and humidity.
    Payloads scoring above ``threshold`` are flagged as anomalies and get a ``suspected_cause``.
    """
    payload_means = checkpoint(_compute_payload_means(payloads))
    baselines = responses.filter_known_locations(
        _compute_weekly_baselines(payload_means, history), locations
    )
    temp_zscore = f"greatest({HIGH.deviation()}, {LOW.deviation()})"
    converted_zscore = f"greatest({HIGH.deviation(_CELSIUS_TO_FAHRENHEIT_SQL)}, {LOW.deviation(_CELSIUS_TO_FAHRENHEIT_SQL)})"
    cause_sql = f"""CASE
        WHEN {temp_zscore} > {threshold} AND {converted_zscore} <= {threshold}
            THEN 'celsius_as_fahrenheit'
        WHEN {temp_zscore} > {threshold} THEN 'unusual_temperature'
        WHEN {HUMIDITY.deviation()} > {threshold} THEN 'unusual_humidity' END"""
    return (
        responses.find_skewed_locations(payload_means)
        .join(payload_means, baselines, spread_by="payload_id", also_on=["week"])
        .selectExpr(
            "payload_id",
            "location_id",
            "first_date",
            *(
                f"{prefix}_{feature.name}"
                for feature in FEATURES
                for prefix in ("mean", "normal")
            ),
            f"greatest({temp_zscore}, {HUMIDITY.deviation()}) AS anomaly_score",
            f"{cause_sql} IS NOT NULL AS is_anomaly",
            f"{cause_sql} AS suspected_cause",
        )
    )


def _compute_payload_means(payloads: DataFrame) -> DataFrame:
    """Return one row of feature means per payload that passes the static checks."""
    is_valid = "days > 0 AND null_values + temp_warnings + humidity_warnings = 0"
    means_sql = ", ".join(
        f"try_divide(aggregate({feature.variable}, 0D, (sum, value) -> sum + value), days) "
        f"AS mean_{feature.name}"
        for feature in FEATURES
    )
    payload_means = responses.inspect_payloads(payloads).selectExpr(
        "payload_id",
        "location_id",
        f"{wall_clock_date('local_start')} AS first_date",
        f"inline(IF({is_valid}, array(struct({means_sql})), NULL))",
    )
    return responses.deduplicate_payloads(payload_means).selectExpr(
        "*", f"{_week_index('first_date')} AS week"
    )


def _compute_weekly_baselines(
    payload_means: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each feature's median and spread per location and week from history and payloads."""
    valid_history = history.filter(
        f"NOT ({' OR '.join(RANGE_CHECKS.values())})"
    ).selectExpr(
        "location_id",
        f"{_week_index('forecast_date')} AS week",
        *(
            f"double({VARIABLES[feature.variable]}) AS mean_{feature.name}"
            for feature in FEATURES
        ),
    )
    window_sql = (
        "OVER (PARTITION BY location_id ORDER BY week "
        f"RANGE BETWEEN {_BASELINE_RADIUS_WEEKS} PRECEDING AND {_BASELINE_RADIUS_WEEKS} FOLLOWING)"
    )
    quartile_exprs, baseline_exprs = {}, {}
    for feature in FEATURES:
        name = feature.name
        quartile_exprs[name] = (
            f"percentile_approx(mean_{name}, array(0.25, 0.5, 0.75), 1000)"
        )
        robust_stddev = (
            f"percentile({name}[2] - {name}[0], 0.5) {window_sql} / {_IQR_IN_SIGMAS}"
        )
        baseline_exprs[f"normal_{name}"] = f"percentile({name}[1], 0.5) {window_sql}"
        baseline_exprs[f"spread_{name}"] = (
            f"greatest({robust_stddev}, {feature.least_spread})"
        )
    return (
        valid_history.union(payload_means.select(*valid_history.columns))
        .groupBy("location_id", "week")
        .agg(*aliased_columns(**quartile_exprs))
        .select("location_id", "week", *aliased_columns(**baseline_exprs))
    )


def _week_index(date_col: str) -> str:
    return f"floor(unix_date({date_col}) / 7)"
