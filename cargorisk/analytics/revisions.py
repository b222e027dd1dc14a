"""Forecast revision analysis. Uses raw payloads because the history keeps only the first fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns
from cargorisk.functions.packing import pack_fields, unpack_field
from cargorisk.functions.readings import from_hundredths, to_hundredths
from cargorisk.functions.risk import score_to_level
from cargorisk.ingest.payloads import (
    FETCH_ORDER,
    HIGHS,
    HUMIDITIES,
    filter_known_locations,
    find_skewed_locations,
    get_complete_days,
    inspect_payloads,
    explode_ranked_days,
)
from cargorisk.operators.keyed import last_per_key
from cargorisk.policy import HORIZON_DAYS
from cargorisk.schema import ASSESSMENT_KEY, DAY_KEY
from cargorisk.scoring.inventory import Inventory, overall_score


def get_revised_days(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the first and last accepted forecast for each day fetched more than once.

    Both are packed so that a task holds one entry per day instead of one per revision.
    """
    packed_forecast = pack_fields(
        to_hundredths(HIGHS), to_hundredths(HUMIDITIES), "lead_days"
    )
    agg_exprs = aliased_columns(
        first=f"min_by({packed_forecast}, rank)",
        final=f"max_by({packed_forecast}, rank)",
        first_payload_id="min_by(payload_id, rank)",
        latest_payload_id="max_by(payload_id, rank)",
    )
    revised_days = (
        explode_ranked_days(inspect_payloads(payloads), "null_values = 0", FETCH_ORDER)
        .groupBy(*DAY_KEY)
        .agg(*agg_exprs)
        .filter("first_payload_id <> latest_payload_id")
    )
    return filter_known_locations(revised_days, locations).selectExpr(
        *DAY_KEY,
        f"{unpack_field('first', 2)} AS lead_days",
        "latest_payload_id",
        *(
            f"{from_hundredths(unpack_field(version, field_index))} AS {version}_{measure}"
            for field_index, measure in enumerate(("temp", "humidity"))
            for version in ("first", "final")
        ),
    )


def with_first_and_final_scores(exposures: DataFrame) -> DataFrame:
    """Add ``first_score`` and ``final_score`` to revised days joined with cargo limits."""
    return exposures.withColumns(
        {
            "first_score": overall_score("first_temp", "first_humidity"),
            "final_score": overall_score("final_temp", "final_humidity"),
        }
    )


def find_changed_risk_levels(
    inventory: Inventory, payloads: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find assessments whose risk level differs between a day's first and latest forecast."""
    assessments = with_first_and_final_scores(
        inventory.holdings_at(get_revised_days(payloads, locations))
    )
    return assessments.filter("first_score <> final_score").select(
        *ASSESSMENT_KEY,
        score_to_level("first_score").alias("first_level"),
        score_to_level("final_score").alias("latest_level"),
        "latest_payload_id",
        *aliased_columns(understated="final_score > first_score"),
    )


def compute_revision_drift(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute bias and MAE of earlier versus final forecasts, by location and lead time."""
    measure_exprs = (
        f"{to_hundredths(HIGHS)} AS temp",
        f"{to_hundredths(HUMIDITIES)} AS humidity",
    )
    forecasts = get_complete_days(payloads, once=True).selectExpr(
        *DAY_KEY, "payload_id", "lead_days", *measure_exprs
    )
    versions = get_complete_days(payloads).selectExpr(
        *DAY_KEY, *FETCH_ORDER, *measure_exprs
    )
    final_forecasts = last_per_key(versions, DAY_KEY, FETCH_ORDER).selectExpr(
        *DAY_KEY,
        "payload_id AS final_id",
        "temp AS final_temp",
        "humidity AS final_humidity",
    )
    error_metrics = aliased_columns(
        comparisons="count(*)",
        temp_bias="avg(temp - final_temp) / 100",
        temp_mae="avg(abs(temp - final_temp)) / 100",
        humidity_mae="avg(abs(humidity - final_humidity)) / 100",
    )
    drift = (
        find_skewed_locations(payloads)
        .join(
            forecasts,
            final_forecasts,
            spread_by="payload_id",
            also_on=["forecast_date"],
        )
        .filter("payload_id <> final_id")
        .groupBy("location_id", "lead_days")
        .agg(*error_metrics)
    )
    return filter_known_locations(drift, locations)


def fit_temperature_bias_model(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Fit a least squares regression of the same-day high on the forecast high, per lead time.

    Payloads with implausible temperatures are excluded, since one outlier would dominate the fit.
    """
    forecasts = get_complete_days(payloads, only_if="temp_warnings = 0").selectExpr(
        *DAY_KEY, "lead_days", *FETCH_ORDER, f"{to_hundredths(HIGHS)} AS temp"
    )
    latest_forecasts = last_per_key(
        forecasts.filter(f"lead_days < {HORIZON_DAYS}"),
        (*DAY_KEY, "lead_days"),
        FETCH_ORDER,
    )
    pivot_sql = ", ".join(
        f"max(IF(lead_days = {lead}, temp, NULL))" for lead in range(HORIZON_DAYS)
    )
    daily_temps = latest_forecasts.groupBy(*DAY_KEY).agg(
        *aliased_columns(temps=f"array({pivot_sql})")
    )
    examples = (
        filter_known_locations(daily_temps, locations)
        .selectExpr("temps[0] AS outcome", "posexplode(temps) AS (lead_days, temp)")
        .filter("lead_days > 0 AND temp IS NOT NULL AND outcome IS NOT NULL")
        .selectExpr(
            "lead_days", "temp / 100 AS forecast", "(outcome - temp) / 100 AS error"
        )
    )
    # Fitting the error instead of the outcome is equivalent and avoids catastrophic cancellation.
    has_variance = "min(forecast) < max(forecast)"
    explained_variance = "regr_slope(error, forecast) * covar_pop(error, forecast)"
    rmse_raw = "sqrt(avg(error * error))"
    rmse_fitted = (
        f"least(sqrt(greatest(var_pop(error) - {explained_variance}, 0)), {rmse_raw})"
    )
    return examples.groupBy("lead_days").agg(
        *aliased_columns(
            examples="count(*)",
            slope=f"IF({has_variance}, 1 + regr_slope(error, forecast), NULL)",
            intercept=f"IF({has_variance}, regr_intercept(error, forecast), NULL)",
            rmse_raw=rmse_raw,
            rmse_fitted=f"IF({has_variance}, {rmse_fitted}, NULL)",
        )
    )
