"""Streaming jobs that process forecast revisions, which the stored history ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.expressions import aliased_columns
from cargorisk.functions.risk import score_to_level
from cargorisk.ingest.payloads import (
    ARRIVAL_ORDER,
    FETCH_ORDER,
    filter_known_locations,
    find_skewed_locations,
    get_complete_days,
    get_latest_payload_days,
    to_stored_values,
)
from cargorisk.operators.keyed import first_per_key, get_rows_to_upsert
from cargorisk.policy import ELEVATED, VERY_HIGH
from cargorisk.schema import LOCATIONS, SITE_KEY, Table
from cargorisk.scoring.inventory import (
    WAREHOUSE_GROUP,
    Inventory,
    with_levels,
    with_scores,
)
from cargorisk.sources.scratch import checkpoint
from cargorisk.sources.store import Store, count_rows_by_date

RISK_ALERTS = Table(
    "risk_alerts",
    {
        "location_id": "BIGINT",
        "cargo_type_id": "BIGINT",
        "forecast_date": "DATE",
        "payload_id": "BIGINT",
        "landed_at": "TIMESTAMP",
        "temp_risk": "STRING",
        "humidity_risk": "STRING",
        "warehouse_count": "BIGINT",
    },
    key=(*SITE_KEY, "forecast_date"),
    partition="forecast_date",
)

OUTLOOK_BOARD = Table(
    "outlook_board",
    {
        "warehouse_id": "BIGINT",
        "payload_id": "BIGINT",
        "fetched_at": "TIMESTAMP",
        "assessments": "BIGINT",
        "elevated": "BIGINT",
        "worst_level": "STRING",
        "first_elevated_date": "DATE",
    },
    key=("warehouse_id",),
    versioned=True,
)


def raise_alerts(store: Store, payloads: DataFrame) -> None:
    """Append an alert for the first Very High score per location, cargo type and forecast date.

    Later payloads never duplicate or retract an alert.
    """
    sites = filter_known_locations(Inventory.of(store).sites, store.read(LOCATIONS))
    forecasts = to_stored_values(get_complete_days(payloads))
    exposures = find_skewed_locations(payloads).join(
        forecasts, sites, spread_by="payload_id"
    )
    very_high_risk = (
        with_scores(exposures)
        .filter(f"risk_score = {VERY_HIGH}")
        .selectExpr(
            *RISK_ALERTS.key,
            *ARRIVAL_ORDER,
            "temp_score",
            "humidity_score",
            "warehouse_count",
        )
    )
    alerts = checkpoint(first_per_key(very_high_risk, RISK_ALERTS.key, ARRIVAL_ORDER))
    store.append_absent(RISK_ALERTS, alerts, count_rows_by_date(alerts), with_levels)


def update_outlook(store: Store, payloads: DataFrame) -> None:
    """Upsert each warehouse's risk outlook from its location's latest forecast.

    Each row records its source fetch, so a late-arriving older forecast cannot overwrite it.
    """
    scored = Inventory.of(store).assess(
        get_latest_payload_days(payloads, store.read(LOCATIONS))
    )
    outlooks = scored.groupBy(*WAREHOUSE_GROUP, *FETCH_ORDER).agg(
        *aliased_columns(
            assessments="count(*)",
            elevated=f"count_if(risk_score >= {ELEVATED})",
            worst_score="max(risk_score)",
            first_elevated_date=f"min(forecast_date) FILTER (WHERE risk_score >= {ELEVATED})",
        )
    )
    incoming = OUTLOOK_BOARD.conform(
        outlooks.withColumn("worst_level", score_to_level("worst_score"))
    )
    upserts = get_rows_to_upsert(
        store.read(OUTLOOK_BOARD), incoming, OUTLOOK_BOARD.key, FETCH_ORDER
    )
    store.merge(OUTLOOK_BOARD, upserts)
