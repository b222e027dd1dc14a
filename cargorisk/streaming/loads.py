"""Streaming jobs that incrementally load the store's core tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cargorisk.ingest.payloads import ARRIVAL_ORDER
from cargorisk.operators.keyed import get_rows_to_upsert
from cargorisk.plans.assessments import assess_new_days
from cargorisk.plans.forecasts import append_forecasts, ingest_payloads, stored_days
from cargorisk.quality import deliveries
from cargorisk.quality.codes import add_placeholders
from cargorisk.schema import DAY_KEY, LOCATIONS, WAREHOUSE_FEED, WAREHOUSES
from cargorisk.session import run_concurrently
from cargorisk.sources.scratch import checkpoint_with_totals
from cargorisk.sources.store import Store


def load_payloads(store: Store, payloads: DataFrame) -> None:
    """Insert each new daily forecast from its earliest-arriving payload, then score it.

    Scoring covers all stored forecasts that came from this batch, not just those inserted by this
    call. If a batch fails between the two appends, replaying it therefore completes the load.
    """
    batch, _ = ingest_payloads(store, payloads, store.read(LOCATIONS), ARRIVAL_ORDER)
    if not batch.size:
        return
    add_placeholders(store, batch.codes)
    append_forecasts(store, batch)
    batch_forecasts, metrics = checkpoint_with_totals(
        stored_days(store, batch, match=(*DAY_KEY, "payload_id")),
        first="min(forecast_id)",
    )
    assess_new_days(store, batch_forecasts, batch.dates, None, metrics["first"])


def merge_warehouse_lines(store: Store, lines: DataFrame) -> None:
    """Upsert valid warehouse feed lines and quarantine invalid ones with their rejection reasons.

    Each warehouse row stores the ``line_id`` that last updated it, so stale lines arriving out of
    order are ignored. Only changed warehouses are written.
    """
    rules = (*deliveries.REQUIRED_VALUE_RULES, *deliveries.CONSTRAINTS)
    validated = deliveries.with_location_checked(
        lines, store.read(LOCATIONS)
    ).selectExpr(
        "*",
        f"{deliveries.rule_violations_sql(WAREHOUSE_FEED, lines, rules)} AS reasons",
    )
    rejected = deliveries.to_rejected_lines(
        WAREHOUSE_FEED,
        validated.filter("size(reasons) > 0").dropDuplicates(["line_id"]),
    )
    accepted = WAREHOUSES.conform(validated.filter("size(reasons) = 0"))

    def upsert_warehouses() -> None:
        upserts = get_rows_to_upsert(
            store.read(WAREHOUSES), accepted, WAREHOUSES.key, ["line_id"]
        )
        store.merge(WAREHOUSES, upserts)

    run_concurrently(
        store.spark,
        partial(store.append_absent, deliveries.REJECTED_LINES, rejected),
        upsert_warehouses,
    )
