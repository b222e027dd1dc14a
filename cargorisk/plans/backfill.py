"""Backfill archived payloads as if each landing date had been loaded in order.

Replaying the dates individually would take one job per date. Since each forecast day is stored by
the first run that contains it, a single pass produces the same store and the same counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cargorisk.functions.clock import utc_date
from cargorisk.functions.expressions import aliased_columns
from cargorisk.ingest import payloads as responses
from cargorisk.operators.keyed import first_per_key, union_by_name
from cargorisk.plans.assessments import assess_new_days
from cargorisk.plans.forecasts import Batch, append_forecasts, stored_days
from cargorisk.quality.codes import add_placeholders
from cargorisk.quality.forecasts import PayloadReview
from cargorisk.schema import DAILY_FORECASTS, DAY_KEY, LOCATIONS, VARIABLES
from cargorisk.scoring.inventory import Inventory
from cargorisk.session import run_concurrently
from cargorisk.sources.scratch import checkpoint
from cargorisk.sources.store import Store

_RUN_DATE = f"{utc_date('landed_at')} AS run_date"


def backfill(store: Store, payloads: DataFrame) -> DataFrame:
    """Store the archive's new forecast days and their assessments. Return a summary row per run."""
    locations = store.read(LOCATIONS)
    inventory = Inventory.of(store)
    history = store.read(DAILY_FORECASTS)
    review, run_batches, initial_day_count = run_concurrently(
        store.spark,
        partial(PayloadReview.of, payloads, locations),
        lambda: checkpoint(_build_run_batches(payloads, locations)),
        history.count,
    )
    batch = Batch(
        responses.to_stored_values(first_per_key(run_batches, DAY_KEY, ["run_date"]))
    )
    new_days = batch.days.join(
        store.read(DAILY_FORECASTS, batch.dates), list(DAY_KEY), "left_anti"
    )
    run_summaries, *_ = run_concurrently(
        store.spark,
        lambda: checkpoint(
            _summarize_runs(review, run_batches, new_days, inventory, initial_day_count)
        ),
        partial(review.keep_refused, store),
        partial(add_placeholders, store, batch.codes),
    )
    append_forecasts(store, batch)
    backfilled_days = stored_days(store, batch, match=(*DAY_KEY, "payload_id"))
    assess_new_days(store, backfilled_days, batch.dates)
    return run_summaries


def _build_run_batches(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the earliest fetched row for each run, location and forecast date."""
    order = responses.FETCH_ORDER
    days = responses.get_complete_days(payloads).selectExpr(
        *DAY_KEY, _RUN_DATE, *order, *VARIABLES
    )
    batches = first_per_key(days, (*DAY_KEY, "run_date"), order)
    return responses.filter_known_locations(batches, locations)


def _summarize_runs(
    review: PayloadReview,
    run_batches: DataFrame,
    new_days: DataFrame,
    inventory: Inventory,
    initial_day_count: int,
) -> DataFrame:
    events = [
        review.landings.selectExpr(
            _RUN_DATE, "1 AS payloads", "IF(accepted, 0, 1) AS refused"
        ),
        run_batches.selectExpr("run_date", "1 AS days_offered"),
        new_days.join(inventory.pairs_per_location, "location_id", "left").selectExpr(
            "run_date", "1 AS days_inserted", "pair_count AS assessments_added"
        ),
    ]
    count_columns = ("payloads", "refused", "days_offered", "days_inserted")
    totals = {
        name: f"coalesce(sum({name}), 0)"
        for name in (*count_columns, "assessments_added")
    }
    # The running total covers one row per calendar day, so a single window partition is enough.
    return (
        union_by_name(events)
        .groupBy("run_date")
        .agg(*aliased_columns(**totals))
        .selectExpr(
            "run_date",
            *count_columns,
            "days_offered - days_inserted AS days_skipped",
            f"{initial_day_count} + sum(days_inserted) OVER (ORDER BY run_date) AS stored_days",
            "assessments_added",
        )
    )
