"""The daily load: validate the day's input, merge master data, append forecasts and score them.

The load is not transactional. Each step derives its remaining work from the stored tables alone,
so rerunning the load recovers from a failure at any point.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial

from cargorisk.operators.keyed import as_patches, changed_rows
from cargorisk.plans.assessments import assess_new_days
from cargorisk.plans.forecasts import append_forecasts, ingest_payloads, stored_days
from cargorisk.plans.master_data import merge_deliveries
from cargorisk.quality.audit import require_unique_key
from cargorisk.quality.codes import add_placeholders
from cargorisk.quality.constraints import validate_rows
from cargorisk.quality.deliveries import Deliveries, DeliveryReview, QualityError
from cargorisk.schema import (
    DAILY_FORECASTS,
    FEEDS,
    FORECAST_PAYLOADS,
    LOCATIONS,
    MASTER_TABLES,
)
from cargorisk.session import run_concurrently
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store

log = logging.getLogger(__name__)

INPUT_TABLES = (FORECAST_PAYLOADS, LOCATIONS, *FEEDS)


@dataclass(frozen=True)
class RunSummary:
    """Validation and write counts for one run."""

    payloads_accepted: int
    payloads_refused: int
    deliveries_refused: int
    duplicates_removed: int
    days_skipped: int = 0
    forecasts_inserted: int = 0
    placeholders_added: int = 0
    assessments_added: int = 0


def create_dry_run_store(dataset: Dataset) -> Store:
    """Create a scratch store for a dry run from a dataset with the input and stored tables."""
    dataset.require(*INPUT_TABLES, *MASTER_TABLES, DAILY_FORECASTS)
    return Store.working_copy(dataset, *MASTER_TABLES, DAILY_FORECASTS)


def run_daily_load(inputs: Dataset, store: Store, strict: bool = False) -> RunSummary:
    """Load a folder of forecast payloads and master data deliveries into a store.

    Rejected payloads, deliveries and locations are quarantined with their reasons and do not block
    the rest. With ``strict``, any rejection raises ``QualityError`` before the seven tables change.
    Those tables and the snapshot also stay unchanged if no payload is accepted.

    The batch's days are scored from their stored values, for the warehouse-cargo pairs in the
    accepted deliveries. Pairs found only in the store are no longer in inventory and are not scored.
    """
    inputs.require(*INPUT_TABLES)
    spark = store.spark
    run_concurrently(
        spark, *(partial(inputs.check_columns, table) for table in INPUT_TABLES)
    )
    validated_locations = validate_rows(LOCATIONS, LOCATIONS, inputs.read(LOCATIONS))
    _, location_failures = run_concurrently(
        spark,
        partial(require_unique_key, LOCATIONS, validated_locations.rows),
        validated_locations.failures,
    )
    if location_failures:
        log.warning("Locations refused: %s", "; ".join(location_failures))
        validated_locations.keep_refused(store)
    stored_locations = store.read(LOCATIONS)
    location_keys = stored_locations.select(*LOCATIONS.key).union(
        validated_locations.accepted.select(*LOCATIONS.key)
    )

    def validate_deliveries() -> tuple[DeliveryReview, int]:
        review = DeliveryReview(Deliveries(inputs, location_keys))
        review.keep_refused(store)
        return review, review.report()

    (batch, payload_counts), (delivery_review, rejected_delivery_count), _ = (
        run_concurrently(
            spark,
            partial(
                ingest_payloads, store, inputs.read(FORECAST_PAYLOADS), location_keys
            ),
            validate_deliveries,
            store.create_missing,
        )
    )
    if strict and (
        failures := location_failures
        + payload_counts.failures()
        + delivery_review.failures()
    ):
        raise QualityError(failures, delivery_review.refused)
    summary = RunSummary(
        payloads_accepted=payload_counts.accepted,
        payloads_refused=payload_counts.refused,
        deliveries_refused=rejected_delivery_count,
        duplicates_removed=payload_counts.accepted_steps - batch.size,
    )
    if not payload_counts.accepted:
        log.error("No payload was accepted, so nothing is loaded: %s", summary)
        return summary

    location_changes = changed_rows(
        stored_locations,
        as_patches(validated_locations.accepted, LOCATIONS.key),
        LOCATIONS.key,
    )
    preview, *_ = run_concurrently(
        spark,
        batch.preview,
        partial(batch.save_snapshot, store),
        partial(store.merge, LOCATIONS, location_changes),
        partial(merge_deliveries, store, delivery_review),
    )
    placeholders = add_placeholders(store, batch.codes)
    append_result = append_forecasts(store, batch)
    days = stored_days(store, batch)
    assessment_result = assess_new_days(
        store, days, batch.dates, delivery_review.accepted_pairs
    )

    summary = replace(
        summary,
        days_skipped=append_result.skipped,
        forecasts_inserted=append_result.inserted,
        placeholders_added=len(placeholders),
        assessments_added=assessment_result.added,
    )
    log.info("Daily load finished: %s", summary)
    log.info("First rows of the batch:\n%s", "\n".join(map(str, preview)))
    return summary
