"""Upsert master data into the store. Rows are inserted or updated, never deleted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from cargorisk.ingest.csv_files import build_location_patches
from cargorisk.operators.keyed import changed_rows, latest_patches, apply_patches
from cargorisk.quality.deliveries import Deliveries, DeliveryReview
from cargorisk.schema import (
    CARGO_FEED,
    CARGO_TYPES,
    CODE_FEED,
    FEEDS,
    LOCATIONS,
    WAREHOUSE_CARGO,
    WAREHOUSE_FEED,
    WAREHOUSES,
    WEATHER_CODES,
    Table,
    TableSource,
)
from cargorisk.session import run_concurrently
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.store import Store

# The source feed for each table.
FEED_BY_TABLE = {
    WEATHER_CODES: CODE_FEED,
    WAREHOUSES: WAREHOUSE_FEED,
    CARGO_TYPES: CARGO_FEED,
}


def merged(source: TableSource, table: Table, review: DeliveryReview) -> DataFrame:
    """Return the table with accepted deliveries applied, using the latest supplied values."""
    return apply_patches(
        table.conform(source.read(table)), _build_patches(table, review), table.key
    )


def merge_table(store: Store, table: Table, review: DeliveryReview) -> None:
    """Upsert any rows where ``merged`` differs from the stored table."""
    store.merge(
        table, changed_rows(store.read(table), _build_patches(table, review), table.key)
    )


def append_new_pairs(store: Store, review: DeliveryReview) -> int:
    """Append the accepted warehouse-cargo pairs that are not stored yet."""
    return store.append_absent(WAREHOUSE_CARGO, review.accepted_pairs)


def merge_deliveries(store: Store, review: DeliveryReview) -> None:
    """Merge weather codes, warehouses and cargo types before the pairs that reference them."""
    merges = (partial(merge_table, store, table, review) for table in FEED_BY_TABLE)
    run_concurrently(store.spark, lambda: review.accepted_pairs, *merges)
    append_new_pairs(store, review)


def load_master_data(
    store: Store, feeds: Dataset, strict: bool = False
) -> DeliveryReview:
    """Validate every delivery, quarantine the rejected ones and merge the rest.

    With ``strict``, any rejection raises ``QualityError`` before anything is written.
    """
    feeds.require(*FEEDS)
    run_concurrently(
        store.spark, *(partial(feeds.check_columns, feed) for feed in FEEDS)
    )
    review = DeliveryReview(Deliveries(feeds, store.read(LOCATIONS)))
    if strict:
        review.raise_if_refused()
    run_concurrently(
        store.spark,
        review.report,
        partial(review.keep_refused, store),
        partial(merge_deliveries, store, review),
    )
    return review


def merge_location_files(store: Store, files: DataFrame) -> None:
    """Upsert locations from CSV files, updating only the columns in each file's header."""
    changes = changed_rows(
        store.read(LOCATIONS), build_location_patches(files), LOCATIONS.key
    )
    store.merge(LOCATIONS, changes)


def _build_patches(table: Table, review: DeliveryReview) -> DataFrame:
    return latest_patches(
        review.accepted_lines(FEED_BY_TABLE[table]), table.key, ["line_id"]
    )
