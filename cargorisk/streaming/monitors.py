"""Streaming jobs that monitor the forecast feed for data quality issues and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargorisk.functions.clock import HOUR_MICROS, micros_between, utc_date, utc_hour
from cargorisk.functions.expressions import aliased_columns
from cargorisk.ingest.payloads import (
    HAS_WARNING,
    deduplicate_payloads,
    validate_payloads,
)
from cargorisk.operators.keyed import as_patches, changed_rows, get_rows_to_upsert
from cargorisk.policy import LATE_AFTER_HOURS, OUTAGE_AFTER_HOURS
from cargorisk.schema import LOCATIONS, Table
from cargorisk.sources.scratch import checkpoint, written
from cargorisk.sources.store import Store, count_rows_by_date

# One row per distinct payload. Duplicates share a fetch time, so they map to the same partition.
PAYLOAD_OUTCOMES = Table(
    "payload_outcomes",
    {
        "payload_id": "BIGINT",
        "hour_start": "TIMESTAMP",
        "outcome": "STRING",
        "late": "BOOLEAN",
        "warned": "BOOLEAN",
        "fetch_date": "DATE",
    },
    key=("payload_id",),
    partition="fetch_date",
)

HOURLY_QUALITY = Table(
    "hourly_payload_quality",
    {
        "hour_start": "TIMESTAMP",
        "outcome": "STRING",
        "payloads": "BIGINT",
        "late_payloads": "BIGINT",
        "warned_payloads": "BIGINT",
    },
    key=("hour_start", "outcome"),
    versioned=True,
)

# Each location's uptime intervals (``spells``) and the outages between them. Both arrays stay
# small, with far fewer elements than the number of days covered.
FETCH_HISTORY = Table(
    "fetch_history",
    {
        "location_id": "BIGINT",
        "spells": "ARRAY<STRUCT<first_fetch_at: TIMESTAMP, last_fetch_at: TIMESTAMP>>",
        "outages": """ARRAY<STRUCT<
            last_fetch_at: TIMESTAMP, next_fetch_at: TIMESTAMP, silent_hours: BIGINT>>""",
    },
    key=("location_id",),
    versioned=True,
)

_OUTAGE_MICROS = OUTAGE_AFTER_HOURS * HOUR_MICROS
_FETCH_WINDOW_SPEC = "PARTITION BY location_id ORDER BY first_fetch_at, last_fetch_at"
_INTERVAL_BOUNDS = {
    "first_fetch_at": "min(first_fetch_at)",
    "last_fetch_at": "max(last_fetch_at)",
}


def count_outcomes(store: Store, payloads: DataFrame) -> None:
    """Update the distinct payload counts by fetch hour and validation outcome.

    Counts for the affected dates are recomputed from the outcome log. Incrementing the existing
    counts would be cheaper, but would double-count a replayed batch.
    """
    delay = micros_between("fetched_at", "landed_at")
    validated = validate_payloads(payloads, store.read(LOCATIONS)).selectExpr(
        "payload_id",
        f"{utc_hour('fetched_at')} AS hour_start",
        "coalesce(fault, 'accepted') AS outcome",
        f"{delay} > {LATE_AFTER_HOURS * HOUR_MICROS} AS late",
        f"{HAS_WARNING} AS warned",
        f"{utc_date('fetched_at')} AS fetch_date",
    )
    outcomes = checkpoint(deduplicate_payloads(validated))
    dates = count_rows_by_date(outcomes, "fetch_date")
    store.append_absent(PAYLOAD_OUTCOMES, outcomes, dates)
    aggregates = aliased_columns(
        payloads="count(*)",
        late_payloads="count_if(late)",
        warned_payloads="count_if(warned)",
    )
    counts = (
        store.read(PAYLOAD_OUTCOMES, dates)
        .groupBy(*HOURLY_QUALITY.key)
        .agg(*aggregates)
    )
    # The log is append-only, so the higher count is always the more recent one.
    upserts = get_rows_to_upsert(
        store.read(HOURLY_QUALITY), counts, HOURLY_QUALITY.key, ["payloads"]
    )
    store.merge(HOURLY_QUALITY, upserts)


def track_outages(store: Store, payloads: DataFrame) -> None:
    """Update each location's outages, defined as long gaps between accepted fetches.

    Uptime intervals are the only state needed, since a fetch within one has no effect. A late
    payload can extend an interval, merge two, or start a new one within an outage. Only locations
    in the batch are processed, and only changed rows are written.
    """
    accepted = validate_payloads(payloads, store.read(LOCATIONS)).filter("accepted")
    # Pre-aggregate by time bucket to reduce the window's input for high-volume locations. This is
    # safe because a bucket is too short to contain an outage.
    new_intervals = written(
        accepted.selectExpr(
            "location_id",
            f"floor(unix_micros(fetched_at) / {_OUTAGE_MICROS}) AS slot",
            "fetched_at AS first_fetch_at",
            "fetched_at AS last_fetch_at",
        )
        .groupBy("location_id", "slot")
        .agg(*aliased_columns(**_INTERVAL_BOUNDS))
        .drop("slot")
    )
    existing = store.read(FETCH_HISTORY).join(new_intervals, "location_id", "left_semi")
    gap_sql = micros_between("spells[n].last_fetch_at", "following.first_fetch_at")
    outage_sql = f"""struct(spells[n].last_fetch_at AS last_fetch_at,
        following.first_fetch_at AS next_fetch_at, {gap_sql} DIV {HOUR_MICROS} AS silent_hours)"""
    histories = (
        _merge_intervals(
            existing.selectExpr("location_id", "inline(spells)").unionByName(
                new_intervals
            )
        )
        .groupBy("location_id")
        .agg(
            *aliased_columns(
                spells="sort_array(collect_list(struct(first_fetch_at, last_fetch_at)))"
            )
        )
        .selectExpr(
            "*",
            f"transform(slice(spells, 2, size(spells)), (following, n) -> {outage_sql}) AS outages",
        )
    )
    key = FETCH_HISTORY.key
    store.merge(FETCH_HISTORY, changed_rows(existing, as_patches(histories, key), key))


def outages(store: Store) -> DataFrame:
    """Return the outages recorded by ``track_outages``, one row per location and outage."""
    return store.read(FETCH_HISTORY).selectExpr("location_id", "inline(outages)")


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are separated by no more than the outage threshold."""
    preceding_window = (
        f"{_FETCH_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    follows_outage = (
        f"{micros_between('covered_until', 'first_fetch_at')} > {_OUTAGE_MICROS}"
    )
    return (
        intervals.selectExpr(
            "*", f"max(last_fetch_at) OVER ({preceding_window}) AS covered_until"
        )
        .selectExpr(
            "*", f"count_if({follows_outage}) OVER ({_FETCH_WINDOW_SPEC}) AS spell"
        )
        .groupBy("location_id", "spell")
        .agg(*aliased_columns(**_INTERVAL_BOUNDS))
    )
