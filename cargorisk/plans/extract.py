"""A materialized warehouse summary for reporting tools that import once a day."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame

from cargorisk.reports.views import COUNT_COLUMNS, summarize_warehouses
from cargorisk.schema import RISK_ASSESSMENTS, WAREHOUSES, Table
from cargorisk.scoring.inventory import with_stored_scores
from cargorisk.sources.store import Store
from cargorisk.sources.versions import date_of, version_of

log = logging.getLogger(__name__)

SUMMARY_EXTRACT = Table(
    "warehouse_summary_extract",
    {
        "forecast_date": "DATE",
        "warehouse_name": "STRING",
        "cargo_types_stored": "BIGINT",
        **dict.fromkeys(COUNT_COLUMNS.values(), "BIGINT"),
        "max_risk_score": "INT",
    },
    key=("forecast_date", "warehouse_name"),
    partition="forecast_date",
)

_WAREHOUSES_PER_FILE = 100_000


def refresh_extract(store: Store) -> list[dt.date]:
    """Rewrite the partitions with new assessments since the last refresh, and return their dates.

    The extract records the assessments version it covers. Stale dates can therefore be derived from
    the folder names, regardless of which job wrote them.
    """
    manifest = store.manifest(RISK_ASSESSMENTS)
    extracted_version = store.manifest(SUMMARY_EXTRACT).notes.get("covers", 0)
    new_folders = (
        folder for folder in manifest.folders if version_of(folder) > extracted_version
    )
    stale_dates = sorted(set(map(date_of, new_folders)) - {None})
    if stale_dates:
        assessments = with_stored_scores(
            store.read(RISK_ASSESSMENTS, stale_dates, manifest.version)
        )
        summary = _summary_by_file(store, assessments, len(stale_dates))
        store.replace_dates(
            SUMMARY_EXTRACT, summary, stale_dates, covers=manifest.version
        )
    log.info("Refreshed %d dates of the extract", len(stale_dates))
    return stale_dates


def _summary_by_file(
    store: Store, assessments: DataFrame, date_count: int
) -> DataFrame:
    """Aggregate the warehouse summary, partitioned by output file.

    Each date is bucketed into files by the hash of the warehouse name. A single shuffle by date and
    file then serves both aggregation steps and the write.
    """
    metadata = store.manifest(WAREHOUSES).notes
    warehouse_count = metadata.get("copied_rows", 0) + metadata.get("changed_rows", 0)
    bucket_expr = f"pmod(xxhash64(warehouse_name), {warehouse_count // _WAREHOUSES_PER_FILE + 1}) AS file"
    rows = assessments.join(store.read(WAREHOUSES), "warehouse_id").selectExpr(
        "*", bucket_expr
    )
    partition_count = date_count * warehouse_count // _WAREHOUSES_PER_FILE + 1
    partitioned = rows.repartition(partition_count, SUMMARY_EXTRACT.partition, "file")
    return summarize_warehouses(partitioned, by=("file", "warehouse_name"))
