"""Compact the small files that frequent appends leave in a partitioned table.

The compacted files are committed atomically once all are written, so an interrupted compaction has
no effect. Replaced files are removed from the table but stay on disk for readers still using them.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.expressions import aliased_columns
from cargorisk.schema import Table
from cargorisk.sources.store import Store
from cargorisk.sources.versions import date_of, version_of

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def files_per_date(store: Store, table: Table) -> DataFrame:
    """Count the current ``files`` and ``bytes`` per date partition without opening any files."""
    root = store.path(table)
    folders = store.manifest(table).folders
    if folders:
        paths = [f"{root}/{folder}" for folder in folders]
        files = store.spark.read.load(paths, "binaryFile", basePath=root)
    else:
        files = table.empty(store.spark).selectExpr(table.partition, "0L AS length")
    date = F.col(table.partition).cast("date").alias(table.partition)
    return files.groupBy(date).agg(
        *aliased_columns(files="count(*)", bytes="sum(length)")
    )


def compact(
    store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[dt.date]:
    """Rewrite partitions that have more files than their size requires, and return their dates.

    Compaction shrinks a partition, which must not trigger another rewrite. A partition is therefore
    only considered if it was modified since the last compaction, or that run targeted smaller files.
    """
    if target_bytes < 1:
        raise ValueError("The target file size must be positive")
    manifest = store.manifest(table)
    state = manifest.notes.get("compaction", {})
    compacted_version = (
        state["version"] if state.get("target_bytes", 0) >= target_bytes else 0
    )
    modified_dates = {
        date_of(folder)
        for folder in manifest.folders
        if version_of(folder) > compacted_version
    }
    target_file_counts = {
        date: math.ceil(size_bytes / target_bytes)
        for date, file_count, size_bytes in files_per_date(store, table).collect()
        if date in modified_dates and file_count > math.ceil(size_bytes / target_bytes)
    }
    if target_file_counts:
        state = {"version": store.next_version(table), "target_bytes": target_bytes}
        rows = _repartition_by_output_file(
            store.read(table, target_file_counts), table, target_file_counts
        )
        store.replace_dates(table, rows, target_file_counts, compaction=state)
    log.info("Compacted %d dates of %s", len(target_file_counts), table.name)
    return sorted(target_file_counts, key=str)


def compact_and_report(
    store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table with serial ids and report row stats and before/after file counts by date."""
    before = files_per_date(store, table).toDF("date", "files_before", "bytes_before")
    compact(store, table, target_bytes)
    after = files_per_date(store, table).toDF("date", "files_after", "bytes_after")
    row_stats = (
        store.read(table)
        .groupBy(table.partition)
        .agg(
            *aliased_columns(
                row_count="count(*)",
                min_id=f"min({table.serial})",
                max_id=f"max({table.serial})",
            )
        )
    )
    date = row_stats[table.partition]
    return (
        row_stats.join(before, date.eqNullSafe(before["date"]))
        .join(after, date.eqNullSafe(after["date"]))
        .selectExpr(
            f"'{table.name}' AS table_name",
            *row_stats.columns,
            "files_before",
            "files_after",
            "bytes_before",
        )
    )


def _repartition_by_output_file(
    rows: DataFrame, table: Table, file_counts: dict[dt.date, int]
) -> DataFrame:
    offsets = accumulate(file_counts.values(), initial=0)
    file_layout = rows.sparkSession.createDataFrame(
        list(zip(file_counts, file_counts.values(), offsets)),
        "_date DATE, _files INT, _first INT",
    )
    partition_id = F.expr(
        f"_first + int(pmod(xxhash64({', '.join(table.key)}), _files))"
    )
    return (
        rows.join(F.broadcast(file_layout), F.expr(f"{table.partition} <=> _date"))
        .repartitionById(sum(file_counts.values()), partition_id)
        .sortWithinPartitions(table.partition, *table.key)
    )
