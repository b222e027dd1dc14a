"""A file-based store of Parquet tables that supports one writer per table at a time.

Writes are atomic (see ``versions``), and their cost scales with the rows written. Large tables are
append-only and partitioned by date, so a load reads only the affected partitions. Mutable tables
are *versioned*: a base snapshot plus deltas of changed rows, which are merged on read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cargorisk.functions.expressions import aliased_columns
from cargorisk.operators.keyed import last_per_key
from cargorisk.schema import STORE_TABLES, Table, TableSource
from cargorisk.session import run_concurrently
from cargorisk.sources import filesystem, scratch
from cargorisk.sources.versions import (
    NULL_DATE_PARTITION,
    VERSION,
    Manifest,
    Versions,
    date_of,
)

Dates = Collection[dt.date]
Transform = Callable[[DataFrame], DataFrame]

# Compaction thresholds for versioned tables. The base snapshot is rewritten once the deltas reach
# this fraction of its row count. Until then, deltas are compacted when they reach the folder limit.
_MAX_CHANGED_SHARE = 0.25
_MAX_CHANGE_FOLDERS = 16


class _WriteStats(NamedTuple):
    version: int
    folders: list[str]
    rows: int
    last_id: int | None


class Store:
    """Reads and writes the tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def working_copy(cls, source: TableSource, *tables: Table) -> Store:
        """Create a store in the shared scratch folder, seeded with the given tables."""
        store = cls(source.spark, scratch.new_scratch_path(source.spark, "store"))
        store.import_tables(source, *tables)
        return store

    def path(self, table: Table) -> str:
        """Return the path of the table's data folder."""
        return f"{self.root}/{table.name}"

    def manifest(self, table: Table) -> Manifest:
        """Return the table's current manifest. Version 0 represents an empty table."""
        return self._versions(table).newest() or Manifest()

    def next_version(self, table: Table) -> int:
        """Return the version number for the table's next write."""
        return self._versions(table).unused()

    def read(
        self, table: Table, dates: Dates | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a table, optionally as of an earlier ``version``. An unwritten table reads as empty.

        If ``dates`` is given, only those partitions are listed and read.
        """
        if version is None:
            manifest = self.manifest(table)
        else:
            manifest = self._versions(table).at(version) if version else Manifest()
        folders = _filter_folders_by_date(manifest.folders, dates)
        if not folders:
            return table.empty(self.spark)
        if not table.versioned or len(folders) == 1:
            return self._scan(table, folders).selectExpr(*table.columns)
        changes = self._scan(table, folders[1:])
        unchanged = self._scan(table, folders[:1]).join(
            changes, list(table.key), "left_anti"
        )
        latest_changes = last_per_key(changes, table.key, [VERSION])
        return unchanged.unionByName(latest_changes).selectExpr(*table.columns)

    def dates(
        self, table: Table, start: dt.date | None = None, end: dt.date | None = None
    ) -> list[dt.date]:
        """Return the table's sorted partition dates, within optional inclusive bounds."""
        dates = set(map(date_of, self.manifest(table).folders)) - {None}
        return sorted(
            date for date in dates if (start or date) <= date <= (end or date)
        )

    def sql_source(self, table: Table) -> str:
        """Build a SQL subquery that resolves the table's current rows at query time."""
        predicate = self._versions(table).sql_filter(table.partition)
        from_clause = f"parquet.`{self.path(table)}` WHERE {predicate}"
        if table.versioned:
            rank_sql = f"rank() OVER (PARTITION BY {', '.join(table.key)} ORDER BY {VERSION} DESC)"
            from_clause = (
                f"(SELECT *, {rank_sql} AS age FROM {from_clause}) WHERE age = 1"
            )
        return f"(SELECT {', '.join(table.typed_columns(table.columns))} FROM {from_clause})"

    def create_missing(self, tables: Collection[Table] = STORE_TABLES) -> None:
        """Create each missing table with its schema and no rows. Existing tables are unchanged."""
        missing = [table for table in tables if not self._versions(table).newest()]
        run_concurrently(
            self.spark, *(partial(self._create, table) for table in missing)
        )

    def import_tables(self, source: TableSource, *tables: Table) -> None:
        """Import tables not yet in the store, preserving ids and deduplicating key-only tables."""
        existing = [table.name for table in tables if self._versions(table).newest()]
        if existing:
            raise FileExistsError(f"Already in {self.root}: {', '.join(existing)}")

        def import_table(table: Table) -> None:
            df = source.read(table)
            if set(table.key) == set(table.columns):
                df = df.distinct()
            missing_cols = {
                name: F.lit(None) for name in table.columns if name not in df.columns
            }
            missing_cols.pop(table.serial, None)
            (self.replace if table.versioned else self.append)(
                table, df.withColumns(missing_cols)
            )

        run_concurrently(
            self.spark, *(partial(import_table, table) for table in tables)
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a versioned table with ``rows``, which may be derived from the table itself."""
        stats = self._write(table, rows)
        if not stats.rows:
            self.create_missing([table])
        self._commit(table, stats, [], copied_rows=stats.rows, changed_rows=0)

    def merge(self, table: Table, changes: DataFrame) -> int:
        """Upsert full rows, one per key, into a versioned table and return the number upserted."""
        previous = self.manifest(table)
        stats = self._write(table, changes)
        if not stats.rows:
            return 0
        if not previous.folders:
            self._commit(table, stats, [], copied_rows=stats.rows, changed_rows=0)
            return stats.rows
        changed_rows = previous.notes["changed_rows"] + stats.rows
        self._commit(table, stats, previous.folders, changed_rows=changed_rows)
        if changed_rows >= _MAX_CHANGED_SHARE * previous.notes["copied_rows"]:
            self.replace(table, self.read(table))
        elif len(previous.folders) >= _MAX_CHANGE_FOLDERS:
            deltas = self._scan(table, [*previous.folders[1:], *stats.folders])
            compacted = self._write(table, last_per_key(deltas, table.key, [VERSION]))
            self._commit(
                table, compacted, previous.folders[:1], changed_rows=compacted.rows
            )
        return stats.rows

    def replace_dates(
        self, table: Table, rows: DataFrame, dates: Dates, **metadata: Any
    ) -> None:
        """Atomically overwrite the given date partitions with ``rows``, without a shuffle."""
        replaced = set(dates)
        retained = [
            name
            for name in self.manifest(table).folders
            if date_of(name) not in replaced
        ]
        self._commit(table, self._write(table, rows), retained, **metadata)

    def append(
        self, table: Table, rows: DataFrame, transform: Transform | None = None
    ) -> int:
        """Append rows without rewriting existing data and return the number written.

        If the serial id column is missing, ids are generated above the highest stored id.
        ``transform`` runs after the rebalance that sizes the files; derive wide columns there.
        """
        previous = self.manifest(table)
        partition_cols = [table.partition] if table.partition else []
        rows = rows.hint("rebalance", *partition_cols)
        if partition_cols:
            rows = rows.sortWithinPartitions(*partition_cols)
        if transform:
            rows = transform(rows)
        last_id = previous.notes.get("last_id", 0)
        metadata = {}
        if table.serial in rows.columns:
            metadata["imported"] = True
        elif table.serial:
            # Each write task has its own id range, so a retried task cannot collide with another.
            rows = rows.withColumn(
                table.serial, F.monotonically_increasing_id() + (last_id + 1)
            )
        stats = self._write(table, rows)
        if stats.rows:
            last_id = max(last_id, stats.last_id or 0)
            self._commit(table, stats, previous.folders, last_id=last_id, **metadata)
        return stats.rows

    def append_absent(
        self,
        table: Table,
        rows: DataFrame,
        dates: Dates | None = None,
        transform: Transform | None = None,
        scope: Column | str = "true",
    ) -> int:
        """Append rows whose key is not already in the table. ``rows`` must have unique keys.

        ``dates`` and the ``scope`` predicate avoid a full table scan, and must cover every stored
        row that could match an incoming key. If only some ``dates`` already exist in the table,
        rows for the new dates bypass the anti join and its shuffle.
        """
        existing_keys = self.read(table, dates).filter(scope).select(*table.key)
        new_rows = rows.join(existing_keys, list(table.key), "left_anti")
        if dates and table.partition in table.key:
            existing_dates = set(
                map(
                    date_of,
                    _filter_folders_by_date(self.manifest(table).folders, dates),
                )
            )
            if existing_dates and existing_dates != set(dates):
                is_existing_date = F.col(table.partition).isin(
                    sorted(existing_dates - {None})
                )
                new_partition_rows = rows.filter(
                    ~is_existing_date | F.isnull(table.partition)
                )
                new_rows = new_rows.filter(is_existing_date).unionByName(
                    new_partition_rows
                )
        return self.append(table, new_rows, transform)

    def _create(self, table: Table) -> None:
        """Create the table with an empty Parquet file so SQL clients can infer its schema."""
        partition_path = (
            f"/{table.partition}={NULL_DATE_PARTITION}" if table.partition else ""
        )
        columns = [name for name in table.columns if name != table.partition]
        folder = f"{self.path(table)}/{VERSION}=0{partition_path}"
        table.empty(self.spark).select(*columns).write.parquet(folder, "append")
        self._versions(table).commit(Manifest())

    def _write(self, table: Table, rows: DataFrame) -> _WriteStats:
        """Write rows to a new version folder, which is invisible to readers until committed."""
        version = self.next_version(table)
        observation = Observation()
        name = f"{VERSION}={version}"
        folder = f"{self.path(table)}/{name}"
        metrics = aliased_columns(rows="count(*)", last_id=f"max({table.serial or 0})")
        table.conform(rows).observe(observation, *metrics).write.parquet(
            folder, partitionBy=table.partition
        )
        if not observation.get["rows"]:
            filesystem.delete_folder(self.spark, folder)
            return _WriteStats(version, [], 0, None)
        if not table.partition:
            return _WriteStats(version, [name], **observation.get)
        dates = sorted(filesystem.list_names(self.spark, folder))
        return _WriteStats(
            version, [f"{name}/{date}" for date in dates], **observation.get
        )

    def _commit(
        self, table: Table, stats: _WriteStats, retained: Sequence[str], **metadata: Any
    ) -> None:
        metadata = {**self.manifest(table).notes, **metadata}
        self._versions(table).commit(
            Manifest(stats.version, [*retained, *stats.folders], metadata)
        )

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        root = self.path(table)
        reader = self.spark.read.schema(f"{table.ddl}, {VERSION} INT").option(
            "basePath", root
        )
        return reader.parquet(*(f"{root}/{folder}" for folder in folders))

    def _versions(self, table: Table) -> Versions:
        return Versions(
            self.spark, self.path(table), f"{self.root}/manifests/{table.name}"
        )


def is_imported(source: TableSource, table: Table) -> bool:
    """Return whether a table may have imported rows, for which only the id is guaranteed unique."""
    return not isinstance(source, Store) or source.manifest(table).notes.get(
        "imported", False
    )


def count_rows_by_date(
    rows: DataFrame, date_col: str = "forecast_date"
) -> dict[dt.date, int]:
    """Count rows by date. Only one row per distinct date is collected to the driver."""
    return dict(rows.groupBy(date_col).count().collect())


def _filter_folders_by_date(
    folders: Sequence[str], dates: Dates | None
) -> Sequence[str]:
    if dates is None:
        return folders
    selected_dates = set(dates)
    return [folder for folder in folders if date_of(folder) in selected_dates]
