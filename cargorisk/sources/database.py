"""JDBC sink for loading the store's tables into a relational database.

Loads are incremental: Spark reads the existing rows, computes the delta, and writes only that,
over parallel connections.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from enum import IntEnum
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cargorisk.policy import TEXT_LIMITS
from cargorisk.schema import FOREIGN_KEYS, Table
from cargorisk.session import is_local_mode
from cargorisk.sources import scratch

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.cargorisk.jdbc."

# Unbounded text type for each dialect. Other dialects default to TEXT.
_TEXT_TYPES = {"derby": "CLOB", "sqlserver": "NVARCHAR(MAX)"}
_MAX_DERBY_VARCHAR_LENGTH = 32_672

_BATCH_ROWS = 10_000
_MAX_ATTEMPTS = 3
_MAX_CONNECTIONS = 8


class Constraints(IntEnum):
    """The constraints to declare on new tables. Each level includes the lower ones.

    ``VALUES`` adds text length limits, and ``REFERENCES`` adds foreign keys.
    """

    KEYS = 1
    VALUES = 2
    REFERENCES = 3


class Database:
    """JDBC connection settings and the operations needed for incremental loads."""

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        properties: Mapping[str, str] | None = None,
        connections: int = _MAX_CONNECTIONS,
    ):
        """Validate the settings, failing fast with a ``ValueError`` that lists all missing ones.

        ``connections`` caps the number of tasks that connect to the database concurrently.
        """
        self.spark = spark
        self.url = url or ""
        self.properties = dict(properties or {})
        self.connections = connections
        is_embedded = self.url.startswith("jdbc:derby:") and "://" not in self.url
        required_settings = ("url",) if is_embedded else ("url", "user", "password")
        settings = {**self.properties, "url": self.url}
        if missing := [name for name in required_settings if not settings.get(name)]:
            raise ValueError(f"Missing database settings: {', '.join(missing)}")

    @classmethod
    def from_session(cls, spark: SparkSession, or_embedded: bool = False) -> Database:
        """Create an instance from the ``spark.cargorisk.jdbc.*`` settings: url, user and password.

        The ``connections`` setting is optional. With ``or_embedded``, a local session with no other
        JDBC settings falls back to a new embedded database for trial loads. That database is only
        accessible from the session's own process.
        """
        settings = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        connections = int(settings.pop("connections", _MAX_CONNECTIONS))
        if or_embedded and not settings and is_local_mode(spark):
            database_path = urlparse(scratch.new_scratch_path(spark, "database")).path
            settings["url"] = f"jdbc:derby:{database_path};create=true"
        return cls(spark, settings.pop("url", None), settings, connections)

    def create_missing(
        self, tables: Iterable[Table], constraints: Constraints = Constraints.VALUES
    ) -> None:
        """Create missing tables in the given order, leaving existing tables unchanged."""
        for table in tables:
            if not self._exists(table.name):
                self.execute(*self._definition(table, constraints))

    def replace_views(self, definitions: Mapping[str, str]) -> None:
        """Create or replace views in a single transaction."""
        view_clauses = [
            f"VIEW {name} AS {statement}" for name, statement in definitions.items()
        ]
        if self._dialect == "derby":
            drop_statements = [
                f"DROP VIEW {name}" for name in definitions if self._exists(name)
            ]
            self.execute(
                *drop_statements, *(f"CREATE {clause}" for clause in view_clauses)
            )
        else:
            self.execute(*(f"CREATE OR REPLACE {clause}" for clause in view_clauses))

    def query(self, statement: str) -> DataFrame:
        """Run a query in the database and read its result over a single connection."""
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=self.properties
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel, range-partitioned on its first primary key column."""
        partition_column = table.primary_key[0]
        df = self.spark.read.option("fetchsize", _BATCH_ROWS).jdbc(
            self.url,
            table.name,
            partition_column,
            lowerBound=self._number(
                f"SELECT MIN({partition_column}) FROM {table.name}"
            ),
            upperBound=self._number(
                f"SELECT MAX({partition_column}) FROM {table.name}"
            ),
            numPartitions=self.connections,
            properties=self.properties,
        )
        return table.conform(df.toDF(*map(str.lower, df.columns))).select(
            *table.data_columns
        )

    def count(self, table: Table) -> int:
        """Return the table's row count, computed by the database."""
        return self._number(f"SELECT COUNT(*) FROM {table.name}")

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows with new keys and update rows with existing keys.

        New and changed rows are written to a staging table, then applied with a single MERGE.
        """
        staging_table = f"{table.name}_stage_{uuid.uuid4().hex[:8]}"
        source_exprs = {
            name: f'CAST(s."{name}" AS {self._type(table, name)})'
            for name in table.data_columns
        }
        merge_condition = " AND ".join(f't.{name} = s."{name}"' for name in table.key)
        set_clause = ", ".join(
            f"{name} = {source_exprs[name]}"
            for name in source_exprs
            if name not in table.key
        )

        def stage_and_merge() -> None:
            self._write(
                df.select(*table.data_columns).subtract(self.read(table)),
                table,
                staging_table,
            )
            self.execute(
                f"MERGE INTO {table.name} t USING {staging_table} s ON {merge_condition} "
                f"WHEN MATCHED THEN UPDATE SET {set_clause} WHEN NOT MATCHED THEN "
                f"INSERT ({', '.join(source_exprs)}) VALUES ({', '.join(source_exprs.values())})"
            )

        try:
            _with_retries(stage_and_merge, table)
        finally:
            if self._exists(staging_table):
                self.execute(f"DROP TABLE {staging_table}")

    def append_absent(self, table: Table, df: DataFrame, scope: str = "true") -> None:
        """Insert the rows whose key is not already in the table.

        ``scope`` is a predicate that all input rows must satisfy. It is pushed down to the
        database, so that only potentially conflicting keys are read.
        """
        deduplicated_df = df.select(*table.data_columns).dropDuplicates(list(table.key))

        def insert_new_rows() -> None:
            existing_keys_df = self.read(table).filter(scope).select(*table.key)
            self._write(
                deduplicated_df.join(existing_keys_df, list(table.key), "left_anti"),
                table,
            )

        _with_retries(insert_new_rows, table)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _write(
        self, df: DataFrame, table: Table, staging_table: str | None = None
    ) -> None:
        """Append to a table or overwrite its staging table, with one sorted key range per task."""
        primary_key = table.primary_key
        partitioned_df = df.repartitionByRange(
            self.connections, *primary_key
        ).sortWithinPartitions(*primary_key)
        partitioned_df.write.option("batchsize", _BATCH_ROWS).jdbc(
            self.url,
            staging_table or table.name,
            "overwrite" if staging_table else "append",
            self.properties,
        )

    def _definition(self, table: Table, constraints: Constraints) -> list[str]:
        """Return the DDL to create a table and index each of its foreign keys to a fact table."""
        not_null_columns = {*table.key, table.serial, *table.required}
        clauses = [
            f"{name} {self._type(table, name, constraints)}{' NOT NULL' if name in not_null_columns else ''}"
            for name in table.data_columns
        ]
        clauses.append(f"PRIMARY KEY ({', '.join(table.primary_key)})")
        if table.key != table.primary_key:
            date_first_key = sorted(
                table.key, key=lambda column: column != table.partition
            )
            clauses.append(f"UNIQUE ({', '.join(date_first_key)})")
        foreign_keys = {
            name: parent
            for child, name, parent in FOREIGN_KEYS
            if child.name == table.name
        }
        if constraints >= Constraints.REFERENCES:
            clauses += (
                f"FOREIGN KEY ({c}) REFERENCES {p.name} ({c})"
                for c, p in foreign_keys.items()
            )
        index_columns = (name for name, parent in foreign_keys.items() if parent.serial)
        return [
            f"CREATE TABLE {table.name} ({', '.join(clauses)})",
            *(
                f"CREATE INDEX {table.name}_{name} ON {table.name} ({name})"
                for name in index_columns
            ),
        ]

    def _type(
        self, table: Table, column: str, constraints: Constraints = Constraints.KEYS
    ) -> str:
        if table.columns[column] != "STRING":
            return table.columns[column]
        max_length = (
            TEXT_LIMITS.get(column) if constraints >= Constraints.VALUES else None
        )
        if self._dialect == "derby" and column in TEXT_LIMITS:
            # Derby cannot compare CLOBs, and measures length in UTF-16 units (up to two per character).
            max_length = 2 * max_length if max_length else _MAX_DERBY_VARCHAR_LENGTH
        return (
            f"VARCHAR({max_length})"
            if max_length
            else _TEXT_TYPES.get(self._dialect, "TEXT")
        )

    @property
    def _dialect(self) -> str:
        return self.url.split(":")[1]

    def _exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def _number(self, query: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _connection(self):
        jvm = self.spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        properties.putAll(self.properties)
        connection = getattr(jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def _with_retries(write_fn: Callable[[], None], table: Table) -> None:
    """Run a write, retrying on failure. Each attempt recomputes the rows still to be written.

    Each task commits independently. If its executor is lost just after the commit, Spark reruns
    the task and its rows violate the primary key, so Spark's task retries are not enough.
    """
    for attempts_left in reversed(range(_MAX_ATTEMPTS)):
        try:
            write_fn()
            return
        except Py4JJavaError:
            if not attempts_left:
                raise
            log.warning("The write to %s broke off; trying again", table.name)
