"""Schema definitions for the input tables and the store tables."""

from __future__ import annotations

from collections.abc import Container, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage settings.

    Attributes:
        name: Table name, also used as its directory name.
        columns: Mapping of column name to Spark SQL type.
        key: Columns that identify a row.
        versioned: Whether existing rows can be updated. Other tables are append-only.
        partition: Date column that the table is partitioned by.
        serial: Surrogate key column that the store populates on append.
        lineage: Columns that record a row's source. They are null if the source is unknown.
        required: Non-key columns that must not be null.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    versioned: bool = False
    partition: str | None = None
    serial: str | None = None
    lineage: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def primary_key(self) -> tuple[str, ...]:
        """The columns that foreign keys reference: the surrogate key if defined, else ``key``."""
        return (self.serial,) if self.serial else self.key

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def data_columns(self) -> list[str]:
        """The column names, excluding lineage columns."""
        return [name for name in self.columns if name not in self.lineage]

    def typed_columns(self, available_columns: Container[str]) -> list[str]:
        """Return a SQL cast to the declared type for each column, using null if it is unavailable."""
        return [
            f"CAST({name if name in available_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(*self.typed_columns({*self.data_columns, *df.columns}))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        return spark.sql(f"SELECT {', '.join(self.typed_columns(()))} WHERE false")


class TableSource(Protocol):
    """Interface for reading tables, such as from an input directory or a store."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


MEASURES = ("temp_max_f", "temp_min_f", "humidity_avg_pct", "precipitation_prob_pct")
LIMITS = ("temp_min_f", "temp_max_f", "humidity_min_pct", "humidity_max_pct")
LEVEL_COLUMNS = ("temp_risk", "humidity_risk", "precip_risk", "risk_level")

DAY_KEY = ("location_id", "forecast_date")
PAIR_KEY = ("warehouse_id", "cargo_type_id")
SITE_KEY = ("location_id", "cargo_type_id")
ASSESSMENT_KEY = (*PAIR_KEY, "forecast_date")

WEATHER_COLUMNS = {
    "weather_code_id": "BIGINT",
    **dict.fromkeys(MEASURES, "DECIMAL(5,2)"),
}

LOCATIONS = Table(
    "locations",
    {
        "location_id": "BIGINT",
        "city": "STRING",
        "state": "STRING",
        "latitude": "DECIMAL(8,5)",
        "longitude": "DECIMAL(8,5)",
        "timezone": "STRING",
    },
    key=("location_id",),
    versioned=True,
)

WEATHER_CODES = Table(
    "weather_codes",
    {
        "weather_code_id": "BIGINT",
        "description": "STRING",
        "icon": "STRING",
        "severity_level": "SMALLINT",
        "category": "STRING",
        "color_hex": "STRING",
    },
    key=("weather_code_id",),
    versioned=True,
    required=("description",),
)

CARGO_TYPES = Table(
    "cargo_types",
    {
        "cargo_type_id": "BIGINT",
        "cargo_name": "STRING",
        **dict.fromkeys(LIMITS, "DECIMAL(5,2)"),
        "regulatory_body": "STRING",
    },
    key=("cargo_type_id",),
    versioned=True,
)

WAREHOUSES = Table(
    "warehouses",
    {
        "warehouse_id": "BIGINT",
        "warehouse_name": "STRING",
        "street_address": "STRING",
        "location_id": "BIGINT",
        "line_id": "BIGINT",
    },
    key=("warehouse_id",),
    versioned=True,
    lineage=("line_id",),
)

WAREHOUSE_CARGO = Table(
    "warehouse_cargo", dict.fromkeys(PAIR_KEY, "BIGINT"), key=PAIR_KEY
)

DAILY_FORECASTS = Table(
    "daily_forecasts",
    {
        "forecast_id": "BIGINT",
        "location_id": "BIGINT",
        "forecast_date": "DATE",
        **WEATHER_COLUMNS,
        "payload_id": "BIGINT",
        "file_id": "BIGINT",
    },
    key=DAY_KEY,
    partition="forecast_date",
    serial="forecast_id",
    lineage=("payload_id", "file_id"),
)

RISK_ASSESSMENTS = Table(
    "risk_assessments",
    {
        "risk_id": "BIGINT",
        "warehouse_id": "BIGINT",
        "cargo_type_id": "BIGINT",
        "forecast_id": "BIGINT",
        "forecast_date": "DATE",
        **dict.fromkeys(LEVEL_COLUMNS, "STRING"),
        "recommended_action": "STRING",
        "location_id": "BIGINT",
    },
    key=ASSESSMENT_KEY,
    partition="forecast_date",
    serial="risk_id",
    lineage=("location_id",),
)

# Listed in dependency order: parent tables come before the tables that reference them.
INVENTORY_TABLES = (CARGO_TYPES, WAREHOUSES, WAREHOUSE_CARGO)
MASTER_TABLES = (LOCATIONS, WEATHER_CODES, *INVENTORY_TABLES)
STORE_TABLES = (*MASTER_TABLES, DAILY_FORECASTS, RISK_ASSESSMENTS)

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (DAILY_FORECASTS, "location_id", LOCATIONS),
    (DAILY_FORECASTS, "weather_code_id", WEATHER_CODES),
    (WAREHOUSES, "location_id", LOCATIONS),
    (WAREHOUSE_CARGO, "warehouse_id", WAREHOUSES),
    (WAREHOUSE_CARGO, "cargo_type_id", CARGO_TYPES),
    (RISK_ASSESSMENTS, "warehouse_id", WAREHOUSES),
    (RISK_ASSESSMENTS, "cargo_type_id", CARGO_TYPES),
    (RISK_ASSESSMENTS, "forecast_id", DAILY_FORECASTS),
)

# Maps each array field in an API response to the forecast column that it populates.
VARIABLES = {
    "weather_code": "weather_code_id",
    "temperature_2m_max": "temp_max_f",
    "temperature_2m_min": "temp_min_f",
    "precipitation_probability_mean": "precipitation_prob_pct",
    "relative_humidity_2m_mean": "humidity_avg_pct",
}
_VARIABLE_ARRAY_FIELDS = ", ".join(f"{name}: ARRAY<DOUBLE>" for name in VARIABLES)

FORECAST_PAYLOADS = Table(
    "forecast_payloads",
    {
        "payload_id": "BIGINT",
        "location_id": "BIGINT",
        "fetched_at": "TIMESTAMP",
        "landed_at": "TIMESTAMP",
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
        "elevation": "DOUBLE",
        "timezone": "STRING",
        "daily": f"STRUCT<time_start: BIGINT, time_end: BIGINT, interval_s: INT, {_VARIABLE_ARRAY_FIELDS}>",
    },
    key=("payload_id",),
)

CSV_FILES = Table(
    "csv_files",
    {
        "file_id": "BIGINT",
        "kind": "STRING",
        "city": "STRING",
        "state": "STRING",
        "saved_at": "TIMESTAMP",
        "content": "STRING",
    },
    key=("file_id",),
)


def _feed(name: str, columns: Mapping[str, str]) -> Table:
    return Table(
        name,
        {"line_id": "BIGINT", "delivery_id": "BIGINT", **columns},
        key=("line_id",),
    )


WAREHOUSE_FEED = _feed("warehouse_feed", WAREHOUSES.columns)
CARGO_FEED = _feed(
    "cargo_feed", {**CARGO_TYPES.columns, **dict.fromkeys(LIMITS, "DECIMAL(9,2)")}
)
PAIR_FEED = _feed("pair_feed", WAREHOUSE_CARGO.columns)
CODE_FEED = _feed("code_feed", {"weather_code_id": "BIGINT", "description": "STRING"})
FEEDS = (WAREHOUSE_FEED, CARGO_FEED, PAIR_FEED, CODE_FEED)
