"""Read-only access to a directory of input tables."""

from __future__ import annotations

import logging
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from cargorisk.schema import CSV_FILES, FORECAST_PAYLOADS, RISK_ASSESSMENTS, Table
from cargorisk.sources import filesystem, text_files

log = logging.getLogger(__name__)

FORMATS = ("parquet", "json", "csv")

# Fallback name for assessments written by earlier runs or by another system.
STORED_ASSESSMENTS = "stored_assessments"

# Each row in these tables explodes into many, so the compute cost per input byte is high.
_PACKED_TABLES = (FORECAST_PAYLOADS, CSV_FILES)
_ROW_GROUP_BYTES = 128 * 2**20


class Dataset:
    """A directory with one file or subdirectory per table: ``<table>.parquet``, .json or .csv."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: Table) -> bool:
        """Return whether the table exists in any supported format."""
        return self._path_of(table) is not None

    def name_of(self, table: Table) -> str:
        """Return the table's file or subdirectory name, without the extension."""
        return PurePosixPath(self._path_of(table) or self._file_stem(table)).stem

    def require(self, *tables: Table) -> None:
        """Raise ``FileNotFoundError`` listing all missing tables, if there are any."""
        missing = [self._file_stem(table) for table in tables if not self.has(table)]
        if missing:
            raise FileNotFoundError(f"Missing from {self.folder}: {', '.join(missing)}")

    def check_columns(self, table: Table) -> None:
        """Raise ``ValueError`` if a Parquet input is missing columns, and warn about extra ones.

        A missing column would be read as nulls, which would overwrite stored values in a merge.
        """
        path = self._path_of(table)
        if path and path.endswith(".parquet"):
            actual_columns = set(self.spark.read.parquet(path).columns)
            if extra := actual_columns.difference(table.columns):
                log.warning(
                    "Ignoring columns of %s: %s", table.name, ", ".join(sorted(extra))
                )
            if missing := [
                name for name in table.data_columns if name not in actual_columns
            ]:
                raise ValueError(f"{path} lacks the columns {', '.join(missing)}")

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared types. For CSV, only columns in the header are returned."""
        path = self._path_of(table)
        if path is None:
            raise FileNotFoundError(
                f"Missing from {self.folder}: {self._file_stem(table)}"
            )
        if path.endswith(".csv"):
            return text_files.read_csv(self.spark, path, table)
        if path.endswith(".json"):
            return text_files.read_json(self.spark, path, table)
        df = self.spark.read.schema(table.ddl).parquet(path)
        return self._on_all_cores(df, path) if table in _PACKED_TABLES else df

    def _file_stem(self, table: Table) -> str:
        return table.name

    def _path_of(self, table: Table) -> str | None:
        stems = [
            self._file_stem(table),
            *[STORED_ASSESSMENTS] * (table is RISK_ASSESSMENTS),
        ]
        candidates = (
            f"{self.folder}/{stem}.{suffix}" for stem in stems for suffix in FORMATS
        )
        return next(
            (path for path in candidates if filesystem.exists(self.spark, path)), None
        )

    def _on_all_cores(self, df: DataFrame, path: str) -> DataFrame:
        """Repartition the input only if it has too few row groups to use all cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        file_count, total_bytes = filesystem.get_file_count_and_size(self.spark, path)
        needs_repartition = (
            max(file_count, total_bytes // _ROW_GROUP_BYTES) < parallelism
        )
        return (
            df.repartition(parallelism, "_metadata.row_index")
            if needs_repartition
            else df
        )
