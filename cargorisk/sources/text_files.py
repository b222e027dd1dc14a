"""Lossless readers and writers for CSV and JSON Lines files."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargorisk.operators.keyed import HEADER, union_by_name
from cargorisk.schema import Table
from cargorisk.sources import filesystem
from cargorisk.sources.scratch import checkpoint

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Follow RFC 4180: escape quotes by doubling them and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GLOB_CHARACTERS = re.compile(r"[*?\[\]{}\\]")

# Fail on malformed JSON lines, which the default mode would parse as all-null rows.
JSON_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files with headers."""
    df.write.options(**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS).csv(path, mode=mode)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or folder, resolving each file's columns from its own header.

    Returns the table columns that appear in any header, with their declared types. Empty fields
    are read as null, and type mismatches raise an error. If the files have different columns, a
    ``HEADER`` column is added to distinguish missing columns from null values.
    """
    _require_path(spark, path)
    options = {**_CSV_OPTIONS, "multiLine": True, "mode": "FAILFAST", "timeZone": "UTC"}

    def read_files(header: str, files: list[str]) -> DataFrame:
        schema = ", ".join(
            (
                f"{name} {table.columns[name]}"
                if name in table.columns
                else f"_extra_{index} STRING"
            )
            for index, name in enumerate(next(csv.reader([header])))
        )
        df = spark.read.options(**options).schema(schema).csv(files)
        return df.select(*(name for name in table.columns if name in df.columns))

    dfs = [
        read_files(header, files)
        for header, files in _group_files_by_header(spark, path).items()
    ]
    if len({tuple(df.columns) for df in dfs}) > 1:
        dfs = [df.withColumn(HEADER, F.lit(df.columns)) for df in dfs]
    combined = union_by_name(dfs) if dfs else table.empty(spark)
    return combined.select(
        *(name for name in (*table.columns, HEADER) if name in combined.columns)
    )


def read_exported_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read ``write_csv`` output for a table without text. Large files are split across tasks."""
    return (
        spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", timeZone="UTC")
        .schema(table.ddl)
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """Append rows to a folder of JSON Lines files, with microsecond-precision timestamps."""
    df.write.options(**_TIMESTAMP_OPTIONS).json(path, mode="append")


def read_json(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read JSON Lines with the table's declared schema, matching fields by name."""
    _require_path(spark, path)
    return spark.read.options(**JSON_READ_OPTIONS).schema(table.ddl).json(path)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group files by header, since Spark's CSV reader assumes all files share the same one.

    File paths are collected only if the headers differ. Any scan holds them on the driver anyway.
    """
    file_headers = checkpoint(
        spark.read.text(path)
        .filter("_metadata.file_block_start = 0 AND value <> ''")
        .selectExpr(
            "_metadata.file_path", "value", "monotonically_increasing_id() AS position"
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "position").alias("line"))
    )
    distinct_headers = file_headers.select("line").distinct().take(2)
    if len(distinct_headers) < 2:
        return {header: [path] for (header,) in distinct_headers}
    files_by_header = defaultdict(list)
    for file, header in sorted(file_headers.collect()):
        files_by_header[header].append(_GLOB_CHARACTERS.sub(r"\\\g<0>", unquote(file)))
    return files_by_header


def _require_path(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
