"""Builders for small test tables, written with Arrow to avoid launching Spark jobs.

All warehouses, locations and readings in the tests are synthetic.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cargorisk import schema
from cargorisk.sources.dataset import STORED_ASSESSMENTS
from cargorisk.sources.versions import Versions

TABLES = {
    table.name: table
    for table in (
        *schema.MASTER_TABLES,
        schema.DAILY_FORECASTS,
        schema.FORECAST_PAYLOADS,
        schema.CSV_FILES,
        *schema.FEEDS,
    )
} | {STORED_ASSESSMENTS: schema.RISK_ASSESSMENTS}

_SIMPLE_TYPES = {
    "BIGINT": pa.int64(),
    "SMALLINT": pa.int16(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_DAILY_STRUCT = pa.struct(
    [("time_start", pa.int64()), ("time_end", pa.int64()), ("interval_s", pa.int32())]
    + [(name, pa.list_(pa.float64())) for name in schema.VARIABLES]
)


def day(iso_date: str, offset_days: int = 0) -> dt.date:
    """Parse an ISO date and add ``offset_days``."""
    return dt.date.fromisoformat(iso_date) + dt.timedelta(days=offset_days)


def utc_timestamp(iso_timestamp: str) -> dt.datetime:
    """Parse an ISO timestamp as UTC."""
    return dt.datetime.fromisoformat(iso_timestamp).replace(tzinfo=dt.timezone.utc)


def payload(
    payload_id: int,
    start_date: str = "2024-03-01",
    *,
    location_id: int | None = 1,
    fetched: str | None = None,
    landed: str | None = None,
    zone: str = "UTC",
    steps: int = 7,
    interval: int = 86_400,
    code: float | Sequence = 1,
    high: float | Sequence = 60,
    low: float | Sequence = 45,
    precip: float | Sequence = 10,
    humidity: float | Sequence = 50,
    **daily,
) -> dict:
    """Build a valid payload. Scalar readings repeat at every step; ``daily`` overrides fields."""
    start = int(
        dt.datetime.fromisoformat(start_date).replace(tzinfo=ZoneInfo(zone)).timestamp()
    )
    readings = {
        name: list(values) if isinstance(values, Sequence) else [values] * steps
        for name, values in zip(
            schema.VARIABLES, (code, high, low, precip, humidity), strict=True
        )
    }
    time_axis = {
        "time_start": start,
        "time_end": start + steps * interval,
        "interval_s": interval,
    }
    return {
        "payload_id": payload_id,
        "location_id": location_id,
        "fetched_at": utc_timestamp(fetched or start_date),
        "landed_at": utc_timestamp(landed or fetched or start_date),
        "timezone": zone,
        "daily": {**time_axis, **readings, **daily},
    }


def arrow_table(name: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in column order. Omitted values are null."""
    table = TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(table.data_columns, row))
        for row in rows
    ]
    columns = {}
    for column in table.data_columns:
        sql_type, values = table.columns[column], [
            record.get(column) for record in records
        ]
        if sql_type.startswith("DECIMAL"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[column] = pa.array(
                values, pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
            )
        else:
            columns[column] = pa.array(
                values, _SIMPLE_TYPES.get(sql_type, _DAILY_STRUCT)
            )
    return pa.table(columns)


def write_tables(
    folder: Path, base_dir: str | None = None, **rows: Iterable[tuple | dict]
) -> str:
    """Write all thirteen tables with the given rows, appended to those from ``base_dir`` if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = arrow_table(name, rows.pop(name, ()))
        if base_dir:
            base_table = pq.read_table(
                f"{base_dir}/{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    """Map each Parquet file under ``folder`` to its modification time, to detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows that its Spark tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForTag(tag)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def dying_before_commit(table: schema.Table):
    """Inject and expect a failure between writing a table's files and committing its manifest."""
    original_commit = Versions.commit

    def commit_or_fail(versions: Versions, manifest) -> None:
        if versions.data.endswith(f"/{table.name}") and manifest.folders:
            raise OSError("power cut")
        original_commit(versions, manifest)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(Versions, "commit", commit_or_fail)
        yield
