"""Tests for payload normalization and CSV parsing, checked against hand-computed values."""

from __future__ import annotations

import csv
import io
import random
from decimal import Decimal

import pytest

from cargorisk.functions import csv_text
from cargorisk.ingest import csv_files, payloads
from cargorisk.schema import CSV_FILES, FORECAST_PAYLOADS, LOCATIONS
from tests.awkward import build_edge_case_rows
from tests.builders import day, rows_of


@pytest.fixture(scope="module")
def awkward(dataset):
    return dataset(**build_edge_case_rows())


@pytest.fixture(scope="module")
def column_of(awkward):
    rows = payloads.normalize_days(awkward.read(FORECAST_PAYLOADS)).collect()
    rows.sort(key=lambda row: row.forecast_date)
    return lambda payload_id, column: [
        row[column] for row in rows if row.payload_id == payload_id
    ]


def parse_decimals(*values: str | None) -> list[Decimal | None]:
    return [value and Decimal(value) for value in values]


def test_dates_stay_consecutive_across_dst_transitions(column_of):
    assert column_of(1, "forecast_date") == [
        day("2024-11-02", offset) for offset in range(7)
    ]
    assert column_of(2, "forecast_date") == [
        day("2024-10-04", offset) for offset in range(7)
    ]
    assert column_of(11, "forecast_date") == [day("1969-12-31"), day("1970-01-01")]


def test_keeps_first_time_step_per_day_for_any_interval(column_of):
    assert column_of(8, "temp_max_f") == [70, 70]
    assert column_of(9, "temp_max_f") == [1, 2, 4]
    assert column_of(10, "forecast_date") == [
        day("2024-11-20", offset) for offset in (0, 2, 3)
    ]


def test_values_are_rounded_or_set_to_null(column_of):
    assert column_of(2, "weather_code_id")[:3] == [-32768, 32767, 0]
    assert column_of(14, "weather_code_id")[:5] == [None, None, None, None, 1]
    assert column_of(3, "temp_max_f")[:4] == parse_decimals(
        "71.12", "71.14", "999.99", "-999.99"
    )
    assert column_of(13, "temp_max_f") == [None] * 6 + [200]


def test_validation_reports_first_failure_per_payload(awkward):
    validated_df = payloads.validate_payloads(
        awkward.read(FORECAST_PAYLOADS), awkward.read(LOCATIONS)
    )
    ids_by_fault = {}
    for fault, payload_id in rows_of(validated_df, "fault", "payload_id"):
        ids_by_fault.setdefault(fault, set()).add(payload_id)
    assert ids_by_fault == {
        None: {*range(1, 13), 31},
        "no_response": {23},
        "bad_axis": {*range(18, 23), *range(24, 31)},
        "missing_variable": {15},
        "bad_length": {16, 17},
        "missing_value": {13, 14, 42, 43},
        "unknown_location": {40, 41},
    }


def test_csv_values_are_parsed_strictly(awkward):
    lines_df = csv_files.parse_forecast_lines(awkward.read(CSV_FILES))
    rows = rows_of(lines_df, "file_id", "line_no", *csv_files.FORECAST_FILE_COLUMNS)
    values = {row[:2]: list(row[2:]) for row in rows}
    assert values[0, 1] == [
        day("2024-10-20"),
        7,
        *parse_decimals("70.01", "-0.01", "55", "0"),
    ]
    assert values[1, 1] == [day("2024-10-20"), 8, *parse_decimals("1.5", "2", "3", "4")]
    assert values[3, 3] == values[4, 2] == [None] * 6
    assert values[3, 4] == [day("2024-10-22"), 7, None, None, None, None]
    assert values[4, 1] == parse_decimals(None, None, None, "999.99", None, None)
    assert values[5, 1] == [None, 7, *parse_decimals("0.44", "0", None, None)]


def test_field_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(400)
    ]
    records.append(['"' * 20_000, "x" * 50_000, "", ""])
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(record)
        lines.append((buffer.getvalue()[:-1],))

    parsed_df = spark.createDataFrame(lines, "line STRING").selectExpr(
        csv_text.fields("line")
    )

    assert [fields for (fields,) in parsed_df.collect()] == records
