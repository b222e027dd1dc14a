"""Test JDBC loads against an embedded, in-process Derby database."""

from __future__ import annotations

import uuid

import pytest

from cargorisk.schema import CARGO_TYPES, DAILY_FORECASTS, STORE_TABLES
from cargorisk.sources.database import Constraints, Database
from tests import edge_week
from tests.builders import day, rows_of


@pytest.fixture
def database(spark):
    database = Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )
    database.create_missing([CARGO_TYPES, DAILY_FORECASTS])
    return database


def test_missing_settings_are_reported_before_connecting(spark):
    with pytest.raises(ValueError, match="url, user, password"):
        Database.from_session(spark)
    # The URL and user are placeholders; no connection is attempted.
    with pytest.raises(ValueError, match="settings: password"):
        Database(spark, "jdbc:postgresql://db.invalid/risk", {"user": "loader"})


def test_upserted_rows_read_back_unchanged(database, dataset):
    initial_rows = [(1, "抹茶 😀", -0.4, 999.99, None, 0, None), (2, "Tea", 1), (3,)]
    updates = [(2, "Tea ", None, 2), (2**40, "", None, None, None, None, "O'Neil")]
    for rows in (initial_rows, updates, updates):
        database.create_missing([CARGO_TYPES])
        database.upsert(CARGO_TYPES, dataset(cargo_types=rows).read(CARGO_TYPES))
    expected_df = dataset(
        cargo_types=[initial_rows[0], initial_rows[2], *updates]
    ).read(CARGO_TYPES)
    assert rows_of(database.read(CARGO_TYPES)) == rows_of(expected_df)


def test_insert_is_idempotent_on_task_retry_after_commit(
    database, dataset, monkeypatch
):
    forecasts = [
        *edge_week.build_stored_tables()["daily_forecasts"],
        (2**40, 2, day("2024-02-29")),
    ]
    df = (
        dataset(daily_forecasts=forecasts)
        .read(DAILY_FORECASTS)
        .select(*DAILY_FORECASTS.data_columns)
    )
    original_write = database._write

    def retry_after_partial_commit(new_rows_df, table):
        monkeypatch.undo()
        original_write(df.filter("forecast_id < 3"), table)
        original_write(df, table)

    monkeypatch.setattr(database, "_write", retry_after_partial_commit)
    database.append_absent(DAILY_FORECASTS, df)

    assert rows_of(database.read(DAILY_FORECASTS)) == rows_of(df)


def test_database_enforces_declared_constraints(database):
    database.create_missing(STORE_TABLES, Constraints.REFERENCES)
    database.execute(
        f"INSERT INTO locations (location_id, city) VALUES (1, '{'😀' * 100}')"
    )
    invalid_inserts = {
        f"locations (location_id, city) VALUES (2, '{'😀' * 101}')": "truncation",
        "weather_codes (weather_code_id) VALUES (1)": "NULL",
        "warehouses (warehouse_id, location_id) VALUES (1, 2)": "foreign key",
    }
    for insert_clause, expected_error in invalid_inserts.items():
        with pytest.raises(Exception, match=expected_error):
            database.execute(f"INSERT INTO {insert_clause}")


def test_failed_upsert_cleans_up_staging_table(database, dataset):
    with pytest.raises(Exception, match="NULL"):
        database.upsert(
            CARGO_TYPES, dataset(cargo_types=[(None, "Tea")]).read(CARGO_TYPES)
        )
    assert (
        database.query(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        ).count()
        == 2
    )


def test_connection_count_is_configurable(spark):
    session = spark.newSession()
    session.conf.set("spark.cargorisk.jdbc.connections", "64")
    database = Database.from_session(session, or_embedded=True)
    assert (database.connections, database.properties) == (64, {})
