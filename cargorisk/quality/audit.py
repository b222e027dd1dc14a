"""Audits of stored tables for constraints that a database would enforce but plain files do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.expressions import aliased_columns
from cargorisk.functions.risk import level_to_score
from cargorisk.operators.keyed import union_by_name
from cargorisk.operators.skew import HotKeys
from cargorisk.policy import TEXT_LIMITS
from cargorisk.quality.forecasts import RANGE_CHECKS
from cargorisk.schema import (
    CARGO_TYPES,
    DAILY_FORECASTS,
    DAY_KEY,
    FOREIGN_KEYS,
    PAIR_KEY,
    RISK_ASSESSMENTS,
    WAREHOUSE_CARGO,
    WAREHOUSES,
    Table,
    TableSource,
)


def audit_references(source: TableSource, *tables: Table) -> DataFrame:
    """Return one row per foreign key, with counts of orphaned rows and unreferenced parents."""

    def read_child_table(child: Table) -> DataFrame:
        return (
            source.read(child).distinct()
            if child is WAREHOUSE_CARGO
            else source.read(child)
        )

    return union_by_name(
        _audit_reference(
            read_child_table(child), column, source.read(parent)
        ).selectExpr(f"'{child.name}' AS table_name", f"'{column}' AS column_name", "*")
        for child, column, parent in FOREIGN_KEYS
        if child in tables
    ).selectExpr("*", "dangling_rows = 0 AS passed")


def audit_constraints(source: TableSource, *tables: Table) -> DataFrame:
    """Return one row per uniqueness, not-null, text length and range check on the tables."""
    results = [
        result_df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table in tables
        for result_df in _audit_table(table, source.read(table))
    ]
    return union_by_name(results).selectExpr(
        "table_name",
        "check_name",
        "subject",
        "IF(check_name = 'plausible', 'warning', 'critical') AS severity",
        "violations",
        "violations = 0 AS passed",
    )


def audit_failures(source: TableSource, *tables: Table) -> list[str]:
    """Audit foreign keys and constraints, and return a message for each failed critical check."""
    references_df = audit_references(source, *tables).selectExpr(
        "table_name",
        "'refers' AS check_name",
        "column_name AS subject",
        "dangling_rows AS violations",
    )
    constraints_df = audit_constraints(source, *tables).filter("severity = 'critical'")
    failed_df = references_df.union(
        constraints_df.select(*references_df.columns)
    ).filter("violations > 0")
    return [
        f"{table}({subject}) fails '{check}' in {violations} rows"
        for table, check, subject, violations in sorted(failed_df.collect())
    ]


def require_unique_key(table: Table, rows: DataFrame) -> None:
    """Raise ``ValueError`` for a null or repeated key in rows that have no order to settle it."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in table.key)
    if (
        invalid_key := rows.groupBy(*table.key)
        .count()
        .filter(f"count > 1 OR {has_null_key}")
        .first()
    ):
        raise ValueError(
            f"{table.name} has a null or repeated key: {invalid_key.asDict()}"
        )


def find_unscored_pairs(source: TableSource) -> DataFrame:
    """Return warehouse-cargo pairs that cannot be scored, with the first applicable ``reason``.

    Scoring silently skips these pairs, so their cargo is missing from every action list.
    """
    forecast_locations_df = source.read(DAILY_FORECASTS).selectExpr(
        "location_id", "true AS has_forecast"
    )
    warehouses_df = source.read(WAREHOUSES).selectExpr(
        "*", "location_id IS NOT NULL AS is_placed"
    )
    coverage_df = HotKeys(warehouses_df, ["location_id"]).join(
        warehouses_df,
        forecast_locations_df.distinct(),
        spread_by="warehouse_id",
        how="left",
    )
    cargo_df = source.read(CARGO_TYPES).selectExpr(
        "cargo_type_id",
        "coalesce(temp_max_f, humidity_max_pct) IS NOT NULL AS has_limit",
    )
    reason_sql = """CASE WHEN is_placed IS NULL THEN 'unknown_warehouse'
                     WHEN has_limit IS NULL THEN 'unknown_cargo_type'
                     WHEN NOT is_placed THEN 'no_location'
                     WHEN has_forecast IS NULL THEN 'no_forecast'
                     WHEN NOT has_limit THEN 'no_limits' END"""
    return (
        source.read(WAREHOUSE_CARGO)
        .distinct()
        .join(coverage_df, "warehouse_id", "left")
        .join(cargo_df, "cargo_type_id", "left")
        .selectExpr(*PAIR_KEY, "location_id", f"{reason_sql} AS reason")
        .filter("reason IS NOT NULL")
    )


def audit_stored_days(source: TableSource) -> DataFrame:
    """Summarise the stored forecast rows and their assessments per location and date.

    After a failed load is retried, this shows whether any forecast was lost or duplicated.
    """
    assessment_stats_df = (
        source.read(RISK_ASSESSMENTS)
        .groupBy("forecast_id")
        .agg(
            F.count("*").alias("rows"),
            F.max(level_to_score("risk_level")).alias("score"),
        )
    )
    aggregates = aliased_columns(
        payload_id="max(payload_id)",
        forecast_rows="count(*)",
        temp_max_f="max(temp_max_f)",
        assessments="coalesce(sum(rows), 0)",
        max_risk_score="coalesce(max(score), 0)",
    )
    forecasts_df = source.read(DAILY_FORECASTS).join(
        assessment_stats_df, "forecast_id", "left"
    )
    return forecasts_df.groupBy(*DAY_KEY).agg(*aggregates)


def run_aggregate_checks(
    rows: DataFrame, checks: list[tuple[str, str, str]]
) -> DataFrame:
    """Run (check name, subject, aggregate SQL) checks in one pass, returning one row per check."""
    structs_sql = ", ".join(
        f"named_struct('check_name', '{check}', 'subject', '{subject}', "
        f"'violations', CAST(coalesce({count_sql}, 0) AS BIGINT))"
        for check, subject, count_sql in checks
    )
    return rows.selectExpr(f"array({structs_sql}) AS checks").selectExpr(
        "inline(checks)"
    )


def _audit_reference(
    child_df: DataFrame, column: str, parent_df: DataFrame
) -> DataFrame:
    ids_df = child_df.selectExpr(f"{column} AS id", "false AS is_parent").union(
        parent_df.selectExpr(f"{column} AS id", "true AS is_parent")
    )
    id_stats_df = ids_df.groupBy("id").agg(
        *aliased_columns(
            uses="count_if(NOT is_parent)", has_parent="bool_or(is_parent)"
        )
    )
    is_orphan = "id IS NOT NULL AND NOT has_parent"
    return id_stats_df.selectExpr(
        "coalesce(sum(uses), 0) AS row_count",
        "coalesce(sum(uses) FILTER (WHERE id IS NULL), 0) AS null_references",
        f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS dangling_rows",
        f"count_if({is_orphan}) AS dangling_ids",
        "count_if(uses = 0) AS unused_parents",
    )


def _audit_table(table: Table, rows: DataFrame) -> list[DataFrame]:
    keys = [table.key, (table.serial,)] if table.serial else [table.key]
    not_null_columns = [*(name for key in keys for name in key), *table.required]
    checks = [
        ("not_null", name, f"count_if({name} IS NULL)") for name in not_null_columns
    ]
    checks += [
        ("fits", name, f"count_if(length({name}) > {limit})")
        for name, limit in TEXT_LIMITS.items()
        if name in table.columns
    ]
    if table is DAILY_FORECASTS:
        checks += [
            ("plausible", name, f"count_if({condition})")
            for name, condition in RANGE_CHECKS.items()
        ]
    uniqueness_results = [
        run_aggregate_checks(
            rows.groupBy(*key).count(), [("unique", ", ".join(key), "sum(count - 1)")]
        )
        for key in keys
    ]
    return [run_aggregate_checks(rows, checks), *uniqueness_results]
