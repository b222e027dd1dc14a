"""Row-level constraint validation, applied before rows are written."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.functions.expressions import matching_condition_names
from cargorisk.operators.keyed import is_supplied, with_is_orphan
from cargorisk.policy import TEXT_LIMITS
from cargorisk.schema import CARGO_TYPES, FOREIGN_KEYS, LIMITS, Table
from cargorisk.sources.store import Store

ACCEPTED = "accepted"


@dataclass(frozen=True)
class ValidatedRows:
    """One input's ``rows``, with a 'column.violation' entry in ``reasons`` per violated rule."""

    source: Table
    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows that satisfy all constraints."""
        return self.rows.filter("size(reasons) = 0").drop("reasons")

    def outcomes(self) -> DataFrame:
        """Count rows by ``outcome``, which is a row's first violation or 'accepted'."""
        outcome = F.expr(
            f"coalesce(split_part(get(reasons, 0), '.', 2), '{ACCEPTED}') AS outcome"
        )
        return self.rows.groupBy(outcome).agg(F.count("*").alias("row_count"))

    def failures(self) -> list[str]:
        """Return a message with the row count for each violated rule."""
        violations_df = (
            self.rows.selectExpr("explode(reasons) AS reason").groupBy("reason").count()
        )
        return [
            f"{self.source.name}.{rule} in {n} rows"
            for rule, n in sorted(violations_df.collect())
        ]

    def keep_refused(self, store: Store) -> None:
        """Quarantine rejected rows unchanged with their reasons, skipping any already stored."""
        table = get_quarantine_table(self.source)
        rejected_df = self.rows.filter("size(reasons) > 0")
        rejected_df = rejected_df.selectExpr(*table.typed_columns(rejected_df.columns))
        store.append(table, rejected_df.exceptAll(store.read(table)))


def get_quarantine_table(source: Table) -> Table:
    """Return the quarantine table definition for an input's rejected rows."""
    columns = {name: source.columns[name] for name in source.data_columns}
    return Table(
        f"refused_{source.name}", {**columns, "reasons": "ARRAY<STRING>"}, source.key
    )


def validate_rows(
    target: Table,
    source: Table,
    df: DataFrame,
    parents: Mapping[Table, DataFrame] | None = None,
) -> ValidatedRows:
    """Validate rows against ``target``'s constraints, and foreign keys if ``parents`` is given.

    Reasons are ordered 'not_null', 'too_long', 'out_of_range', 'unknown_reference'.
    """
    input_columns = df.columns
    rules = {f"{name}.not_null": f"{name} IS NULL" for name in target.primary_key}
    for name in target.required:
        if name in input_columns:
            rules[f"{name}.not_null"] = f"{name} IS NULL AND {is_supplied(df, name)}"
    for name in input_columns:
        if name in TEXT_LIMITS:
            rules[f"{name}.too_long"] = f"length({name}) > {TEXT_LIMITS[name]}"
    for name in input_columns:
        if target is CARGO_TYPES and name in LIMITS:
            rules[f"{name}.out_of_range"] = f"abs({name}) >= 1000"
    for child, name, parent in FOREIGN_KEYS:
        if parents is not None and child is target and name in input_columns:
            flagged_df = with_is_orphan(
                df, parents[parent], name, ", ".join(source.primary_key)
            )
            df = flagged_df.withColumnRenamed("is_orphan", f"_unknown_{name}")
            rules[f"{name}.unknown_reference"] = (
                f"_unknown_{name} AND {name} IS NOT NULL"
            )
    return ValidatedRows(
        source,
        df.selectExpr(*input_columns, f"{matching_condition_names(rules)} AS reasons"),
    )
