"""Helpers for building expressions shared across jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``agg`` or ``select`` from SQL expressions, each aliased to its keyword."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping the column's name."""
    return aliased_columns(**{name: f"sum({name})" for name in names})


def json_literal(value: list | dict, schema: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would create a plan node per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def sql_array(values: Iterable[str]) -> str:
    """Build a SQL expression for an array of string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "array('" + "', '".join(escaped) + "')"


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build a SQL array expression with the names of the conditions that are true for a row."""
    elements = "".join(
        f"IF({condition}, '{name}', ''), " for name, condition in conditions.items()
    )
    return f"array_remove(array({elements}''), '')"
