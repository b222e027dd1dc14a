"""Reference implementations of the queries in DuckDB SQL.

Each package keeps them in its ``sql`` folder. They are written for clarity rather than for scale,
share no logic with the Spark jobs, and provide the expected results for those jobs' tests.

A statement declares its dependencies with directives like ``-- uses: levels, all_detail as detail``.
The first binding of a name takes precedence, which lets a page run its panels on filtered rows.
Dependencies declared with ``-- uses apart:`` bind names in their own scope, so several pages can be
combined without name collisions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_USES_APART_DIRECTIVE = "-- uses apart:"


def plain_sql(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its dependencies resolved."""
    return prepend_dependencies(_read_sql_file(name))


def prepend_dependencies(statement: str, given: Iterable[str] = ()) -> str:
    """Prepend a statement's dependencies as CTEs, skipping the already bound names in ``given``."""
    ctes = dict.fromkeys(given, "")
    _bind_statement("result", statement, ctes)
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in ctes.items() if sql
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def _bind_statement(name: str, statement: str, ctes: dict[str, str]) -> None:
    for tokens in _parse_dependencies(statement, _USES_DIRECTIVE):
        if tokens[-1] not in ctes:
            _bind_statement(tokens[-1], _read_sql_file(tokens[0]), ctes)
    for tokens in _parse_dependencies(statement, _USES_APART_DIRECTIVE):
        ctes[tokens[-1]] = prepend_dependencies(_read_sql_file(tokens[0]), given=ctes)
    ctes[name] = statement


def _parse_dependencies(statement: str, directive: str) -> Iterator[list[str]]:
    lines = (
        line.removeprefix(directive)
        for line in statement.splitlines()
        if line.startswith(directive)
    )
    return (dependency.split() for line in lines for dependency in line.split(","))


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
