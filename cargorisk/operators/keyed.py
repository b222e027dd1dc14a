"""Key-based deduplication, upserts, lookups and change detection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargorisk.operators.skew import SHARD, HotKeys
from cargorisk.sources.scratch import checkpoint_with_totals, written

# About 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000

# When source files have different schemas, this column lists the columns in each row's file.
HEADER = "header"


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``. Nulls sort first.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key regardless
    of the number of duplicates.
    """
    return _select_row_per_key(rows, key, order, F.min)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``. See ``first_per_key``."""
    return _select_row_per_key(rows, key, order, F.max)


def get_rows_to_upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest incoming row per key, if the key is new or it sorts after the stored row.

    The incoming rows are materialized first so that Spark knows their size. If there are few, it
    can find the matching stored rows without shuffling the table.
    """
    latest = written(last_per_key(incoming, key, order))
    sort_key = f"struct({', '.join(order)})"
    existing = stored.join(latest, list(key), "left_semi").selectExpr(
        *key, f"{sort_key} AS _stored"
    )
    joined = latest.join(existing, list(key), "left")
    return joined.filter(f"_stored IS NULL OR {sort_key} > _stored").drop("_stored")


def is_supplied(rows: DataFrame, column: str) -> str:
    """Return a SQL predicate for whether a column of ``rows`` is in the row's source file."""
    return f"array_contains({HEADER}, '{column}')" if HEADER in rows.columns else "true"


def as_patches(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Convert rows to patches: non-key columns hold a ``value`` struct, or null if not supplied."""
    value_columns = (name for name in changes.columns if name not in (*key, HEADER))
    return changes.selectExpr(
        *key,
        *(
            f"IF({is_supplied(changes, c)}, struct({c} AS value), NULL) AS {c}"
            for c in value_columns
        ),
    )


def latest_patches(
    lines: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build one patch per key from each column's last supplied value by ``order``."""

    def get_latest(name: str) -> Column:
        sort_key = f"IF({is_supplied(lines, name)}, struct({', '.join(order)}), NULL)"
        return F.expr(f"max_by(struct({name} AS value), {sort_key}) AS {name}")

    return lines.groupBy(*key).agg(
        *(get_latest(c) for c in lines.columns if c not in (*key, HEADER))
    )


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys and update existing ones without deleting any rows.

    ``changes`` must have one row per key. Only the columns it supplies are written, including
    nulls; the others keep their stored value, or are null for a new key.
    """
    return apply_patches(stored, as_patches(changes, key), key)


def apply_patches(
    stored: DataFrame, patches: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply one patch per key and return the full table."""
    return _join_patches(stored, patches, key, "full").drop("_changed")


def changed_rows(
    stored: DataFrame, patches: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return only the rows that ``apply_patches`` would insert or change."""
    return (
        _join_patches(stored, patches, key, "right").filter("_changed").drop("_changed")
    )


def with_outcome(after: DataFrame, before: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add an ``outcome`` column marking each row as 'inserted', 'updated' or 'unchanged'."""
    row_struct = f"struct({', '.join(after.columns)})"
    previous = before.selectExpr(*key, f"{row_struct} AS _before")
    return after.join(previous, list(key), "left").selectExpr(
        *after.columns,
        f"""CASE WHEN _before IS NULL THEN 'inserted'
                 WHEN _before <=> {row_struct} THEN 'unchanged'
                 ELSE 'updated' END AS outcome""",
    )


def with_is_new(after: DataFrame, before: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add an ``is_new`` flag for rows whose key is absent from ``before``."""
    existing_keys = before.selectExpr(*key, "true AS _known").distinct()
    flagged = after.join(existing_keys, list(key), "left")
    return flagged.selectExpr(*after.columns, "_known IS NULL AS is_new")


def find_missing_keys(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null foreign key values missing from the parent table.

    Uses an outer join because Spark would push an anti join below the ``distinct``, shuffling
    every row instead of every key.
    """
    parent_keys = parents.selectExpr(key, "true AS _known")
    foreign_keys = rows.selectExpr(key).dropna().distinct()
    return (
        foreign_keys.join(parent_keys, key, "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, lookup_size: int
) -> DataFrame:
    """Left join to a narrow lookup table of ``lookup_size`` rows, one per key.

    A small lookup table is broadcast to avoid a shuffle. Otherwise the rows are shuffled, with hot
    and null keys salted by the ``spread_by`` column.
    """
    if lookup_size <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(lookup), key, "left")
    return HotKeys(rows, [key]).join(rows, lookup, spread_by, how="left").drop(SHARD)


def with_is_orphan(
    rows: DataFrame, parents: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Add an ``is_orphan`` flag for rows whose integer key is null or not in the parent table.

    Both tables may be huge, but missing keys are usually few. They are found first from the key
    column alone, so ``join_lookup`` only has to join against that set.
    """
    missing_keys = find_missing_keys(rows, parents, key).selectExpr(
        key, "true AS _dangling"
    )
    missing_keys, totals = checkpoint_with_totals(missing_keys, keys="count(*)")
    flagged = join_lookup(rows, missing_keys, key, spread_by, totals["keys"])
    return flagged.selectExpr(
        "* EXCEPT (_dangling)", f"coalesce(_dangling, {key} IS NULL) AS is_orphan"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_patches(
    stored: DataFrame, patches: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    patch_columns = [
        name for name in patches.columns if name in stored.columns and name not in key
    ]
    renamed = patches.selectExpr(
        *key, *(f"{name} AS _new_{name}" for name in patch_columns)
    )
    value_exprs = {
        name: f"IF(_new_{name} IS NULL, {name}, _new_{name}.value)"
        for name in patch_columns
    }
    change_conditions = (f"NOT {expr} <=> {name}" for name, expr in value_exprs.items())
    return (
        stored.selectExpr("*", "true AS _stored")
        .join(renamed, list(key), how)
        .selectExpr(
            *(f"{value_exprs.get(name, name)} AS {name}" for name in stored.columns),
            f"{' OR '.join(['_stored IS NULL', *change_conditions])} AS _changed",
        )
    )


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    selected = rows.groupBy(*key).agg(
        agg_func(F.struct(*order, *value_columns)).alias("_picked")
    )
    return selected.selectExpr(
        *(name if name in key else f"_picked.{name}" for name in rows.columns)
    )
