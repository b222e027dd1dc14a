"""Load all seven tables, enforcing database-style constraints on each row."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.operators.keyed import (
    HEADER,
    MAX_BROADCAST_KEYS,
    changed_rows,
    latest_patches,
    union_by_name,
)
from cargorisk.plans.master_data import FEED_BY_TABLE
from cargorisk.quality.constraints import ValidatedRows, validate_rows
from cargorisk.quality.deliveries import QualityError
from cargorisk.schema import FEEDS, PAIR_FEED, STORE_TABLES, WAREHOUSE_CARGO, Table
from cargorisk.session import run_concurrently
from cargorisk.sources.dataset import Dataset
from cargorisk.sources.scratch import checkpoint_with_totals
from cargorisk.sources.store import Store

_FEED_BY_TABLE = {**FEED_BY_TABLE, WAREHOUSE_CARGO: PAIR_FEED}

_IDS_PER_TASK = 1_000_000


def load_constrained(
    inputs: Dataset, store: Store, references: bool = True, strict: bool = False
) -> DataFrame:
    """Load each table and then its feed, parent tables first, and quarantine invalid rows.

    Rejected rows cannot satisfy foreign keys, so rejections cascade unless ``references`` is
    disabled. With ``strict``, any rejection raises ``QualityError`` before anything is written.
    The load is idempotent.

    Returns the ``row_count`` per ``source_table`` and ``outcome``, and the target's
    ``stored_rows``.
    """
    inputs.require(*STORE_TABLES, *FEEDS)
    spark = store.spark
    results_by_table: dict[Table, list[ValidatedRows]] = {}
    parent_keys: dict[Table, DataFrame] = {}

    def validate(target: Table, source: Table) -> ValidatedRows:
        named_source = replace(source, name=inputs.name_of(source))
        return validate_rows(
            target,
            named_source,
            inputs.read(source),
            parent_keys if references else None,
        )

    for target in STORE_TABLES:
        sources = filter(None, (target, _FEED_BY_TABLE.get(target)))
        results_by_table[target] = run_concurrently(
            spark, *(partial(validate, target, source) for source in sources)
        )
        key_sources = [
            store.read(target),
            *(result.accepted for result in results_by_table[target]),
        ]
        parent_keys[target] = union_by_name(
            rows.select(*target.primary_key) for rows in key_sources
        )

    all_results = list(chain.from_iterable(results_by_table.values()))
    if strict:
        failures = run_concurrently(spark, *(result.failures for result in all_results))
        if any(failures):
            raise QualityError(list(chain.from_iterable(failures)))

    def write_in_order() -> None:
        for target, results in results_by_table.items():
            _write(store, target, results)
        store.create_missing()

    quarantine_writes = (partial(result.keep_refused, store) for result in all_results)
    run_concurrently(spark, write_in_order, *quarantine_writes)
    row_counts = run_concurrently(
        spark, *(store.read(target).count for target in results_by_table)
    )
    return union_by_name(
        result.outcomes().selectExpr(
            f"'{result.source.name}' AS source_table",
            "*",
            f"{row_count}L AS stored_rows",
        )
        for results, row_count in zip(
            results_by_table.values(), row_counts, strict=True
        )
        for result in results
    )


def _write(store: Store, target: Table, results: list[ValidatedRows]) -> None:
    """Write each key once. Feed lines apply after the table's rows and set only their columns."""
    if not target.versioned:
        store.append_absent(
            replace(target, key=target.primary_key),
            _deduplicate_by_primary_key(target, results),
        )
        return

    def add_merge_columns(source_index: int, rows: DataFrame) -> DataFrame:
        header = F.col(HEADER) if HEADER in rows.columns else F.lit(rows.columns)
        line_id = F.col("line_id") if source_index else F.lit(0).cast("bigint")
        return rows.withColumns(
            {HEADER: header, "_turn": F.lit(source_index), "_line": line_id}
        )

    lines = union_by_name(
        add_merge_columns(i, result.accepted) for i, result in enumerate(results)
    )
    patches = latest_patches(lines, target.key, ["_turn", "_line"])
    store.merge(target, changed_rows(store.read(target), patches, target.key))


def _deduplicate_by_primary_key(
    target: Table, results: list[ValidatedRows]
) -> DataFrame:
    """Return one accepted row per primary key.

    Duplicate serial ids are rare. They are detected from the id column alone, so full rows are
    shuffled only for those ids.
    """
    rows = union_by_name(target.conform(result.accepted) for result in results)
    key = list(target.primary_key)
    if not target.serial:
        return rows.dropDuplicates(key)
    ids = union_by_name(result.rows.select(*key) for result in results)
    # Ids compress so well that partitions sized by bytes would each hold too many rows.
    counts = (
        ids.repartition(ids.count() // _IDS_PER_TASK + 1, *key).groupBy(*key).count()
    )
    duplicate_ids, totals = checkpoint_with_totals(
        counts.filter("count > 1"), ids="count(*)"
    )
    if not totals["ids"]:
        return rows
    if totals["ids"] > MAX_BROADCAST_KEYS:
        return rows.dropDuplicates(key)
    unique, duplicates = (
        rows.join(F.broadcast(duplicate_ids), key, how) for how in ("anti", "semi")
    )
    return unique.unionByName(duplicates.dropDuplicates(key))
