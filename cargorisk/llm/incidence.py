"""Build a compressed sparse document-shingle incidence matrix for computing pairwise overlaps.

Three reductions preserve every overlap between distinct rows. Documents with identical shingle sets
are deduplicated into one row, keyed by ``fingerprint`` and ``size``. Shingles that occur in only
one row are dropped. Shingles that occur in exactly the same rows are merged into one column,
weighted by their count, so a copied passage or a pair of near-duplicates needs only a few columns
regardless of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cargorisk.llm import arrays, tasks
from cargorisk.llm.documents import utf8_bytes, select_with_key, materialize

ROW_KEY = ["fingerprint", "size"]

_TEXT_BYTES_PER_BATCH = 4 * 2**20
_RUN_DTYPE = np.dtype([("fingerprint", "i8"), ("size", "i4"), ("length", "i4")])

# A shingle is a hot key if it alone would fill about this fraction of a task. It is detected by
# occurring at least this many times in a sample. Hot-key handling does not affect overlap counts.
_HOT_SHINGLE_FRACTION = 0.05
_HOT_SHINGLE_SAMPLE_HITS = 8
_MAX_HOT_SHINGLES = 2_000_000


class IncidenceMatrix(NamedTuple):
    """Sparse matrix ``entries``, with ``members`` mapping each ``DOC_KEY`` to its ``ROW_KEY``.

    Each entry has ``ROW_KEY``, ``column``, the column's ``weight`` and its row count, ``holders``.
    """

    members: DataFrame
    entries: DataFrame


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct ``width``-word shingles.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``width``
    words, but at least one, produces a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * arrays.MULTIPLIER + hashes[offset : offset + n_shingles]
    shingles = np.sort(arrays.mix64(shingles).view(np.int64))
    return shingles[arrays.find_run_starts(shingles)]


def build_matrix(docs: DataFrame, width: int, entries_per_task: int) -> IncidenceMatrix:
    """Build the incidence matrix, partitioning columns across tasks sized by ``entries_per_task``.

    To avoid skew, hot shingles bypass this shuffle and stay with their rows, as one column each.
    """
    spark = docs.sparkSession
    texts = select_with_key(docs, utf8_bytes().alias("text"))
    hot_shingles = spark.sparkContext.broadcast(
        _find_hot_shingles(texts, width, entries_per_task)
    )
    members = materialize(
        tasks.map_batches(
            texts,
            partial(_summarize_documents, width=width, crowded=hot_shingles),
            "row_id bigint, row_hash bigint, fingerprint bigint, size int, crowded array<bigint>",
        )
    )
    n_tasks = tasks.task_count(
        spark, members.agg(F.sum("size")).first()[0] or 0, entries_per_task
    )
    shingle_blocks = tasks.map_batches(
        texts.select("text"),
        partial(
            _partition_shingles, width=width, crowded=hot_shingles, n_tasks=n_tasks
        ),
        "task int, runs binary, shingles binary",
    )
    merged_entries = tasks.map_batches(
        shingle_blocks.repartitionById(n_tasks, "task"),
        _merge_columns,
        "fingerprint bigint, size int, column bigint, holders int, weight int",
    )
    hot_entries = (
        members.select(*ROW_KEY, F.explode("crowded").alias("column"))
        .distinct()
        .selectExpr("*", f"{2**31 - 1} AS holders", "1 AS weight")
    )
    entries = (
        merged_entries.union(hot_entries)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY, "column", "holders")
        .agg(F.sum("weight").cast("int").alias("weight"))
    )
    return IncidenceMatrix(members.drop("crowded"), entries)


def _find_hot_shingles(
    texts: DataFrame, width: int, entries_per_task: int
) -> np.ndarray:
    def extract_shingles(batches: tasks.Batches) -> Iterator[tuple]:
        return (
            (hash_shingles(doc.text, width),) for doc in tasks.iter_records(batches)
        )

    fraction = min(
        1.0, _HOT_SHINGLE_SAMPLE_HITS / (_HOT_SHINGLE_FRACTION * entries_per_task)
    )
    hot_shingles = (
        tasks.map_batches(
            texts.select("text").sample(fraction, seed=0),
            extract_shingles,
            "shingle bigint",
        )
        .groupBy("shingle")
        .count()
        .filter(F.col("count") >= _HOT_SHINGLE_SAMPLE_HITS)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return np.sort(hot_shingles.toArrow()["shingle"].to_numpy())


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _fingerprint(shingles: np.ndarray) -> int:
    return xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _summarize_documents(
    batches: tasks.Batches, width: int, crowded: Broadcast
) -> Iterator[tuple]:
    def summarize(doc) -> tuple:
        shingles = hash_shingles(doc.text, width)
        hot_shingles = shingles[_isin_sorted(shingles, crowded.value)]
        return (
            doc.row_id,
            doc.row_hash,
            _fingerprint(shingles),
            len(shingles),
            hot_shingles,
        )

    return tasks.rows_to_columns(map(summarize, tasks.iter_records(batches)))


def _partition_shingles(
    batches: tasks.Batches, width: int, crowded: Broadcast, n_tasks: int
) -> Iterator[tuple]:
    """Pack each batch's non-hot shingles into one block per task, with run-length encoded row keys."""
    records = tasks.iter_records(batches)
    for docs in tasks.batch_by_weight(
        records, lambda doc: len(doc.text) + 64, _TEXT_BYTES_PER_BATCH
    ):
        shingle_sets = {
            _fingerprint(s): s for s in (hash_shingles(doc.text, width) for doc in docs)
        }
        sizes = np.fromiter(map(len, shingle_sets.values()), np.int32)
        shingles = np.concatenate(list(shingle_sets.values()))
        row_idx = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)
        task_ids = (shingles % n_tasks).astype(np.min_scalar_type(n_tasks))

        order = np.argsort(task_ids, kind="stable")
        order = order[~_isin_sorted(shingles, crowded.value)[order]]
        shingles = shingles[order]
        row_idx = row_idx[order]
        task_ids = task_ids[order]
        starts, lengths = arrays.runs(task_ids, row_idx)
        runs = np.empty(len(starts), _RUN_DTYPE)
        runs["fingerprint"] = np.fromiter(shingle_sets, np.int64)[row_idx[starts]]
        runs["size"], runs["length"] = sizes[row_idx[starts]], lengths
        task_starts, n_shingles = arrays.runs(task_ids)
        yield (
            task_ids[task_starts].astype(np.int32),
            arrays.pack_chunks(runs, arrays.runs(task_ids[starts])[1]),
            arrays.pack_chunks(shingles, n_shingles),
        )


def _merge_columns(batches: tasks.Batches) -> Iterator[tuple]:
    """Merge shingles shared by the same rows into weighted columns and yield their entries.

    A column's id is the sum of its rows' fingerprints.
    """
    input_batches = list(batches)
    if not input_batches:
        return
    runs = arrays.unpack_chunks(
        pa.chunked_array(batch["runs"] for batch in input_batches), _RUN_DTYPE
    )
    shingles = arrays.unpack_chunks(
        pa.chunked_array(batch["shingles"] for batch in input_batches), np.int64
    )
    input_batches.clear()

    # Deduplicate runs: duplicate documents read by different tasks each emit the same run.
    order = np.lexsort((runs["size"], runs["fingerprint"]))
    is_first = np.zeros(len(runs), bool)
    is_first[
        order[arrays.find_run_starts(runs["fingerprint"][order], runs["size"][order])]
    ] = True
    shingles = shingles[np.repeat(is_first, runs["length"])]
    runs = runs[is_first]

    order = np.argsort(shingles)
    row_idx = np.repeat(np.arange(len(runs), dtype=np.int32), runs["length"])[order]
    row_counts = arrays.runs(shingles[order])[1]
    row_idx = row_idx[np.repeat(row_counts > 1, row_counts)]
    row_counts = row_counts[row_counts > 1]
    signatures = np.add.reduceat(
        runs["fingerprint"][row_idx], arrays.lengths_to_offsets(row_counts)[:-1]
    )
    column_ids = np.repeat(signatures, row_counts)
    row_counts = np.repeat(row_counts, row_counts)

    order = np.lexsort((column_ids, row_idx))
    starts, weights = arrays.runs(row_idx[order], column_ids[order])
    entry_idx = order[starts]
    entry_runs = runs[row_idx[entry_idx]]
    yield entry_runs["fingerprint"], entry_runs["size"], column_ids[
        entry_idx
    ], row_counts[entry_idx], weights
