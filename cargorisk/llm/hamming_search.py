"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Codes are split into ``m`` segments, with one hash table each. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment. The search therefore probes all
tables at radius 0, 1, 2, ..., verifies candidates by their full Hamming distance, and completes a
query once its k-th best distance is below that bound (Norouzi, Punjani and Fleet, "Fast exact
search in Hamming space with multi-index hashing", TPAMI 2014).

Each table is partitioned into cells by the low bits of its segment, and a query probes only the
cells within its radius. Oversized cells are split to limit skew. A task holds one cell in memory
at a time and streams the probes against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.llm import arrays, tasks
from cargorisk.llm.documents import literal_array, materialize
from cargorisk.operators.ranking import top_k_per_group

_WORD_BITS = 64
_SEGMENT_BITS = (8, 32)
_MIN_CELL_BITS = 4
_PAIRS_PER_BATCH = 2**21


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int


def sign_code(vector: Column | str, bits: int) -> Column:
    """Binarize a vector into 64-bit words, with one bit per dimension, set for positive values.

    Null and NaN elements map to 0. Returns null if the vector is null or its length is not ``bits``.
    """

    def encode_bit(value: Column, index: Column) -> Column:
        is_positive = (value > 0) & ~F.isnan(value)
        return F.call_function(
            "shiftleft", F.when(is_positive, 1).otherwise(0).cast("bigint"), index
        )

    def pack_word(offset: int) -> Column:
        set_bits = F.transform(F.slice(vector, offset + 1, _WORD_BITS), encode_bit)
        return F.aggregate(
            set_bits, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseOR(x)
        )

    return F.when(
        F.array_size(vector) == bits,
        F.array(*map(pack_word, range(0, bits, _WORD_BITS))),
    )


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    bits: int,
    k: int = 10,
    codes_per_cell: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` nearest items: ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    Both inputs need an integer ``id`` and a ``code`` in the format of ``sign_code``; other columns
    are ignored. Ties are broken by ascending id, and a query that is also an item matches itself.
    Rows with a null id or a null or malformed code are dropped, and the rest are deduplicated. If
    there are fewer than ``k`` items, all are returned. ``codes_per_cell`` controls task size and
    does not affect the result.
    """
    # Among items with the same code, only the k smallest ids can appear in any query's top k.
    index = materialize(
        top_k_per_group(_select_valid_codes(items, bits), ["code"], ["id"], k).drop(
            "position"
        )
    )
    queries = materialize(_select_valid_codes(queries, bits))
    n_items = max(index.count(), 1)
    segments = _plan_segments(bits, n_items)
    cell_bits = max(_MIN_CELL_BITS, (n_items // codes_per_cell).bit_length())

    entries = _explode_segments(index, segments, cell_bits)
    n_splits = F.ceil(F.count("*") / (2 * codes_per_cell)).alias("parts")
    cells = materialize(entries.groupBy("segment", "low").agg(n_splits))
    entries = materialize(entries.join(cells, ["segment", "low"])).selectExpr(
        "xxhash64(segment, low, pmod(xxhash64(id, code), parts)) AS cell",
        "high",
        "code",
        "id",
    )

    empty_top_k = F.array().cast("array<struct<distance: int, id: bigint>>")
    pending_queries = materialize(
        queries.select("code").distinct().withColumn("best", empty_top_k)
    )
    distance_bound = F.coalesce(F.get("best", k - 1)["distance"], F.lit(bits))
    completed = []
    for radius in range(min(segment.width for segment in segments) + 1):
        bounded_queries = pending_queries.withColumn("bound", distance_bound)
        probes = _build_probes(bounded_queries, cells, segments, cell_bits, radius)
        entries_and_probes = (
            entries.unionByName(probes, allowMissingColumns=True)
            .repartition("cell")
            .sortWithinPartitions("cell", F.asc_nulls_first("flips"))
        )
        matches = tasks.map_batches(
            entries_and_probes,
            partial(_probe_cells, k=k),
            "code array<bigint>, distance int, id bigint",
        )
        top_k = materialize(_merge_top_k(pending_queries, matches, k))
        is_complete = distance_bound < len(segments) * (radius + 1)
        completed.append(top_k.filter(is_complete))
        pending_queries = top_k.filter(~is_complete)
        if pending_queries.isEmpty():
            break

    # Queries that are still pending have scanned an entire table, so their results are exact too.
    results = reduce(DataFrame.union, completed, pending_queries)
    return (
        queries.join(results, "code")
        .select("id", F.posexplode("best"))
        .selectExpr(
            "id AS query_id", "pos + 1 AS rank", "col.id AS neighbor_id", "col.distance"
        )
    )


def _select_valid_codes(df: DataFrame, bits: int) -> DataFrame:
    n_words = math.ceil(bits / _WORD_BITS)
    return (
        df.selectExpr("bigint(id) AS id", "code")
        .filter(
            f"id IS NOT NULL AND size(code) = {n_words} AND size(array_compact(code)) = {n_words}"
        )
        .distinct()
    )


def _plan_segments(bits: int, n_items: int) -> list[_Segment]:
    """Return segments of about log2(n_items) bits, so each table has about one item per key."""
    target_width = np.clip(math.log2(n_items), *_SEGMENT_BITS)
    segments = []
    for word, offset in enumerate(range(0, bits, _WORD_BITS)):
        used_bits = min(_WORD_BITS, bits - offset)
        n_segments = max(1, round(used_bits / target_width))
        boundaries = (used_bits * i // n_segments for i in range(n_segments + 1))
        segments += [
            _Segment(word, start, end - start) for start, end in pairwise(boundaries)
        ]
    return segments


def _explode_segments(
    df: DataFrame, segments: list[_Segment], cell_bits: int
) -> DataFrame:
    """Explode to one row per ``segment``, splitting its value into ``low`` and ``high`` bits."""
    values_sql = ", ".join(
        f"shiftrightunsigned(code[{word}], {shift}) & {2**width - 1}L"
        for word, shift, width in segments
    )
    return df.selectExpr(
        "*", f"posexplode(array({values_sql})) AS (segment, value)"
    ).selectExpr(
        "* EXCEPT (value)",
        f"value & {2**cell_bits - 1}L AS low",
        f"shiftright(value, {cell_bits}) AS high",
    )


def _build_probes(
    queries: DataFrame,
    cells: DataFrame,
    segments: list[_Segment],
    cell_bits: int,
    radius: int,
) -> DataFrame:
    """Build a probe per query and cell within ``radius``, with the ``flips`` left for the high bits."""
    low_masks = (
        mask
        for flips in range(radius + 1)
        for mask in _build_flip_masks(cell_bits, flips)
    )
    high_bits = literal_array((max(s.width - cell_bits, 0) for s in segments), "int")
    return (
        _explode_segments(queries.select("code", "bound"), segments, cell_bits)
        # Prune by the minimum distance of any candidate not found by an earlier table or radius.
        .filter(f"bound >= {len(segments) * radius} + segment")
        .withColumn("detour", F.explode(literal_array(low_masks, "bigint")))
        .withColumn("low", F.expr("low ^ detour"))
        .join(cells, ["segment", "low"])
        .withColumn("part", F.expr("explode(sequence(0L, parts - 1))"))
        .select(
            F.xxhash64("segment", "low", "part").alias("cell"),
            "high",
            "code",
            "bound",
            F.get(high_bits, "segment").alias("high_bits"),
            (radius - F.bit_count("detour")).alias("flips"),
        )
        .filter("flips <= high_bits")
    )


def _merge_top_k(queries: DataFrame, matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("code").orderBy(F.asc_nulls_last("match"))
    return (
        queries.select("code", F.explode_outer("best").alias("match"))
        .union(matches.select("code", F.struct("distance", "id")))
        .withColumn("rank", F.dense_rank().over(rank_window))
        .filter(F.col("rank") <= k)
        .groupBy("code")
        .agg(F.sort_array(F.collect_set("match")).alias("best"))
    )


def _probe_cells(batches: tasks.Batches, k: int) -> Iterator[tuple]:
    for cell_batches in tasks.iter_groups(batches, "cell"):
        entries, cell_index = [], None
        for batch in cell_batches:
            n_entries = batch["flips"].null_count
            if n_entries:
                entries.append(batch[:n_entries])
            if n_entries < len(batch):
                cell_index = cell_index or _CellIndex(pa.concat_batches(entries))
                yield from cell_index.answer(batch[n_entries:], k)


class _CellIndex:
    """In-memory index of one cell's items, keyed by the high bits of their segment."""

    def __init__(self, entries: pa.RecordBatch):
        entries = entries.sort_by("high")
        self.keys = entries["high"].to_numpy()
        self.ids = entries["id"].to_numpy()
        self.codes = _codes_to_matrix(entries["code"])

    def answer(self, probes: pa.RecordBatch, k: int) -> Iterator[tuple]:
        """Yield each probe's top ``k`` candidates whose full distance is within its bound."""
        batch_size = max(1, _PAIRS_PER_BATCH // len(self.keys))
        group_starts = arrays.find_run_starts(
            probes["flips"].to_numpy(), probes["high_bits"].to_numpy()
        )
        for start, end in pairwise(
            [*np.union1d(group_starts, range(0, len(probes), batch_size)), len(probes)]
        ):
            batch = probes[start:end]
            probe_idx, item_idx = self._candidates(
                batch["high"].to_numpy(),
                batch["high_bits"][0].as_py(),
                batch["flips"][0].as_py(),
            )
            differences = (
                _codes_to_matrix(batch["code"])[probe_idx] ^ self.codes[item_idx]
            )
            distance = np.bitwise_count(differences).sum(axis=1, dtype=np.int32)
            matches = np.flatnonzero(distance <= batch["bound"].to_numpy()[probe_idx])
            matches = matches[
                np.lexsort(
                    (self.ids[item_idx[matches]], distance[matches], probe_idx[matches])
                )
            ]
            top_k = matches[
                arrays.concat_ranges(0, arrays.runs(probe_idx[matches])[1]) < k
            ]
            yield batch["code"].take(probe_idx[top_k]), distance[top_k], self.ids[
                item_idx[top_k]
            ]

    def _candidates(
        self, keys: np.ndarray, width: int, flips: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of the (key, item) pairs that differ in exactly ``flips`` bits."""
        if math.comb(width, flips) > len(self.keys):
            return np.nonzero(np.bitwise_count(keys[:, None] ^ self.keys) == flips)
        masks = _build_flip_masks(width, flips)
        lookup_keys = (keys[:, None] ^ masks).ravel()
        starts = np.searchsorted(self.keys, lookup_keys)
        counts = np.searchsorted(self.keys, lookup_keys, side="right") - starts
        return np.repeat(
            np.arange(len(lookup_keys)) // len(masks), counts
        ), arrays.concat_ranges(starts, counts)


def _codes_to_matrix(codes: pa.Array) -> np.ndarray:
    return codes.flatten().to_numpy().view(np.uint64).reshape(len(codes), -1)


@cache
def _build_flip_masks(width: int, flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``flips`` bits set."""
    single_bits = [1 << bit for bit in range(width)]
    return np.fromiter(map(sum, combinations(single_bits, flips)), np.int64)
