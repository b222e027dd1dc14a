"""Exact Jaccard similarity join on word shingles, using blocked sparse matrix multiplication.

Given the document-shingle matrix ``A`` (see ``incidence``), ``A @ A.T`` contains all pairwise
overlaps. Similar rows are grouped into blocks of bounded size, and each task multiplies one pair of
blocks (a tile) at a time. Set sizes are used for pruning at every level. At threshold ``t``, a
match requires an overlap of at least ``t / (1 + t)`` times the sum of the two set sizes. Rows with
too few shared shingles are therefore filtered out, a tile is built only if its blocks share a
column early enough to reach that overlap, and it includes only the rows with such a column.

Each input row is evaluated on its own text, whether its id is null, duplicated or unique. A text
that is null or has no words has an empty shingle set and matches nothing. Empty input produces an
empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargorisk.llm import arrays, documents, incidence, tasks
from cargorisk.llm.documents import DOC_KEY, NULL_ID_SENTINEL, materialize
from cargorisk.llm.incidence import ROW_KEY
from cargorisk.operators.components import connected_components

_NODE_TYPE = "struct<fingerprint: bigint, size: int>"
_NUM_ANCHORS = 8
_ENTRIES_PER_ROW = 512
_CELLS_PER_BATCH = 2**20
_DENSITY_THRESHOLD = 1 / 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match if their Jaccard similarity is at least ``min_percent``.

    ``rows_per_block`` and ``entries_per_task`` control task size and do not affect results. A tile
    contains at most about two blocks, regardless of group size.
    """

    shingle_words: int = 5
    min_percent: int = 80
    rows_per_block: int = 1024
    entries_per_task: int = 2_000_000


def find_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) per row."""
    return _assign_representatives(docs, similarity).select(
        documents.original_id(),
        F.col("size").cast("bigint").alias("n_shingles"),
        F.nullif(F.col("keeper.row_id"), F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the minimum id per component, plus all rows without words."""
    representatives = (
        _assign_representatives(docs, similarity)
        .filter("row_id = keeper.row_id AND row_hash = keeper.row_hash")
        .groupBy(*DOC_KEY)
        .agg(F.expr("IF(max(size) = 0, count(*), 1) AS wanted"))
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    return (
        documents.join_results(docs, materialize(representatives))
        .filter("wanted IS NOT NULL")
        .withColumn("repeat", row_number)
        .filter("repeat <= wanted")
        .select("doc.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has ``left_set``, ``right_set`` and ``jaccard``; the second has ``doc_id``
    and ``set``. Exact duplicates share a set, but a near-duplicate group produces a row per pair.
    """
    doc_sets, entries = incidence.build_matrix(
        docs, similarity.shingle_words, similarity.entries_per_task
    )
    rows = materialize(_select_candidate_rows(entries, similarity)).withColumn(
        "settled", F.lit(False)
    )
    pairs = tasks.map_batches(
        _tiles(rows, similarity),
        partial(_emit_edges, percent=similarity.min_percent),
        f"left_set {_NODE_TYPE}, right_set {_NODE_TYPE}, jaccard double",
    )
    return pairs, doc_sets.select(
        documents.original_id(), F.struct(*ROW_KEY).alias("set")
    )


def count_similar_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``n_links`` (the number of other matching rows) per row.

    Matches are counted within each tile without emitting the pairs. Unlike ``find_components``,
    however, this must multiply every tile of a near-duplicate group.
    """
    doc_sets, entries = incidence.build_matrix(
        docs, similarity.shingle_words, similarity.entries_per_task
    )
    doc_sets = doc_sets.withColumn("node", F.struct(*ROW_KEY))
    doc_counts = materialize(doc_sets.filter("size > 0").groupBy("node").count())
    rows = _select_candidate_rows(entries, similarity).join(doc_counts, "node")
    rows = rows.withColumns(
        {"node": F.struct("node", "count"), "settled": F.lit(False)}
    )
    cross_set_counts = tasks.map_batches(
        _tiles(materialize(rows), similarity),
        partial(_count_edges, percent=similarity.min_percent),
        f"node {_NODE_TYPE}, links bigint",
    )
    match_counts = cross_set_counts.union(doc_counts.selectExpr("node", "count - 1"))
    totals = materialize(
        match_counts.groupBy("node").agg(F.sum("links").alias("links"))
    )
    return doc_sets.join(totals, "node", "left").select(
        documents.original_id(), F.expr("coalesce(links, 0) AS n_links")
    )


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``DOC_KEY``, ``size`` and ``keeper`` (the key of the component's first row) per row.

    To avoid quadratic cost on a large near-duplicate group, diagonal tiles are processed first and
    merge most of the group into one component. Tiles within that component can then be skipped.
    """
    doc_sets, entries = incidence.build_matrix(
        docs, similarity.shingle_words, similarity.entries_per_task
    )
    rows = materialize(
        _cluster_within_blocks(
            materialize(_select_candidate_rows(entries, similarity)), similarity
        )
    )
    relabel_columns = {
        "node": F.col("label"),
        "anchor": F.expr("IF(settled, xxhash64(label), anchor)"),
    }
    edges = tasks.map_batches(
        _tiles(rows.withColumns(relabel_columns), similarity),
        partial(_emit_spanning_edges, percent=similarity.min_percent),
        f"src {_NODE_TYPE}, dst {_NODE_TYPE}",
    )
    label_components = connected_components(edges).withColumnRenamed("node", "label")
    set_components = rows.join(label_components, "label", "left").select(
        "node.*", F.coalesce("component", "label").alias("component")
    )
    doc_components = materialize(
        doc_sets.join(set_components, ROW_KEY, "left").select(
            *DOC_KEY,
            "size",
            F.coalesce("component", F.struct(*ROW_KEY)).alias("component"),
        )
    )
    sort_key = F.struct(
        (F.col("row_id") == NULL_ID_SENTINEL).alias("unnamed"), *DOC_KEY
    )
    min_keys = materialize(
        doc_components.filter("size > 0")
        .groupBy("component")
        .agg(F.min(sort_key).alias("keeper"))
    )
    return doc_components.join(min_keys, "component", "left").select(
        *DOC_KEY, "size", F.coalesce("keeper", sort_key).alias("keeper")
    )


def _select_candidate_rows(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows with enough shared shingles to match, along with their ``entries``.

    With columns ordered by ascending frequency, ``rest`` is an upper bound on the overlap of two
    rows whose first shared column is the current one. ``prefix`` lists the columns where that bound
    meets the threshold. ``anchors`` are the row's first columns in weighted MinHash order. Similar
    rows usually share the first of these, so it serves as the blocking key, ``anchor``. The
    ``typical`` score increases with the number of rows that share the row's columns.
    """
    frequency_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.desc("holders"), F.desc("column")
    )
    in_prefix = f"100 * rest >= {similarity.min_percent}L * size"
    minhash_expr = (
        f"-ln((shiftrightunsigned(xxhash64(column), 12) + 1) / {2**52}L) / weight"
    )
    return (
        entries.withColumn("rest", F.sum("weight").over(frequency_window))
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("collect_list(struct(column, weight)) AS entries"),
            F.expr(
                f"collect_list(IF({in_prefix}, struct(column, rest), NULL)) AS prefix"
            ),
            F.expr(
                f"sort_array(collect_list(struct({minhash_expr}, column))).column AS anchors"
            ),
            F.expr("sum(weight * bigint(1000 * ln(holders))) / size AS typical"),
        )
        .filter("size(prefix) > 0")
        .withColumn("anchors", F.slice("anchors", 1, _NUM_ANCHORS))
        .withColumns({"node": F.struct(*ROW_KEY), "anchor": F.get("anchors", 0)})
    )


def _sliced(rows: DataFrame, by: list[str], similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition each group into ``slices`` blocks, counting long rows as multiple rows."""
    weighted_count = F.sum(F.greatest(F.size("entries") / _ENTRIES_PER_ROW, F.lit(1)))
    num_slices = F.ceil(weighted_count / similarity.rows_per_block).alias("slices")
    slice_counts = materialize(rows.groupBy(*by).agg(num_slices))
    slice_id = F.pmod(F.xxhash64("node", "entries"), "slices")
    return rows.join(slice_counts, by).withColumn("slice", slice_id)


def _cluster_within_blocks(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Multiply each block by itself and assign the same ``label`` to connected rows.

    A pivot row is replicated to every block of an anchor: the row with the highest ``typical``
    score among those listing that anchor in ``anchors``. A near-duplicate group therefore shares
    one pivot even if it spans several anchors. Rows connected to their pivot are marked
    ``settled``, since they are known to belong to its component.
    """
    columns = ["node", "size", "entries", "prefix", "anchor", "slice"]
    block_rows = _sliced(rows, ["anchor"], similarity)
    pivot_keys = (
        rows.select(F.explode("anchors").alias("anchor"), "typical", "node")
        .groupBy("anchor")
        .agg(F.expr("max(struct(typical, node)).node AS node"))
        .join(block_rows.select("anchor", "slice").distinct(), "anchor")
    )
    pivot_rows = rows.drop("anchor").join(pivot_keys, "node")
    blocks = (
        block_rows.selectExpr(*columns, "true AS at_home")
        .union(pivot_rows.selectExpr(*columns, "false"))
        .withColumn("block", F.xxhash64("anchor", "slice"))
        .drop("slice")
        .repartition("block")
        .sortWithinPartitions("block", "at_home", "node")
    )
    return tasks.map_batches(
        blocks,
        partial(_label_blocks, percent=similarity.min_percent),
        f"""node {_NODE_TYPE}, size int, entries array<struct<column: bigint, weight: int>>,
        prefix array<struct<column: bigint, rest: bigint>>, anchor bigint,
        label {_NODE_TYPE}, settled boolean""",
    )


def _tiles(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the rows of every candidate tile. ``side`` is -1 or 1, or 0 for diagonal tiles."""
    rows = materialize(
        _sliced(rows, ["anchor", "settled"], similarity).select(
            F.expr("struct(anchor, settled, slice) AS block"),
            "node",
            "size",
            "entries",
            "prefix",
        )
    )
    prefix_index = (
        rows.select("block", "size", F.inline("prefix"))
        .groupBy("column", "block")
        .agg(F.max("rest").alias("rest"), F.min("size").alias("size"))
    )
    percent = similarity.min_percent
    block_pairs = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b"), "column")
        .filter(
            f"{100 + percent} * least(a.rest, b.rest) >= {percent} * (bigint(a.size) + b.size)"
        )
        .filter(
            "NOT (a.block.settled AND b.block.settled AND a.block.anchor = b.block.anchor)"
        )
        .groupBy("a.block", F.col("b.block").alias("partner"))
        .agg(F.collect_list("column").alias("columns"))
    )
    return (
        rows.join(block_pairs, "block")
        .filter("arrays_overlap(prefix.column, columns)")
        .selectExpr(
            "xxhash64(least(block, partner), greatest(block, partner)) AS tile",
            "CASE WHEN block < partner THEN -1 WHEN block > partner THEN 1 ELSE 0 END AS side",
            "node",
            "size",
            "entries",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def _label_blocks(batches: tasks.Batches, percent: int) -> Iterator[tuple]:
    for block_batches in tasks.iter_groups(batches, "block"):
        block = pa.concat_batches(list(block_batches))
        left, right, _ = _find_tile_edges(block, np.zeros(len(block)), percent)
        member_indices = np.flatnonzero(block["at_home"])
        roots = _find_component_roots(len(block), left, right)[member_indices]
        members = block.drop_columns(["block", "at_home"]).take(member_indices)
        yield *members.columns, block["node"].take(roots), roots == 0


def _emit_spanning_edges(batches: tasks.Batches, percent: int) -> Iterator[tuple]:
    """Yield a spanning forest of each tile's similarity graph, with at most one edge per row."""
    for tile_batches in tasks.iter_groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        left, right, _ = _find_tile_edges(tile, tile["side"].to_numpy(), percent)
        roots = _find_component_roots(len(tile), left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(tile)))
        yield tile["node"].take(non_roots), tile["node"].take(roots[non_roots])


def _emit_edges(batches: tasks.Batches, percent: int) -> Iterator[tuple]:
    for tile_batches in tasks.iter_groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        left, right, jaccard = _find_tile_edges(tile, tile["side"].to_numpy(), percent)
        yield tile["node"].take(left), tile["node"].take(right), jaccard


def _count_edges(batches: tasks.Batches, percent: int) -> Iterator[tuple]:
    """For each row in a tile, count the documents whose shingle sets match it within that tile."""
    for tile_batches in tasks.iter_groups(batches, "tile"):
        tile = pa.concat_batches(list(tile_batches))
        left, right, _ = _find_tile_edges(tile, tile["side"].to_numpy(), percent)
        nodes, doc_counts = tile["node"].flatten()
        src = np.concatenate((left, right))
        dst = np.concatenate((right, left))
        yield nodes, np.bincount(src, doc_counts.to_numpy()[dst], len(tile)).astype(
            np.int64
        )


def _find_tile_edges(
    tile: pa.RecordBatch, side: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices and Jaccard similarity of each matching pair in a tile."""
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    overlap = compute_overlaps(tile["entries"].take(left), tile["entries"].take(right))
    sizes = tile["size"].to_numpy().astype(np.int64)
    union = sizes[left, None] + sizes[right] - overlap
    unique_pair_mask = (side[left, None] != 0) | (left[:, None] < right)
    i, j = np.nonzero((100 * overlap >= percent * union) & unique_pair_mask)
    return left[i], right[j], overlap[i, j] / union[i, j]


def compute_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise overlaps between two blocks, accumulating by column.

    Each sparse column adds its weight to every pair of rows that share it. Dense columns are
    multiplied in batches, as dense panels.
    """
    a, b = _CscBlock(left), _CscBlock(right)
    _, cols_a, cols_b = np.intersect1d(
        a.names, b.names, assume_unique=True, return_indices=True
    )
    overlap = np.zeros((len(left), len(right)))
    pair_counts = a.counts[cols_a] * b.counts[cols_b]
    is_dense = pair_counts > _DENSITY_THRESHOLD * overlap.size

    dense = np.flatnonzero(is_dense)
    step = max(1, _CELLS_PER_BATCH // max(*overlap.shape, 1))
    for start in range(0, len(dense), step):
        batch_a = cols_a[dense[start : start + step]]
        batch_b = cols_b[dense[start : start + step]]
        overlap += (a.panel(batch_a) * a.weights[batch_a]) @ b.panel(batch_b).T

    sparse = np.flatnonzero(~is_dense)
    for batch in np.split(
        sparse,
        arrays.find_run_starts(np.cumsum(pair_counts[sparse]) // _CELLS_PER_BATCH),
    )[1:]:
        right_cols = np.repeat(cols_b[batch], a.counts[cols_a[batch]])
        left_rows = np.repeat(a.rows_of(cols_a[batch]), b.counts[right_cols])
        flat_indices = left_rows * len(right) + b.rows_of(right_cols)
        np.add.at(
            overlap.reshape(-1),
            flat_indices,
            np.repeat(b.weights[right_cols], b.counts[right_cols]),
        )
    return overlap


class _CscBlock:
    """A block in compressed sparse column (CSC) format."""

    def __init__(self, rows: pa.ListArray):
        columns, weights = (field.to_numpy() for field in rows.flatten().flatten())
        order = np.argsort(columns)
        self._height = len(rows)
        self._rows = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())[
            order
        ]
        self._starts, self.counts = arrays.runs(columns[order])
        self.names = columns[order[self._starts]]
        self.weights = weights[order[self._starts]].astype(float)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[
            arrays.concat_ranges(self._starts[columns], self.counts[columns])
        ]

    def panel(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self._height, len(columns)))
        panel[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return panel


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
