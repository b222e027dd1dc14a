"""Find and remove long repeated byte strings using a distributed enhanced suffix array.

A suffix's window is its first ``min_bytes`` bytes. Only suffixes with identical windows can share a
relevant LCP interval, so the array can be split into partitions that are sorted and scanned
independently.

1. Each window is bucketed by its minimizer, the half-window substring with the smallest hash.
   Identical windows get the same bucket, and about ``min_bytes / 4`` adjacent windows share a row.
2. A bucket is scanned only if it has multiple rows with different left contexts. Otherwise its
   repeats extend to the left and are found from an earlier bucket. A long repeat is therefore
   shuffled once rather than in fragments.
3. The suffixes of the selected buckets are sorted, and the stack scan in ``suffix_array`` yields
   the maximal repeats with all their occurrences.
4. A bucket that is too large for one task is scanned in slices. The digests of each slice's
   distinct windows are then shuffled again to find cross-slice duplicates, and repeats that extend
   past a sliced bucket are resumed in the following bucket.

Text is processed as UTF-8 bytes, null is treated as empty, and matches never cross document
boundaries. Every row counts as a document, even with a null or duplicate id, so the text of a
duplicate row counts as repeated. Empty input produces an empty result, and other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from cargorisk.llm import arrays, documents, tasks
from cargorisk.llm.documents import (
    DOC_KEY,
    utf8_bytes,
    select_with_key,
    let,
    materialize,
)
from cargorisk.llm.suffix_array import NO_BYTE, EnhancedSuffixArray

_OCCURRENCE_SCHEMA = "row_id bigint, row_hash bigint, start int, length int, repeat binary, maximal boolean"
_UNMATCHED_WINDOW_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u8"),
        ("row_id", "i8"),
        ("row_hash", "i8"),
        ("start", "i4"),
    ]
)
_ALREADY_MATCHED = -1

_POSITION_BITS = 20
_SLICES_PER_PARTITION = 16


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for finding repeats of at least ``min_bytes`` bytes.

    Suffixes are compared on their first ``depth`` bytes, and each task sorts about
    ``windows_per_slice`` of them at a time. Neither setting affects which bytes count as repeated.
    """

    min_bytes: int = 400
    depth: int = 4096
    windows_per_slice: int = 50_000

    def __post_init__(self):
        if not 1 <= self.min_bytes <= self.depth <= 2 ** (_POSITION_BITS - 1):
            raise ValueError(
                f"Expected 1 <= min_bytes <= depth <= {2 ** (_POSITION_BITS - 1)}"
            )

    @property
    def stride(self) -> int:
        """The spacing of the offsets at which repeats longer than ``depth`` are resumed."""
        return self.depth - self.min_bytes + 1


class _Run(NamedTuple):
    first: int
    windows: int
    slice: int | None
    sliced: bool

    @property
    def last(self) -> int:
        return self.first + self.windows - 1


def find_maximal_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return each maximal repeat occurrence: ``repeat`` digest, ``length``, ``doc_id``, ``start``.

    Repeats longer than ``depth`` are truncated to their first ``depth`` bytes. A repeat frequent
    enough to be scanned in slices is reported only from the slices in which it is maximal. Periodic
    text produces a quadratic number of occurrences. ``remove_repeats`` has neither this cost nor
    these limitations.
    """
    return (
        _scan_for_repeats(docs, search, nested=True)
        .filter("maximal")
        .select(
            F.expr("lower(hex(repeat)) AS repeat"),
            "length",
            documents.original_id(),
            "start",
        )
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove all occurrences of every repeat.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the remaining bytes
    (``kept``) per row. A span may start or end inside a multi-byte character.
    """
    scan_results = materialize(_scan_for_repeats(docs, search, nested=False))
    local_matches = scan_results.filter("lane IS NULL").select(
        *DOC_KEY, "start", "length"
    )
    ranges = local_matches.union(
        _match_across_slices(scan_results.filter("lane IS NOT NULL"), search)
    )
    ranges = ranges.selectExpr(*DOC_KEY, "start", "start + length AS end")
    spans = documents.merge_spans(ranges.distinct())

    def remove_spans(text: Column) -> Column:
        segments = documents.map_span_gaps(
            F.length(text), lambda pos, n: F.substr(text, pos, n)
        )
        return F.concat_ws("", segments.cast("array<string>")).cast("binary")

    return documents.join_results(
        docs.select("doc_id", "text"), materialize(spans)
    ).select(
        "doc.doc_id",
        F.length(utf8_bytes("doc.text")).cast("bigint").alias("n_bytes"),
        F.expr("coalesce(covered, 0) AS n_removed"),
        F.expr("coalesce(spans, array()) AS spans"),
        let(utf8_bytes("doc.text"), remove_spans).alias("kept"),
    )


def _scan_for_repeats(
    docs: DataFrame, search: RepeatSearchConfig, nested: bool
) -> DataFrame:
    """Return repeat occurrences and sliced buckets' digests (``loose_ends``, keyed by ``lane``)."""
    texts = select_with_key(docs, utf8_bytes().alias("text")).filter(
        F.length("text") >= search.min_bytes
    )
    runs = materialize(
        tasks.map_batches(
            texts,
            partial(_assign_buckets, search=search),
            """row_id bigint, row_hash bigint, first int, windows int, bucket bigint,
            previous bigint, minimizers int, context bigint, opens boolean""",
        )
    )
    buckets = materialize(_find_repeated_buckets(runs, search))
    lanes = None
    if not nested:
        num_slices = buckets.filter("slices > 1").agg(F.sum("slices")).first()[0] or 0
        lanes = tasks.task_count(docs.sparkSession, num_slices, _SLICES_PER_PARTITION)
        buckets = _mark_sliced_buckets_and_successors(buckets)
    excerpts = tasks.map_batches(
        texts.join(materialize(_collect_runs_per_document(runs, buckets)), DOC_KEY),
        partial(_extract_excerpts, search=search, nested=nested),
        """row_id bigint, row_hash bigint, first int, windows int, slice bigint, sliced boolean,
        behind_sliced boolean, before int, text binary""",
    )
    return tasks.map_batches(
        excerpts.repartition("slice").sortWithinPartitions("slice"),
        partial(_scan_slices, search=search, lanes=lanes),
        f"{_OCCURRENCE_SCHEMA}, lane int, loose_ends binary",
    )


def _find_repeated_buckets(runs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return repeated buckets with a scan flag (``needed``) and a slice count (``slices``)."""
    # Even a single-window run is shuffled with all its text, so weight it as a full-length run.
    weight_expr = f"greatest(windows, {search.min_bytes // 2})"
    return (
        runs.groupBy("bucket")
        .agg(
            F.expr("sum(minimizers) > 1 AS repeated"),
            F.expr("max(opens) OR min(context) < max(context) AS needed"),
            F.expr(f"ceil(sum({weight_expr}) / {search.windows_per_slice}) AS slices"),
            F.min("previous").alias("previous"),
        )
        .filter("repeated")
    )


def _mark_sliced_buckets_and_successors(buckets: DataFrame) -> DataFrame:
    """Mark sliced buckets and their successors in the text as ``needed``.

    All rows of a bucket that is not yet marked share a left context, and therefore a predecessor.
    """
    sliced_buckets = buckets.filter("slices > 1").selectExpr(
        "bucket AS previous", "true AS behind_sliced"
    )
    needs_scan = F.expr("needed OR slices > 1 OR behind_sliced IS TRUE")
    return buckets.join(sliced_buckets, "previous", "left").withColumn(
        "needed", needs_scan
    )


def _collect_runs_per_document(runs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Collect each document's candidate ``runs`` in order, assigning a ``slice`` to those to scan."""
    slice_id = "xxhash64(bucket, pmod(xxhash64(row_hash, first), slices))"
    run_expr = f"struct(first, windows, IF(needed, {slice_id}, NULL) AS slice, slices > 1 AS sliced)"
    return (
        runs.join(buckets, "bucket")
        .groupBy(*DOC_KEY)
        .agg(F.expr(f"sort_array(collect_set({run_expr})) AS runs"))
    )


def _match_across_slices(
    packed_digests: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    return tasks.map_batches(
        packed_digests.select("lane", "loose_ends")
        .repartition("lane")
        .sortWithinPartitions("lane"),
        partial(_find_cross_slice_duplicates, search=search),
        "row_id bigint, row_hash bigint, start int, length int",
    )


def _assign_buckets(
    batches: tasks.Batches, search: RepeatSearchConfig
) -> Iterator[tuple]:
    def iter_chunk_runs() -> Iterator[tuple]:
        step = 2**_POSITION_BITS - search.min_bytes
        for doc in tasks.iter_records(batches):
            text = np.frombuffer(doc.text, np.uint8)
            for offset in range(0, len(text) - search.min_bytes + 1, step):
                runs = _compute_minimizer_runs(
                    text[offset : offset + step + search.min_bytes - 1], offset, search
                )
                yield np.full(len(runs[0]), doc.row_id), np.full(
                    len(runs[0]), doc.row_hash
                ), *runs

    for batch in tasks.batch_by_weight(
        iter_chunk_runs(), lambda columns: len(columns[0]), 2**14
    ):
        yield tuple(map(np.concatenate, zip(*batch)))


def _compute_minimizer_runs(
    text: np.ndarray, offset: int, search: RepeatSearchConfig
) -> tuple[np.ndarray, ...]:
    """Compute runs of consecutive windows that share a minimizer bucket.

    ``context`` hashes the bytes preceding the minimizer, starting one byte before the first window
    that could contain it. The ``opens`` output forces a scan of the bucket when a repeat may start
    or resume in the run regardless of context.
    """
    kmer_size = (search.min_bytes + 1) // 2
    kmers_per_window = search.min_bytes - kmer_size + 1
    hashes = arrays.SubstringHashes(text)
    kmer_hashes = hashes.windows(kmer_size)

    # Compute the sliding-window minimum by doubling, with the position packed into the low bits.
    minima = (kmer_hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(kmer_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, kmers_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = arrays.find_run_starts(minima)
    minimizer_pos = (minima[starts] % 2**_POSITION_BITS).astype(int)

    # Periodic text repeats the same minimizer, so merge consecutive occurrences into a single run.
    run_indices, minimizer_counts = arrays.runs(
        kmer_hashes[minimizer_pos], starts // search.stride
    )
    starts = starts[run_indices]
    minimizer_pos = minimizer_pos[run_indices]
    window_counts = np.concatenate((starts[1:], [len(minima)])) - starts
    starts = starts + offset
    context = hashes.between(
        np.maximum(minimizer_pos - kmers_per_window, 0), minimizer_pos
    )
    force_scan = (minimizer_counts > 1) | (-starts % search.stride < window_counts)
    force_scan[0] = True
    bucket = kmer_hashes[minimizer_pos].view(int)
    return (
        starts,
        window_counts,
        bucket,
        np.roll(bucket, 1),
        minimizer_counts,
        context.view(int),
        force_scan,
    )


def _extract_excerpts(
    batches: tasks.Batches, search: RepeatSearchConfig, nested: bool
) -> Iterator[tuple]:
    """Extract the suffix text of each run to scan, stopping where a window is known to be unique."""

    def iter_excerpts(doc) -> Iterator[tuple]:
        runs = [_Run(**run) for run in doc.runs]
        sliced_run_ends = {run.last for run in runs if run.sliced}
        next_start = max_end = None
        for run in reversed(runs):
            if next_start != run.last + 1:
                max_end = run.last + search.min_bytes
            next_start = run.first
            if run.slice is not None:
                depth = search.min_bytes if run.sliced and not nested else search.depth
                prev_byte = doc.text[run.first - 1] if run.first else NO_BYTE
                text = doc.text[run.first : min(max_end, run.last + depth)]
                yield doc.row_id, doc.row_hash, *run, run.first - 1 in sliced_run_ends, prev_byte, text

    return tasks.rows_to_columns(
        chain.from_iterable(map(iter_excerpts, tasks.iter_records(batches)))
    )


def _scan_slices(
    batches: tasks.Batches, search: RepeatSearchConfig, lanes: int | None
) -> Iterator[tuple]:
    """Scan slices in batches. If ``lanes`` is None, emit nested repeats and no window digests."""

    def count_windows(excerpts: list) -> int:
        return sum(excerpt.windows for excerpt in excerpts)

    slices = (
        list(rows)
        for _, rows in groupby(tasks.iter_records(batches), attrgetter("slice"))
    )
    for batch in tasks.batch_by_weight(slices, count_windows, search.windows_per_slice):
        suffixes = _SuffixGroups(list(chain.from_iterable(batch)), search)
        occurrences = suffixes.occurrences(nested=lanes is None)
        yield *occurrences, *[[None] * len(occurrences[0])] * 2
        if lanes:
            partition_ids, packed_digests = suffixes.loose_ends(lanes)
            yield *[[None] * len(partition_ids)] * len(
                occurrences
            ), partition_ids, packed_digests


def _find_cross_slice_duplicates(
    batches: tasks.Batches, search: RepeatSearchConfig
) -> Iterator[tuple]:
    """Yield windows that are unique within their slice but also occur in another slice."""
    for group in tasks.iter_groups(batches, "lane"):
        windows = np.concatenate(
            [
                arrays.unpack_chunks(batch["loose_ends"], _UNMATCHED_WINDOW_DTYPE)
                for batch in group
            ]
        )
        windows = windows[np.lexsort((windows["low"], windows["high"]))]
        counts = arrays.runs(windows["high"], windows["low"])[1]
        windows = windows[
            np.repeat(counts > 1, counts) & (windows["start"] != _ALREADY_MATCHED)
        ]
        location_columns = (windows[name].copy() for name in (*DOC_KEY, "start"))
        yield *location_columns, np.full(len(windows), search.min_bytes)


class _SuffixGroups:
    """The suffixes of a batch of excerpts, grouped by identical window."""

    def __init__(self, excerpts: list, search: RepeatSearchConfig):
        self._search = search
        self._texts = [excerpt.text for excerpt in excerpts]
        columns = [np.array(column) for column in list(zip(*excerpts))[:-1]]
        (
            self._row_id,
            self._row_hash,
            starts,
            window_counts,
            _,
            self._sliced,
            follows_sliced,
            prev_bytes,
        ) = columns
        prefixes = [e.text[: e.windows + search.min_bytes - 1] for e in excerpts]
        buffer = np.frombuffer(b"".join(prefixes), np.uint8)
        pos = arrays.concat_ranges(
            arrays.lengths_to_offsets(window_counts + search.min_bytes - 1)[:-1],
            window_counts,
        )
        hashes = arrays.SubstringHashes(buffer).between(pos, pos + search.min_bytes)

        order = np.argsort(hashes)
        self._classes, self._members = arrays.runs(hashes[order])
        self._excerpt = np.repeat(np.arange(len(excerpts)), window_counts)[order]
        self._offset = arrays.concat_ranges(0, window_counts)[order]
        self._start = starts[self._excerpt] + self._offset
        self._before = np.where(
            self._offset > 0, buffer[pos[order] - 1], prev_bytes[self._excerpt]
        )
        resumes_after_sliced = (self._offset == 0) & follows_sliced[self._excerpt]
        self._resumes = resumes_after_sliced | (self._start % search.stride == 0)

    def occurrences(self, nested: bool) -> tuple:
        """Return maximal repeat occurrences, keeping only the longest per suffix unless ``nested``.

        Intervals where a longer repeat resumes are also reported, with ``maximal`` set to false.
        """
        # Skip groups whose suffixes all have the same preceding byte: they are not left-maximal.
        prev_bytes = np.where(self._resumes, NO_BYTE, self._before)
        min_byte, max_byte = (
            op.reduceat(prev_bytes, self._classes) for op in (np.minimum, np.maximum)
        )
        is_candidate = (self._members > 1) & (
            (min_byte < max_byte) | (min_byte == NO_BYTE)
        )
        candidates = np.flatnonzero(np.repeat(is_candidate, self._members))

        interned: dict[bytes, bytes] = {}
        texts = [
            interned.setdefault(text, text)
            for text in self._cut(candidates, self._search.depth)
        ]
        suffix_array = EnhancedSuffixArray(texts, self._before[candidates])
        resume_cumsum = arrays.lengths_to_offsets(
            self._resumes[candidates[suffix_array.order]]
        ).tolist()
        repeats = [
            interval
            for interval in suffix_array.intervals(self._search.min_bytes)
            if interval.left_diverse
            or resume_cumsum[interval.end] > resume_cumsum[interval.first]
        ]
        starts, ends, lengths, is_maximal = np.array(repeats, int).reshape(-1, 4).T
        if nested:
            ranks = arrays.concat_ranges(starts, ends - starts)
            repeat_idx = np.repeat(range(len(starts)), ends - starts)
        else:
            longest_repeat = np.full(len(candidates), -1)
            for i in reversed(range(len(repeats))):
                longest_repeat[repeats[i].first : repeats[i].end] = i
            ranks = np.flatnonzero(longest_repeat >= 0)
            repeat_idx = longest_repeat[ranks]

        suffix_idx = candidates[suffix_array.order[ranks]]
        repeat_idx = repeat_idx.astype(int)
        excerpt_idx = self._excerpt[suffix_idx]
        digests = [
            xxh3_128_digest(texts[suffix_array.order[r.first]][: r.length])
            for r in repeats
        ]
        location_columns = (
            self._row_id[excerpt_idx],
            self._row_hash[excerpt_idx],
            self._start[suffix_idx],
        )
        digest_column = pa.array(digests, pa.binary()).take(repeat_idx)
        return (
            *location_columns,
            lengths[repeat_idx],
            digest_column,
            is_maximal[repeat_idx] > 0,
        )

    def loose_ends(self, lanes: int) -> tuple[np.ndarray, pa.Array]:
        """Pack the distinct window digests of sliced buckets into ``lanes`` hash partitions."""
        is_sliced = self._sliced[self._excerpt[self._classes]]
        suffix_idx = self._classes[is_sliced]
        is_unique = self._members[is_sliced] == 1
        digests = b"".join(
            map(xxh3_128_digest, self._cut(suffix_idx, self._search.min_bytes))
        )
        windows = np.empty(len(suffix_idx), _UNMATCHED_WINDOW_DTYPE)
        windows["high"], windows["low"] = (
            np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        )
        windows["row_id"] = self._row_id[self._excerpt[suffix_idx]]
        windows["row_hash"] = self._row_hash[self._excerpt[suffix_idx]]
        windows["start"] = np.where(
            is_unique, self._start[suffix_idx], _ALREADY_MATCHED
        )
        partition_ids = (windows["low"] % lanes).astype(np.int32)
        order = np.lexsort((windows["row_hash"], partition_ids))
        starts, lengths = arrays.runs(partition_ids[order])
        return partition_ids[order[starts]], arrays.pack_chunks(windows[order], lengths)

    def _cut(self, suffix_idx: np.ndarray, length: int) -> Iterator[bytes]:
        locations = zip(
            self._excerpt[suffix_idx].tolist(), self._offset[suffix_idx].tolist()
        )
        return (
            self._texts[excerpt_idx][offset : offset + length]
            for excerpt_idx, offset in locations
        )
