"""Byte-level BPE that applies merges across a corpus instead of encoding word by word.

Each task buffers a block of the corpus (tens of megabytes of text) and concatenates its distinct
words as linked lists of tokens. An inverted index maps each mergeable pair to its positions. Merges
are applied in rank order, each at all of its positions at once, and only the two neighbours of a
merged token are reindexed. Words are tokenized independently, so blocks need no shuffle and, for
any block size, the IDs match ``tiktoken`` without special tokens. The two can differ only on
characters so new that just one of their Unicode tables includes them.

Null text is treated as empty and produces no tokens, and null token IDs decode to empty bytes. Rows
are encoded independently, so null document IDs and duplicate rows need no special handling. Empty
input produces an empty result, and other columns are ignored.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cargorisk.llm import arrays, tasks
from cargorisk.llm.documents import text_or_empty

RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by the published 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_TOKEN = -1
_BLOCK_WORDS = 6_000_000
_BLOCK_DISTINCT_BYTES = 2_500_000
_WORDS_PER_BATCH = 100_000


class Tokenizer:
    """A BPE tokenizer in which a token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._size = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens = [b""] * self._size
        for token, rank in ranks.items():
            tokens[rank] = token
        self._spelling = np.frombuffer(b"".join(tokens), np.uint8)
        self._lengths = np.fromiter(map(len, tokens), int)
        self._starts = arrays.lengths_to_offsets(self._lengths)

        merges = [
            (*_find_last_merge(token, ranks), rank)
            for token, rank in ranks.items()
            if token[1:]
        ]
        left, right, self._merged = np.array(
            [*sorted(merges), (self._size, 0, _NO_TOKEN)]
        ).T.copy()
        self._pairs = left * self._size + right

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a ``.tiktoken`` rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        rank_file = Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        lines = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode[K](
        self, texts: Iterable[tuple[K, str]]
    ) -> Iterator[tuple[Sequence[K], pa.Array]]:
        """Encode ``(key, text)`` pairs, yielding batches of keys and token IDs in input order."""
        block = []
        word_index = _WordIndexer()
        block_size = 0
        for key, text in texts:
            words = self._pattern.findall(text)
            block.append(
                (
                    key,
                    np.fromiter(
                        map(word_index.__getitem__, words), np.int32, len(words)
                    ),
                )
            )
            block_size += len(words) + 64
            if block_size > _BLOCK_WORDS or word_index.n_bytes > _BLOCK_DISTINCT_BYTES:
                yield from self._encode_block(block, word_index)
                block = []
                word_index = _WordIndexer()
                block_size = 0
        yield from self._encode_block(block, word_index)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes. Raises ``ValueError`` for an unknown ID."""
        flat_ids = ids.flatten().drop_null()
        if len(flat_ids) < len(ids.flatten()):
            non_null_ids = [
                [token_id for token_id in row or () if token_id is not None]
                for row in ids.to_pylist()
            ]
            ids = pa.array(non_null_ids, ids.type)
        flat_ids = flat_ids.to_numpy()
        if ((flat_ids < 0) | (flat_ids >= self._size)).any() or not self._lengths[
            flat_ids
        ].all():
            raise ValueError("An id is not in the vocabulary")
        lengths = self._lengths[flat_ids]
        row_offsets = arrays.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        decoded_bytes = self._spelling[
            arrays.concat_ranges(self._starts[flat_ids], lengths)
        ]
        return arrays.pack_chunks(
            decoded_bytes, np.diff(arrays.lengths_to_offsets(lengths)[row_offsets])
        )

    def _encode_block(
        self, block: list[tuple], word_index: _WordIndexer
    ) -> Iterator[tuple]:
        word_bytes = np.frombuffer("".join(word_index).encode(), np.uint8)
        word_offsets = arrays.lengths_to_offsets(
            [len(word.encode()) for word in word_index]
        )
        word_index.clear()
        tokens = self._replay(self._byte_ids[word_bytes], word_offsets)
        token_positions = np.flatnonzero(tokens != _NO_TOKEN)
        tokens = tokens[token_positions]
        word_offsets = np.searchsorted(token_positions, word_offsets)
        token_counts = np.diff(word_offsets)
        for batch in tasks.batch_by_weight(
            block, lambda doc: len(doc[1]) + 1, _WORDS_PER_BATCH
        ):
            keys, doc_word_ids = zip(*batch)
            word_ids = np.concatenate(doc_word_ids)
            doc_offsets = arrays.lengths_to_offsets(token_counts[word_ids])[
                arrays.lengths_to_offsets(list(map(len, doc_word_ids)))
            ]
            ids = tokens[
                arrays.concat_ranges(word_offsets[word_ids], token_counts[word_ids])
            ]
            yield keys, pa.ListArray.from_arrays(doc_offsets.astype(np.int32), ids)

    def _replay(self, tokens: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Apply all merges in place, replacing each pair with its merged ID and ``_NO_TOKEN``."""
        next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[word_offsets[1:] - 1] = prev_pos[word_offsets[:-1]] = _NO_TOKEN
        merge_ranks = np.full(len(tokens), _NO_TOKEN, np.int32)
        positions_by_rank: dict[int, list[np.ndarray]] = defaultdict(list)
        rank_heap: list[int] = []

        def index_pairs(left: np.ndarray) -> None:
            """Record the pending merge, if any, between each given position and its successor."""
            merge_ranks[left] = _NO_TOKEN
            left = left[next_pos[left] != _NO_TOKEN]
            pairs = tokens[left].astype(int) * self._size + tokens[next_pos[left]]
            order = np.argsort(pairs)
            pair_indices = np.searchsorted(self._pairs, pairs[order])
            is_mergeable = self._pairs[pair_indices] == pairs[order]
            left = left[order[is_mergeable]]
            merged_ids = self._merged[pair_indices[is_mergeable]]
            merge_ranks[left] = merged_ids
            run_starts = arrays.find_run_starts(merged_ids)
            run_bounds = pairwise([*run_starts.tolist(), len(left)])
            for rank, (run_start, run_end) in zip(
                merged_ids[run_starts].tolist(), run_bounds
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank[rank].append(left[run_start:run_end])

        for start in range(0, len(tokens), 2**18):
            index_pairs(
                np.arange(start, min(start + 2**18, len(tokens)), dtype=np.int32)
            )
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left = np.concatenate(positions_by_rank.pop(rank))
            left = np.sort(left[merge_ranks[left] == rank])
            if not len(left):
                continue
            overlapping = next_pos[left[:-1]] == left[1:]
            if overlapping.any():
                # In a run of identical tokens like "aaaaa", merge every other pair from the left.
                run_lengths = arrays.runs(arrays.lengths_to_offsets(~overlapping))[1]
                left = left[arrays.concat_ranges(0, run_lengths) % 2 == 0]
            right = next_pos[left]
            tokens[left], tokens[right], merge_ranks[right] = rank, _NO_TOKEN, _NO_TOKEN
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors[successors != _NO_TOKEN]] = left[
                successors != _NO_TOKEN
            ]
            predecessors = prev_pos[left]
            predecessors[1:][predecessors[1:] == left[:-1]] = _NO_TOKEN
            index_pairs(np.concatenate((predecessors[predecessors != _NO_TOKEN], left)))
        return tokens


class _WordIndexer(dict):
    """Assigns each word a sequential ID on first lookup."""

    n_bytes = 0

    def __missing__(self, word: str) -> int:
        self.n_bytes += len(word.encode())
        return self.setdefault(word, len(self))


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two IDs left after applying earlier merges. No other pair can form ``token``."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        rank, pos = min(
            zip((ranks.get(a + b, token_rank) for a, b in pairwise(parts)), count())
        )
        if rank >= token_rank:
            raise ValueError(
                f"The ranks are no order of merges: nothing leads to {token!r}"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and optionally ``decoded`` bytes."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_texts(batches: tasks.Batches) -> Iterator[tuple]:
        for doc_ids, ids in broadcast_tokenizer.value.encode(
            tasks.iter_records(batches)
        ):
            yield (
                (doc_ids, ids, broadcast_tokenizer.value.decode(ids))
                if with_decoded
                else (doc_ids, ids)
            )

    schema = "doc_id bigint, token_ids array<int>" + ", decoded binary" * with_decoded
    return tasks.map_batches(
        docs.select("doc_id", text_or_empty().alias("text")), encode_texts, schema
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes."""
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_ids(batches: tasks.Batches) -> Iterator[tuple]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=64):
                yield chunk["doc_id"], broadcast_tokenizer.value.decode(
                    chunk["token_ids"]
                )

    tokens_df = encoded.select("doc_id", "token_ids")
    return tasks.map_batches(tokens_df, decode_ids, "doc_id bigint, decoded binary")
