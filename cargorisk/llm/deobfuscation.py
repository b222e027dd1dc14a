"""Deobfuscate text with a noisy-channel model.

The channel models three kinds of obfuscation: look-alike substitution ("1d10t"), inserted
separators ("i d i o t") and repeated letters ("idiooot"). Each observed character adds a few arcs
to a lattice: keep it, replace it with a letter, or delete it. The Viterbi algorithm finds the most
likely path under the channel model and a character n-gram model of the corpus.

A span with no sign of obfuscation has a single path and needs no decoding. The remaining spans in
a batch are decoded together with vectorized operations. Costs are negative natural logarithms.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargorisk.llm import arrays, tasks
from cargorisk.llm.documents import text_or_empty

# Maps each leetspeak symbol to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
GAP_MARKS = ".-_*"

_SUBSTITUTION_COST = 2.0
_LITERAL_SYMBOL_COST = 5.0
_REPEATED_LITERAL_COST = 1.0
_ELONGATION_COST = 1.5
_DOUBLED_LETTER_COST = 6.0
_SPELLED_OUT_COST = 1.0
_SPLIT_WORD_COST = 4.0

# Model alphabet: 0 for non-letters, a to z ignoring accents, and five buckets for all other
# letters. This fixes the model size at 32 ** 4 entries regardless of the corpus.
_ALPHABET_SIZE = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)

_OTHER, _SPACE, _MARK, _LOOK_ALIKE, _LETTER = range(5)
_AS_IS, _DROPPED = 0, 3

_CHARS_PER_BATCH = 2**19
_LATTICE_CHARS = 256


class TextBatch:
    """Lower-cased texts packed into one array of code points, delimited and padded by newlines."""

    def __init__(self, chunks: list[tuple[int, str]]):
        text_indices, texts = zip(*chunks)
        self.owners = np.array(text_indices)
        self.starts = (
            arrays.lengths_to_offsets([len(text) + 1 for text in texts]) + _NGRAM_ORDER
        )
        joined = "\n" * _NGRAM_ORDER + "\n".join(texts) + "\n" * _NGRAM_ORDER
        self.chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)

    @classmethod
    def cover(cls, texts: Iterable[str]) -> Iterator[TextBatch]:
        """Group texts into size-limited batches, chunking long texts at whitespace where possible.

        ``owners`` holds the index of each chunk's source text.
        """
        chunks = (
            (i, chunk)
            for i, text in enumerate(texts)
            for chunk in _chunk_text(text.lower())
        )
        return map(
            cls,
            tasks.batch_by_weight(
                chunks, lambda chunk: len(chunk[1]) + 1, _CHARS_PER_BATCH
            ),
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of letters."""
        return arrays.find_true_runs(_build_symbol_table().take(self.chars) > 0)

    def texts(self) -> list[str]:
        """Decode the batch into one string per chunk."""
        joined = self.chars.tobytes().decode("utf-32-le")
        return [
            joined[start : end - 1] for start, end in zip(self.starts, self.starts[1:])
        ]

    def restore(self, model: np.ndarray) -> None:
        """Deobfuscate the batch in place, using a model from ``train_character_model``."""
        positions, is_last, candidates, channel_costs = _build_lattices(
            self.chars, model
        )
        arcs = viterbi(_build_symbol_table()[candidates], channel_costs, is_last, model)
        restored = self.chars.copy()
        restored[positions] = candidates[np.arange(len(arcs)), arcs]
        dropped = positions[arcs == _DROPPED]
        self.chars = np.delete(restored, dropped)
        self.starts = self.starts - np.searchsorted(dropped, self.starts)


def train_character_model(docs: DataFrame) -> np.ndarray:
    """Return the cost of each symbol given the previous three, trained on all text in ``docs``."""
    ngram_counts = (
        tasks.map_batches(
            docs.select(text_or_empty().alias("text")),
            _count_ngrams,
            "gram int, n bigint",
        )
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER)
    counts[ngram_counts["gram"].to_numpy()] = ngram_counts["n"].to_numpy()
    return _compute_smoothed_costs(counts.reshape((_ALPHABET_SIZE,) * _NGRAM_ORDER))


def deobfuscate_texts(texts: list[str], model: np.ndarray) -> list[str]:
    """Return each text lower-cased and deobfuscated."""
    restored = [[] for _ in texts]
    for batch in TextBatch.cover(texts):
        batch.restore(model)
        for text_idx, chunk in zip(batch.owners, batch.texts()):
            restored[text_idx].append(chunk)
    return list(map("".join, restored))


def viterbi(
    symbols: np.ndarray,
    channel_costs: np.ndarray,
    is_last: np.ndarray,
    model: np.ndarray,
) -> np.ndarray:
    """Return the arc on the minimum-cost path at each position of the concatenated lattices.

    ``symbols`` and ``channel_costs`` have one row per position and one column per arc, holding the
    emitted symbol and its cost (infinite for a missing arc). The last column is the deletion arc,
    which emits nothing.
    """
    pos = np.flatnonzero(np.roll(is_last, 1))
    context = np.zeros(len(pos), int)
    path_cost = np.zeros(len(pos))
    backpointer = np.zeros(len(pos), int)
    trellis = []
    while len(pos):
        state, arc = np.nonzero(np.isfinite(channel_costs[pos]))
        pos = pos[state]
        prev_context = context[state]
        emits = arc != _DROPPED
        ngram = prev_context * _ALPHABET_SIZE + symbols[pos, arc]
        path_cost = path_cost[state] + channel_costs[pos, arc] + emits * model[ngram]
        context = (
            np.where(
                emits,
                ngram % _NUM_CONTEXTS * (ngram % _ALPHABET_SIZE > 0),
                prev_context,
            )
            * ~is_last[pos]
        )

        node = pos * _NUM_CONTEXTS + context
        order = np.lexsort((path_cost, node))
        best = order[arrays.find_run_starts(node[order])]
        trellis.append(
            (
                pos[best].astype(np.int32),
                arc[best].astype(np.int8),
                backpointer[state[best]],
            )
        )
        backpointer = np.flatnonzero(~is_last[pos[best]]).astype(np.int32)
        pos = pos[best[backpointer]] + 1
        context = context[best[backpointer]]
        path_cost = path_cost[best[backpointer]]

    best_arcs = np.zeros(len(is_last), np.int8)
    path_states = np.zeros(0, int)
    for pos, arc, backpointer in reversed(trellis):
        path_states = np.concatenate((path_states, np.flatnonzero(is_last[pos])))
        best_arcs[pos[path_states]] = arc[path_states]
        path_states = backpointer[path_states]
    return best_arcs


def _build_lattices(chars: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the positions to decode, an end-of-lattice mask, and each arc's character and cost."""
    kind = _kinds().take(chars)
    is_word_char = kind >= _LOOK_ALIKE
    is_interior = np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_letter_gap = (
        ((kind == _SPACE) | (kind == _MARK))
        & np.roll(is_isolated, 1)
        & np.roll(is_isolated, -1)
    )
    is_spelled_out = is_letter_gap & (
        np.roll(is_letter_gap, 2) | np.roll(is_letter_gap, -2)
    )
    is_word_split = (kind == _MARK) & is_interior
    is_repeat = is_word_char & (chars == np.roll(chars, 1))
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    is_exclamation = (chars == ord("!")) & (np.roll(kind, -1) != _LETTER)

    is_flagged = (
        ((kind == _LOOK_ALIKE) & ~is_exclamation)
        | is_spelled_out
        | is_word_split
        | is_elongated
    )
    repeat_pos = np.flatnonzero(is_repeat)
    ngram = sum(
        _build_symbol_table()[chars[repeat_pos - i]].astype(int) * _ALPHABET_SIZE**i
        for i in range(_NGRAM_ORDER)
    )
    is_flagged[repeat_pos[model[ngram] > _DOUBLED_LETTER_COST]] = True

    # Decode each span containing a flagged character together with its trailing separator. Spans
    # without letters, such as numbers, are left unchanged.
    starts, ends = arrays.find_true_runs(is_word_char | is_spelled_out | is_word_split)
    flagged_spans = (
        np.searchsorted(starts, np.flatnonzero(is_flagged), side="right") - 1
    )
    flagged_spans = flagged_spans[arrays.find_run_starts(flagged_spans)]
    lengths = ends[flagged_spans] + 1 - starts[flagged_spans]
    pos = arrays.concat_ranges(starts[flagged_spans], lengths)
    has_letter = np.logical_or.reduceat(
        kind[pos] == _LETTER, arrays.lengths_to_offsets(lengths)[:-1]
    )
    pos = pos[np.repeat(has_letter, lengths)]
    lengths = lengths[has_letter]
    is_last = arrays.concat_ranges(1 - lengths, lengths) % _LATTICE_CHARS == 0

    candidates = np.zeros((len(pos), _DROPPED + 1), np.uint32)
    candidates[:, _AS_IS] = observed = chars[pos]
    for symbol, letters in LOOK_ALIKES.items():
        candidates[observed == ord(symbol), 1 : len(letters) + 1] = list(
            map(ord, letters)
        )
    channel_costs = np.where(candidates > 0, _SUBSTITUTION_COST, np.inf)
    channel_costs[:, _AS_IS] = np.select(
        [kind[pos] != _LOOK_ALIKE, is_repeat[pos] | is_exclamation[pos]],
        [0, _REPEATED_LITERAL_COST],
        _LITERAL_SYMBOL_COST,
    )
    channel_costs[:, _DROPPED] = np.select(
        [is_spelled_out[pos], is_word_split[pos], is_elongated[pos], is_repeat[pos]],
        [_SPELLED_OUT_COST, _SPLIT_WORD_COST, _ELONGATION_COST, _DOUBLED_LETTER_COST],
        np.inf,
    )
    return pos, is_last, candidates, channel_costs


def _count_ngrams(batches: tasks.Batches) -> Iterator[tuple]:
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER, np.int64)
    for batch in TextBatch.cover(doc.text for doc in tasks.iter_records(batches)):
        symbols = _build_symbol_table().take(batch.chars).astype(np.int32)
        ngrams = symbols
        for offset in range(1, _NGRAM_ORDER):
            ngrams = ngrams[:-1] * _ALPHABET_SIZE + symbols[offset:]
        np.add.at(counts, ngrams, 1)
    observed = np.flatnonzero(counts)
    yield observed, counts[observed]


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to costs using Witten-Bell interpolation within each word.

    Each context is truncated at its last separator, and repeated separators have zero cost.
    """
    counts[..., 0, 0] = 0
    probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(_NGRAM_ORDER - order)))
        for axis in range(1, order - 1):
            order_counts.swapaxes(0, axis)[0] = 0
        n_successors = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (order_counts + n_successors * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_successors
        )
    probs[..., 0, 0] = 1
    return -np.log(probs).astype(np.float32).ravel()


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > _CHARS_PER_BATCH:
        limit = start + _CHARS_PER_BATCH
        end = (
            text.rfind("\n", start, limit) + 1
            or text.rfind(" ", start, limit) + 1
            or limit
        )
        yield text[start:end]
        start = end
    yield text[start:]


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    table = np.where(is_letter, 27 + code_points % (_ALPHABET_SIZE - 27), 0).astype(
        np.uint8
    )
    for code_point in np.flatnonzero(table[: ord("ỿ")]):
        base = unicodedata.normalize("NFD", chr(code_point))[0]
        if "a" <= base <= "z":
            table[code_point] = ord(base) - ord("a") + 1
    return table


@cache
def _kinds() -> np.ndarray:
    table = np.where(_build_symbol_table() > 0, _LETTER, _OTHER).astype(np.uint8)
    for chars, kind in ((" ", _SPACE), (GAP_MARKS, _MARK), (LOOK_ALIKES, _LOOK_ALIKE)):
        table[list(map(ord, chars))] = kind
    return table
