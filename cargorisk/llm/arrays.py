"""NumPy utilities for ragged arrays and hashing."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers with well-distributed bits.
MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = 0xBF58476D1CE4E5B9


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the columns takes a new value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = find_run_starts(*columns)
    return (
        starts,
        np.concatenate((starts[1:], [len(columns[0])]))[: len(starts)] - starts,
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def pack_chunks(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split an array into consecutive chunks of the given lengths, one binary value per chunk.

    Shuffling packed chunks is much cheaper than shuffling one row per element.
    """
    byte_offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_chunks(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Concatenate a column of binary chunks into a flat array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values so that each input bit affects all output bits."""
    values = (values ^ (values >> 32)) * _MIX_MULTIPLIER
    return values ^ (values >> 29)


class SubstringHashes:
    """Polynomial rolling hashes for any slice of a sequence, in constant time per slice."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _build_power_tables(len(values).bit_length())
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            (values + np.uint64(1)) * powers[1 : len(values) + 1], out=self._sums[1:]
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hashes of all sliding windows of the given width, in order."""
        return self.between(slice(len(self._sums) - width), slice(width, None))


@cache
def _build_power_tables(bits: int) -> list[np.ndarray]:
    factors = np.empty((2, 2**bits), np.uint64)
    factors[0], factors[1], factors[:, 0] = MULTIPLIER, pow(MULTIPLIER, -1, 2**64), 1
    return list(np.cumprod(factors, axis=1))
