"""Enhanced suffix array over a selected set of suffixes, with LCP interval tree traversal.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cargorisk.llm import arrays

NO_BYTE = -1


class LcpInterval(NamedTuple):
    """A maximal range ``order[first:end]`` whose longest common prefix (LCP) is ``length`` bytes.

    The common prefix cannot be extended to the right. If it is ``left_diverse`` it cannot be
    extended to the left either, which makes it a maximal repeat.
    """

    first: int
    end: int
    length: int
    left_diverse: bool


class EnhancedSuffixArray:
    """A suffix array (``order``) with its LCP array and a left-diversity index.

    Left diversity is derived from the byte preceding each suffix. A suffix at the start of its
    text is preceded by ``NO_BYTE``, which is treated as distinct from every value, itself included.
    """

    def __init__(self, suffixes: Sequence[bytes], preceding_bytes: np.ndarray):
        self.order = np.array(
            sorted(range(len(suffixes)), key=suffixes.__getitem__), int
        )
        adjacent_pairs = pairwise(suffixes[index] for index in self.order.tolist())
        self.lcp = [_common_prefix_length(a, b) for a, b in adjacent_pairs]
        preceding_bytes = preceding_bytes[self.order]
        differs = (preceding_bytes[1:] != preceding_bytes[:-1]) | (
            preceding_bytes[1:] == NO_BYTE
        )
        self._left_changes = arrays.lengths_to_offsets(differs).tolist()

    def intervals(self, min_length: int) -> Iterator[LcpInterval]:
        """Yield the intervals with an LCP of at least ``min_length``, children before parents."""
        stack = [(0, 0)]
        for end, lcp in enumerate([*self.lcp, 0], start=1):
            lcp = lcp if lcp >= min_length else 0
            first = end - 1
            while stack[-1][0] > lcp:
                length, first = stack.pop()
                left_diverse = self._left_changes[end - 1] > self._left_changes[first]
                yield LcpInterval(first, end, length, left_diverse)
            if stack[-1][0] < lcp:
                stack.append((lcp, first))


def _common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    if b.startswith(a) or a.startswith(b):
        return length
    return int(
        (
            np.frombuffer(a, np.uint8, length) != np.frombuffer(b, np.uint8, length)
        ).argmax()
    )
