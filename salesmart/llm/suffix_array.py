"""Find maximal repeats in a small set of byte strings with a stack-based scan of their enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_CHUNK_BYTES = 1 << 18


class EnhancedSuffixArray:
    """Suffix array over the first ``suffix_counts[i]`` suffixes of each ``texts[i]``, with LCP and left-context tables.

    ``lcp[r]`` is the length of the longest common prefix of suffixes ``r`` and ``r - 1``, and ``left[r]`` is the byte
    preceding suffix ``r``. Suffixes stop at the end of their text, and each text's start has a unique left sentinel.
    """

    def __init__(self, texts: Sequence[bytes], suffix_counts: Sequence[int]):
        suffixes = [
            text[offset:]
            for text, count in zip(texts, suffix_counts)
            for offset in range(count)
        ]
        order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__))
        counts = np.array(suffix_counts)
        sizes = np.array([len(text) for text in texts])
        self.text = np.repeat(np.arange(len(texts)), counts)[order]
        self.offset = order - (counts.cumsum() - counts)[self.text]

        buffer = np.frombuffer(b"".join([*texts, bytes(sizes.max() + 1)]), np.uint8)
        starts = (sizes.cumsum() - sizes)[self.text] + self.offset
        self.lcp = _compute_lcp(buffer, starts, sizes[self.text] - self.offset)
        self.left = np.where(self.offset > 0, buffer[starts - 1], 256 + self.text)

    def maximal_repeats(self, min_length: int) -> Iterator[tuple[int, slice]]:
        """Yield the length and occurrence ranks of each maximal repeat of at least ``min_length`` bytes.

        Every LCP interval is right-maximal. It is also left-maximal, and therefore a maximal repeat, if its
        suffixes are not all preceded by the same byte.
        """
        left_changes = np.concatenate([[0], np.cumsum(self.left[1:] != self.left[:-1])])
        first_ranks = np.flatnonzero(self.lcp < min_length)
        last_ranks = np.append(first_ranks[1:], len(self.lcp)) - 1
        # Skip subtrees whose suffixes all have the same preceding byte: none of their intervals is left-maximal.
        is_left_diverse = left_changes[first_ranks] != left_changes[last_ranks]
        for first, last in zip(
            first_ranks[is_left_diverse].tolist(), last_ranks[is_left_diverse].tolist()
        ):
            for length, low, high in self._intervals(first, last):
                if left_changes[low] != left_changes[high]:
                    yield length, slice(low, high + 1)

    def _intervals(self, first: int, last: int) -> Iterator[tuple[int, int, int]]:
        """Yield the LCP length, first rank and last rank of each interval in one subtree, in post-order."""
        stack = [(0, first)]
        for rank, next_lcp in enumerate(
            [*self.lcp[first + 1 : last + 1].tolist(), 0], start=first
        ):
            low = rank
            while stack[-1][0] > next_lcp:
                length, low = stack.pop()
                yield length, low, rank
            if stack[-1][0] < next_lcp:
                stack.append((next_lcp, low))


def _compute_lcp(
    buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(buffer, lengths.max() + 1)
    step = max(1, _CHUNK_BYTES // windows.shape[1])
    lcp = np.zeros(len(starts), np.int64)
    for rank in range(1, len(starts), step):
        block = windows[starts[rank - 1 : rank + step]]
        mismatches = block[1:] != block[:-1]
        mismatches[:, -1] = True
        lcp[rank : rank + step] = mismatches.argmax(axis=1)
    return np.minimum(lcp, np.minimum(lengths, np.roll(lengths, 1)))
