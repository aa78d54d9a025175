"""Split texts into overlapping fragments so that identical windows get the same key in any text.

A window is ``length`` bytes long and contains ``choices`` substrings of ``length - choices + 1`` bytes. Its key is
its minimizer, the smallest substring hash. The key depends only on the window's bytes, and adjacent windows
usually share it. A fragment is a run of windows with the same key, about ``choices / 2`` windows long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 20
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)


class Fragmenter:
    """Splits texts by minimizer, using windows of ``length`` bytes with ``choices`` candidate substrings each."""

    def __init__(self, length: int, choices: int):
        self.length = length
        self.choices = choices
        self._windows_at_once = max(1 << 15, 4 * choices)
        span = self._windows_at_once + length
        if span > _POSITION_MASK:
            raise ValueError(f"windows of {length} bytes are too long")
        self._positions = np.arange(span, dtype=np.uint64)
        self._powers = np.full(span, _BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            span, pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod() * np.uint64(_BASE)

    def cut(self, data: bytes) -> Iterator[tuple[int, int, int, bool]]:
        """Yield the key, start and end of each fragment of ``data``, and whether its minimizer repeats within it.

        Every window belongs to exactly one fragment. Only fragments with a repeated minimizer can have duplicate windows.
        """
        values = np.frombuffer(data, np.uint8)
        num_windows = len(data) - self.length + 1
        offset = 0
        while offset < num_windows:
            count = min(num_windows - offset, self._windows_at_once)
            keys, starts, repeats = self._runs(
                values[offset : offset + count + self.length - 1]
            )
            bounds = np.append(starts, count) + offset
            # The last run may continue past this chunk, so defer it to the start of the next chunk.
            bounds = bounds if bounds[-1] == num_windows else bounds[:-1]
            yield from zip(
                keys.tolist(),
                bounds.tolist(),
                (bounds[1:] + self.length - 1).tolist(),
                repeats.tolist(),
            )
            offset = int(bounds[-1])

    def _runs(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = self._substring_hashes(values)
        minimizers = _sliding_minimum(
            (hashes & ~_POSITION_MASK) | self._positions[: len(hashes)], self.choices
        )
        change_points = _run_starts(minimizers[1:] != minimizers[:-1])
        keys = hashes[minimizers[change_points] & _POSITION_MASK].view(np.int64)
        # In periodic text the minimizer position advances but the key never changes, so split at regular intervals.
        intervals = change_points // self.choices
        runs = _run_starts((keys[1:] != keys[:-1]) | (intervals[1:] != intervals[:-1]))
        return (
            keys[runs],
            change_points[runs],
            np.append(runs[1:], len(change_points)) - runs > 1,
        )

    def _substring_hashes(self, values: np.ndarray) -> np.ndarray:
        """Compute polynomial rolling hashes from prefix sums. Collisions only produce extra candidates."""
        size = self.length - self.choices + 1
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return (prefix_sums[size:] - prefix_sums[:-size]) * self._inverse_powers[
            : len(prefix_sums) - size
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _run_starts(differs_from_previous: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], differs_from_previous)).nonzero()[0]
