"""A single shard of an impact-ordered index over integer vectors, with score-at-a-time search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

# A query stops reading postings once at most this many candidate rows remain per requested result.
_RESCORED_PER_RESULT = 8


class ImpactIndex(NamedTuple):
    """Posting segments sorted by descending absolute impact.

    Segment ``s`` lists, in ``postings[ends[s - 1]:ends[s]]``, the rows whose component ``dimensions[s]`` equals
    ``impacts[s]``. Zero components are omitted. Rows are indices into ``ids``, which is sorted ascending.
    """

    ids: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    ends: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
        """Build an index from ``vectors``, with one row per id. ``ids`` must be sorted ascending."""
        rows, dimensions = (axis.astype(np.int32) for axis in np.nonzero(vectors))
        impacts = vectors[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        last_indices = np.flatnonzero(
            (np.diff(dimensions, append=-1) != 0) | (np.diff(impacts, append=0) != 0)
        )
        return cls(
            ids,
            dimensions[last_indices],
            impacts[last_indices],
            (last_indices + 1).astype(np.int32),
            rows,
        )

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index with the ids and exact inner products of its top ``k`` rows."""
        num_dims = max(queries.shape[1], self.dimensions.max(initial=0) + 1)
        queries = np.pad(queries, [(0, 0), (0, num_dims - queries.shape[1])])
        vectors = self._vectors(num_dims)
        for query_index, rows in self.possible_members(
            vectors, queries, min(k, len(self.ids))
        ):
            scores = vectors[rows] @ queries[query_index]
            top_k = np.argsort(-scores, kind="stable")[:k]
            yield query_index, self.ids[rows[top_k]], scores[top_k]

    def possible_members(
        self, vectors: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with candidate rows guaranteed to include its top ``k``.

        Segments are added to the accumulators of all active queries at once. Each time the impact halves, a row's
        unread components bound its remaining score change (Cauchy-Schwarz). A row is pruned if its upper bound is
        below the lower bounds of ``k`` others. A query terminates early once few candidates remain; all others
        finish after the last segment, when their scores are exact.
        """
        norms = _norm_upper_bounds(queries)
        dtype = _accumulator_type(_norm_upper_bounds(vectors).max(), norms.max())
        active_queries = np.arange(len(queries))
        weights = queries.T.astype(dtype, order="C")
        norms = norms.astype(dtype)
        scores = np.zeros((len(vectors), len(queries)), dtype)
        for min_impact, segments in self._tiers():
            for dimension, impact, rows in segments:
                scores[rows] += impact * weights[dimension]
            slack = np.outer(
                _norm_upper_bounds(
                    np.where(np.abs(vectors) < min_impact, vectors, 0)
                ).astype(dtype),
                norms,
            )
            is_candidate = scores + slack >= _top_k_lower_bound(scores - slack, k)
            is_done = (
                is_candidate.sum(axis=0, dtype=np.int32) <= _RESCORED_PER_RESULT * k
            ) | ~slack.any(axis=0)
            if is_done.any():
                yield from zip(
                    active_queries[is_done],
                    map(np.flatnonzero, is_candidate.T[is_done]),
                )
                state = (active_queries, weights, norms, scores)
                active_queries, weights, norms, scores = (
                    np.compress(~is_done, array, axis=-1) for array in state
                )
            if len(active_queries) == 0:
                return

    def _tiers(self) -> Iterator[tuple[int, Iterator[tuple[int, int, np.ndarray]]]]:
        """Group segments by impact bit length, yielding each tier with its minimum possible absolute impact."""
        segments = zip(
            self.dimensions.tolist(),
            self.impacts.tolist(),
            np.split(self.postings, self.ends[:-1]),
        )
        yield from groupby(
            segments, key=lambda segment: 1 << (segment[1].bit_length() - 1)
        )
        yield 0, iter(())

    def _vectors(self, num_dims: int) -> np.ndarray:
        vectors = np.zeros((len(self.ids), num_dims), np.int64)
        sizes = np.diff(self.ends, prepend=0)
        vectors[self.postings, np.repeat(self.dimensions, sizes)] = np.repeat(
            self.impacts, sizes
        )
        return vectors


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return an integer-valued upper bound on each row's L2 norm, allowing for rounding error."""
    return np.ceil(np.linalg.norm(vectors, axis=1) * (1 + 1e-12))


def _accumulator_type(max_row_norm: float, max_query_norm: float) -> np.dtype:
    """Return the narrowest integer dtype that can hold any partial score plus its slack."""
    limit = 2 * max(int(max_row_norm), 1) * max(int(max_query_norm), 1)
    if limit >= 1 << 63:
        raise OverflowError(
            "inner products may not fit into 64 bits; quantise with a smaller scale"
        )
    return np.min_scalar_type(-limit - 1)


def _top_k_lower_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each column's ``k``-th largest value, ranking only the maximum of each group of rows."""
    num_groups = min(len(values), _RESCORED_PER_RESULT * k)
    group_maxima = (
        values[: len(values) // num_groups * num_groups]
        .reshape(-1, num_groups, values.shape[1])
        .max(axis=0)
    )
    return np.partition(group_maxima, num_groups - k, axis=0)[num_groups - k]
