"""Top-k inner product search within score windows, using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). The search runs
within a single task, on one block of vectors.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cadre.llm.arrays import sizes_to_segment_ids, concat_ranges

# Scores are exact up to this magnitude and are clamped beyond it.
MAX_SCORE = 2**63 - 1

_INITIAL_DEPTH = 4


@dataclass(frozen=True)
class Matches:
    """Search results: each match's window, row and score, plus the number of rows ``scored``."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    scored: int


def cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer-valued matrices to the narrowest dtype that keeps row inner products exact."""
    max_abs = max(int(np.abs(matrix).max(initial=0)) for matrix in matrices)
    for dtype in (np.int32, np.int64):
        if matrices[0].shape[1] * max_abs**2 <= np.iinfo(dtype).max:
            return [matrix.astype(dtype) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


class SortedListIndex:
    """An index of integer vectors with a descending and an ascending sorted list per dimension.

    The lists are scanned in batches that grow with depth, so early termination is detected quickly
    and deep scans need few iterations.
    """

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        n_vectors, n_dims = vectors.shape
        ascending = np.argsort(vectors.T, axis=1)
        sorted_lists = np.concatenate([ascending[:, ::-1], ascending])
        depths = [0]
        while (depth := depths[-1]) < n_vectors:
            depths.append(
                min(
                    depth + max(min(3 * depth, n_vectors // 16), _INITIAL_DEPTH),
                    n_vectors,
                )
            )
        self._stretches = [
            sorted_lists[:, start:end].copy() for start, end in pairwise(depths)
        ]
        frontier_rows = sorted_lists[:, np.array(depths[1:]) - 1]
        self._frontiers = vectors[
            frontier_rows, np.arange(2 * n_dims)[:, None] % n_dims
        ]

    def search(
        self,
        anchor: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        barred: np.ndarray,
    ) -> Matches:
        """Return the top ``k`` rows in each inclusive score window, excluding ``barred`` rows.

        The sign of each anchor component sets the scan direction for that dimension, and a row is
        fully scored when first seen. The components at the current scan depth give a threshold that
        no unseen row can exceed. Ties go to the lower row index, so the search only stops once the
        threshold is strictly below every window's cutoff: its kth score, or its lower bound if it
        has fewer than ``k`` matches.
        """
        active_dims = np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        list_indices = active_dims + len(anchor) * (anchor[active_dims] < 0)
        thresholds = _as_scores(anchor[active_dims] @ self._frontiers[list_indices])
        seen = barred.copy()
        min_cutoff = lower_bounds.min()
        max_upper_bound = upper_bounds.max()
        n_scored = 0
        rows, scores = np.empty((2, 0), np.int64)
        for batch, threshold in zip(self._stretches, thresholds):
            previously_seen = seen.copy()
            seen[batch[list_indices]] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            new_scores = _as_scores(
                np.einsum("ij,j->i", self._vectors.take(new_rows, axis=0), anchor)
            )
            n_scored += len(new_rows)

            is_candidate = (new_scores >= min_cutoff) & (new_scores <= max_upper_bound)
            rows = np.concatenate([rows, new_rows[is_candidate]])
            scores = np.concatenate([scores, new_scores[is_candidate]])
            sort_order = np.lexsort((rows, -scores))
            rows = rows[sort_order]
            scores = scores[sort_order]
            window_starts = (-scores).searchsorted(-upper_bounds)
            match_counts = (
                (-scores).searchsorted(-lower_bounds, "right") - window_starts
            ).clip(0, k)
            cutoffs = lower_bounds.copy()
            is_full = match_counts == k
            cutoffs[is_full] = scores[window_starts[is_full] + k - 1]
            min_cutoff = cutoffs.min()
            if threshold < min_cutoff or seen.all():
                break
        match_indices = concat_ranges(window_starts, match_counts)
        return Matches(
            sizes_to_segment_ids(match_counts),
            rows[match_indices],
            scores[match_indices],
            n_scored,
        )


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = products.clip(-MAX_SCORE, MAX_SCORE)
    return products.astype(np.int64)
