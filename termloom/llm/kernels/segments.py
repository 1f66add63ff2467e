"""Top-k inner product search that prunes pairs using segment means and standard deviations.

Over a segment of ``n`` components, the inner product is ``n * (mean_x * mean_y + cov_xy)``, where
``|cov_xy| <= std_x * std_y``. Shorter segments give tighter bounds at a higher cost, so a pair
advances to the next finer level only while its bounds overlap the target score range. Pairs that
pass all levels are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from termloom.llm.kernels.words import enumerate_groups

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

# Widen bounds by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9
_QUERIES_PER_CHUNK = 128
_FIRST_ROWS, _ROWS_AT_ONCE = 64, 1024
_COMPONENTS_PER_CHUNK = 1 << 17
# Gathering one pair costs about as much as computing this many cells of a matrix product.
_CELLS_PER_PAIR = 16


@dataclass(frozen=True)
class SegmentSummaries:
    """Integer ``vectors`` with their ``norms`` and per-level segment means and standard deviations.

    Both statistics are scaled by ``sqrt(segment length)``, so dot products give the bounds.
    """

    vectors: np.ndarray
    norms: np.ndarray
    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(
        cls, vectors: np.ndarray, segment_lengths: Sequence[int]
    ) -> SegmentSummaries:
        """Summarize the rows of a matrix, zero-padding the last segment if needed."""
        floats = vectors.astype(float)
        means = []
        deviations = []
        for length in segment_lengths:
            padded = np.pad(floats, ((0, 0), (0, -floats.shape[1] % length)))
            segments = padded.reshape(len(floats), padded.shape[1] // length, length)
            means.append(segments.mean(axis=2) * length**0.5)
            deviations.append(segments.std(axis=2) * length**0.5)
        return cls(vectors, np.linalg.norm(floats, axis=1), means, deviations)

    def __getitem__(self, rows: slice) -> SegmentSummaries:
        levels = (
            [level[rows] for level in stats] for stats in (self.means, self.deviations)
        )
        return SegmentSummaries(self.vectors[rows], self.norms[rows], *levels)

    def bounds(
        self,
        other: SegmentSummaries,
        level: int,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each given pair of rows."""
        centre = _dot_products(
            self.means[level], other.means[level], left_idx, right_idx
        )
        radius = _dot_products(
            self.deviations[level], other.deviations[level], left_idx, right_idx
        )
        radius += _TOLERANCE * self.norms[left_idx] * other.norms[right_idx]
        return centre - radius, centre + radius

    def scores(
        self, other: SegmentSummaries, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> np.ndarray:
        """Return the exact inner product of each given pair of rows."""
        scores = _paired_dot_products(self.vectors, other.vectors, left_idx, right_idx)
        for pair in np.flatnonzero(
            self.norms[left_idx] * other.norms[right_idx] > HIGHEST / 2
        ):
            exact = (
                self.vectors[left_idx[pair]].astype(object)
                @ other.vectors[right_idx[pair]]
            )
            if not LOWEST < exact < HIGHEST:
                raise OverflowError(
                    "an inner product exceeds 64 bits; choose a smaller scale"
                )
        return scores


class Hits(NamedTuple):
    """Matching rows and their scores, each associated with a query and a score band."""

    query: np.ndarray
    band: np.ndarray
    row: np.ndarray
    score: np.ndarray


def top_k_per_band(
    queries: SegmentSummaries,
    corpus: SegmentSummaries,
    labels: tuple[np.ndarray, np.ndarray],
    same_label: bool,
    bands: np.ndarray,
    k: int,
) -> Hits:
    """Return the top ``k`` rows per query and score band, breaking ties by lowest row index.

    ``bands[query, band]`` is an inclusive score range. ``labels`` holds the query and corpus
    labels. Eligible rows share the query's label if ``same_label`` is true, and differ otherwise.
    """
    results = []
    for start in range(0, len(bands), _QUERIES_PER_CHUNK):
        query_slice = slice(start, start + _QUERIES_PER_CHUNK)
        tracker = _TopKTracker(bands[query_slice], k)
        for row_slice in _growing_ranges(len(corpus.vectors)):
            eligible = (
                labels[0][query_slice, None] == labels[1][row_slice]
            ) == same_label
            left = queries[query_slice]
            right = corpus[row_slice]
            query, row = _find_candidate_pairs(left, right, eligible, *tracker.wanted())
            tracker.admit(query, row + row_slice.start, left.scores(right, query, row))
        results.append(tracker.hits._replace(query=tracker.hits.query + start))
    return Hits(*map(np.concatenate, zip(*results)))


class _TopKTracker:
    """Track the top-k hits per band, raising a full band's lower bound to its k-th score + 1."""

    def __init__(self, bands: np.ndarray, k: int) -> None:
        self._low = bands[..., 0].copy()
        self._high = bands[..., 1]
        self._k = k
        self.hits = Hits(*np.empty((4, 0), np.int64))

    def wanted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum score that each query's bands can still accept."""
        is_open = self._low <= self._high
        min_score = self._low.min(axis=1, where=is_open, initial=HIGHEST)
        return min_score, self._high.max(axis=1, where=is_open, initial=LOWEST)

    def admit(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        """Merge scored pairs into the top k. Row indices must exceed those of earlier calls."""
        in_band = (self._low[query] <= score[:, None]) & (
            score[:, None] <= self._high[query]
        )
        pair, band = np.nonzero(in_band)
        new_hits = Hits(query[pair], band, row[pair], score[pair])
        merged = Hits(*map(np.concatenate, zip(self.hits, new_hits)))
        group_key = merged.query * self._low.shape[1] + merged.band
        order = np.lexsort((merged.row, -merged.score, group_key))
        _, rank = enumerate_groups(np.bincount(group_key))
        self.hits = Hits(*(column[order[rank < self._k]] for column in merged))
        kth_idx = order[rank == self._k - 1]
        self._low[merged.query[kth_idx], merged.band[kth_idx]] = (
            merged.score[kth_idx] + 1
        )


def _find_candidate_pairs(
    queries: SegmentSummaries,
    corpus: SegmentSummaries,
    eligible: np.ndarray,
    min_score: np.ndarray,
    max_score: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eligible pairs whose bounds overlap their query's score range at every level."""
    query, row = np.nonzero(eligible)
    for level in range(len(corpus.means)):
        lower, upper = queries.bounds(corpus, level, query, row)
        overlaps = (upper >= min_score[query]) & (lower <= max_score[query])
        query, row = query[overlaps], row[overlaps]
    return query, row


def _growing_ranges(n_rows: int) -> Iterator[slice]:
    """Yield consecutive row slices, starting small so that early hits can prune later rows."""
    start = 0
    while start < n_rows:
        stop = start + min(max(start, _FIRST_ROWS), _ROWS_AT_ONCE)
        yield slice(start, stop)
        start = stop


def _dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    if len(left_idx) * _CELLS_PER_PAIR > len(left) * len(right):
        return (left @ right.T).take(left_idx * len(right) + right_idx)
    return _paired_dot_products(left, right, left_idx, right_idx)


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = 1 + _COMPONENTS_PER_CHUNK // (1 + left.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(left_idx[chunk], 0), right.take(right_idx[chunk], 0)
        )
    return products
