"""Pairwise chi-square divergences between sparse distributions, in exact integer arithmetic.

Each distribution assigns a *floor* probability to missing terms. The sum over all terms therefore
splits into three parts: a floor-to-floor baseline, an adjustment for each stored term against the
other side's floor, and a correction for terms stored on both sides. Only the correction requires a
join on term.
"""

from typing import NamedTuple

import numpy as np

from termloom.llm.batches import chunk_slices
from termloom.llm.kernels.words import enumerate_groups

_PAIRS_PER_CHUNK = 1 << 17


class SparseDistributions(NamedTuple):
    """Distributions stored as ``floors`` plus ``(owner, term, share)`` entries sorted by term."""

    floors: np.ndarray
    owner: np.ndarray
    term: np.ndarray
    share: np.ndarray


def chi_square_divergences(
    left: SparseDistributions, right: SparseDistributions, n_terms: int
) -> np.ndarray:
    """Sum ``floor((p - q)^2 / q)`` over ``n_terms`` terms for each left ``p`` and right ``q``.

    Results for disjoint sets of entries are additive if all but one call pass 0 for ``n_terms``.
    """
    baseline = _chi_square_term(left.floors[:, None], right.floors)
    n_left = np.bincount(left.owner, minlength=len(left.floors))
    n_right = np.bincount(right.owner, minlength=len(right.floors))
    divergences = baseline * (n_terms - n_left[:, None] - n_right)

    dist_ids, probs, counts = _histogram(left)
    np.add.at(divergences, dist_ids, counts * _chi_square_term(probs, right.floors))
    dist_ids, probs, counts = _histogram(right)
    np.add.at(divergences.T, dist_ids, counts * _chi_square_term(left.floors, probs))

    match_starts = np.searchsorted(right.term, left.term)
    n_matches = np.searchsorted(right.term, left.term, "right") - match_starts
    for chunk in chunk_slices(n_matches, _PAIRS_PER_CHUNK):
        left_idx, match_offsets = enumerate_groups(n_matches[chunk])
        right_idx = match_starts[chunk][left_idx] + match_offsets
        left_ids = left.owner[chunk][left_idx]
        p = left.share[chunk][left_idx]
        right_ids = right.owner[right_idx]
        q = right.share[right_idx]
        pair_idx = left_ids * len(right.floors) + right_ids
        counted = (
            _chi_square_term(p, right.floors[right_ids])
            + _chi_square_term(left.floors[left_ids], q)
            - baseline.take(pair_idx)
        )
        np.add.at(divergences.reshape(-1), pair_idx, _chi_square_term(p, q) - counted)
    return divergences


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q


def _histogram(
    distributions: SparseDistributions,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count terms per distinct ``(owner, share)``; shares and counts are column vectors."""
    packed, counts = np.unique(
        distributions.owner << 32 | distributions.share, return_counts=True
    )
    return packed >> 32, (packed & 0xFFFFFFFF)[:, None], counts[:, None]
