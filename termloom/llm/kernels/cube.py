"""The cube method of balanced sampling (Deville and Tillé, 2004), for two balancing totals.

Inclusion probabilities follow a random walk that preserves both totals and each unit's expected
probability. Each step extends until a unit's probability reaches 0 (excluded) or 1 (selected).
"""

import numpy as np

LANDING_UNITS = 8
# A unit above this fraction of the undecided tokens is balanced against all other units together.
DOMINANT_FRACTION = 1 / 64

_TOLERANCE = 1e-9
# Allowed rounding error, as a fraction of the tokens still undecided in the landing phase.
_LANDING_TOLERANCE = 0.01
# Limits the number of distinct subset sums tracked for large units.
_MAX_SUBSET_SUMS = 1 << 18


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray,
    balance_matrix: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round all but at most ``max_undecided`` (>= 2) units, preserving both totals exactly.

    ``balance_matrix`` has a row of token counts in descending order and a row of positive document
    counts. The largest units are processed first, so the rest usually barely affect the balance.
    """
    probs = probs.copy()
    units = find_undecided_units(probs)
    while len(units) > max_undecided:
        tokens = balance_matrix[0, units]
        if tokens[0] > DOMINANT_FRACTION * tokens.sum():
            active = units[None]
            directions = _null_space_projection(balance_matrix[:, units])[None]
        else:
            # Two larger units may remain from earlier steps, so compare sizes against the third.
            n_large = np.count_nonzero(2 * tokens >= tokens[2])
            n_triples = np.clip(n_large // 3, 1, len(units) - max_undecided)
            active = units[: 3 * n_triples].reshape(-1, 3)
            directions = _triple_null_directions(*balance_matrix[:, active])
        probs[active] = _random_walk_step(probs[active], directions, rng)
        units = units[find_undecided_units(probs[units])]
    return probs


def run_landing_phase(
    probs: np.ndarray,
    balance_matrix: np.ndarray,
    tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a nearly balanced rounding of the remaining units, weighted by likelihood.

    Candidates have a token error within ``tolerance``, or the minimum error if none qualify. They
    are then filtered by document count error, so the document constraint is relaxed first.
    """
    probs = probs.copy()
    units = find_undecided_units(probs)
    roundings = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    errors = np.abs(balance_matrix[:, units] @ (roundings - probs[units]).T).round(6)
    is_candidate = errors[0] <= max(errors[0].min(), tolerance)
    is_candidate &= errors[1] < errors[1, is_candidate].min() + 1
    weights = is_candidate * np.where(roundings, probs[units], 1 - probs[units]).prod(
        axis=1
    )
    probs[units] = roundings[rng.choice(len(weights), p=weights / weights.sum())]
    return probs


def draw_balanced_sample(
    probs: np.ndarray,
    balance_matrix: np.ndarray,
    tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Draw a sample whose token error is within roughly ``tolerance``, if one exists.

    The flight phase can stall on a unit too large for the others to offset while preserving both
    totals. In that case, round the large units first, balancing only tokens, and rerun the flight
    and landing phases on the rest.
    """

    def run_cube_method(initial_probs: np.ndarray) -> np.ndarray:
        flight_probs = run_flight_phase(
            initial_probs, balance_matrix, LANDING_UNITS, rng
        )
        max_error = min(
            tolerance,
            _LANDING_TOLERANCE
            * balance_matrix[0, find_undecided_units(flight_probs)].sum(),
        )
        return run_landing_phase(flight_probs, balance_matrix, max_error, rng)

    def compute_token_error(sample: np.ndarray) -> float:
        return abs(balance_matrix[0] @ (sample - probs))

    sample = run_cube_method(probs)
    if compute_token_error(sample) <= tolerance:
        return sample
    adjusted_probs = round_large_units(
        probs, balance_matrix[0], balance_matrix[0] > tolerance, rng
    )
    return min(sample, run_cube_method(adjusted_probs), key=compute_token_error)


def round_large_units(
    probs: np.ndarray,
    tokens: np.ndarray,
    is_large: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round large units to 0 or 1 and rescale the other probabilities to offset the token error.

    Large units are sampled by their inclusion probabilities. If the small units cannot offset that
    sample, use the subset with the closest token total among those that minimise the error.
    """
    probs, units = probs.copy(), rng.permutation(find_undecided_units(probs))
    large = units[is_large[units]]
    small = units[~is_large[units]]
    target = tokens[units] @ probs[units]
    capacity = tokens[small].sum()
    is_sampled = rng.random(len(large)) < probs[large]
    sampled_total = tokens[large] @ is_sampled
    large = large[np.argsort(~is_sampled, kind="stable")]

    # Totals above twice the target have a larger error than the empty subset.
    resolution = max(2 * target / _MAX_SUBSET_SUMS, 1)
    sizes = np.maximum(tokens[large] / resolution, 1).round().astype(np.int64)
    backpointers = _subset_sums(sizes, int(2 * target / resolution))
    totals = np.flatnonzero(backpointers >= 0)
    errors = np.maximum(
        np.abs(target - capacity / 2 - totals * resolution), capacity / 2
    )
    total = totals[np.lexsort((np.abs(totals * resolution - sampled_total), errors))[0]]
    probs[large] = 0
    while total:
        probs[large[backpointers[total]]] = 1
        total -= sizes[backpointers[total]]

    small_total = tokens[small] @ probs[small]
    small_target = np.clip(target - tokens[large] @ probs[large], 0, capacity)
    if small_target < small_total:
        probs[small] *= small_target / small_total
    elif small_target > small_total:
        probs[small] = 1 - (1 - probs[small]) * (capacity - small_target) / (
            capacity - small_total
        )
    return probs


def _subset_sums(sizes: np.ndarray, max_total: int) -> np.ndarray:
    """Map each sum up to ``max_total`` to the first unit completing it, or -1 if unreachable."""
    backpointers = np.append(0, np.full(max_total, -1))
    for unit in np.flatnonzero(sizes <= max_total):
        shifted = backpointers[sizes[unit] :]
        shifted[(shifted < 0) & (backpointers[: len(shifted)] >= 0)] = unit
    return backpointers


def _null_space_projection(balance_matrix: np.ndarray) -> np.ndarray:
    """Project the axis of the first unit not fixed by the constraints onto the null space."""
    scaled = balance_matrix / np.linalg.norm(balance_matrix, axis=1, keepdims=True)
    _, singular_values, basis = np.linalg.svd(scaled, full_matrices=False)
    basis = basis[singular_values > _TOLERANCE]
    first_free = np.argmax(1 - np.square(basis).sum(axis=0) > _TOLERANCE)
    direction = -basis[:, first_free] @ basis
    direction[first_free] += 1
    return direction


def _triple_null_directions(tokens: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Return a null-space direction per triple: the cross product of token and document counts."""
    directions = np.cross(tokens, documents)
    is_collinear = ~directions.any(axis=1)
    directions[is_collinear] = np.cross(documents[is_collinear], [0, 0, 1])
    return directions


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row to a face of the unit cube with a zero-mean step along its direction."""
    is_positive = directions > 0
    magnitudes = np.abs(directions)
    with np.errstate(divide="ignore"):
        forward_step = (np.where(is_positive, 1 - probs, probs) / magnitudes).min(
            axis=1
        )
        backward_step = (np.where(is_positive, probs, 1 - probs) / magnitudes).min(
            axis=1
        )
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, np.abs(updated.round()), updated
    )
