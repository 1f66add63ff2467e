"""Dual coordinate descent for a linear support vector machine on scaled indicator features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Value of the constant bias feature. Its weight is the last entry of the weight vector.
BIAS = 0.1
# Number of supporting examples at which a feature's log-count ratio is shrunk by half.
_HALF_SUPPORT = 7


@dataclass(frozen=True)
class Examples:
    """Training examples, stored as active feature indices and +1/-1 class labels."""

    features: list[np.ndarray]
    signs: np.ndarray

    def descend(
        self,
        ratios: np.ndarray,
        weights: np.ndarray,
        duals: np.ndarray,
        cost: float,
        n_blocks: int,
        order: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one pass of dual coordinate descent over these examples (Hsieh et al., 2008).

        Returns the weight delta and the updated dual variables. Steps are damped by the number of
        blocks trained in parallel, so their deltas can be summed safely (Ma et al., 2015).
        """
        local_weights = weights.astype(np.float64)
        duals = duals.copy()
        for i in order:
            indices, values = scale_features(self.features[i], ratios)
            gradient = self.signs[i] * (local_weights[indices] @ values) - 1
            new_dual = min(
                max(duals[i] - gradient / (n_blocks * (values @ values)), 0), cost
            )
            if new_dual != duals[i]:
                local_weights[indices] += (
                    n_blocks * (new_dual - duals[i]) * self.signs[i] * values
                )
                duals[i] = new_dual
        return (local_weights - weights) / n_blocks, duals


def scale_features(
    features: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse ``(indices, values)``: the L2-normalised feature ratios, then the bias."""
    values = ratios[features]
    return np.append(features, len(ratios)), np.append(
        values / (np.linalg.norm(values) or 1), BIAS
    )


def margins(
    features: list[np.ndarray], ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the decision value for each example."""
    vectors = (scale_features(example, ratios) for example in features)
    return np.array(
        [weights[indices] @ values for indices, values in vectors], np.float64
    )


def log_count_ratios(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed log-count ratio between classes (Wang and Manning, 2012).

    Ratios with low support are shrunk towards zero, so the model cannot overfit on features that
    occur in a single example.
    """
    totals = positive + negative
    prior = (positive.sum() + 1) / (totals.sum() + 2)
    log_odds = np.log((positive + 2 * prior) / (negative + 2 * (1 - prior)))
    shrinkage = totals**2 / (totals**2 + _HALF_SUPPORT**2)
    return ((log_odds - np.log(prior / (1 - prior))) * shrinkage).astype(np.float32)


def logistic(values: np.ndarray) -> np.ndarray:
    """Map log odds to probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map margins to log odds (Platt, 1999).

    A weak prior keeps both finite when the training set is small, separable or single-class.
    """
    design = np.column_stack((scores, np.ones(len(scores))))
    prior, l2_penalty = np.array([3.0, 0.0]), 0.5
    # Use an upper bound on the Hessian so that every step improves the fit.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + l2_penalty * np.eye(2))
    coefs = prior.copy()
    for _ in range(1000):
        errors = logistic(design @ coefs) - (labels > 0)
        coefs -= inv_hessian_bound @ (design.T @ errors + l2_penalty * (coefs - prior))
    return float(coefs[0]), float(coefs[1])
