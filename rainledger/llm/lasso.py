"""Lasso logistic regression on a small table of aggregated counts.

Examples that match the same rules are aggregated into one row, leaving a few thousand rows. MLlib
would launch a job for each of hundreds of iterations; locally the fit takes a fraction of a second.
"""

import numpy as np

_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-5


def fit_lasso(
    features: np.ndarray,
    counts: np.ndarray,
    positive_counts: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights minimising mean log loss + ``penalty`` * sum(abs(weights)).

    Row ``i`` of ``features`` represents ``counts[i]`` examples, of which ``positive_counts[i]`` are
    positive. Uses accelerated proximal gradient descent with restarts.
    """
    row_weights = counts / counts.sum()
    positive_weights = positive_counts / counts.sum()
    means = row_weights @ features
    design = np.column_stack([np.ones(len(features)), features - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * row_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)

    weights = np.zeros(design.shape[1])
    lookahead = np.zeros(design.shape[1])
    momentum_steps = 0
    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = lookahead - step_size * (
            (row_weights * probs - positive_weights) @ design
        )
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(weights - lookahead).max() < _TOLERANCE * step_size:
            break
        momentum_steps = (
            0
            if (lookahead - weights) @ (weights - previous) > 0
            else momentum_steps + 1
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * (
            weights - previous
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]
