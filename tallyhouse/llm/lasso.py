"""In-memory sparse logistic regression using the adaptive lasso (Zou, 2006), fitted by coordinate descent."""

import numpy as np

RIDGE = 0.02
STAGES = 3
SWEEPS = 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_lasso(
    cells: tuple[np.ndarray, np.ndarray, np.ndarray],
    labels: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit coefficients for ``cells``, a sparse feature matrix in COO format (rows, columns, values).

    ``weights`` are per row and L1 ``penalties`` per column. Each stage lowers the penalty on large coefficients, so
    that strong predictors aren't shrunk and spurious features aren't selected to compensate.
    """
    order = np.argsort(cells[1], kind="stable")
    rows, columns, values = (array[order] for array in cells)
    column_offsets = np.searchsorted(columns, np.arange(len(penalties) + 1))
    coefficients = np.zeros(len(penalties))
    log_odds = np.zeros(len(labels))
    for _ in range(STAGES):
        adaptive_penalties = penalties / (1 + 2 * np.abs(coefficients))
        for _ in range(SWEEPS):
            residuals = weights * (sigmoid(log_odds) - labels)
            abs_gradients = np.abs(
                np.bincount(columns, values * residuals[rows], len(penalties))
            )
            active_set = np.flatnonzero(
                (coefficients != 0) | (abs_gradients > adaptive_penalties)
            )
            for column in active_set[
                np.argsort(-abs_gradients[active_set], kind="stable")
            ]:
                column_slice = slice(column_offsets[column], column_offsets[column + 1])
                idx, x = rows[column_slice], values[column_slice]
                step = _newton_step(
                    coefficients[column],
                    x,
                    sigmoid(log_odds[idx]),
                    labels[idx],
                    weights[idx],
                    adaptive_penalties[column],
                )
                coefficients[column] += step
                log_odds[idx] += step * x
    return coefficients


def _newton_step(
    coefficient: float,
    x: np.ndarray,
    probs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> float:
    """Compute a soft-thresholded Newton step for one coefficient, clipped to [-1, 1] for stability."""
    gradient = (weights * x) @ (probs - labels) + RIDGE * coefficient
    hessian = (weights * x * x) @ (probs * (1 - probs)) + RIDGE
    target = coefficient - gradient / hessian
    thresholded = np.sign(target) * max(abs(target) - penalty / hessian, 0)
    return min(max(thresholded - coefficient, -1), 1)
