"""Newton's method for a small multinomial logistic regression, using sums that can be aggregated across tasks."""

import numpy as np

MAX_ITERATIONS = 100
# Stop when the predicted decrease in mean loss from a full step falls below this tolerance. The coefficient error is
# then roughly its square root.
LOSS_TOLERANCE = 1e-13
# Curvature below these thresholds is rounding noise. The first applies to a single coefficient, the second to a
# direction after scaling the Hessian to a unit diagonal.
MIN_CURVATURE = 1e-16
MIN_RELATIVE_CURVATURE = 1e-14


def compute_loss_and_derivatives(
    coefficients: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return a batch's log loss, gradient and Hessian as one flat array that can be summed across batches.

    ``coefficients`` has one row per label, with the intercept last; ``weights`` has one column per label.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    margins = design_matrix @ coefficients.T
    margins -= margins.max(axis=1, keepdims=True)
    log_probs = margins - np.log(np.exp(margins).sum(axis=1, keepdims=True))
    probs = np.exp(log_probs)
    row_weights = weights.sum(axis=1, keepdims=True)

    gradient = (row_weights * probs - weights).T @ design_matrix
    outer_products = (probs[:, :, None] * design_matrix[:, None, :]).reshape(
        len(design_matrix), -1
    )
    hessian = (-(row_weights * outer_products).T @ outer_products).reshape(
        *coefficients.shape, *coefficients.shape
    )
    # Each diagonal block is the negated sum of the other blocks in its row. Unlike p - p * p, this is stable near 1.
    for label in range(len(coefficients)):
        hessian[label, :, label] = -np.delete(hessian[label], label, axis=1).sum(axis=1)
    return np.concatenate(
        [[-(weights * log_probs).sum()], gradient.ravel(), hessian.ravel()]
    )


class NewtonOptimizer:
    """Optimizer state for a single model fit.

    Evaluate ``compute_loss_and_derivatives`` at ``trial``, sum it over all points and pass the result to
    ``advance``. Repeat until ``is_done``.
    """

    def __init__(self, label_weights: np.ndarray, feature_count: int):
        self.occurs = label_weights > 0
        self.rows = int(label_weights.sum())
        log_priors = np.log(label_weights[self.occurs] / self.rows)
        self.baseline_loss = self.loss = abs(float(np.exp(log_priors) @ log_priors))
        self.coefficients = np.zeros((len(log_priors), feature_count + 1))
        self.coefficients[:, -1] = log_priors - log_priors.mean()
        self.is_done = len(log_priors) == 1
        self._step = np.zeros_like(self.coefficients)
        self._promised_gain = np.inf
        self._iterations = 0

    @property
    def trial(self) -> np.ndarray:
        return self.coefficients + self._step

    def advance(self, sums: np.ndarray) -> None:
        """Accept the trial coefficients and compute the next Newton step, or halve the step if the loss increased."""
        size = self.coefficients.size
        (loss,), gradient, hessian = np.split(sums / self.rows, [1, 1 + size])
        if self._iterations == 0 or loss <= self.loss:
            self.coefficients, self.loss = self.trial, float(loss)
            step = _solve_min_norm(hessian.reshape(size, size), -gradient)
            self._promised_gain = float(-gradient @ step)
            self._step = step.reshape(self.coefficients.shape)
            self._step -= self._step.mean(axis=0)
        else:
            self._step /= 2
            self._promised_gain /= 2
        self._iterations += 1
        self.is_done = (
            self._promised_gain < LOSS_TOLERANCE or self._iterations >= MAX_ITERATIONS
        )

    def result(self) -> tuple[int, float, float, list[float], list[int]]:
        labels = np.flatnonzero(self.occurs).tolist()
        return (
            self.rows,
            self.baseline_loss,
            self.loss,
            self.coefficients.ravel().tolist(),
            labels,
        )


def _solve_min_norm(hessian: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution after scaling the Hessian to a unit diagonal.

    The Hessian is always singular because only the differences between labels' coefficients affect the loss.
    """
    diagonal = np.diag(hessian)
    scale = np.where(diagonal > MIN_CURVATURE, diagonal, np.inf) ** -0.5
    inverse = np.linalg.pinv(
        hessian * np.outer(scale, scale), MIN_RELATIVE_CURVATURE, hermitian=True
    )
    return scale * (inverse @ (scale * rhs))
