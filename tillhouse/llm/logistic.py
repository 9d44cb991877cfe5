"""Ridge logistic regression on a bounded sample, used for classification and score calibration."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 30
_ROWS_PER_MATMUL = 4096


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
    ) -> "Logistic":
        """Fit with damped Newton steps. The bias is lightly regularized, so single-class or empty input gives a finite model."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), 0.01)

        def compute_loss(coefficients: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ coefficients)).sum()
                + penalty @ coefficients**2 / 2
            )

        weights = np.zeros(len(penalty))
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design_matrix @ weights)
            hessian = np.diag(penalty)
            for start in range(0, len(design_matrix), _ROWS_PER_MATMUL):
                rows = slice(start, start + _ROWS_PER_MATMUL)
                weighted_rows = (
                    design_matrix[rows]
                    * np.sqrt(probs[rows] * (1 - probs[rows]))[:, None]
                )
                hessian += weighted_rows.T @ weighted_rows
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + penalty * weights
            )
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-4:
                break
        return cls(weights[:-1], float(weights[-1]))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return features @ self.weights + self.bias

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.margins(features))
