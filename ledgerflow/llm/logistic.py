"""Ridge logistic regression using Newton's method, for bounded samples with few features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_INTERCEPT_RIDGE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class LogisticModel:
    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray | float = 1.0,
        ridge: float = 1.0,
    ) -> LogisticModel:
        """Fit a model to `targets` in [0, 1]. Empty input gives a model whose logits are all 0."""
        design_matrix = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], ridge), _INTERCEPT_RIDGE)

        def compute_loss(coefficients: np.ndarray) -> float:
            logits = design_matrix @ coefficients
            log_losses = np.logaddexp(0, logits) - targets * logits
            return np.sum(weights * log_losses) + penalty @ coefficients**2 / 2

        beta = np.zeros(design_matrix.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design_matrix @ beta)
            gradient = design_matrix.T @ (weights * (probs - targets)) + penalty * beta
            hessian = (
                design_matrix.T * (weights * probs * (1 - probs))
            ) @ design_matrix + np.diag(penalty)
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-6:
                break
            current_loss = compute_loss(beta)
            while compute_loss(beta - step) > current_loss:
                step /= 2
            beta = beta - step
        return cls(beta[:-1], float(beta[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ self.slopes + self.intercept
