"""A logistic curve over one input, which turns scores into probabilities."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> tuple[float, float]:
    """Slope and offset by Newton's method with a small ridge penalty."""
    inputs, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        gradient = inputs.T @ (p - y) + penalty * beta
        curvature = (inputs * (p * (1 - p))[:, None]).T @ inputs + penalty * np.eye(2)
        beta -= np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(beta[0]), float(beta[1])
