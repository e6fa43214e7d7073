"""A small logistic regression for feature tables of bounded size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    """Standardised features, their weights and an intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(((rows - self.mean) / self.scale) @ self.weights[1:] + self.weights[0], -30, 30)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(rows)))


def fit(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> Logistic:
    """Newton's method with a ridge on all weights; one class alone gives low or high scores."""
    mean, spread = rows.mean(axis=0), rows.std(axis=0)
    scale = np.where(spread > 1e-6, spread, 1.0)  # a feature without spread in these rows has no say
    design = np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
    penalty = np.full(design.shape[1], ridge)
    penalty[0] = 1e-2
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - chance) - penalty * weights
        bend = (design.T * (chance * (1 - chance))) @ design + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return Logistic(mean, scale, weights)
