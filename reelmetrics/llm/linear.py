"""Linear classifiers fitted in memory on a bounded sample of sparse rows."""

from __future__ import annotations

import numpy as np


class Rows:
    """Sparse rows as parallel arrays of row, column and value."""

    def __init__(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, shape: tuple[int, int]):
        self.row, self.col, self.value, self.shape = row, col, value, shape

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.col], self.shape[0])

    def dot_transposed(self, residual: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, self.value * residual[self.row], self.shape[1])

    def take(self, keep: np.ndarray) -> Rows:
        """The rows where ``keep`` is true, renumbered."""
        place = np.cumsum(keep) - 1
        at = keep[self.row]
        return Rows(place[self.row[at]], self.col[at], self.value[at], (int(keep.sum()), self.shape[1]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return -sigmoid(-margin)


def _squared_hinge(margin: np.ndarray) -> np.ndarray:
    return -2 * np.maximum(0, 1 - margin)


def _fit(x: Rows, positive: np.ndarray, share: np.ndarray | float, slope, curvature: float, penalty: float, steps: int) -> np.ndarray:
    """Weights that minimise the loss, each row counting for its share, plus ``penalty / 2 * |w|^2``.

    Uses Nesterov's accelerated gradient, with steps as long as the longest row allows.
    """
    sign = np.where(positive, 1.0, -1.0)
    longest = np.bincount(x.row, x.value**2, x.shape[0]).max(initial=1e-9)
    rate = 1 / (curvature * longest + penalty)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        pull = share * sign * slope(sign * x.dot(ahead))
        moved = ahead - rate * (x.dot_transposed(pull) + penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def fit_logistic(x: Rows, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    return _fit(x, positive, 1 / max(1, x.shape[0]), _logistic, 0.25, penalty, steps)


def fit_svm(x: Rows, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; both classes weigh the same in total."""
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    return _fit(x, positive, share, _squared_hinge, 2.0, penalty, steps)
