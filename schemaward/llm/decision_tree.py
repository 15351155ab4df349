"""A small decision tree for tables that fit in memory."""

from __future__ import annotations

import numpy as np


class DecisionTree:
    """Binary splits on one feature each, chosen by Gini impurity."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, depth: int = 6) -> None:
        self._feature: int | None = None
        self._keep = bool(2 * labels.sum() >= len(labels))
        split = _best_split(features, labels) if depth and 0 < labels.sum() < len(labels) else None
        if split:
            self._feature, self._threshold = split
            below = features[:, self._feature] <= self._threshold
            self._below = DecisionTree(features[below], labels[below], depth - 1)
            self._above = DecisionTree(features[~below], labels[~below], depth - 1)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """One boolean per row."""
        if self._feature is None:
            return np.full(len(features), self._keep)
        below = features[:, self._feature] <= self._threshold
        answer = np.empty(len(features), bool)
        answer[below] = self._below.predict(features[below])
        answer[~below] = self._above.predict(features[~below])
        return answer


def _best_split(features: np.ndarray, labels: np.ndarray) -> tuple[int, float] | None:
    """The feature and threshold that leave the least mixed halves; earlier ones win ties."""
    best, found = np.inf, None
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = features[:, feature] <= threshold
            mixed = sum(part.sum() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if mixed < best - 1e-9:
                best, found = mixed, (feature, float(threshold))
    return found
