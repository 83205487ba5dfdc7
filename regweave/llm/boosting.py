"""Gradient-boosted decision trees for small samples with few features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from regweave.llm.classify import sigmoid

_Tree = tuple  # (feature, threshold, tree up to it, tree above it), or (value,) at a leaf


def _leaf(slope: np.ndarray, curve: np.ndarray) -> tuple:
    return (float(slope.sum() / (curve.sum() + 1.0)),)


def _grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> _Tree:
    def worth(inside: np.ndarray) -> float:
        return slope[inside].sum() ** 2 / (curve[inside].sum() + 1.0)

    best, split = worth(np.ones(len(x), bool)) + 1e-6, None
    for feature in range(x.shape[1]) if depth else ():
        for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0.02, 0.98, 25), method="lower")):
            low = x[:, feature] <= threshold
            if low.all() or not low.any():
                continue
            if (gain := worth(low) + worth(~low)) > best:
                best, split = gain, (feature, float(threshold), low)
    if split is None:
        return _leaf(slope, curve)
    feature, threshold, low = split
    return (feature, threshold, _grow(x[low], slope[low], curve[low], depth - 1),
            _grow(x[~low], slope[~low], curve[~low], depth - 1))


def _value(tree: _Tree, x: np.ndarray) -> np.ndarray:
    if len(tree) == 1:
        return np.full(len(x), tree[0])
    feature, threshold, low, high = tree
    return np.where(x[:, feature] <= threshold, _value(low, x), _value(high, x))


@dataclass
class BoostedTrees:
    """A sum of shallow trees, each fitted to what the ones before it leave (logistic loss)."""

    rate: float = 0.3
    trees: list[_Tree] = field(default_factory=list)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, n_trees: int = 40, depth: int = 3) -> BoostedTrees:
        model = cls()
        total = np.zeros(len(x))
        for _ in range(n_trees if len(x) else 0):
            p = sigmoid(total)
            model.trees.append(_grow(x, y - p, p * (1 - p), depth))
            total += model.rate * _value(model.trees[-1], x)
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        return self.rate * sum((_value(tree, x) for tree in self.trees), np.zeros(len(x)))
