"""Logistic regression: on small labelled samples, fitted where the job is planned, or of a few weights on whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = 1 << 19


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def first_labelled(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Choose at most ``limit`` labelled rows, the first by hash of their id: ``_id`` and ``label``."""
    return (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
            .orderBy(F.xxhash64("_id"), "_id", "label").limit(limit))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Join the rows of ``first_labelled`` with their texts: text and label."""
    chosen = first_labelled(labels, label, limit)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label"))


@dataclass
class SparseRows:
    """Rows of a sparse matrix as parallel arrays, with ``shape`` (rows, columns)."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def _sum(self, into: np.ndarray, of: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros(size)
        for lo in range(0, len(self.value), _PART):  # in parts, to hold no second copy of the matrix
            part = slice(lo, lo + _PART)
            out += np.bincount(into[part], self.value[part] * weights[of[part]], size)
        return out

    def times(self, weights: np.ndarray) -> np.ndarray:
        return self._sum(self.row, self.column, weights, self.shape[0])

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return self._sum(self.column, self.row, weights, self.shape[1])


def fit_sparse(x: SparseRows, y: np.ndarray, penalty: float = 1e-4, steps: int = 150,
               rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by full gradient steps of adaptive size (Adam); both classes weigh the same."""
    rows = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w, mean, spread = (np.zeros(x.shape[1] + 1) for _ in range(3))
    for step in range(1, steps + 1):
        miss = rows * (sigmoid(x.times(w[:-1]) + w[-1]) - y)
        slope = np.append(x.transposed_times(miss) + penalty * w[:-1], miss.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _fit(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], width: int, penalty: float, steps: int) -> np.ndarray:
    """Fit by damped Newton steps. ``total`` sums what a function of some rows and their labels gives over all rows."""
    n, ones = total(lambda x, y: np.array([len(y), y.sum()], float))
    share = (ones + 0.5) / (n + 1)
    start = np.append(np.zeros(width), np.log(share / (1 - share)))
    if ones in (0, n):
        return start
    middle = total(lambda x, y: x.sum(axis=0)) / n
    spread = np.maximum(np.sqrt(total(lambda x, y: ((x - middle) ** 2).sum(axis=0)) / n), 1e-9)

    def look(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The loss at ``w``, its slope and its curvature."""

        def part(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            x = np.column_stack([(x - middle) / spread, np.ones(len(x))])
            p = sigmoid(x @ w)
            loss = np.logaddexp(0, -(x @ w) * (2 * y - 1)).sum()
            return np.concatenate([[loss], x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()])

        loss, slope, curve = np.split(total(part) / n, [1, 1 + len(w)])
        return loss[0] + penalty * (w @ w) / 2, slope + penalty * w, curve.reshape(len(w), -1) + penalty * np.eye(len(w))

    w, (best, slope, curve) = start, look(start)
    for _ in range(steps):
        move = np.linalg.solve(curve, slope)
        while (now := look(w - move))[0] > best and np.abs(move).max() > 1e-9:
            move = move / 2
        if best - now[0] < 1e-10:
            break
        w, (best, slope, curve) = w - move, now
    weights = w[:-1] / spread
    return np.append(weights, w[-1] - weights @ middle)


def fit_dense(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Fit a few weights and, last, an intercept by damped Newton steps. One class, or no rows: its smoothed share."""
    return _fit(lambda part: part(x, y), x.shape[1], penalty, steps)


def fit_table(rows: DataFrame, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Fit like ``fit_dense`` on all ``rows``, whose last column is the label. Tasks return only sums over their rows."""

    def total(part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                *x, y = (c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns)
                found = part(np.column_stack(x), y)
                sums = found if sums is None else sums + found
            if sums is not None:
                yield pa.RecordBatch.from_arrays([pa.array([sums.tolist()], pa.list_(pa.float64()))], ["sums"])

        found = [row[0] for row in rows.mapInArrow(add, "sums array<double>").collect()]
        return np.sum(found, axis=0) if found else part(np.zeros((0, width)), np.zeros(0))

    width = len(rows.columns) - 1
    return _fit(total, width, penalty, steps)
