"""Factorisation machines over sparse rows; without factors they are plain linear models.

The score of a row ``x`` is ``bias + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. The pairwise part is
half of ``(sum v_i x_i)^2 - sum (v_i x_i)^2`` for each factor, so it takes time linear in the row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SparseRows:
    """Rows one after another: feature ``ids`` and ``values``, and the ``lengths`` of the rows."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        ids = [r[0] for r in rows] or [np.zeros(0, np.int32)]
        values = [r[1] for r in rows] or [np.zeros(0, np.float32)]
        return cls(np.concatenate(ids).astype(np.int32, copy=False), np.concatenate(values),
                   np.array([len(r[0]) for r in rows], np.int64))

    def take(self, rows: np.ndarray) -> SparseRows:
        ends = np.cumsum(self.lengths)
        lengths = self.lengths[rows]
        first = np.repeat(ends[rows] - lengths - (np.cumsum(lengths) - lengths), lengths)
        places = first + np.arange(lengths.sum())
        return SparseRows(self.ids[places], self.values[places], lengths)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class FactorizationMachine:
    """Binary classifier trained with adaptive gradient steps; ``l1`` pulls idle weights to zero."""

    def __init__(self, features: int, factors: int = 8, rate: float = 0.1, l1: float = 0.0,
                 epochs: int = 10, batch: int = 256, seed: int = 0) -> None:
        self.random = np.random.default_rng(seed)
        self.bias = 0.0
        self.weights = np.zeros(features, np.float32)
        self.vectors = (0.01 * self.random.standard_normal((factors, features))).astype(np.float32)
        self.rate, self.l1, self.epochs, self.batch = rate, l1, epochs, batch

    def _sums(self, rows: SparseRows, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores, and for each factor the sum of ``v_i x_i`` by row."""
        n = len(rows.lengths)
        raw = self.bias + np.bincount(at, self.weights[rows.ids] * rows.values, n)
        totals = np.empty((len(self.vectors), n), np.float64)
        for total, vector in zip(totals, self.vectors, strict=True):
            terms = vector[rows.ids] * rows.values
            total[:] = np.bincount(at, terms, n)
            raw += (total**2 - np.bincount(at, terms**2, n)) / 2
        return raw, totals

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        found = np.zeros(len(rows.lengths))
        for start in range(0, len(found), self.batch):
            part = rows.take(np.arange(start, min(start + self.batch, len(found))))
            found[start:start + self.batch] = sigmoid(self._sums(part, part.row_numbers())[0])
        return found

    def fit(self, rows: SparseRows, labels: np.ndarray, subset: np.ndarray | None = None) -> FactorizationMachine:
        """Fit to 0/1 ``labels``, of the rows in ``subset`` if given.

        With a single class, or no rows, scores become its smoothed share.
        """
        subset = np.arange(len(labels)) if subset is None else subset
        n, classes = len(subset), labels[subset]
        share = (classes.sum() + 0.5) / (n + 1)
        self.bias = float(np.log(share / (1 - share)))
        if not n or classes.min() == classes.max():
            self.vectors[:] = 0
            return self
        seen = [np.full(p.shape, 1e-6, np.float32) for p in (self.weights, self.vectors)]
        seen_bias = 1e-6
        for _ in range(self.epochs):
            order = self.random.permutation(subset)
            for start in range(0, n, self.batch):
                picked = order[start:start + self.batch]
                part = rows.take(picked)
                at = part.row_numbers()
                raw, totals = self._sums(part, at)
                error = (sigmoid(raw) - labels[picked]) / len(picked)
                slope = error[at] * part.values
                self._step(self.weights, seen[0], np.bincount(part.ids, slope, len(self.weights)), self.l1)
                for vector, total, past in zip(self.vectors, totals, seen[1], strict=True):
                    pull = slope * (total[at] - vector[part.ids] * part.values)
                    self._step(vector, past, np.bincount(part.ids, pull, len(vector)), 0.0)
                seen_bias += error.sum() ** 2
                self.bias -= self.rate * error.sum() / np.sqrt(seen_bias)
        return self

    def _step(self, values: np.ndarray, seen: np.ndarray, gradient: np.ndarray, l1: float) -> None:
        seen += gradient**2
        rate = self.rate / np.sqrt(seen)
        values -= rate * gradient
        if l1:
            np.copyto(values, np.sign(values) * np.maximum(np.abs(values) - rate * l1, 0))
