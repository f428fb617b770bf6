"""Small logistic regression models over sparse vectors, fitted in memory on a bounded number of examples."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardmart.llm.batches import from_binary_array
from cardmart.llm.quality_views import NUM_BUCKETS, FEATURE_DTYPE

# Feature selection threshold on the chi-squared statistic against the label (p = 0.001).
MIN_CHI_SQUARED = 10.83
CLASSIFIER_PENALTY = 0.1
BLEND_PENALTY = 0.01
MAX_NEWTON_STEPS = 25
MAX_CG_STEPS = 15
TOLERANCE = 1e-3


class SparseVectors(NamedTuple):
    """`size` sparse vectors in coordinate (COO) format: vector `rows[i]` has `values[i]` in column `columns[i]`."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, view: pa.Array) -> SparseVectors:
        features, offsets = from_binary_array(view, FEATURE_DTYPE)
        rows = np.repeat(np.arange(len(view), dtype=np.int32), np.diff(offsets))
        return cls(len(view), rows, features["bucket"], features["value"])

    @classmethod
    def dense(cls, *columns: np.ndarray) -> SparseVectors:
        values = np.column_stack(columns)
        return cls(
            len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
        )

    def select(self, columns: np.ndarray) -> SparseVectors:
        """Select the given columns and reindex them from zero."""
        index_map = np.full(NUM_BUCKETS, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        reindexed = index_map[self.columns]
        selected = np.flatnonzero(reindexed >= 0)
        rows = self.rows[selected].astype(np.intp)
        columns = reindexed[selected].astype(np.intp)
        return SparseVectors(
            self.size, rows, columns, self.values[selected].astype(float)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.size)


class LinearModel(NamedTuple):
    columns: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, vectors: SparseVectors) -> np.ndarray:
        return vectors.select(self.columns).dot(self.weights) + self.bias


def fit_classifier(vectors: SparseVectors, labels: np.ndarray) -> LinearModel:
    """Fit a logistic regression on features selected by a chi-squared test.

    Features are scaled by their log-count ratios (Wang and Manning, ACL 2012).
    """
    total, positives = len(labels), labels.sum()
    doc_freq = np.bincount(vectors.columns, minlength=NUM_BUCKETS)
    columns = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[columns].astype(float)
    positive_freq = np.bincount(
        vectors.columns[labels[vectors.rows]], minlength=NUM_BUCKETS
    )[columns]
    denominator = doc_freq * (total - doc_freq) * positives * (total - positives)
    is_significant = (
        total * (positive_freq * total - doc_freq * positives) ** 2
        > MIN_CHI_SQUARED * denominator
    )

    # Smooth towards the base rate so that a feature seen only twice isn't overweighted.
    base_rate = (positives + 1) / (total + 2)
    scale = np.log(
        (positive_freq / base_rate + 2)
        / ((doc_freq - positive_freq) / (1 - base_rate) + 2)
    )[is_significant]
    selected = vectors.select(columns[is_significant])
    scaled = selected._replace(values=selected.values * scale[selected.columns])
    weights, bias = _fit_logistic(scaled, len(scale), labels, CLASSIFIER_PENALTY)
    return LinearModel(columns[is_significant], weights * scale, bias)


def fit_platt_scaling(scores: list[np.ndarray], labels: np.ndarray) -> LinearModel:
    """Fit a model that maps one or more held-out scores to calibrated log-odds (Platt, 1999)."""
    return LinearModel(
        np.arange(len(scores)),
        *_fit_logistic(
            SparseVectors.dense(*scores), len(scores), labels, BLEND_PENALTY
        ),
    )


def _fit_logistic(
    vectors: SparseVectors, width: int, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Newton's method.

    Label smoothing avoids extreme log-odds when labels are few or all of one class.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    penalties = np.append(np.full(width, penalty), 1e-6)

    def forward(weights: np.ndarray) -> np.ndarray:
        return vectors.dot(weights) + weights[-1]

    def backward(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(vectors.columns, vectors.values * errors[vectors.rows], width),
            errors.sum(),
        )

    def compute_loss(weights: np.ndarray) -> float:
        margins = forward(weights)
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(width + 1)
    best_loss = compute_loss(weights)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(forward(weights) / 2)) / 2
        curvature = probabilities * (1 - probabilities)
        gradient = backward(probabilities - targets) + penalties * weights
        step = _solve_conjugate_gradient(
            lambda direction: backward(curvature * forward(direction))
            + penalties * direction,
            gradient,
        )
        while (new_loss := compute_loss(weights - step)) > best_loss:
            step /= 2
        weights, improvement, best_loss = weights - step, best_loss - new_loss, new_loss
        if improvement <= TOLERANCE * best_loss:
            break
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` by conjugate gradients. The matrix must be positive definite."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(MAX_CG_STEPS):
        if (residual_norm_sq := residual @ residual) <= 10 * TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
