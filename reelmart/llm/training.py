"""Shared classifier utilities: bounded sampling of labelled texts, and logistic regression."""

import math
from collections import deque
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from reelmart.llm.arrays import owners
from reelmart.llm.texts import sanitize_text
from reelmart.sources.scratch import materialize

MAX_LABELLED_ROWS = 20_000
_SAMPLE_PARTITIONS = 8


def is_held_out(folds: int = 5) -> Column:
    """Assign one in `folds` documents to the holdout set, based only on a hash of `doc_id`."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents by `doc_id` hash and return distinct (`text`, `label`).

    Labels other than 0 and 1, and labels without a document, are ignored. Only the sampled ids are
    broadcast, so the corpus is not shuffled.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = texts.select(sanitize_text("text").alias("text"), "label").distinct()
    return materialize(sample).coalesce(_SAMPLE_PARTITIONS)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        num_rows, num_cols = matrix.shape
        columns = np.tile(np.arange(num_cols), num_rows)
        return cls(
            columns, matrix.ravel(), np.arange(num_rows + 1) * num_cols, num_cols
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        products = self.values * weights[self.columns]
        return np.bincount(owners(self.offsets), products, len(self.offsets) - 1)

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        scaled = self.values * np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.columns, scaled, self.width)


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    penalty: float,
    positive_weight: float = 1.0,
    max_iter: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with L-BFGS, minimising log loss plus `penalty` / 2 * ||weights||^2."""
    sample_weights = np.where(labels == 1, positive_weight, 1.0)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = features.times(weights) + params[-1]
        errors = sample_weights * (sigmoid(logits) - labels)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        grad = np.append(
            features.weighted_sum(errors) + penalty * weights, errors.sum()
        )
        return loss + penalty / 2 * weights @ weights, grad

    params, history = np.zeros(features.width + 1), deque(maxlen=20)
    loss, grad = loss_and_gradient(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * step @ grad + 1e-12:
            step /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params[:-1], float(params[-1])


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `grad` by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return grad / max(math.hypot(*grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
