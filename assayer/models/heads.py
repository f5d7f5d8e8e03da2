"""Classification heads for precomputed embeddings: per-label sigmoids or a single softmax."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayer.batches import sum_batches, to_matrix
from assayer.models.classifiers import (
    MAX_MARGIN,
    CONVERGENCE_PARAMS,
    with_label_metadata,
)
from assayer.models.newton import with_intercept
from assayer.models.saved import LinearUnits, logistic

LBFGS_HISTORY_SIZE = 10


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1, keepdims=True)


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute each label's L-BFGS search direction from past steps and gradient differences."""
    alpha_curvature_pairs = []
    for step, grad_diff in reversed(history):
        curvature = np.where(
            _rowwise_dot(step, grad_diff) > 0, _rowwise_dot(step, grad_diff), np.inf
        )
        alpha_curvature_pairs.append(
            (_rowwise_dot(step, gradient) / curvature, curvature)
        )
        gradient = gradient - alpha_curvature_pairs[-1][0] * grad_diff
    direction = precondition(gradient)
    for (step, grad_diff), (alpha, curvature) in zip(
        history, reversed(alpha_curvature_pairs)
    ):
        direction += step * (alpha - _rowwise_dot(grad_diff, direction) / curvature)
    return -direction


def label_head_passes(
    df: DataFrame,
    labels: Sequence[str],
    width: int,
    true_weight: float = 0.5,
    penalty: float = 0.1,
    max_passes: int = 500,
    tolerance: float = 1e-4,
) -> Iterator[LinearUnits]:
    """Train a multi-label head, yielding the model after each pass over the data.

    ``df`` is a materialized DataFrame of ``embedding`` and boolean ``truth`` arrays. The loss
    weights positives by ``true_weight`` and negatives by ``1 - true_weight``. All labels are fitted
    in the same passes by L-BFGS, preconditioned with a shared second-moment matrix, so each pass
    aggregates only one gradient per label. Training stops when no label's expected improvement
    exceeds ``tolerance`` times its initial loss.
    """
    coefs = np.zeros((len(labels), width + 1))
    num_coefs = width + 1
    df = df.select("embedding", "truth")

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        inputs = with_intercept(to_matrix(batch["embedding"]))
        return inputs.T @ inputs

    def evaluate(theta: np.ndarray) -> np.ndarray:
        """Return each label's loss, curvature summed over rows, and gradient at ``theta``."""

        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            inputs = with_intercept(to_matrix(batch["embedding"]))
            truth = to_matrix(batch["truth"])
            weights = np.where(truth > 0, true_weight, 1 - true_weight)
            margins = inputs @ theta.T
            probs = logistic(margins)
            loss = (weights * (np.logaddexp(0, margins) - truth * margins)).sum(axis=0)
            curvature = (weights * probs * (1 - probs)).sum(axis=0)
            return np.c_[loss, curvature, (weights * (probs - truth)).T @ inputs]

        penalties = (
            penalty * np.c_[_rowwise_dot(theta, theta) / 2, np.zeros(len(theta)), theta]
        )
        return sum_batches(df, compute_batch_stats, penalties.shape) + penalties

    gram_matrix = sum_batches(df, compute_gram_matrix, (num_coefs, num_coefs))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix / max(gram_matrix[-1, -1], 1)
    )
    state, history, step_size = evaluate(coefs), deque(maxlen=LBFGS_HISTORY_SIZE), 1.0
    min_improvement = tolerance * state[:, :1]

    def precondition(gradient: np.ndarray) -> np.ndarray:
        return (
            gradient @ eigenvectors / (state[:, 1:2] * eigenvalues + penalty)
        ) @ eigenvectors.T

    for _ in range(max_passes):
        step = step_size * _lbfgs_direction(state[:, 2:], history, precondition)
        converged = (-_rowwise_dot(step, state[:, 2:]) <= min_improvement).all()
        trial = evaluate(coefs + step)
        history.append((step, (trial - state)[:, 2:]))
        accepted = trial[:, :1] <= state[:, :1]
        coefs, state = np.where(accepted, coefs + step, coefs), np.where(
            accepted, trial, state
        )
        step_size = np.where(accepted, 1.0, step_size / 2)
        yield LinearUnits(list(labels), coefs[:, :-1], coefs[:, -1])
        if converged:
            return


def fit_label_heads(
    df: DataFrame, labels: Sequence[str], width: int, **kwargs
) -> LinearUnits:
    """Run ``label_head_passes`` to completion and return the final head."""
    return deque(label_head_passes(df, labels, width, **kwargs), maxlen=1).pop()


def fit_softmax_head(
    df: DataFrame, classes: Sequence[str], penalty: float = 0.01
) -> LinearUnits:
    """Fit a softmax head on materialized ``(embedding, label)`` rows; labels index ``classes``."""
    vectors = df.select(array_to_vector(col("embedding")).alias("features"), "label")
    estimator = LogisticRegression(
        family="multinomial", regParam=penalty, **CONVERGENCE_PARAMS
    )
    model = estimator.fit(with_label_metadata(vectors, len(classes)))
    biases = np.clip(model.interceptVector.toArray(), -MAX_MARGIN, MAX_MARGIN)
    return LinearUnits(list(classes), model.coefficientMatrix.toArray(), biases)
