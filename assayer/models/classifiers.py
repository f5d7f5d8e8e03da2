"""A common interface for MLlib classifiers.

Training functions take a materialized DataFrame, ideally from ``materialize_training_table``, with
``features``, ``label`` and an optional ``weight``. Every model has a ``score`` method that adds
``probs``. Linear models train to convergence; networks use early stopping on validation loss.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Literal, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    log,
    size,
    transform,
    unwrap_udt,
)

from assayer.batches import to_matrix, materialize_training_table
from assayer.functions.numbers import clip, double_array_literal, ratio, sigmoid
from assayer.functions.randomness import Seed, integer_seed, uniform
from assayer.functions.vectors import normalised
from assayer.models.bayes import VectorNaiveBayesModel
from assayer.models.kernels import KernelMap, fit_kernel_map
from assayer.models.networks import (
    SparseNetwork,
    merged_stages,
    sparse_stages,
    stored_stages,
)
from assayer.models.newton import fit_newton, logistic_statistics, with_intercept
from assayer.operators.sampling import replicate_by_plan, weighted_resample
from assayer.runtime import MAX_CONCURRENT_JOBS, checkpoint, map_concurrently
from assayer.sizes import row_count, store

# Classes absent from the training data have infinite margins, which are clipped to this magnitude.
MAX_MARGIN = 1e3
# A fit stops once the improvement over twenty iterations is below ``tol`` times the initial loss.
# ``maxIter`` only guards against non-convergence.
CONVERGENCE_PARAMS = {"tol": 1e-2, "maxIter": 1000}

# Limit concurrency: fits multiply across searches, folds and classes, and each running fit caches
# its own copy of the training data.
_running_fits = threading.Semaphore(MAX_CONCURRENT_JOBS)
_next_fit = threading.Lock()
# Features per concurrency slot. An optimiser keeps dozens of dense vectors on the driver, so wider
# models take multiple slots.
FEATURES_PER_FIT = 1 << 16
# Cached values per concurrency slot. Larger fits take multiple slots to avoid spilling to disk.
VALUES_PER_FIT = 1 << 26
# Dense row count at which NumPy's speedup over MLlib's MLP outweighs Python task startup cost.
DENSE_TASK_ROWS = 80_000
# Minimum resampled row count at which merging duplicates is worthwhile.
MIN_MERGED_ROWS = 10_000


class Classifier(Protocol):
    """A model that adds ``probs`` to a DataFrame with a ``features`` column."""

    def score(self, df: DataFrame) -> DataFrame: ...


def first_features(df: DataFrame) -> Any:
    """Return the feature vector of an arbitrary row."""
    first_row = df.select("features").first()
    if first_row is None:
        raise ValueError("there are no training rows")
    return first_row.features


def is_sparse(features: Any) -> bool:
    """Return whether ``features`` is a sparse MLlib vector."""
    return isinstance(features, SparseVector)


def apply_with_mapped_features(
    mapping: Any, df: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` to features transformed by a fitted ``mapping``, then restore the originals."""
    result = func(mapping.transform(df.withColumn("_plain", col("features"))))
    return result.withColumn("features", col("_plain")).drop("_plain")


def train_validation_split(
    df: DataFrame, key: str, seed: Seed, share: float = 0.1
) -> list[DataFrame]:
    """Split into training and validation sets, holding out a random fraction for early stopping."""
    is_validation = uniform(f"validation:{seed}", key) < share
    return [df.filter(~is_validation), df.filter(is_validation)]


def early_stopping_step(losses: Sequence[float], patience: int, min_gain: float) -> int:
    """Return the best step (1-based), given the validation loss after each step.

    A step is an improvement if it lowers the best loss by more than the fraction ``min_gain``. The
    search stops after ``patience`` consecutive steps without improvement.
    """
    best_idx = 0
    for i, loss in enumerate(losses):
        if loss < losses[best_idx] * (1 - min_gain):
            best_idx = i
        elif i - best_idx >= patience:
            break
    return best_idx + 1


def fit_estimator(estimator: Any, df: DataFrame, load: int = 1) -> Any:
    """Fit an MLlib estimator, blocking until enough concurrency slots are free.

    The fit holds ``load`` slots, capped at ``MAX_CONCURRENT_JOBS``.
    """
    slots = min(load, MAX_CONCURRENT_JOBS)
    with _next_fit:
        for _ in range(slots):
            _running_fits.acquire()
    try:
        return estimator.fit(df)
    finally:
        _running_fits.release(slots)


def with_label_metadata(df: DataFrame, classes: int) -> DataFrame:
    """Set the class count in MLlib's label metadata, since a small sample may omit classes."""
    return df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": classes}}
    )


def weight_col_params(df: DataFrame) -> dict[str, str]:
    """Return estimator params that set ``weightCol`` if ``df`` has a ``weight`` column."""
    return {"weightCol": "weight"} if "weight" in df.columns else {}


def _with_model_outputs(
    df: DataFrame,
    models: Sequence[Callable[[DataFrame], DataFrame]],
    output: Column,
    name: str,
) -> DataFrame:
    """Add an array column with each model's ``output``, computed in a single pass."""
    input_cols = df.columns
    output_cols = [f"_output{i}" for i in range(len(models))]
    for i, model in enumerate(models):
        df = model(df).select(
            *input_cols, *output_cols[:i], output.alias(output_cols[i])
        )
    return df.select(*input_cols, array(*output_cols).alias(name))


def with_ensemble_votes(df: DataFrame, members: Sequence[Classifier]) -> DataFrame:
    """Add ``votes``, the positive-class probability from each binary classifier."""
    return _with_model_outputs(
        df, [member.score for member in members], col("probs")[1], "votes"
    )


@dataclass(frozen=True)
class MllibClassifier:
    """Adapter for a probabilistic MLlib model."""

    model: Any

    def score(self, df: DataFrame) -> DataFrame:
        """Add class probabilities as ``probs``."""
        scored = self.model.transform(df)
        return scored.select(
            *df.columns, vector_to_array(col("probability")).alias("probs")
        )


@dataclass(frozen=True)
class OneVsRest:
    """One binary MLlib model per class; ``scale`` converts raw predictions to log odds."""

    models: list
    scale: float = 1.0

    def margins(self, df: DataFrame) -> DataFrame:
        """Add ``margins``, each model's signed output."""
        raw = vector_to_array(col("rawPrediction"))[1]
        margin = clip(raw * self.scale, -MAX_MARGIN, MAX_MARGIN)
        return _with_model_outputs(
            df, [model.transform for model in self.models], margin, "margins"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probs``: the sigmoid of each margin, normalised to sum to 1."""
        probs = normalised(transform("margins", sigmoid))
        return self.margins(df).withColumn("probs", probs).drop("margins")


def binarise_labels(df: DataFrame, number: int) -> DataFrame:
    """Set ``label`` to 1 for class ``number`` and 0 for all other classes."""
    return df.withColumn("label", (col("label") == number).cast("int"))


def _estimate_linear_fit_load(train: DataFrame) -> int:
    """Estimate the number of concurrency slots needed to fit a linear model on ``train``."""
    num_features = len(first_features(train))
    num_values = train.agg(F.sum(size(unwrap_udt("features")["values"]))).first()[0]
    return math.ceil(
        max(num_features / FEATURES_PER_FIT, num_values / VALUES_PER_FIT, 1)
    )


def _fit_one_vs_rest(
    train: DataFrame, classes: int, fit: Callable[[DataFrame, int], Any]
) -> OneVsRest:
    load = _estimate_linear_fit_load(train)
    models = map_concurrently(
        lambda i: fit(binarise_labels(train, i), load), range(classes)
    )
    return OneVsRest(models)


@dataclass(frozen=True)
class CalibratedClassifier:
    """A base model whose ``margins`` are calibrated with one fitted sigmoid per class."""

    base: Any
    slopes: np.ndarray
    intercepts: np.ndarray

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margins`` and calibrated ``probs``, the latter normalised to sum to 1."""
        slopes = double_array_literal(self.slopes)
        intercepts = double_array_literal(self.intercepts)
        calibrated = transform(
            "margins", lambda m, i: sigmoid(slopes[i] * m + intercepts[i])
        )
        return self.base.margins(df).withColumn("probs", normalised(calibrated))


def calibrate(base_model: Any, train: DataFrame, classes: int) -> CalibratedClassifier:
    """Calibrate margins with Platt scaling, fitting all classes in the same passes."""

    def compute_statistics(
        batch: pa.RecordBatch, coefficients: np.ndarray
    ) -> np.ndarray:
        margins = to_matrix(batch["margins"])
        labels = batch["label"].to_numpy()[:, None]
        weights = np.ones(labels.shape)
        class_stats = [
            logistic_statistics(
                with_intercept(margins[:, i]), labels == i, weights, coef[None]
            )
            for i, coef in enumerate(coefficients)
        ]
        return np.concatenate(class_stats)

    margins = checkpoint(base_model.margins(train).select("margins", "label"))
    initial_coefs = np.tile([1.5, 0.0], (classes, 1))
    fitted_coefs = fit_newton(
        margins, compute_statistics, initial_coefs, l2=1.0, tolerance=1e-3
    )
    return CalibratedClassifier(base_model, fitted_coefs[:, 0], fitted_coefs[:, 1])


def logistic_ovr(train: DataFrame, classes: int, penalty: float = 0.2) -> OneVsRest:
    """Fit one-vs-rest logistic regression with L2 regularisation."""
    params = {"regParam": penalty, **CONVERGENCE_PARAMS, **weight_col_params(train)}

    def fit(df: DataFrame, load: int) -> Any:
        return fit_estimator(classification.LogisticRegression(**params), df, load)

    return _fit_one_vs_rest(train, classes, fit)


def naive_bayes(
    train: DataFrame, classes: int, smoothing: float = 1.0
) -> VectorNaiveBayesModel:
    """Fit multinomial naive Bayes on counts or other non-negative features."""
    estimator = classification.NaiveBayes(
        smoothing=smoothing, **weight_col_params(train)
    )
    model = fit_estimator(estimator, train)
    # MLlib only indexes the classes present in the training data.
    observed_labels = sorted(
        row.label for row in train.select("label").distinct().collect()
    )
    log_likelihoods = np.zeros((model.numFeatures, classes))
    log_likelihoods[:, observed_labels] = model.theta.toArray().T
    log_priors = np.full(classes, -np.inf)
    log_priors[observed_labels] = model.pi.toArray()
    return VectorNaiveBayesModel(log_likelihoods, log_priors)


def _log_loss(model: Classifier, df: DataFrame, eps: float = 1e-15) -> float:
    if isinstance(model, SparseNetwork):
        return model.log_loss(df, eps)
    scored = model.score(df)
    weight = col("weight") if "weight" in scored.columns else lit(1)
    row_loss = -log(greatest(get("probs", col("label").cast("int")), lit(eps)))
    return scored.agg(ratio(F.sum(weight * row_loss), F.sum(weight), 0)).first()[0]


def _train_dense_stages(train: DataFrame, estimator: Any) -> Iterator[MllibClassifier]:
    while True:
        model = fit_estimator(estimator, train)
        yield MllibClassifier(model)
        estimator.setInitialWeights(model.weights)


def mlp(
    train: DataFrame,
    validation: DataFrame,
    classes: int,
    hidden_sizes: Sequence[int],
    key: str,
    seed: Seed = 0,
    stage_iterations: int = 15,
    patience: int = 2,
    min_gain: float = 0.005,
) -> MllibClassifier | SparseNetwork:
    """Fit a multilayer perceptron classifier with the given hidden layer sizes.

    Training runs in stages, and ``early_stopping_step`` selects one by its ``validation`` loss. The
    MLP does not support sample weights, so weighted rows are first resampled in proportion to their
    weight. Sparse vectors are never densified; NumPy multiplies them in blocks, as it does the
    dense vectors of large datasets.
    """
    if is_resampled := "weight" in train.columns:
        plan = weighted_resample(
            train.select(key, "weight"), key, "weight", row_count(train), seed
        )
        train = materialize_training_table(
            store(replicate_by_plan(train, plan, key)), key, "copy_no"
        )
    features = first_features(train)
    estimator = classification.MultilayerPerceptronClassifier(
        layers=[len(features), *hidden_sizes, classes],
        maxIter=stage_iterations,
        seed=integer_seed(seed),
    )
    if is_sparse(features):
        model_iter = sparse_stages(train, key, estimator)
    elif is_resampled and row_count(train) >= MIN_MERGED_ROWS:
        model_iter = merged_stages(train, key, estimator, DENSE_TASK_ROWS)
    elif num_tasks := row_count(train) // DENSE_TASK_ROWS:
        model_iter = stored_stages(train, estimator, num_tasks)
    else:
        model_iter = _train_dense_stages(train, estimator)
    stages, losses = [], []
    while len(stages) * stage_iterations < CONVERGENCE_PARAMS["maxIter"]:
        stages.append(next(model_iter))
        losses.append(_log_loss(stages[-1], validation))
        if early_stopping_step(losses, patience, min_gain) + patience <= len(stages):
            break
    return stages[early_stopping_step(losses, patience, min_gain) - 1]


def linear_svm(train: DataFrame, classes: int, penalty: float = 1e-3) -> OneVsRest:
    """Fit a one-vs-rest linear SVM. Use ``calibrate`` to get meaningful probabilities."""
    params = {"regParam": penalty, "standardization": False, **CONVERGENCE_PARAMS}

    def fit(df: DataFrame, load: int) -> Any:
        estimator = classification.LinearSVC(**params, **weight_col_params(df))
        return fit_estimator(estimator, with_label_metadata(df, 2), load)

    return _fit_one_vs_rest(train, classes, fit)


@dataclass(frozen=True)
class KernelClassifier:
    """Linear classifiers applied to kernel-mapped features."""

    kernel: KernelMap
    linear: OneVsRest

    def margins(self, df: DataFrame) -> DataFrame:
        """Add per-class decision scores as ``margins``."""
        return apply_with_mapped_features(self.kernel, df, self.linear.margins)

    def score(self, df: DataFrame) -> DataFrame:
        """Add class probabilities as ``probs``."""
        return apply_with_mapped_features(self.kernel, df, self.linear.score)


def kernel_svm(
    train: DataFrame,
    classes: int,
    key: str,
    kernel: Literal["linear", "polynomial", "gaussian"] = "gaussian",
    gamma: float | None = None,
    landmarks: int = 512,
    penalty: float = 1e-3,
    seed: Seed = 0,
) -> OneVsRest | KernelClassifier:
    """Fit ``linear_svm`` on a kernel approximation built from ``landmarks`` rows."""
    if kernel == "linear":
        return linear_svm(train, classes, penalty)
    num_features = len(first_features(train))
    kernel_map = fit_kernel_map(
        train, key, num_features, kernel, landmarks, seed, gamma
    )
    return KernelClassifier(
        kernel_map, linear_svm(kernel_map.stored(train), classes, penalty)
    )
