"""Training, holdout validation and batch scoring for the main fraud model."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit

from assayer.batches import materialize_training_table
from assayer.functions.fields import split_code
from assayer.functions.randomness import Seed
from assayer.models.classifiers import Classifier, train_validation_split
from assayer.models.trees import Boosting, boosted_trees, random_forest
from assayer.operators import metrics
from assayer.operators.features import (
    FeatureMatrix,
    FeatureSpec,
    prepare_features,
    require_columns,
)
from assayer.operators.ordering import top_k
from assayer.operators.sampling import class_sizes, rebalance_by_amount
from assayer.operators.splits import stratified_split
from assayer.plans.fraud.claims import (
    KEY,
    NUMERIC_FEATURES,
    union_sources,
    fraud_label,
    labelled,
    read_claims,
    format_score_output,
)
from assayer.plans.fraud.preparation import main_features
from assayer.plans.fraud.scoring import REVIEW_SIZE
from assayer.runtime import checkpoint, ensure_parallelism, run_concurrently
from assayer.sources.delivery import OutputWriter
from assayer.sources.models import load_model
from assayer.sources.tables import read_table

# Coverage code digits are added at fit time: one feature per digit of the longest training code.
MAIN_FEATURES = FeatureSpec(
    numeric=(
        *("report_days", "vehicle_age", "holder_age", "driver_age", "policy_months"),
        *(
            "vehicle_claims",
            "holder_claims",
            "holder_is_driver",
            "holder_expert",
            "driver_expert",
        ),
        *(
            "liable",
            "police",
            "injured",
            "sla",
            "holder_form",
            "driver_form",
            "alcohol",
        ),
        *NUMERIC_FEATURES,
    ),
    target=("claim_region", "holder_region", "driver_region"),
    count=("brand",),
    one_hot=("claim_cause", "claim_vehicle_type", "claim_language"),
    scaling="none",
)
MAIN_BOOSTING = Boosting(rate=0.2, max_depth=3)
HOLDOUT_SHARE = 0.33


@dataclass(frozen=True)
class FraudModel:
    """Fitted feature encoders and the classifier trained on their output."""

    coverage_digits: int
    matrix: FeatureMatrix
    classifier: Classifier

    def score(self, inputs: DataFrame) -> DataFrame:
        """Score the output of ``build_model_inputs``, replacing its features with ``prob``."""
        features = _vectorize_features(
            self.matrix, _split_coverage_digits(inputs, self.coverage_digits)
        )
        scored = self.classifier.score(features).withColumn("prob", col("probs")[1])
        return scored.drop("features", "probs")


def build_model_inputs(
    claims: DataFrame, source: str, *passthrough_cols: str
) -> DataFrame:
    """Derive the main model's input columns from all raw claims of one source."""
    with_source = ensure_parallelism(claims, KEY).withColumn("source", lit(source))
    return main_features(
        with_source, *NUMERIC_FEATURES, *MAIN_FEATURES.one_hot, *passthrough_cols
    ).drop("source")


def training_inputs(claims: DataFrame) -> DataFrame:
    """Return checkpointed model inputs for the labelled claims, with ``label`` and ``amount``.

    Features are derived before any claim is dropped or held out, so that frequency features are
    consistent across splits. They do not use labels, so this causes no target leakage.
    """
    outcome_cols = ("fraud", "claim_amount")
    return checkpoint(
        labelled(build_model_inputs(claims, "train", *outcome_cols)).drop(*outcome_cols)
    )


def _split_coverage_digits(inputs: DataFrame, num_digits: int) -> DataFrame:
    return inputs.withColumns(split_code("coverage", num_digits, "coverage")).drop(
        "coverage"
    )


def _vectorize_features(matrix: FeatureMatrix, inputs: DataFrame) -> DataFrame:
    return matrix.transform(inputs).withColumn(
        "features", array_to_vector(col("features"))
    )


def fit_fraud_model(
    train: DataFrame, fit_classifier: Callable[[DataFrame], Classifier], seed: Seed
) -> FraudModel:
    """Fit the encoders on ``training_inputs``, rebalance by amount and train the classifier.

    Each sampled claim stays a single row, weighted by the number of times it was sampled.
    """
    num_digits = train.agg(F.max(array_size("coverage"))).first()[0] or 0
    numeric_cols = (
        *MAIN_FEATURES.numeric,
        *split_code("coverage", num_digits, "coverage"),
    )
    train, spec = _split_coverage_digits(train, num_digits), replace(
        MAIN_FEATURES, numeric=numeric_cols
    )
    matrix, balanced = run_concurrently(
        lambda: prepare_features(train, spec, KEY),
        lambda: rebalance_by_amount(train, KEY, "label", "amount", seed).filter(
            "copies > 0"
        ),
    )
    weighted = _vectorize_features(matrix, balanced).selectExpr(
        KEY, "label", "features", "copies as weight"
    )
    return FraudModel(
        num_digits,
        matrix,
        fit_classifier(materialize_training_table(weighted, KEY, min_task_rows=4_000)),
    )


def fit_fraud_forest(
    train: DataFrame, seed: Seed, trees: int = 100, depth: int = 5
) -> FraudModel:
    """Run ``fit_fraud_model`` with a random forest classifier."""
    fit_classifier = partial(
        random_forest, classes=2, trees=trees, depth=depth, seed=seed
    )
    return fit_fraud_model(train, fit_classifier, seed)


def fraud_holdout_validation(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    seed: Seed = 0,
    share: float = HOLDOUT_SHARE,
    boosting: Boosting = MAIN_BOOSTING,
) -> DataFrame:
    """Train boosted trees and measure the share of holdout fraud amount in the top 100 claims.

    The number of trees is selected on a validation set of 10% of the training claims. Writes the
    class counts and the holdout's ROC points, confusion matrix and summary metrics.
    """
    writer = OutputWriter(spark, output, "fraud_holdout_validation")
    raw_claims = read_table(spark, data, "claims")
    return validate_on_holdout(
        raw_claims, training_inputs(raw_claims), writer, seed, share, boosting
    )


def validate_on_holdout(
    raw_claims: DataFrame,
    inputs: DataFrame,
    writer: OutputWriter,
    seed: Seed,
    share: float = HOLDOUT_SHARE,
    boosting: Boosting = MAIN_BOOSTING,
) -> DataFrame:
    """Run holdout validation on raw claims and their precomputed ``training_inputs``."""
    split_inputs, class_counts = run_concurrently(
        lambda: stratified_split(inputs, KEY, "label", share, seed),
        lambda: class_sizes(raw_claims.select(fraud_label().alias("label")), "label"),
    )
    labels_by_name = {"frauds": 1, "non_frauds": 0, "dropped_bad_labels": None}
    writer.report(
        "classes",
        {name: class_counts.get(label, 0) for name, label in labels_by_name.items()},
    )

    def fit_classifier(df: DataFrame) -> Classifier:
        train, validation = train_validation_split(df, KEY, seed)
        return boosted_trees(train, 2, boosting, seed, validation)

    model = fit_fraud_model(
        split_inputs.filter("split = 'train'"), fit_classifier, seed
    )
    scored = checkpoint(model.score(split_inputs))

    holdout = scored.filter("split = 'holdout'")
    captured_share = _evaluate_holdout(holdout, writer)
    top_claims = top_k(holdout, "prob", KEY, REVIEW_SIZE).select(KEY, "position")
    return scored.join(top_claims, KEY, "left").select(
        KEY,
        "label",
        "split",
        "prob",
        col("position").isNotNull().alias("in_top"),
        lit(captured_share).cast("double").alias("captured_share"),
    )


def _evaluate_holdout(holdout: DataFrame, writer: OutputWriter) -> float | None:
    """Write the holdout metrics and return the share of fraud amount in the top-ranked claims."""

    def write_roc_and_compute_auc() -> float | None:
        roc_curve = checkpoint(metrics.roc(holdout, "prob", "label"))
        writer.csv("roc", roc_curve.select(*metrics.ROC_POINT))
        return roc_curve.agg(metrics.area_under_curve()).first()[0]

    auc, capture_metrics, _ = run_concurrently(
        write_roc_and_compute_auc,
        lambda: metrics.amount_capture(
            holdout, "prob", "label", "amount", KEY, REVIEW_SIZE
        ).first(),
        lambda: writer.csv(
            "confusion_matrix", metrics.confusion_matrix(holdout, "prob", "label")
        ),
    )
    writer.report("holdout", {"auc": auc, **capture_metrics.asDict()})
    return capture_metrics.amount_recall


def fraud_score_new_claims(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    seed: Seed = 0,
    trees: int = 100,
    depth: int = 5,
) -> DataFrame:
    """Train a random forest on all labelled claims, then score both labelled and new claims.

    Saves the encoders and forest as ``model`` and scores with the reloaded copy. Predictions for
    the new claims are written to the ``ID,PROB`` CSV ``scores``.
    """
    writer = OutputWriter(spark, output, "fraud_score_new_claims")
    claims, new_claims = read_claims(spark, data)
    require_columns(new_claims, claims.drop("fraud", "claim_amount").columns)
    train, test = run_concurrently(
        lambda: training_inputs(claims), lambda: build_model_inputs(new_claims, "test")
    )
    model = writer.model("model", fit_fraud_forest(train, seed, trees, depth))
    new_scores = checkpoint(model.score(test))
    writer.csv("scores", format_score_output(new_scores, "prob"))
    return union_sources(model.score(train).select(KEY, "prob"), new_scores)


def apply_fraud_model(
    spark: SparkSession,
    model: str,
    claims: str,
    output: str | None = None,
    *,
    source: str = "test",
) -> DataFrame:
    """Score a Parquet table of claims with a saved model and write the ``ID,PROB`` CSV ``scores``.

    The model is not refitted. ``source`` selects the registration year from ``SOURCE_YEARS``.
    """
    inputs = build_model_inputs(spark.read.parquet(claims), source)
    scored = checkpoint(load_model(spark, model).score(inputs))
    OutputWriter(spark, output, "apply_fraud_model").csv(
        "scores", format_score_output(scored, "prob")
    )
    return scored
