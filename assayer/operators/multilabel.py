"""Evaluation metrics for multi-label classification.

The input has one row per item, with a ``scores`` array of probabilities and a ``truth`` array of
booleans, both in the order of ``labels``. Per-item metrics do not require a shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from assayer.functions.numbers import clip, double_array_literal, typed_literal, ratio
from assayer.operators.metrics import area_under_curve, precision_recall_f1, roc
from assayer.runtime import literal_table

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-7


def _explode_label_scores(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the arrays into one ``(place, score, is_true)`` row per item and label."""
    scores = df.select(
        *passthrough_cols, "truth", posexplode("scores").alias("place", "score")
    )
    return scores.select(
        *passthrough_cols, "place", "score", col("truth")[col("place")].alias("is_true")
    )


def _attach_label_names(per_label: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Replace the label index ``place`` with its name, including labels with no scored items."""
    names = literal_table(
        per_label.sparkSession, enumerate(labels), "place int, label string"
    )
    return names.join(per_label, "place", "left").drop("place")


def _count_true(flags: Column) -> Column:
    return size(array_remove(flags, False))


def r_precision(labels: Sequence[str]) -> Column:
    """Compute the precision of an item's top R scores, where R is its number of true labels.

    Ties are broken by label name in descending order.
    """
    name_ranks = typed_literal(
        [sorted(labels).index(name) for name in labels], "array<int>"
    )
    ranking = sort_array(
        arrays_zip("scores", name_ranks.alias("name"), "truth"), asc=False
    )
    support = _count_true(col("truth"))
    return ratio(_count_true(F.slice(ranking, 1, support)["truth"]), support, 0)


def per_item_metrics(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Compute counts, accuracy, precision, recall and R-precision for each item."""
    predictions = transform("scores", lambda score: score >= DECISION_THRESHOLD)
    counts = df.select(
        key,
        _count_true(col("truth")).alias("support"),
        _count_true(predictions).alias("predicted"),
        _count_true(zip_with(predictions, "truth", lambda a, b: a & b)).alias("hits"),
        r_precision(labels).alias("r_precision"),
    )
    support = col("support")
    predicted = col("predicted")
    true_positives = col("hits")
    return counts.withColumns(
        {
            "accuracy": (len(labels) - support - predicted + 2 * true_positives)
            / len(labels),
            "precision": ratio(true_positives, predicted, 0),
            "recall": ratio(true_positives, support, 0),
        }
    )


def pooled_metrics(per_item: DataFrame) -> DataFrame:
    """Aggregate ``per_item_metrics`` over all item-label pairs into a single row."""
    item_count = count("*")
    micro_metrics = precision_recall_f1(
        F.sum("hits"), F.sum("predicted"), F.sum("support")
    )
    return per_item.agg(
        item_count.alias("items"),
        ratio(count_if(col("accuracy") == 1), item_count, 0).alias("exact_match"),
        ratio(F.sum("accuracy"), item_count, 0).alias("accuracy"),
        *[metric.alias(name) for name, metric in micro_metrics.items()],
        ratio(F.sum("r_precision"), item_count, 0).alias("r_precision"),
    )


def per_label_metrics(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute counts, accuracy, precision, recall, F1 and AUC for each label."""
    count_at_score = col("positives") + col("negatives")
    is_predicted = col("threshold") >= DECISION_THRESHOLD
    totals = (
        roc(_explode_label_scores(df), "score", "is_true", ["place"])
        .groupBy("place")
        .agg(
            F.sum(count_at_score).alias("items"),
            F.sum("positives").alias("support"),
            F.sum(when(is_predicted, count_at_score)).alias("predicted"),
            F.sum(when(is_predicted, col("positives"))).alias("hits"),
            area_under_curve().alias("auc"),
        )
    )
    count_cols = ["items", "support", "predicted", "hits"]
    n, support, predicted, true_positives = map(col, count_cols)
    return (
        _attach_label_names(totals, labels)
        .fillna(0, count_cols)
        .select(
            "label",
            support,
            predicted,
            true_positives,
            ratio(n - support - predicted + 2 * true_positives, n, 0).alias("accuracy"),
            *[
                metric.alias(name)
                for name, metric in precision_recall_f1(
                    true_positives, predicted, support
                ).items()
            ],
            "auc",
        )
    )


def multilabel_summary(
    df: DataFrame, per_label: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return one row with the pooled metrics and macro averages of ``per_label_metrics``."""
    macro_f1, macro_auc = per_label.agg(avg("f1"), avg("auc")).first()
    with_dummy_key = df.withColumn("_item", lit(0))
    return pooled_metrics(per_item_metrics(with_dummy_key, "_item", labels)).select(
        "items",
        "exact_match",
        *[
            col(metric).alias(f"micro_{metric}")
            for metric in ("precision", "recall", "f1")
        ],
        lit(macro_f1).cast("double").alias("macro_f1"),
        lit(macro_auc).cast("double").alias("macro_auc"),
        "r_precision",
    )


def cross_entropy(score: Column, is_true: Column) -> Column:
    """Compute the log loss of a single score after clipping it away from 0 and 1."""
    p = clip(score, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return -log(when(is_true, p).otherwise(1 - p))


def log_loss(
    df: DataFrame,
    labels: Sequence[str],
    label_weights: Mapping[str, float] | None = None,
    negative_weight: float = 0.07,
) -> DataFrame:
    """Compute mean standard and asymmetric cross-entropy per label and overall (``all``).

    The asymmetric loss favours positives: it scales the loss by ``(1 - w) * p + w`` for a true
    label and by ``w * p`` for a false one, where ``w`` is ``negative_weight``. ``label_weights``
    sets each label's weight (1 by default) in the ``all`` row.
    """
    score = col("score")
    is_true = col("is_true")
    w = negative_weight
    p = clip(score, MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    base_loss = cross_entropy(score, is_true)
    losses = {
        "log_loss": base_loss,
        "asymmetric_loss": base_loss * when(is_true, (1 - w) * p + w).otherwise(w * p),
    }
    means = [avg(loss).alias(name) for name, loss in losses.items()]
    per_label = (
        _explode_label_scores(df)
        .groupBy("place")
        .agg(count("*").alias("pairs"), *means)
    )

    # Each label contributes to its own row with weight 1 and to "all" with its label weight.
    weight = double_array_literal(
        (label_weights or {}).get(name, 1.0) for name in labels
    )[col("place")]
    weight_map = create_map("place", lit(1.0), lit(len(labels)), weight)
    rows = per_label.select(
        "pairs", *losses, explode(weight_map).alias("place", "weight")
    )
    totals = rows.groupBy("place").agg(
        F.sum("pairs").alias("pairs"),
        *[
            ratio(F.sum(col(n) * col("weight")), F.sum("weight")).alias(n)
            for n in losses
        ],
    )
    return _attach_label_names(totals, [*labels, "all"]).fillna(0, ["pairs"])
