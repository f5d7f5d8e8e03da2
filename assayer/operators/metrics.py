"""Exact evaluation metrics for binary and multiclass classification.

Rows are aggregated by distinct score before sorting, and the sort is distributed, so neither
a frequent score nor a large group ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from assayer.functions.numbers import ratio, string_array_literal
from assayer.operators.joins import null_safe_join
from assayer.operators.ordering import running_totals, top_k
from assayer.runtime import literal_table

MONEY = "decimal(28,2)"
ROC_POINT = ("threshold", "true_positives", "false_positives", "tpr", "fpr")


def amount_capture(
    df: DataFrame,
    score: str,
    label: str,
    amount: str,
    key: str,
    k: int = 100,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the amount captured by positive rows among each group's top ``k`` scores.

    ``amount_recall`` divides the captured amount by the total amount of all positive rows, and
    ``amount_precision`` divides it by the total amount of the top ``k`` rows.
    """
    rows = df.select(*by, key, score, label, amount)
    combined = top_k(rows, score, key, k, by).unionByName(
        rows, allowMissingColumns=True
    )
    is_top_k = col("position").isNotNull()
    is_positive = col(label) == 1

    def sum_amount(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(amount))), lit(0)).cast(MONEY)

    totals = combined.groupBy(*by).agg(
        count_if(is_top_k).alias("top_rows"),
        count_if(is_top_k & is_positive).alias("top_positives"),
        sum_amount(is_top_k).alias("top_amount"),
        sum_amount(is_top_k & is_positive).alias("captured_amount"),
        sum_amount(~is_top_k & is_positive).alias("positive_amount"),
    )
    return totals.withColumns(
        {
            "amount_recall": ratio("captured_amount", "positive_amount"),
            "amount_precision": ratio("captured_amount", "top_amount"),
        }
    )


def roc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve, with one row per group and distinct score (``threshold``).

    ``positives`` and ``negatives`` count the rows at that score. ``true_positives`` and
    ``false_positives`` count the rows at or above it, and ``tpr`` and ``fpr`` are their rates.
    """
    is_positive = col(label).cast("boolean")
    counts = df.groupBy(*by, col(score).alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    curve = running_totals(
        counts, ["positives", "negatives"], [col("threshold").desc()], by
    )
    return curve.withColumnsRenamed(
        {"positives_so_far": "true_positives", "negatives_so_far": "false_positives"}
    ).withColumns(
        {
            "tpr": ratio("true_positives", "positives_total"),
            "fpr": ratio("false_positives", "negatives_total"),
        }
    )


def area_under_curve() -> Column:
    """Aggregate ``roc`` rows into the AUC, counting ties as half. Null if a class is empty."""
    concordant_pairs = col("negatives") * (col("true_positives") - col("positives") / 2)
    return ratio(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def best_threshold() -> Column:
    """Aggregate ``roc`` rows into the threshold that maximises ``abs(tpr - fpr)``.

    The rates are cross-multiplied and compared as integers to avoid rounding errors.
    """
    tp, fp, p, n = (
        col(name).cast("decimal(18,0)")
        for name in (
            "true_positives",
            "false_positives",
            "positives_total",
            "negatives_total",
        )
    )
    best = max_by("threshold", struct(F.abs(tp * n - fp * p), "threshold"))
    return when(F.max(p * n) > 0, best)


def auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC AUC and class counts for each group."""
    return (
        roc(df, score, label, by)
        .groupBy(*by)
        .agg(
            area_under_curve().alias("auc"),
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
        )
    )


def ranking_metrics(
    df: DataFrame,
    score: str,
    label: str,
    amount: str,
    key: str,
    by: Sequence[str],
    k: int = 100,
) -> DataFrame:
    """Join the ``auc`` and ``amount_capture`` metrics for each group."""
    capture = amount_capture(df, score, label, amount, key, k, by)
    return null_safe_join(auc(df, score, label, by), capture, by)


def confusion_matrix(
    df: DataFrame,
    score: str,
    label: str,
    threshold: float = 0.5,
    inclusive: bool = True,
) -> DataFrame:
    """Return ``(actual, predicted, n_rows)`` for all four cells, including zero counts."""
    prediction = col(score) >= threshold if inclusive else col(score) > threshold
    cells = [(actual, predicted, 0) for actual in (0, 1) for predicted in (0, 1)]
    zero_counts = literal_table(
        df.sparkSession, cells, "actual int, predicted int, n_rows bigint"
    )
    rows = zero_counts.union(
        df.select(col(label).cast("int"), prediction.cast("int"), lit(1))
    )
    return rows.groupBy("actual", "predicted").agg(F.sum("n_rows").alias("n_rows"))


def precision_recall_f1(
    true_positives: Column, predicted: Column, support: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from counts, returning 0 for a zero denominator."""
    return {
        "precision": ratio(true_positives, predicted, 0),
        "recall": ratio(true_positives, support, 0),
        "f1": ratio(2 * true_positives, support + predicted, 0),
    }


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and ``precision_recall_f1`` for each class.

    Averages are appended as rows with the scopes ``micro``, ``macro`` and ``weighted``.
    """
    confusion_counts = df.groupBy(
        *by,
        col(label).cast("string").alias("_actual"),
        col(prediction).cast("string").alias("_said"),
    ).count()
    exploded = confusion_counts.withColumn(
        "scope", explode(array_distinct(array("_actual", "_said")))
    )
    is_actual = col("scope") == col("_actual")
    is_predicted = col("scope") == col("_said")
    conditions = {
        "support": is_actual,
        "predicted": is_predicted,
        "hits": is_actual & is_predicted,
    }
    per_class = (
        exploded.groupBy(*by, "scope")
        .agg(
            *[
                F.sum(col("count") * c.cast("int")).alias(name)
                for name, c in conditions.items()
            ]
        )
        .withColumns(precision_recall_f1(col("hits"), col("predicted"), col("support")))
    )

    micro = precision_recall_f1(F.sum("hits"), F.sum("predicted"), F.sum("support"))
    metrics_by_scope = {
        "micro": micro,
        "macro": {metric: ratio(F.sum(metric), count("*"), 0) for metric in micro},
        "weighted": {
            metric: ratio(F.sum(col(metric) * col("support")), F.sum("support"), 0)
            for metric in micro
        },
    }
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in conditions]
    rows = [
        struct(
            lit(scope).alias("scope"), *sums, *[v.alias(n) for n, v in metrics.items()]
        )
        for scope, metrics in metrics_by_scope.items()
    ]
    averages = per_class.groupBy(*by).agg(array(*rows).alias("_rows"))
    return per_class.unionByName(averages.select(*by, inline("_rows")))


def multiclass_auc(
    df: DataFrame,
    probs: str,
    label: str,
    classes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one-vs-one AUC for each pair of observed classes, with macro and weighted averages.

    ``probs`` holds one score per class. Rows are sorted once per class with a running count for
    every label, so a single sort gives that class's AUC against each of the others.
    """
    count_cols = [f"_n{i}" for i in range(len(classes))]
    scores = df.select(*by, label, posexplode(probs).alias("_class", "_score"))
    counts = scores.groupBy(*by, "_class", "_score").agg(
        *[
            count_if(col(label) == class_name).alias(count_col)
            for class_name, count_col in zip(classes, count_cols)
        ]
    )
    running_counts = running_totals(counts, count_cols, ["_score"], [*by, "_class"])
    positives = array(*count_cols)[col("_class")]
    pairwise_aggs = [
        struct(
            lit(class_name).alias("_other"),
            (F.sum(positives) + F.sum(count_col)).alias("n_rows"),
            ratio(
                F.sum(positives * (col(f"{count_col}_so_far") - col(count_col) / 2)),
                F.sum(positives).cast("double") * F.sum(count_col),
            ).alias("_auc"),
        )
        for class_name, count_col in zip(classes, count_cols)
    ]
    class_name = string_array_literal(classes)[col("_class")]
    ordered_pairs = (
        running_counts.groupBy(*by, "_class")
        .agg(array(*pairwise_aggs).alias("_duels"))
        .select(*by, class_name.alias("_own"), inline("_duels"))
        .filter((col("_own") != col("_other")) & col("_auc").isNotNull())
    )
    is_class_a = col("_own") < col("_other")
    pairs = ordered_pairs.groupBy(
        *by,
        least("_own", "_other").alias("class_a"),
        greatest("_own", "_other").alias("class_b"),
        "n_rows",
    ).agg(
        F.max(when(is_class_a, col("_auc"))).alias("auc_a"),
        F.max(when(~is_class_a, col("_auc"))).alias("auc_b"),
        avg("_auc").alias("pair_auc"),
    )
    window = Window.partitionBy(*by)
    weighted_auc = F.sum(col("pair_auc") * col("n_rows")).over(window) / F.sum(
        "n_rows"
    ).over(window)
    return pairs.withColumns(
        {"macro_auc": avg("pair_auc").over(window), "weighted_auc": weighted_auc}
    )
