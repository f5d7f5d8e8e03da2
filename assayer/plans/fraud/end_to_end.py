"""End-to-end fraud pipeline: claim ingestion, holdout validation, forest training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayer.functions.randomness import Seed
from assayer.operators.relational import anti_join, union_splits
from assayer.plans.fraud.claims import KEY
from assayer.plans.fraud.preparation import ingest_claims
from assayer.plans.fraud.training import (
    apply_fraud_model,
    fit_fraud_forest,
    training_inputs,
    validate_on_holdout,
)
from assayer.runtime import map_concurrently, run_concurrently
from assayer.sources.delivery import OutputWriter
from assayer.sources.models import save_model
from assayer.sources.tables import read_table, table_path

TABLES = {"train": "claims", "test": "new_claims"}


def train_from_claim_files(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    output: str | None = None,
    *,
    seed: Seed = 0,
) -> DataFrame:
    """Ingest both claim files, validate on a holdout, save a forest and score with the saved model.

    Steps after ingestion read only the accepted claims in ``data``. They write ``validation``,
    the ``holdout`` and ``remaining`` claims, the ``model``, and one ``ID,PROB`` file per source
    under ``scoring``. Returns one row per record in the two input files.
    """
    writer = OutputWriter(spark, output, "train_from_claim_files")
    data_dir = writer.reserve("data")
    records = ingest_claims(spark, train_csv, test_csv, data_dir)
    claims = read_table(spark, data_dir, "claims")

    inputs = training_inputs(claims)
    validation_writer = OutputWriter(
        spark, writer.reserve("validation"), "fraud_holdout_validation"
    )
    validation, forest = run_concurrently(
        lambda: validate_on_holdout(claims, inputs, validation_writer, seed),
        lambda: fit_fraud_forest(inputs, seed),
    )
    holdout = validation.filter("split = 'holdout'")
    writer.tables(
        holdout=claims.join(holdout, KEY, "left_semi"),
        remaining=anti_join(claims, holdout, KEY),
    )
    save_model(spark, forest, writer.reserve("model"))

    def score_source(source: str) -> DataFrame:
        paths = writer.path("model"), table_path(data_dir, TABLES[source])
        return apply_fraud_model(
            spark, *paths, writer.reserve(f"scoring/{source}"), source=source
        )

    scores = union_splits(dict(zip(TABLES, map_concurrently(score_source, TABLES))))
    validation_scores = validation.selectExpr(
        "'train' as source",
        KEY,
        "split",
        "if(split = 'holdout', prob, null) as holdout_prob",
    )
    captured_share = (
        lit(validation.first().captured_share).cast("double").alias("captured_share")
    )
    joined = records.join(validation_scores, ["source", KEY], "left").join(
        scores, ["source", KEY], "left"
    )
    return joined.select(
        "source", KEY, "status", "split", "holdout_prob", captured_share, "prob"
    )
