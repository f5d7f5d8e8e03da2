"""Streaming jobs that score new claims."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assayer.operators.ordering import top_k
from assayer.plans.fraud.claims import KEY, NEW_CLAIM_SCHEMA
from assayer.plans.fraud.scoring import REVIEW_SIZE, load_ensemble, score_claims
from assayer.sources.delivery import OutputWriter
from assayer.sources.results import VersionedStore
from assayer.sources.tables import stream_table
from assayer.streaming.sinks import FILES_PER_BATCH, run_stream, append_stream

QUEUE_SCHEMA = f"{KEY} bigint, position int, score double"


def _stream_claim_scores(
    spark: SparkSession, data: str, files_per_batch: int
) -> DataFrame:
    claims = stream_table(spark, data, "new_claims", NEW_CLAIM_SCHEMA, files_per_batch)
    return score_claims(claims, load_ensemble(spark, data))


def claims_score_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Score each incoming claim with the saved ensemble and append it to ``scores``."""
    is_suspect = (col("score") >= 0.5).alias("suspect")
    scored = _stream_claim_scores(spark, data, files_per_batch)
    out = OutputWriter(spark, output, "claims_score_stream")
    return append_stream(
        scored.select(KEY, "score", is_suspect, "missing_measures"),
        out,
        "scores",
        follow,
    )


def claims_review_queue_stream(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    *,
    size: int = REVIEW_SIZE,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``queue`` table with the highest-scoring claims."""
    out = OutputWriter(spark, output, "claims_review_queue_stream")
    queue = VersionedStore(spark, out.path("queue"), QUEUE_SCHEMA)

    def update_queue(batch: DataFrame, _: int) -> None:
        # Deduplicate by claim, since a replayed batch can contain claims that are already queued.
        candidates = top_k(batch, "score", KEY, size).unionByName(queue.read())
        deduplicated = candidates.groupBy(KEY).agg(F.max("score").alias("score"))
        queue.save(top_k(deduplicated, "score", KEY, size))

    scored = _stream_claim_scores(spark, data, files_per_batch).select(KEY, "score")
    run_stream(scored.writeStream.foreachBatch(update_queue), out, follow)
    return queue.read()
