"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory and read back, so losing an executor never triggers recomputation of an earlier stage.

All stages process texts without truncation, treat null text as empty, and return no rows for empty
input. All but the last preserve every input column, regardless of its name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from assayer.llm.bpe import Vocabulary, encode_texts
from assayer.llm.corpus import BATCH_BYTES, BATCH_SETTING, run_stages, small_batches
from assayer.llm.decontamination import drop_contaminated
from assayer.llm.exact_dedup import drop_exact_duplicates
from assayer.llm.minhash import SimilarityConfig
from assayer.llm.near_dedup import drop_near_duplicates
from assayer.llm.quality import drop_low_quality
from assayer.runtime import ensure_parallelism
from assayer.sources.tables import read_table


def _prepare_for_python_udfs(docs: DataFrame) -> DataFrame:
    """Partition the documents across the available cores and configure small UDF batches.

    A stage may not be evaluated until the caller writes its result, so the session setting must
    outlive the stage; ``run`` restores it. A user-configured batch size is not overridden.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return ensure_parallelism(docs, "doc_id")


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled as high quality.

    Texts with no tokens are dropped. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        _prepare_for_python_udfs(docs), read_table(spark, sf_dir, "labels")
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including empty text, keeping one row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using five-word shingles and an 80% similarity threshold.

    Each group keeps one row with the smallest ``doc_id``. Texts with no words never match another
    text and are kept.
    """
    return drop_near_duplicates(
        _prepare_for_python_udfs(docs), SimilarityConfig(words=5, threshold=0.8)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        _prepare_for_python_udfs(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded text.

    Empty texts produce no ids. Duplicate rows are encoded individually.
    """
    return encode_texts(
        _prepare_for_python_udfs(docs), Vocabulary.read(), decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", select_by_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    with small_batches(spark):
        return run_stages(read_table(spark, sf_dir, "documents"), stages)
