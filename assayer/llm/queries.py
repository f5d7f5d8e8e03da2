"""Queries that apply the corpus operators to the tables in a data directory.

Each query reports on every row of its table. Large outputs, such as texts and token ids, are
reduced to counts and SHA-256 digests, so that runs are easy to compare.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, crc32, expr, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.batches import batch_slices
from assayer.llm.bpe import Vocabulary, encode_texts
from assayer.llm.chat import PARTS_PER_BATCH, ChatTemplate, format_conversations
from assayer.llm.corpus import map_rows, text_bytes
from assayer.llm.decontamination import find_contamination
from assayer.llm.exact_dedup import find_exact_duplicates
from assayer.llm.language import fit_language_model, identify_languages
from assayer.llm.licenses import scan_licenses
from assayer.llm.minhash import SimilarityConfig
from assayer.llm.near_dedup import find_near_duplicates
from assayer.llm.quality import resample_by_quality
from assayer.llm.repair import FINDINGS, repair_conversations
from assayer.llm.suffix_dedup import remove_duplicate_substrings
from assayer.llm.urls import filter_urls, mentions_spam, create_rule_table
from assayer.runtime import ensure_parallelism
from assayer.sources.tables import read_table

# Static crawl rules as (action, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
CHAT_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, status string"
)
REPAIR_METRICS = (*FINDINGS, "cost")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the group's last document, which is kept."""
    digest_columns = {"text_sha256": sha2(text_bytes(), 256)}
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), digest_columns
    ).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; report counts and a text digest."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with changed parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id", "contaminated", "size(item_ids) as n_items", "item_ids", "matches"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds; the rest are ``held_out``."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    is_held_out = fold.eqNullSafe(1).alias("held_out")
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~is_held_out)
    )
    return identify_languages(_read_documents(spark, data_dir), model).select(
        "doc_id", is_held_out, "lang_pred", "score", "margin", "lang_accepted"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the smallest id in each document's near-duplicate group (80% bigram similarity)."""
    similarity = SimilarityConfig(words=2, threshold=0.8)
    return find_near_duplicates(_read_documents(spark, data_dir), similarity).drop(
        "text_hash"
    )


def _digest_formatted_parts(
    parts: Iterable[dict], template: ChatTemplate
) -> Iterator[tuple]:
    """Yield ``CHAT_DIGEST_SCHEMA`` rows from sorted parts, holding one part in memory at a time."""
    for (conv_id, status), conv_parts in groupby(
        parts, itemgetter("conv_id", "status")
    ):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            formatted_chars += len(part["formatted"])
            for role, text in template.parse(part["formatted"]):
                n_turns += 1
                turns_digest.update(f"{role}\n{text}\n".encode())
            for segment in filter(itemgetter("loss"), part["segments"]):
                text = template.unescaped(
                    part["formatted"][segment["start"] : segment["end"]]
                )
                loss_chars += len(text)
                loss_digest.update(text.encode())
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars, status


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), **options
) -> DataFrame:
    """Format conversations, then parse the output and hash each one's turns and loss segments.

    Hashing is sequential, so all parts of a long conversation stream through one task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(CHAT_DIGEST_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in batch_slices(len(batch), PARTS_PER_BATCH)
        )
        parts = (part for batch in chunks for part in batch.to_pylist())
        for rows in batched(_digest_formatted_parts(parts, template), 1024):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    parts = format_conversations(turns, template, **options)
    multi_part = (
        parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part = parts.where("n_parts = 1")
    return single_part.mapInArrow(compute_digests, CHAT_DIGEST_SCHEMA).union(
        multi_part.mapInArrow(compute_digests, CHAT_DIGEST_SCHEMA)
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight and whether quality resampling keeps it."""
    labels = read_table(spark, data_dir, "labels")
    return resample_by_quality(_read_documents(spark, data_dir), labels).drop(
        "text_hash"
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, outcomes: str | None = None
) -> DataFrame:
    """Allow or block each page using the static rules, falling back to its host's reputation.

    Reputations are learned from the Parquet table of labelled pages ``(url, bad)`` at ``outcomes``.
    If no table is given, a page counts as bad when it contains a spam word.
    """
    pages = read_table(spark, data_dir, "pages")
    rules = create_rule_table(spark, URL_RULES)
    page_labels = (
        spark.read.parquet(outcomes) if outcomes else mentions_spam(col("html"))
    )
    return filter_urls(pages, rules, page_labels)


def token_round_trip(
    spark: SparkSession, data_dir: str, *, ranks: str | None = None
) -> DataFrame:
    """Report digests of each document's token ids and of the bytes they decode to."""
    vocabulary = Vocabulary.read(ranks)
    return encode_texts(
        _read_documents(spark, data_dir), vocabulary, packed=True, decode=True
    ).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 as n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mention positions and all licenses it names or quotes."""
    return scan_licenses(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) as n_base",
        "array_min(mentions.word) as first_word",
        "array_max(mentions.word) as last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') as base_labels",
        "array_join(labels, ',') as labels",
        "score",
        "spans",
    )


def _aggregate_repair_parts(parts: Iterable[dict]) -> Iterator[tuple]:
    """Aggregate sorted parts into one ``repair_digests`` row per conversation."""
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            [0] * len(REPAIR_METRICS),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in conv_parts:
            totals = [
                total + part[metric] for total, metric in zip(totals, REPAIR_METRICS)
            ]
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(separator + part["lines"])
                separator = b"\n"
        yield conv_id, *totals, "".join(audits), digest.hexdigest()


def repair_digests(
    turns: DataFrame, expected: DataFrame | None = None, **options
) -> DataFrame:
    """Report each conversation's errors, minimum-cost repair and a digest of the repaired turns.

    The digest is computed over ``role:text`` lines. A ``conv_id`` in ``expected`` that has no turns
    is reported as an empty conversation. Hashing is sequential, so all parts of a long
    conversation stream through one task.
    """
    lines_expr = "binary(array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\\n'))"
    parts = (
        repair_conversations(turns, **options)
        .withColumn("lines", expr(lines_expr))
        .drop("turns")
    )
    digests = parts.where("is_whole").select(
        "conv_id", *REPAIR_METRICS, "audit", sha2("lines", 256).alias("repaired_sha256")
    )
    multi_part = parts.where("not is_whole").repartition("conv_id")
    sorted_parts = multi_part.sortWithinPartitions("conv_id", "part")
    digests = digests.union(
        map_rows(
            sorted_parts,
            _aggregate_repair_parts,
            ", ".join(map(" ".join, digests.dtypes)),
        )
    )
    if expected is None:
        return digests
    expected_ids = expected.selectExpr("bigint(conv_id)", "false as has_turns")
    by_conv_id = expected_ids.union(
        turns.selectExpr("bigint(conv_id)", "true")
    ).groupBy("conv_id")
    missing_ids = by_conv_id.agg(bool_or("has_turns").alias("has_turns")).where(
        "not has_turns"
    )
    default_exprs = [*["0L"] * len(REPAIR_METRICS), "''", "sha2('', 256)"]
    return digests.union(missing_ids.selectExpr("conv_id", *default_exprs))
