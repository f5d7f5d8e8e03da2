"""Compression-based language identification.

Each language is modelled by a text sample, used as a raw-content Zstandard dictionary. A document
is assigned the language whose dictionary compresses it best.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
)

from assayer.functions.randomness import Seed, seeded_hash
from assayer.llm.corpus import doc_id, map_texts, text_hash, text_string
from assayer.llm.tokens import CodePointBuffer
from assayer.operators.ordering import top_k
from assayer.runtime import collect_bounded, literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Compress in blocks; otherwise a long text would mostly be compressed against itself.
BLOCK_BYTES = 4096
# Zstandard stores a block raw unless compression saves space. This padding ensures it always does.
END_PADDING = bytes(32)
PREDICTION_SCHEMA = "lang_pred string, score double, margin double"


def normalise_letters(texts: Sequence[str]) -> list[bytes]:
    """Lowercase each text and collapse each run of anything but letters and marks to one space."""

    def normalise_char(character: str) -> int:
        return ord(character.lower()[0] if category(character)[0] in "LM" else " ")

    characters = CodePointBuffer(texts)
    code_points = characters.translate(normalise_char, np.uint32)
    code_points[characters.bounds[1:] - 1] = ord("\n")
    is_space = code_points == ord(" ")
    collapsed = code_points[~(is_space & np.roll(is_space, 1))]
    return collapsed.tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one compression dictionary per language. Ties go to the first language."""

    dictionaries: dict[str, bytes]
    level: int = 5

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        max_dict_size = max(map(len, self.dictionaries.values()))
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level, source_size=BLOCK_BYTES, dict_size=max_dict_size, min_match=4
        )
        compressors = []
        for content in self.dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(zstandard.ZstdCompressor(self.level, dictionary))
        return compressors

    def _judge(self, normalised: bytes) -> tuple[str, float, float]:
        starts = range(0, len(normalised), BLOCK_BYTES)
        blocks = [
            b" %b %b" % (normalised[i : i + BLOCK_BYTES].strip(), END_PADDING)
            for i in starts
        ]
        sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in self._compressors
        ]
        best_size, *other_sizes = sorted(sizes)
        score = 1 / sum(0.5 ** (size - best_size) for size in sizes)
        margin = 1 - best_size / other_sizes[0] if other_sizes else 1.0
        return list(self.dictionaries)[sizes.index(best_size)], score, margin

    def predict(self, batch: pa.Array) -> list[tuple]:
        """Return the ``PREDICTION_SCHEMA`` columns for a batch of texts."""
        texts = batch.to_pylist()
        unknown = (UNDETERMINED, 0.0, 0.0)
        rows = [
            (
                self._judge(normalised)
                if self.dictionaries and any(map(str.isalpha, text))
                else unknown
            )
            for text, normalised in zip(texts, normalise_letters(texts))
        ]
        return list(zip(*rows))


def _sampling_thresholds(candidates: DataFrame, passages: int) -> dict[str, int]:
    """Return a ``draw`` threshold per language, ordered from most to least frequent language.

    Each threshold oversamples so that well over ``passages`` rows pass. Only those rows are
    shuffled, so the input to a language's task stays bounded as the corpus grows.
    """
    stats = candidates.groupBy("lang").agg(
        count("*").alias("rows"), F.min("draw"), F.max("draw")
    )
    ranges = collect_bounded(
        stats.orderBy(desc("rows"), "lang"), MAX_LANGUAGES, "languages"
    )
    sample_size = 2 * passages + 32
    return {
        lang: high - (high - low) * min(sample_size, n) // n
        for lang, n, low, high in ranges
    }


def fit_language_model(
    labelled: DataFrame,
    *,
    dictionary_chars: int = 1 << 17,
    passages: int = 512,
    seed: Seed = 0,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` in the documents, most frequent language first.

    A dictionary has at most ``dictionary_chars`` characters, split evenly across ``passages``
    randomly sampled documents in its language. Each contributes one passage from a random offset.
    Rows with no language or no letters are ignored. Raises an error if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    passage_chars = max(dictionary_chars // passages, 1)
    texts = labelled.select(doc_id(), col("lang").cast("string"), text_string())
    candidates = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    candidates = candidates.withColumn(
        "draw", seeded_hash(f"passage {seed}", "text", "doc_id")
    )
    thresholds = _sampling_thresholds(candidates, passages)
    thresholds_df = literal_table(
        labelled.sparkSession, thresholds.items(), "lang string, lowest bigint"
    )
    candidates = candidates.join(broadcast(thresholds_df), "lang").filter(
        "draw >= lowest"
    )
    n_offsets = greatest(length("text") - passage_chars + 1, lit(1))
    passage = substring(
        "text", (pmod("draw", n_offsets) + 1).cast("int"), passage_chars
    )
    candidates = candidates.select("lang", "draw", passage.alias("passage"))
    samples = defaultdict(set)
    for row in top_k(candidates, "draw", "passage", passages, ["lang"]).collect():
        samples[row.lang].add(row.passage)
    content = {
        lang: normalise_letters(sorted(samples[lang]))
        for lang in thresholds
        if lang in samples
    }
    return LanguageModel(
        {lang: b" %b " % b" ".join(parts) for lang, parts in content.items()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns one row per input row: ``doc_id``, ``text_hash``, the best language ``lang_pred``, its
    ``score`` between 0 and 1 (each byte saved doubles a language's odds), the ``margin`` (relative
    reduction in compressed size over the runner-up), and ``lang_accepted``, which is ``und`` when
    the margin is below ``min_margin``.

    Null texts and texts without letters are ``und`` with score 0, as is every text if the model has
    no languages. Ties go to the more frequent language and are not accepted. Very long texts are
    scored on all blocks. Duplicate rows get the same result, other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select(doc_id(), text_hash(), text_string())
    accepted = when(col("margin") >= min_margin, col("lang_pred")).otherwise(
        UNDETERMINED
    )
    return map_texts(texts, model.predict, PREDICTION_SCHEMA).withColumn(
        "lang_accepted", accepted
    )
