"""Tests for language identification, using held-out accuracy and synthetic languages."""

import re
import zlib

import zstandard

from assayer.llm.language import (
    fit_language_model,
    identify_languages,
    normalise_letters,
)
from assayer.llm.queries import document_languages
from assayer.runtime import literal_table
from tests.helpers import to_sorted_pandas, table, collect_sorted_tuples
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_random_text,
    add_conflicting_columns,
)

NORTH = "sk jø rn hv æg ld".split()
SOUTH = "ão lh ei ça nh ou".split()


def labelled(spark, rows):
    return add_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, lang string, text string")
    )


def test_normalisation_lowercases_and_collapses_non_letters():
    assert normalise_letters(["Éa, 12\nB!", "", "x"]) == ["éa b ".encode(), b"", b"x"]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    docs_pdf = table(data_root / "sf0.01", "documents").sort_values(
        "doc_id", ignore_index=True
    )
    result_pdf = to_sorted_pandas(
        document_languages(spark, str(data_root / "sf0.01")), "doc_id"
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in docs_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == docs_pdf.lang)[result_pdf.held_out].mean() > 0.98
    assert result_pdf.score.between(0, 1).all()

    docs_pdf.loc[result_pdf.held_out, "lang"] = "xx"
    docs_pdf.to_parquet(tmp_path / "documents.parquet")
    assert to_sorted_pandas(document_languages(spark, str(tmp_path)), "doc_id").equals(
        result_pdf
    )


def test_query_predicts_language_with_smallest_compressed_size(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    training_df = docs_df.where("crc32(string(doc_id)) % 3 != 1")
    dictionaries = fit_language_model(training_df).dictionaries
    compressors = {}
    compression_params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=4096, dict_size=max(map(len, dictionaries.values())), min_match=4
    )
    for lang, content in dictionaries.items():
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=compression_params)
        compressors[lang] = zstandard.ZstdCompressor(5, dictionary).compress
    predictions = collect_by_id(document_languages(spark, str(data_dir)))
    for doc in table(data_dir, "documents").itertuples():
        letters = re.sub(r"[\W\d_]+", " ", doc.text.lower()).encode()
        blocks = [
            b" %b " % part.strip() + bytes(32)
            for part in re.findall(b".{1,4096}", letters)
        ]
        sizes = {
            lang: sum(map(len, map(compress, blocks)))
            for lang, compress in compressors.items()
        }
        expected = min(sizes, key=sizes.get) if letters.strip() else "und"
        assert predictions[doc.doc_id].lang_pred == expected
    small_dictionaries = fit_language_model(
        training_df, dictionary_chars=200, passages=4
    ).dictionaries
    assert all(
        100 < len(content.decode()) <= 205 for content in small_dictionaries.values()
    )


def test_edge_case_rows(spark):
    examples = [(n, "north", make_random_text(80, n, NORTH)) for n in range(30)]
    examples += [(n, "south", make_random_text(80, n, SOUTH)) for n in range(20)]
    examples += [(None, None, "stray"), (1, "mute", None), (2, "mute", "123")]
    model = fit_language_model(labelled(spark, examples))
    assert list(model.dictionaries) == ["north", "south"]

    mostly_south = (
        f"{make_random_text(3000, 1, NORTH)} {make_random_text(200_000, 1, SOUTH)}"
    )
    rows = [(1, None), (2, ""), (3, "12 + 3"), (4, "ж")]
    rows += [(5, mostly_south), (None, make_random_text(20, 99, NORTH))]
    result_df = identify_languages(documents(spark, [*rows, rows[3]]), model)
    predictions = {
        doc_id: (row.lang_pred, row.lang_accepted)
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert result_df.count() == 7
    assert predictions[1] == predictions[2] == predictions[3] == ("und", "und")
    assert [predictions[4], predictions[5], predictions[None]] == [
        ("north", "und"),
        ("south",) * 2,
        ("north",) * 2,
    ]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_language_is_undetermined_without_training_data(spark):
    result_df = identify_languages(
        documents(spark, [(1, "text")]), fit_language_model(labelled(spark, []))
    )
    assert collect_sorted_tuples(result_df.select("lang_pred", "score")) == [
        ("und", 0.0)
    ]
