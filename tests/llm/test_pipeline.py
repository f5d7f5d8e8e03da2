"""End-to-end pipeline tests on a corpus with injected synthetic documents."""

import hashlib
import shutil
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from assayer.llm.corpus import checkpoint_to_parquet
from assayer.runtime import get_checkpoint_dir
from assayer.sources.tables import read_table
from tests.helpers import to_sorted_pandas, table
from tests.llm.corpora import CONFLICTING_COLUMNS


@pytest.fixture
def folder(data_root, tmp_path):
    for name in ("labels", "benchmark"):
        shutil.copyfile(
            data_root / "sf0.01" / f"{name}.parquet", tmp_path / f"{name}.parquet"
        )
    return tmp_path


def test_each_stage_removes_expected_documents(spark, data_root, folder):
    docs = table(data_root / "sf0.01", "documents")
    good_docs = docs.merge(table(folder, "labels").query("quality == 1")).query(
        "n_chars > 3000"
    )
    first, second, third, fourth = (
        " ".join(reversed(text.split())) for text in good_docs.text[:4]
    )
    long_text = " ".join(reversed(" ".join(good_docs.text[4:]).split()))
    benchmark_text = table(folder, "benchmark").text[0]
    injected_rows = [
        *[
            (-1, "spam### " * 200),
            (-2, None),
            (-3, first),
            (-3, first),
            (-4, first),
            (-5, second),
        ],
        *[
            (-6, second + " more"),
            (-7, f"{third} {benchmark_text}"),
            (-8, fourth),
            (-9, long_text),
        ],
    ]
    docs = pd.concat(
        [docs, pd.DataFrame(injected_rows, columns=["doc_id", "text"])],
        ignore_index=True,
    )
    docs.assign(**dict.fromkeys(CONFLICTING_COLUMNS, "other")).to_parquet(
        folder / "documents.parquet"
    )

    df, remaining_ids = read_table(spark, str(folder), "documents"), []
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = checkpoint_to_parquet(stage(spark, df, str(folder)), name)
        remaining_ids.append(
            sorted(-row.doc_id for row in df.where("doc_id < 0").collect())
        )
    expected = [
        [3, 3, 4, 5, 6, 7, 8],
        [3, 5, 6, 7, 8],
        [3, 6, 7, 8],
        [3, 6, 8],
        [3, 6, 8],
    ]
    assert remaining_ids == [[*ids, 9] for ids in expected]

    encoded = to_sorted_pandas(df).merge(docs.drop_duplicates("doc_id"))
    assert len(encoded) > 0.7 * len(docs)
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in encoded.text]
    assert encoded.decoded_sha256.tolist() == digests


def test_empty_corpus_returns_no_rows_and_cleans_up_intermediates(
    spark, data_root, folder
):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    docs.limit(0).write.parquet(str(folder / "documents.parquet"))
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    before = set(checkpoint_dir.iterdir())
    spark.conf.unset(corpus_pipeline.BATCH_SETTING)
    assert corpus_pipeline.run(spark, str(folder)).count() == 0
    tables = [
        path.name
        for path in set(checkpoint_dir.iterdir()) - before
        if any(path.glob("*.parquet"))
    ]
    assert [name.partition("-")[0] for name in tables] == ["tokenization"]
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None
