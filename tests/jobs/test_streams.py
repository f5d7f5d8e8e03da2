"""Tests that streaming results are independent of batching, arrival order, and crashes."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from assayer.jobs import JOBS
from tests.helpers import assert_same_rows
from tests.odd_tables import FIXED_TABLES

STREAM_SOURCE_TABLES = {
    "claims_score_stream": "new_claims",
    "claims_review_queue_stream": "new_claims",
    "tweet_label_stream": "tweets",
    "tweet_label_counts_stream": "tweets",
    "photo_upload_stream": "photo_files",
}


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_restart_does_not_lose_or_duplicate_rows(spark, data, tmp_path, name):
    job, output_dir = JOBS[name], tmp_path / "out"
    for table_name in FIXED_TABLES:
        shutil.copy(f"{data}/{table_name}.parquet", tmp_path)
    source_table = pq.read_table(f"{data}/{STREAM_SOURCE_TABLES[name]}.parquet")
    source_dir = tmp_path / f"{STREAM_SOURCE_TABLES[name]}.parquet"
    chunk_size = len(source_table) // 3
    source_dir.mkdir()

    def run_stream():
        return job(spark, str(tmp_path), str(output_dir), files_per_batch=1)

    assert run_stream().isEmpty()
    pq.write_table(source_table.slice(2 * chunk_size), source_dir / "last.parquet")
    assert not run_stream().isEmpty()

    # Simulate a crash after the batch's output is written but before the batch is committed.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(
        source_table.slice(chunk_size, chunk_size), source_dir / "middle.parquet"
    )
    pq.write_table(source_table.slice(0, chunk_size), source_dir / "very_late.parquet")
    os.utime(source_dir / "very_late.parquet", (1e9, 1e9))
    assert_same_rows(run_stream(), job(spark, data))
