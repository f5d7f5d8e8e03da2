"""Tests for the CLI, the checkpoint directory, and physical plans."""

from types import SimpleNamespace

import pandas as pd
import pytest

from assayer import runtime
from assayer.batches import materialize_training_table
from assayer.jobs import JOBS
from assayer.runtime import CHECKPOINT_SETTING, get_checkpoint_dir
from tests.helpers import get_physical_plan, collect_sorted_tuples


def test_cluster_requires_checkpoint_dir_setting():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert (
        [get_checkpoint_dir(configured_spark)] == checkpoint_dirs == ["hdfs:///shared"]
    )


def test_training_table_layout_is_independent_of_parallelism(spark, monkeypatch):
    def get_partition_layout(cores: int) -> list[tuple]:
        monkeypatch.setattr(runtime, "parallelism", lambda _: cores)
        training_df = materialize_training_table(
            spark.range(600, numPartitions=cores), "id", min_task_rows=100
        )
        layout_df = training_df.selectExpr(
            "spark_partition_id()", "monotonically_increasing_id()", "id"
        )
        return collect_sorted_tuples(layout_df)

    two_core_layout = get_partition_layout(2)
    assert two_core_layout == get_partition_layout(4) and two_core_layout[-1][0] == 5


@pytest.mark.parametrize("name", ["impute_and_scale"])
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, data, name):
    plan = get_physical_plan(JOBS[name](spark, data))
    assert "Exchange" not in plan and "Python" not in plan and "repair_id" not in plan
