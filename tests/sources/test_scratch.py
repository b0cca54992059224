"""Tests for scratch paths and materialization of intermediate results."""

from types import SimpleNamespace

import pytest

from feira.sources.scratch import CHECKPOINT_DIR, materialize, new_scratch_path
from tests.support import collect_tuples


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_shared_checkpoint_dir():
    assert new_scratch_path(
        fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"}), "step"
    ).startswith("hdfs:///shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(fake_cluster_session({}), "step")


def test_materialized_df_is_file_backed_and_stable_across_actions(spark):
    df = materialize(
        spark.range(5).selectExpr("uuid() AS name", "current_timestamp() AS at")
    )
    assert df.inputFiles()
    assert collect_tuples(df) == collect_tuples(df)
