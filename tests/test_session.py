"""Tests that scratch files and checkpoints use the cluster's shared directory."""

from types import SimpleNamespace

import pytest

from curbcast.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from curbcast.sources import files


def make_stub_session(master, conf):
    """Return a stub SparkSession and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("yarn", {})
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(session)
    assert not checkpoint_dirs


def test_local_mode_falls_back_to_default_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [shared_folder(session)] == checkpoint_dirs


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = scratch_folder(spark, "job")
    second_dir = scratch_folder(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(shared_folder(spark))


def test_scratch_scope_cleans_up_only_its_own_files_on_error(spark):
    def write_scratch_file():
        path = files.join(scratch_folder(spark, "job"), "note.txt")
        files.write_text(spark, path, "text")
        return path

    existing_path = write_scratch_file()
    with pytest.raises(InterruptedError), scratch_scope(spark):
        scoped_path = write_scratch_file()
        assert files.is_file(spark, scoped_path)
        raise InterruptedError
    assert [
        files.is_file(spark, path)
        for path in (existing_path, scoped_path, write_scratch_file())
    ] == [True, False, True]


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "source"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "source")))
    spark.range(3).write.parquet(str(tmp_path / "source"), mode="overwrite")
    assert materialized_df.count() == 10
