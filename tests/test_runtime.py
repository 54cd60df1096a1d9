"""Tests for shared scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from visionframe import runtime


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session("yarn", {}))


def test_local_mode_reuses_one_temp_dir():
    session = make_fake_session("local[2]", {})
    assert runtime.get_shared_dir(session) == runtime.get_shared_dir(session)


def test_scratch_cleanup_removes_only_its_own_dir(spark):
    with runtime.scratch_folder(spark) as outer_dir:
        with pytest.raises(KeyboardInterrupt), runtime.scratch_folder(
            spark
        ) as inner_dir:
            spark.range(1).write.parquet(f"{inner_dir}/rows")
            raise KeyboardInterrupt
        assert [
            Path(urlsplit(uri).path).exists() for uri in (outer_dir, inner_dir)
        ] == [True, False]
