"""Tests for checkpoint directory resolution and scratch table cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from touchline.scratch import Scratch, get_checkpoint_dir


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="every executor can reach"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_scratch_cleans_up_only_its_own_tables(spark):
    with Scratch(spark) as outer:
        outer_df = outer.save(spark.range(3))
        with Scratch(spark) as inner:
            inner_files = inner.save(spark.range(3)).inputFiles()
        assert inner_files and not any(
            Path(file.removeprefix("file:")).exists() for file in inner_files
        )
        assert outer_df.count() == 3
