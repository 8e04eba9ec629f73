"""Test atomic loads, compaction and scratch storage."""

import dataclasses
import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import make_df, rows
from viewmart.storage.scratch import materialize, scratch_root, scratch_scope
from viewmart.warehouse.maintenance import compact


def values(spark, *pairs):
    return make_df(spark, pairs, "day BIGINT, value BIGINT").coalesce(1)


def test_scratch_scope_removes_only_its_own_results(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_dir = get_scratch_dir(materialize(spark.range(1)))
    with scratch_scope():
        scoped_dir = get_scratch_dir(materialize(spark.range(1)))
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_root(session) == "hdfs:///shared"
