"""Intermediate results are written to the shared checkpoint directory, never to node-local disk on a cluster."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse import scratch
from tests.helpers import Stop, assert_rows_equal


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(2), "numbers")
    assert_rows_equal(df, [(0,), (1,)])
    assert get_input_dir(df).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_staging_dir_is_removed_on_failure(spark):
    with pytest.raises(Stop), scratch.staged(spark.range(2), "numbers") as df:
        staging_dir = get_input_dir(df)
        raise Stop
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
