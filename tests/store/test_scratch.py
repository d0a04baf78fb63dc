"""Tests for the checkpoint directory, staging tables and size-based broadcast hints."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from gridtally.store.scratch import broadcast_if_small, get_checkpoint_dir, staging


def cluster_session(conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(cluster_session({"spark.checkpoint.dir": "hdfs:///c"}))
        == "hdfs:///c"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session({}))


def test_staged_tables_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        staged_df = stage(spark.range(3))
        data_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_df.count() == 3 and data_file.exists()
    assert not data_file.parent.exists()


@pytest.mark.parametrize(("limit", "broadcast"), [(2000, True), (1000, False)])
def test_broadcasts_only_tables_within_size_limit(spark, capsys, limit, broadcast):
    names_df = spark.range(10).selectExpr("repeat('x', 100) AS name")
    broadcast_if_small(names_df, limit_bytes=limit).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == broadcast
