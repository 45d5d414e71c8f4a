"""Tests for scratch folder locations, with mocks for cluster sessions that tests cannot start."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from checklake.sources.jdbc import embedded_database_url
from checklake.sources.scratch import new_scratch_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get = {"spark.checkpoint.dir": checkpoint_dir}.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first, second = (new_scratch_folder(spark, "baskets") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/baskets_")
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_mode_rejects_local_scratch_folder_and_embedded_database():
    spark = make_mock_session("yarn", None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(spark, "baskets")
    with pytest.raises(RuntimeError, match="JDBC address"):
        embedded_database_url(spark, "/shared/database")
