from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from checklake.lake import Lake
from checklake.session import build_session
from tests import awkward, samples


def export_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_dir() -> str:
    """An export with a few weeks of representative data, including typical data quality issues."""
    return export_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """An export with enough stores and checks to evaluate the models."""
    return export_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A small export in which nearly every value is an edge case."""
    return awkward.write_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An export whose tables have no rows."""
    return samples.write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark) -> Lake:
    """An empty lake partitioned by batch."""
    return Lake.scratch(spark)


@pytest.fixture
def plain_lake(spark) -> Lake:
    """An empty lake with unpartitioned tables."""
    return Lake.scratch(spark, partition=None)
