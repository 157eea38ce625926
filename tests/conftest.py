"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from linetally import local_session
from linetally.scaling import joins, portions
from linetally.settings import default_settings
from tests.support.tables import generate_edge_case_rows, write_tables
from tests.support.topic import Topic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def untidy_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("untidy"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def topic(spark, tmp_path) -> Topic:
    return Topic(spark, tmp_path / "topic")


@pytest.fixture
def tiny_broadcasts(spark):
    """Lower the broadcast threshold so small joins exercise the non-broadcast code path."""
    spark.conf.set(joins.BROADCAST_SETTING, 120)
    yield
    spark.conf.unset(joins.BROADCAST_SETTING)


@pytest.fixture
def tiny_portions(spark):
    """Lower the size limits so a few hundred KB splits into as many chunks as a large corpus."""
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with default_settings(
        spark, {portions.PORTION_SETTING: "10000", min_size_key: "1k"}
    ):
        yield
