"""Shared fixtures for the Spark session and test data, including samples in ``TEST_DATA_DIR``."""

import os

import pytest

from mailtide.session import build_session
from mailtide.settings import Clustering, Settings, Streaming, Training
from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST so that any use of zoned timestamps produces wrong results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    """Force small tables onto the large-table code path: shuffle joins with hot keys salted."""
    monkeypatch.setattr("mailtide.operators.joins.PROBE_FRACTION", 1.0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def lasting(tmp_path):
    """Return settings with a persistent store, one file per micro-batch and small models."""
    return Settings(
        store_dir=str(tmp_path / "store"),
        streaming=Streaming(files_per_batch=1),
        training=Training(trees=2),
        clustering=Clustering(starts=2),
    )
