"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from clickwake.plans.skew import MIN_SHARD_ROWS_SETTING
from clickwake.session import LOCAL_CHECKPOINT_SETTINGS, build_session
from tests.awkward_feeds import write_edge_case_feeds
from tests.support import StreamingJobHarness


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Split hot keys into segments even in these tiny test datasets.
        MIN_SHARD_ROWS_SETTING: "1",
        # Many short queries are faster if they share compiled code and skip the optimizing JIT.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    session = build_session(
        "clickwake-tests", "local[*]", settings | LOCAL_CHECKPOINT_SETTINGS
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small feeds with ties, boundaries, nulls, extreme times and hot keys."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_feeds(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def live(spark, tmp_path):
    """Return a factory for streaming job harnesses that let tests add input one file at a time."""
    return lambda job, *feeds, **settings: StreamingJobHarness(
        spark, tmp_path, job, feeds, settings
    )
