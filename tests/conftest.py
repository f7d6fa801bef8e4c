"""Shared fixtures: a local Spark session, the sample data and small word lists."""

import os

import pytest
from hypothesis import HealthCheck, settings

from tests.building import make_word_lists
from undertone.session import build_session, defaults

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "undertone tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def lists(spark):
    return make_word_lists(spark)


@pytest.fixture(scope="module")
def many_partitions(spark):
    """Disable AQE partition coalescing, since running small shuffles as one task would hide partition boundary bugs."""
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
