"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from termloom.runtime import SESSION_SETTINGS
from tests import awkward_tables
from tests.helpers import settings


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the path to the medium-sized sample dataset."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the path to a sample dataset large enough for model training."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Write the edge-case dataset and return its path. Parsing its schemas requires a session."""
    return awkward_tables.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def large_scale(spark):
    """Force salted shuffle joins so that small tables exercise the large-table code paths."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.termloom.rowsPerSalt": "2",
    }
    with settings(spark, options):
        yield


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions, as at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(params=["broadcast", "salted"])
def any_scale(request):
    """Run a test once with broadcast joins and once with salted joins."""
    if request.param == "salted":
        request.getfixturevalue("large_scale")
