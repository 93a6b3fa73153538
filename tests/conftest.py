"""Shared SparkSession fixture and per-test configuration overrides."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmine import settings
from reelmine.session import RECOMMENDED_SETTINGS
from tests.helpers import configured

#: Limits low enough for a few dozen rows to exercise the hot-key and large-group code paths.
TINY_LIMITS = {
    settings.HOT_KEY_ROWS.key: 3,
    settings.TILE_SIDE.key: 3,
    settings.TASK_ROWS.key: 20,
    settings.SEARCH_BYTES.key: 5_200,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("reelmine-tests")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        # Results must not depend on the session's time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tiny_limits(spark):
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request, spark):
    """Run a test with both default and tiny limits, since limits must not affect results."""
    with configured(spark, TINY_LIMITS if request.param == "tiny limits" else {}):
        yield
