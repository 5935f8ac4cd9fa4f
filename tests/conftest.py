"""Fixtures for the shared Spark session and the datasets that the named queries run on."""

import os
import time

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from emberline.session import DEFAULT_SPARK_CONF
from tests import odd_tables
from tests.support import Archive

# Each example covers a whole list of inputs and runs a Spark job, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone, which must match DuckDB's. The session time zone
    # is deliberately unusual, because results must not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SPARK_CONF)
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Generated sample tables, large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Archive(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Small hand-written tables that cover edge cases."""
    return Archive(spark, odd_tables.write(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Empty tables with the same schemas as the edge-case tables."""
    return Archive(
        spark, odd_tables.write(tmp_path_factory.mktemp("empty"), with_rows=False)
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def archive(request):
    return request.getfixturevalue(request.param)
