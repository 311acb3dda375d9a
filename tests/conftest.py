import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.messy import generate_messy_tables, write_tables
from ticketmill import Tracker, settings
from ticketmill.sinks.datasets import Dataset

pytest.register_assert_rewrite("tests.expectations")

# Force the large-scale code paths on test data of only a few hundred rows.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.SKEW_PROBE_THRESHOLD_CONF: "0",
    settings.HOT_KEY_ROWS_CONF: "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so use one with daylight saving.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that sets Spark config values and unsets them on exit."""

    @contextmanager
    def override_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                spark.conf.unset(key)

    return override_conf


@pytest.fixture
def as_if_huge(configured):
    with configured(LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(test_data):
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def tracker(spark, messy):
    return Tracker.from_parquet(spark, messy)


@pytest.fixture
def dataset(spark):
    return Dataset.scratch(spark)
