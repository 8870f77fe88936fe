"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.hostile import write_hostile_tables
from touchline.scratch import generate_unique_name
from touchline.session import get_session
from touchline.storage.layout import Layout
from touchline.storage.warehouse import Warehouse

# Tests run thousands of tiny plans once each, so the optimising JIT compiler only competes with them for CPU.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a non-UTC time zone, since results must not depend on the session time zone."""
    return get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small shuffles keep eight partitions and exercise cross-partition logic."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def tables():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables):
    return str(tables / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_hostile_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def new_warehouse(spark, tmp_path):
    def create_warehouse(**layout_options):
        root = tmp_path / "the team's data" / generate_unique_name("store")
        return Warehouse(spark, str(root), layout=Layout(**layout_options))

    return create_warehouse


@pytest.fixture
def warehouse(new_warehouse):
    return new_warehouse()
