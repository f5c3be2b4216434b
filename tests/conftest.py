"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from spendloom import settings
from spendloom.plans.warehouse import Warehouse
from spendloom.session import build_session
from tests import awkward_data
from tests.builders import NEUTRAL_FACTORS, spark_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Hundreds of tiny jobs run fastest with low per-task memory and only the C1 JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force large-data code paths on small inputs by disabling broadcast joins and splitting groups early."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        settings.GROUP_ROWS: "25",
    }
    with spark_settings(spark, options):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request) -> None:
    """Run a test once with the default settings and once with large-data code paths forced."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), **NEUTRAL_FACTORS)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
