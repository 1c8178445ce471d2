"""Shared fixtures: one Spark session per test run and a fresh warehouse per test."""

import os
import sys
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starload.session import STARTUP_CONF
from starload.sources.partitioned import PartitionLayout
from starload.sources.warehouse import Warehouse
from tests.helpers import NO_BROADCAST_CONF, override_conf, write_tables
from tests.odd_tables import build_edge_case_tables

# The tests run thousands of tiny jobs, so tune the JVM for fast JIT compilation and subprocess startup.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms2g",
    "-Djdk.lang.Process.launchMechanism="
    + ("VFORK" if sys.platform == "linux" else "POSIX_SPAWN"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic task retries on a cluster."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=STARTUP_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JAVA_OPTIONS))
        .config("spark.sql.warehouse.dir", str(temp_dir / "catalog"))
        .config("spark.sql.leafNodeDefaultParallelism", "2")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def partitioned(spark, tmp_path):
    """Create a warehouse with two-day fact partitions and many buckets for the growing dimensions."""
    layout = PartitionLayout(block_days=2, buckets=16)
    return Warehouse(
        spark,
        str(tmp_path / "partitioned"),
        f"test_{uuid.uuid4().hex[:8]}",
        layout=layout,
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    with override_conf(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles are spread over all tasks, like large ones."""
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
