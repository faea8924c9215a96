"""Shared fixtures for Spark sessions, datasets and query results."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starlot.plans.warehouse import Warehouse
from starlot.session import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import Result, data_dir, write_lake

MAX_CONCURRENT_QUERIES = 8
SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "CLOB",
    "timestamp_ntz": "TIMESTAMP",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Avoid the checksum file that the default local file system writes for every small file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session in a DST time zone, with auto-broadcast disabled to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def wide_spark(spark) -> SparkSession:
    """Return a session with 16 shuffle partitions and AQE disabled, so tests can measure skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def each_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture(scope="session")
def inputs(
    spark, shuffling_spark, tmp_path_factory
) -> dict[str, tuple[SparkSession, str]]:
    """Map each test dataset name to its Spark session and data directory."""
    return {
        **{name: (spark, data_dir(name)) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": (
            shuffling_spark,
            write_lake(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        ),
        "empty": (spark, write_lake(tmp_path_factory.mktemp("empty"))),
    }


@pytest.fixture(scope="module")
def started_queries(request, inputs):
    """Run the queries of a module's selected tests concurrently, since each is mostly idle."""
    test_cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["data"])
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (query, data): pool.submit(Result.of, query, *inputs[data])
        for query, data in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, data) -> Result:
    """Return the result of running the test's ``query`` on its ``data``."""
    return started_queries[query, data].result()
