"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_feeds
from tests.job_site import JobHarness
from tidewatch.operators.skew import ROWS_PER_SEGMENT, SkewedKeys
from tidewatch.session import get_session, settings

# The JVM's optimising compiler is not worth its overhead for hundreds of tiny queries.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "tidewatch tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "3",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample feeds."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small feeds with many ties, nulls, duplicates, skewed keys and malformed lines."""
    return odd_feeds.write(tmp_path_factory.mktemp("odd"), rows=400)


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> JobHarness:
    """Return a streaming job harness rooted in a temporary directory."""
    return JobHarness(spark, tmp_path)


@pytest.fixture(params=["whole keys", "split keys"])
def any_split(
    request: pytest.FixtureRequest, spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Run a test with and without skewed-key splitting, using tiny segments and Arrow batches."""
    if request.param == "whole keys":
        monkeypatch.setattr(SkewedKeys, "of", lambda *_: SkewedKeys())
    with settings(
        spark, {ROWS_PER_SEGMENT: 5, "spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    ):
        yield
