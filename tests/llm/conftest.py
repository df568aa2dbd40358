"""Shared fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tidewatch.llm.rows import BROADCAST_ROWS_CONF
from tidewatch.session import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with broadcast joins enabled and again with them disabled."""
    no_broadcast_conf = {
        BROADCAST_ROWS_CONF: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield
