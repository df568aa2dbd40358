"""Tests that every query with reference SQL returns exactly the same rows as that SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_matches_sql, run_sql
from tidewatch.cli import discover_queries
from tidewatch.operators.skew import ROWS_PER_SEGMENT

QUERIES = discover_queries()
SAME_RESULT_AS = {"udtf_flat_map": "tokenize"}
# These queries have dedicated tests because SQL cannot reproduce their results exactly.
WITHOUT_SQL = {
    "arrival_delay_quantiles",
    "category_reach_approx",
    "click_fraud_scores",
    "heavy_urls_approx",
    "ingest_rejects",
    "item_navigation_rank",
    "personal_hot_items",
    "purchase_propensity",
    "stream_bounded_watermark",
    "stream_log_indexing",
    "stream_wall_clock_window",
    "unique_visitors_approx",
}
WITH_SQL = sorted(QUERIES.keys() - WITHOUT_SQL)


def get_reference_sql(name: str) -> str:
    """Return the SQL constant from the query's module. Streaming and batch variants share it."""
    name = SAME_RESULT_AS.get(name, name)
    module_vars = vars(sys.modules[QUERIES[name].__module__])
    candidates = (name, name.removeprefix("stream_"), name.removeprefix("window_"))
    return next(
        module_vars[key]
        for key in (f"{n.upper()}_SQL" for n in candidates)
        if key in module_vars
    )


def compare(spark: SparkSession, name: str, data_dir: str, split_keys: bool) -> None:
    session = spark.newSession()
    if split_keys:
        session.conf.set(ROWS_PER_SEGMENT, 20)
    assert run_sql(get_reference_sql(name), data_dir).num_rows > 0
    assert_matches_sql(
        QUERIES[name](session, data_dir), get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir):
    """Run the selected test cases concurrently, since a small query leaves most cores idle."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    pool, futures = ThreadPoolExecutor(4), {}
    for name, feeds in (item.callspec.params.values() for item in selected_items):
        data_dir = odd_dir if feeds == "odd" else sample_dir
        split_keys = feeds == "odd"
        futures[name, feeds] = pool.submit(compare, spark, name, data_dir, split_keys)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "feeds"), [*product(WITH_SQL, ["odd", "sample"])])
def test_query_matches_reference_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()
