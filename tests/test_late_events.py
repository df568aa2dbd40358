"""With default parameters, streaming jobs match batch queries despite late or outlier timestamps."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_feeds
from tests.support import assert_matches_sql
from tests.test_queries import QUERIES, get_reference_sql
from tidewatch.functions.time import MINUTE
from tidewatch.jobs.sensors import alert_on_rises
from tidewatch.sources import feeds
from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import read_output
from tidewatch.streaming.replay import DELIVERIES_CONF_KEY
from tidewatch.streaming.run import Run, Until

NAMES = [
    "stream_capped_province_clicks",
    "stream_channel_counts",
    "stream_login_failures",
    "stream_login_patterns",
    "stream_marketing_total",
    "stream_order_timeouts",
    "stream_rising_alerts",
    "stream_switch_gate",
    "stream_top_urls",
    "stream_tx_reconciliation",
    "stream_udaf_window",
    "stream_window_apply",
    "stream_window_min",
]
TIMED_FEEDS = [
    feeds.AD_CLICKS,
    feeds.LOGIN_EVENTS,
    feeds.MARKETING_EVENTS,
    feeds.PAYMENTS,
    feeds.RECEIPTS,
    feeds.SENSOR_READINGS,
    feeds.SENSOR_SWITCHES,
]


@pytest.fixture(scope="module")
def stray_dir(spark, tmp_path_factory):
    """Write the edge-case feeds with some rows 90 minutes late, at epoch 0 or in the year 2286."""
    data_dir = odd_feeds.write(tmp_path_factory.mktemp("stray"), rows=400)
    rng = random.Random(2)

    def perturb_timestamp(ts_ms: int) -> int:
        return rng.choice(
            [ts_ms] * 30 + [ts_ms - 90 * MINUTE] * 4 + [0, 9_999_999_999_000]
        )

    for feed in TIMED_FEEDS:
        rows = pq.read_table(feed.path(data_dir)).to_pylist()
        for row in rows:
            if row.get("ts_ms") is not None:
                row["ts_ms"] = perturb_timestamp(row["ts_ms"])
            elif len(row.get("event_time") or "") == 10:
                row["event_time"] = str(
                    perturb_timestamp(int(row["event_time"]) * 1000) // 1000
                )
        odd_feeds.write_feed(
            Path(feed.path(data_dir)), feed, (tuple(row.values()) for row in rows)
        )
    return data_dir


def compare(spark, name, deliveries, data_dir):
    session = spark.newSession()
    session.conf.set(DELIVERIES_CONF_KEY, deliveries)
    assert_matches_sql(
        QUERIES[name](session, data_dir), get_reference_sql(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, stray_dir):
    """Run the selected test cases concurrently and yield their futures."""
    items = (item for item in request.session.items if "stray_dir" in item.fixturenames)
    cases = (item.callspec.params for item in items)
    pool = ThreadPoolExecutor(6)
    cases = [(case["name"], case["deliveries"]) for case in cases]
    yield {case: pool.submit(compare, spark, *case, stray_dir) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("deliveries", [8, 2])
def test_streaming_job_matches_batch_query(comparisons, name, deliveries):
    comparisons[name, deliveries].result()


def test_late_readings_shift_alerts_during_long_temperature_rise(spark, tmp_path):
    rng, readings = random.Random(3), []
    for sensor, step_ms in {"fast": 700, "level": 900, "slow": 4 * MINUTE}.items():
        temperature = 0.0
        for i in range(6000 if step_ms < MINUTE else 300):
            is_rising = rng.random() < (0.001 if sensor == "level" else 0.9)
            temperature += -1 if i in (100, 5000) else is_rising
            readings.append((sensor, i * step_ms, temperature))
    late_seqs = rng.sample(range(12_000), 9) + rng.sample(range(12_000, 12_300), 9)
    rng.shuffle(late_seqs)
    batches = (
        [n for n in range(len(readings)) if n not in late_seqs],
        late_seqs[:6],
        late_seqs[6:12],
        late_seqs[12:],
    )
    source_dir = Path(feeds.SENSOR_READINGS.path(str(tmp_path)))
    for batch_id, seqs in enumerate(batches):
        rows = ((seq, *readings[seq]) for seq in seqs)
        odd_feeds.write_feed(
            source_dir / f"{batch_id}.parquet", feeds.SENSOR_READINGS, rows
        )
        run = Run(f"{tmp_path}/checkpoint", Until.CAUGHT_UP)
        alert_on_rises(spark, Files(str(source_dir)), f"{tmp_path}/output", run)
        alerts_df = read_output(spark, f"{tmp_path}/output/alerts")
        assert_matches_sql(
            alerts_df, get_reference_sql("stream_rising_alerts"), str(tmp_path)
        )
