"""Tests for streaming jobs: output timing, state retention and failure recovery.

All accounts, orders and malformed lines are synthetic test data.
"""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_rows
from tidewatch.analytics.sensors import TimeDomain
from tidewatch.functions.time import DAY, HOUR, MINUTE
from tidewatch.jobs import (
    ads,
    keyed,
    logins,
    marketing,
    messages,
    payments,
    sensors,
    shop,
)
from tidewatch.operators.windows import Windows
from tidewatch.sources import feeds
from tidewatch.sources.topics import FolderTopic, StartingOffset
from tidewatch.streaming.batches import MicroBatch
from tidewatch.streaming.run import Run, Until

YEAR_1840 = -4_102_444_800_000
YEAR_2300 = 10_413_792_000_000


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, site):
    keyed.count_keys(
        spark, site.land_lines("a 1", "a 12", "a 3", "a 15"), site.output, site.catch_up
    )
    assert_rows(site.table("counts"), [("a", 10_000, 2)])
    assert (
        spark.read.load(f"{site.end.checkpoint}/queries/counts", "statestore").count()
        == 1
    )

    source = site.land_lines("a 4", "a 10", "broken")
    keyed.count_keys(spark, source, site.output, site.end)
    assert_rows(site.table("counts"), [("a", 10_000, 2), ("a", 20_000, 3)])
    assert_rows(site.table("quarantine").select("line"), [("broken",)])
    with pytest.raises(ValueError, match="has ended"):
        keyed.count_keys(spark, source, site.output, site.catch_up)


def test_late_updates_are_independent_of_batch_boundaries(spark, site):
    for lines in (["k 1"], ["k 12", "k 3"], ["k 4", "k 16", "k 5"]):
        source = site.land_lines(*lines)
    per_file_run = Run(site.end.checkpoint, Until.END, max_files=1)
    keyed.correct_late_counts(spark, source, site.output, per_file_run)
    expected = [(10_000, 1, 1), (10_000, 2, 2), (10_000, 3, 3), (20_000, 1, 2)]
    assert_rows(
        site.table("firings").select("window_end_ms", "firing", "cnt"), expected
    )


@pytest.mark.parametrize("max_files", [None, 1])
def test_text_files_are_processed_in_arrival_order(spark, site, max_files):
    site.land_lines("k 1", "k 2", name="9")
    run = Run(site.end.checkpoint, Until.END, max_files=max_files)
    keyed.keep_last_arrivals(
        spark, site.land_lines("k 30", name="10"), site.output, run
    )
    assert_rows(site.table("last"), [("k", 10_000, 2_000), ("k", 40_000, 30_000)])


def test_login_alerts_are_emitted_immediately_and_corrected_by_late_events(spark, site):
    def run_job(*events):
        rows = [(second, "u", None, outcome, str(second)) for second, outcome in events]
        source = site.land(feeds.LOGIN_EVENTS, *rows)
        logins.alert_on_login_failures(spark, source, site.output, site.catch_up)

    run_job(
        (100, "fail"),
        (101, "fail"),
        (106, "fail"),
        (108, "fail"),
        (9_999_999_999, "success"),
    )
    assert_rows(site.table("alerts").select("seq"), [(101,), (106,), (108,)])
    run_job((107, "success"), (91, "fail"), (117, "fail"), (-1, "fail"))
    assert_rows(site.table("alerts").select("seq"), [(100,), (101,), (106,), (117,)])
    corrections = site.written("output/alerts", 2).select("seq", "withdrawn")
    assert_rows(corrections, [(100, False), (108, True), (117, False)])
    assert_rows(site.table("quarantine").select("seq"), [(-1,)])


def test_pending_payments_survive_restart_and_crash(spark, site, monkeypatch):
    def run_job(pays, receipts):
        pays = site.land(
            feeds.PAYMENTS, *((seq, None, None, tx, ms) for seq, tx, ms in pays)
        )
        receipts = site.land(
            feeds.RECEIPTS, *((seq, tx, None, ms) for seq, tx, ms in receipts)
        )
        payments.reconcile(spark, pays, receipts, site.output, site.catch_up)

    run_job([(1, "a", 0), (2, "b", 1), (3, "c", 5001)], [(1, "d", 5001)])
    assert_rows(site.table("unmatched_pay").select("pay_seq"), [(1,), (2,), (3,)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDiv"
    ):
        original_upsert = MicroBatch.upsert
        patch.setattr(
            MicroBatch, "upsert", lambda *args: (original_upsert(*args), 1 / 0)
        )
        run_job([], [(2, "b", 5001)])
    run_job([], [])
    assert_rows(site.table("matched").select("pay_seq", "receipt_seq"), [(2, 2)])
    assert_rows(site.table("unmatched_pay").select("pay_seq"), [(1,), (3,)])
    assert_rows(site.table("unmatched_receipt").select("receipt_seq"), [(1,)])


def test_late_payment_rematches_pairs_across_day_boundary(spark, site):
    def run_job(*seqs):
        events = [(n, DAY + 4000 * n) for n in seqs]
        pays = site.land(
            feeds.PAYMENTS, *((n, None, None, "0", ms) for n, ms in events if n % 2)
        )
        receipt_rows = ((n, "0", None, ms) for n, ms in events if n % 2 == 0)
        receipts = site.land(feeds.RECEIPTS, *receipt_rows)
        payments.reconcile(spark, pays, receipts, site.output, site.catch_up)

    run_job(-4, -3, -2, -1, 0, 1, 2, 3)
    run_job(-5, 10**9)
    pairs = [(-5, -4), (-3, -2), (-1, 0), (1, 2)]
    assert_rows(site.table("matched").select("pay_seq", "receipt_seq"), pairs)
    assert_rows(site.table("unmatched_pay").select("pay_seq"), [(3,)])


def test_orders_time_out_on_event_time_and_late_events_update_alerts(spark, site):
    def run_job(run, *events):
        rows = ((0, order, event_type, None, ms) for order, event_type, ms in events)
        payments.follow_orders(
            spark, site.land(feeds.PAYMENTS, *rows), site.output, run
        )
        return dict(site.table("alerts").select("order_id", "outcome").collect())

    created = [(order, "create", MINUTE) for order in ("a", "b", "c")]
    assert (
        run_job(
            site.catch_up, *created, ("c", "pay", 2 * MINUTE), ("x", "pay", YEAR_2300)
        )
        == {}
    )
    assert run_job(site.catch_up, ("d", "create", 7 * MINUTE)) == {
        "a": "unpaid",
        "b": "unpaid",
    }
    late_events = (
        ("a", "pay", 6 * MINUTE),
        ("b", "pay", 6 * MINUTE + 1),
        ("c", "create", -HOUR),
    )
    assert run_job(site.catch_up, *late_events) == {"b": "paid_late", "c": "paid_late"}
    assert run_job(site.end) == {"b": "paid_late", "c": "paid_late", "d": "unpaid"}
    assert site.table("orders").count() == site.table("alerts").count() + 1 == 4


def test_click_cap_applies_to_past_days_and_writes_only_changed_counts(spark, site):
    def run_job(*clicks):
        rows = ((seq, "u", "ad", "p", None, ms) for seq, ms in clicks)
        source = site.land(feeds.AD_CLICKS, *rows)
        ads.cap_clicks(
            spark, source, site.output, site.catch_up, cap=1, windows=Windows(DAY)
        )

    run_job((1, 5), (2, 9 * DAY))
    run_job((3, 0), (4, 1), (5, 2))
    assert_rows(
        site.table("warnings").select("seq", "msg"), [(4, "Click over1times today")]
    )
    counts = [("1970/01/02-00:00:00", "p", 2), ("1970/01/11-00:00:00", "p", 1)]
    assert_rows(site.table("counts").drop("window_end_ms"), counts)
    assert_rows(site.written("checkpoint/tallies", 2).select("tally"), [(4,)])


def test_freezing_alarms_keep_all_readings_in_main_output(spark, site):
    rows = [
        (1, "s", 0, 31.9),
        (2, "s", 0, 32.0),
        (3, None, 0, 0.0),
        (4, "s", None, None),
    ]
    sensors.alarm_on_freezing(
        spark, site.land(feeds.SENSOR_READINGS, *rows), site.output, site.end
    )
    assert_rows(site.table("main").drop("arrived_at"), rows)
    assert_rows(
        site.table("alarms").select("seq", "message"), [(1, "Freezing Alarm for s")]
    )


def test_pending_rise_alert_is_retained_or_retracted_in_later_batch(spark, site):
    def run_job(*rows):
        source = site.land(
            feeds.SENSOR_READINGS,
            *((ms, sensor, ms, value) for sensor, ms, value in rows),
        )
        sensors.alert_on_rises(spark, source, site.output, site.catch_up)

    first_batch = [
        ("holds", 1, 1),
        ("holds", 100, 2),
        ("holds", 200, 3),
        ("falls", 2, 1),
        ("falls", 101, 2),
    ]
    run_job(*first_batch, ("rises later", 3, 1), ("other", YEAR_2300, 5))
    run_job(
        ("holds", 600, 4), ("falls", 1100, 1), ("rises later", 700, 2), ("other", 0, 4)
    )
    alerts = site.table("alerts").select("sensor_id", "alert_ms")
    assert_rows(
        alerts, [("holds", 1100), ("rises later", 1700), ("other", YEAR_2300 + 1000)]
    )


def test_readings_are_forwarded_once_when_either_stream_lags(spark, site):
    def run_job(timestamps, *switches):
        source = site.land(feeds.SENSOR_READINGS, *((ms, "s", ms) for ms in timestamps))
        control = site.land(feeds.SENSOR_SWITCHES, *switches)
        sensors.gate_readings(spark, source, control, site.output, site.catch_up)

    run_job([5, 15, 25], ("s", 10, 0), ("s", 90 * DAY, DAY))
    assert_rows(site.table("forwarded").select("seq"), [(5,)])
    run_job([29, 30, 50 * DAY], ("s", 10, 0), ("s", 10, 20))
    assert_rows(
        site.table("forwarded").select("seq"), [(5,), (25,), (29,), (50 * DAY,)]
    )


def test_late_events_update_only_affected_windows(spark, site):
    def run_job(*timestamps):
        source = site.land(
            feeds.MARKETING_EVENTS, *((None, None, None, ms) for ms in timestamps)
        )
        marketing.total_marketing_activity(spark, source, site.output, site.catch_up)
        return site.table("totals").agg(F.sum("cnt"), F.max("cnt")).first()

    assert run_job(MINUTE, YEAR_2300) == (2 * 3600, 1)
    assert run_job(0, YEAR_1840) == (4 * 3600, 2)
    assert site.written("output/totals", 2).count() == 2 * 3600


def test_extreme_timestamps_are_aggregated_or_quarantined_with_watermark(spark, site):
    times = [YEAR_1840, 0, YEAR_2300, -(2**63), 2**63 - 1]
    source = site.land(
        feeds.SENSOR_READINGS, *((n, "s", ms, 1.0) for n, ms in enumerate(times))
    )
    sensors.summarize_temperatures(
        spark, source, site.output, site.end, clock=TimeDomain.SENSOR
    )
    assert_rows(site.table("windows"), [("s", ms + 15_000, 1.0) for ms in times[:3]])
    assert_rows(site.table("quarantine").select("seq"), [(3,), (4,)])


def test_running_count_is_idempotent_on_batch_replay(spark, site):
    def run_job(*views):
        lines = ((seq, f"{user},1,1,pv,{second}") for seq, user, second in views)
        source = site.land(feeds.BEHAVIOR_LINES, *lines)
        shop.count_visitors_per_view(spark, source, site.output, site.catch_up)

    run_job((1, 7, 0), (2, 8, 9000))
    run_job((3, 7, 1), (4, 8, 2))
    site.lose_last_commit("visitors")
    run_job((5, 9, 3))
    counts = site.table("running").select("seq", "visitors")
    assert_rows(counts, [(1, 1), (2, 1), (3, 1), (4, 2), (5, 3)])


def test_item_totals_are_idempotent_on_batch_replay(spark, site):
    views = (7, 50), (8, 1), (8, 2**62)
    history = site.land(
        feeds.USER_BEHAVIOR, *((1, item, 1, "pv", ts) for item, ts in views)
    )
    source = site.land_lines("1,7,1,pv,20", "1,9,1,pv,30")
    shop.track_item_totals(spark, history, source, site.output, site.catch_up)
    site.lose_last_commit("totals")
    shop.track_item_totals(
        spark, history, site.land_lines("1,9,1,pv,5"), site.output, site.catch_up
    )
    assert_rows(site.table("totals"), [(7, 2, 50), (8, 2, 2**62), (9, 2, 30)])


def test_report_is_published_on_window_close_and_republished_on_change(
    spark, site, capsys
):
    source, reports = (
        FolderTopic(str(site.root / name)) for name in ("behavior", "reports")
    )
    options = {
        "windows": Windows("10 seconds"),
        "top": 1,
        "start": StartingOffset.EARLIEST,
        "console": True,
    }

    def run_job(run, *views):
        lines = [(f"1,{item},1,pv,{second}",) for item, second in views]
        source.publish(spark.createDataFrame([*lines, ("broken",)], ["line"]), "line")
        shop.publish_hot_items(spark, source, reports, site.output, run, **options)
        return sorted(text.split("\n")[2] for _, text in reports.read(spark).collect())

    first = "No1: 商品ID=7 浏览量=1"
    corrected = "No1: 商品ID=7 浏览量=2"
    second = "No1: 商品ID=8 浏览量=1"
    third = "No1: 商品ID=9 浏览量=1"
    assert run_job(site.catch_up, (7, 1), (8, 10), (9, 20)) == [first, second]
    assert run_job(site.catch_up, (7, 2), (99, 11)) == [first, corrected, second]
    site.lose_last_commit("reports")
    assert run_job(site.end) == [first, corrected, second, third]
    assert third in capsys.readouterr().out
    assert_rows(site.table("quarantine").select("line"), [("broken",)] * 3)


def test_job_runs_until_stopped(spark, site):
    topic = FolderTopic(str(site.root / "topic"))
    run = Run(site.end.checkpoint, interval=100)

    def wait_for_deliveries(expected_count):
        deadline = time.monotonic() + 60
        while len([*site.root.glob("topic/delivery=*")]) < expected_count:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            messages.forward_to_topic, spark, site.land_lines("first"), topic, run
        )
        try:
            wait_for_deliveries(1)
            site.land_lines("second")
            wait_for_deliveries(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(topic.read(spark), [(None, "first"), (None, "second")])
