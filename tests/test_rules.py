"""Boundary tests for business rules, with hand-computed results. All accounts are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows
from tidewatch.analytics import ads, keyed, logins, marketing, messages, sensors, shop
from tidewatch.functions.numbers import decimal_hash
from tidewatch.functions.time import MAX_TIME_MS, DAY
from tidewatch.operators.lateness import with_max_event_time
from tidewatch.operators.patterns import match_pattern
from tidewatch.operators.routing import select_labels, select_shards
from tidewatch.sources.feeds import (
    AD_CLICKS,
    LOGIN_EVENTS,
    MARKETING_EVENTS,
    SENSOR_SWITCHES,
)


def readings(spark, samples):
    rows = [
        (seq, "s", ts, float(temperature))
        for seq, (ts, temperature) in enumerate(samples)
    ]
    return spark.createDataFrame(rows, list(sensors.FIELDS))


def make_arrivals(spark, seconds):
    rows = [(seq, "k", second * 1000) for seq, second in enumerate(seconds)]
    return with_max_event_time(
        spark.createDataFrame(rows, ["seq", "event_key", "ts_ms"])
    )


def test_click_cap_allows_eleven_clicks_per_day_and_warns_once(spark):
    timestamps = [DAY - 1] * 6 + [DAY] + [DAY - 2] * 7
    clicks = [(seq, "u", "ad", None, None, ts) for seq, ts in enumerate(timestamps)]
    ranked_df = ads.rank_daily_clicks(spark.createDataFrame(clicks, AD_CLICKS.schema))
    assert_rows(
        ads.apply_click_cap(ranked_df).select("seq"), [(seq,) for seq in range(12)]
    )
    assert_rows(
        ads.warnings(ranked_df).select("seq", "msg"), [(12, "Click over10times today")]
    )


def test_login_failures_must_be_consecutive_and_strictly_within_time_limit(spark):
    status_by_ts = {
        0: "fail",
        1: "success",
        2: "fail",
        12: "fail",
        21: "fail",
        22: None,
        23: "fail",
    }
    events = [(ts, "u", None, status, str(ts)) for ts, status in status_by_ts.items()]
    attempts_df = logins.filter_valid_logins(
        spark.createDataFrame(events, LOGIN_EVENTS.schema)
    )
    assert_rows(
        logins.detect_repeated_failures(attempts_df).select("first.seq", "second.seq"),
        [(12, 21)],
    )


def test_match_pattern_supports_arbitrary_steps_and_overlapping_matches(
    spark, any_split
):
    events_df = spark.createDataFrame(
        [("k", ts, ts, letter) for ts, letter in enumerate("abababxab")],
        ["key", "ts_ms", "seq", "letter"],
    )
    steps = {f"step_{i}": col("letter") == letter for i, letter in enumerate("abab")}
    matches_df = match_pattern(events_df, ["key"], steps, within=4)
    assert_rows(matches_df.select("step_0.seq", "step_3.seq"), [(0, 3), (2, 5)])


@pytest.mark.parametrize(
    ("temperature_at", "alerts"),
    [
        (
            [(0, 10), (100, 11), (600, 11), (1200, 12), (1500, 9), (1600, 10)],
            [1100, 2600],
        ),
        ([(0, 0), (0, 1), (1000, 0), (1001, 1), (2000, 0)], [1000]),
        ([(step * 400, step) for step in range(9)], [1400, 2600, 3800]),
    ],
    ids=[
        "a fall cancels",
        "the deadline comes before a fall at its time",
        "a climb alerts again",
    ],
)
def test_rising_alerts(spark, any_split, temperature_at, alerts):
    result_df = sensors.rises(readings(spark, temperature_at)).select("alert_ms")
    assert_rows(result_df, [(ts,) for ts in alerts])


def test_shorter_overlapping_switch_does_not_close_gate_early(spark):
    switches = [
        ("s", 5000, 0),
        ("s", 1000, 2000),
        ("s", 0, 5000),
        ("s", MAX_TIME_MS, 9000),
    ]
    forwarded_df = sensors.forwarded(
        readings(spark, [(ts, 1) for ts in (-1000, 0, 2000, 4000, 5000, 9000)]),
        spark.createDataFrame(switches, SENSOR_SWITCHES.schema),
    )
    expected = [(0, 5000), (2000, 5000), (4000, 5000), (9000, MAX_TIME_MS)]
    assert_rows(forwarded_df.select("ts_ms", "open_until_ms"), expected)


def test_adjacent_gate_intervals_merge_into_one_period(spark):
    switches_df = spark.createDataFrame(
        [("s", 5, 0), ("s", 5, 5), ("s", 5, 11)], SENSOR_SWITCHES.schema
    )
    periods_df = sensors.summarize_gate_periods(
        readings(spark, [(5, 1), (9, 3), (10, 7)]), switches_df
    )
    assert_rows(periods_df, [("s", 0, 10, 2, 1.0, 3.0), ("s", 11, 16, 0, None, None)])


def test_keeps_last_arrival_before_window_closes(spark):
    accepted_df = keyed.kept(
        make_arrivals(spark, [200, 203, 201, 300, 202, 209, 219, 301, 400])
    )
    last_arrivals_df = keyed.select_last_timestamps(
        keyed.get_last_arrivals(accepted_df)
    ).select("window_end_ms", "last_ms")
    assert_rows(
        last_arrivals_df, [(210_000, 201_000), (310_000, 301_000), (410_000, 400_000)]
    )


def test_late_events_update_count_within_allowed_lateness(spark):
    updates_df = keyed.compute_late_updates(
        make_arrivals(spark, [1, 12, 3, 4, 16, 5])
    ).drop("event_key")
    expected = [
        (10_000, 1, 1, "first"),
        (10_000, 2, 2, "second"),
        (10_000, 3, 3, "second"),
    ]
    assert_rows(updates_df, [*expected, (20_000, 1, 2, "first")])


def test_users_with_colliding_bitmap_hashes_count_as_one_visitor(spark):
    views = [
        (seq, user, "pv", 0) for seq, user in enumerate([83967803, 18221725, 42, 42])
    ]
    actions_df = spark.createDataFrame(views, ["seq", "user_id", "behavior", "ts_ms"])
    running_counts_df = shop.count_running_visitors(actions_df).select(
        "seq", "visitors"
    )
    assert_rows(running_counts_df, [(0, 1), (1, 1), (2, 2), (3, 2)])
    assert_rows(shop.visitors(actions_df).select("visitors"), [(3,)])


def test_decimal_hash_matches_string_hash(spark):
    numbers = [0, 9, 10, 42, -1, -10, 10**18, -(10**18), 2**63 - 1, -(2**63)]
    expected = []
    for number in numbers:
        hash_value = 0
        for char in str(number):
            hash_value = (hash_value * 61 + ord(char)) % 2**29
        expected.append((number, hash_value))
    numbers_df = spark.createDataFrame([(number,) for number in numbers], "n bigint")
    assert_rows(numbers_df.select("n", decimal_hash("n", 61, 29)), expected)


def test_funnel_allows_equal_timestamps_but_enforces_step_order(spark):
    journeys = {
        "at once": [("PURCHASE", 1), ("CLICK", 1), ("BROWSE", 1)],
        "clicked too early": [("CLICK", 1), ("BROWSE", 2), ("PURCHASE", 3)],
        "bought too early": [("BROWSE", 1), ("PURCHASE", 2), ("CLICK", 3)],
    }
    events = [
        (user, step, "ads", ts)
        for user, steps in journeys.items()
        for step, ts in steps
    ]
    events_df = spark.createDataFrame(
        [*events, ("x", "UNINSTALL", "idle", 1)], MARKETING_EVENTS.schema
    )
    assert_rows(
        marketing.channel_funnel(events_df), [("ads", 3, 2, 1), ("idle", 0, 0, 0)]
    )


def test_tokenize_drops_only_trailing_empty_tokens(spark):
    lines_df = spark.createDataFrame(
        list(enumerate([" a  b ", "", " ", None])), ["seq", "line"]
    )
    expected = [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, "")]
    assert_rows(messages.tokenize(lines_df), expected)


def test_select_labels_filters_lines_by_size_label(spark):
    lines = list(enumerate(["a b c d e", "a  b c d ", "", None]))
    labelled_df = messages.label_by_size(spark.createDataFrame(lines, ["seq", "line"]))
    assert_rows(select_labels(labelled_df, "large").select("seq", "n_words"), [(0, 5)])
    assert_rows(
        select_labels(labelled_df, "small").select("seq", "n_words"), [(1, 4), (2, 0)]
    )


def test_select_shards_filters_by_remainder_and_rejects_invalid_shard(spark):
    numbers_df = spark.range(-4, 5)
    assert_rows(select_shards(numbers_df, "id", 3, [1]), [(1, 1), (1, 4)])
    assert_rows(select_shards(numbers_df, "id", 3, [0]), [(0, -3), (0, 0), (0, 3)])
    with pytest.raises(ValueError):
        select_shards(numbers_df, "id", 3, [3])
