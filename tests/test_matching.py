"""Tests for the matching operators against FIFO queue and brute-force reference implementations."""

import random
from collections import defaultdict

import pytest

from tests.support import assert_rows
from tidewatch.operators.matching import (
    match_one_to_one,
    interval_join,
    interval_anti_join,
)

SCHEMA = "seq bigint, tx string, ts_ms bigint"
TOLERANCE = 5


def feed(seed, num_rows):
    rng = random.Random(seed)
    timestamps = [rng.choice([rng.randint(-60, 60), 7]) for _ in range(num_rows)]
    return [(seq, rng.choice("0000000abc"), ts) for seq, ts in enumerate(timestamps)]


def reference_pairs(left_rows, right_rows):
    events = [
        (ts, side, seq, tx)
        for side, rows in enumerate((left_rows, right_rows))
        for seq, tx, ts in rows
    ]
    pending, pairs = defaultdict(list), []
    for ts, side, seq, tx in sorted(events):
        candidates = [
            event for event in pending[tx, 1 - side] if ts - event[0] <= TOLERANCE
        ]
        if candidates:
            pending[tx, 1 - side].remove(candidates[0])
            pairs.append({side: seq, 1 - side: candidates[0][1]})
        else:
            pending[tx, side].append((ts, seq))
    pairs += [{side: seq} for (_, side), queue in pending.items() for _, seq in queue]
    return [(pair.get(0), pair.get(1)) for pair in pairs]


def run_pairing(spark, left_rows, right_rows):
    input_dfs = (
        spark.createDataFrame(rows, SCHEMA) for rows in (left_rows, right_rows)
    )
    return match_one_to_one(*input_dfs, "tx", TOLERANCE).select("left.seq", "right.seq")


@pytest.mark.parametrize(
    ("left_size", "right_size"), [(150, 150), (200, 60), (40, 120)]
)
def test_match_one_to_one_equals_fifo_reference(
    spark, any_split, left_size, right_size
):
    left_rows = feed(left_size, left_size)
    right_rows = feed(right_size + 1, right_size)
    assert_rows(
        run_pairing(spark, left_rows, right_rows),
        reference_pairs(left_rows, right_rows),
    )


def test_tolerance_is_inclusive_and_oldest_pending_event_matches_first(spark):
    left_rows = [(1, "a", 0), (2, "b", 0), (3, "c", 1), (4, "d", 0), (5, "d", 1)]
    right_rows = [(1, "a", 5), (2, "b", 6), (3, "c", 0), (4, "d", 2)]
    expected = [(1, 1), (2, None), (None, 2), (3, 3), (4, 4), (5, None)]
    assert_rows(run_pairing(spark, left_rows, right_rows), expected)


@pytest.mark.parametrize(
    "keys", ["", "ab", "aa"], ids=["no keys", "none crowded", "all crowded"]
)
def test_match_one_to_one_handles_empty_input_and_unique_or_duplicate_keys(spark, keys):
    left_rows = [(seq, key, seq) for seq, key in enumerate(keys)]
    assert_rows(
        run_pairing(spark, left_rows, left_rows[:1]),
        reference_pairs(left_rows, left_rows[:1]),
    )


@pytest.mark.parametrize("tolerance", [0, TOLERANCE])
def test_interval_join_and_anti_join_match_brute_force(spark, any_split, tolerance):
    left_rows, right_rows = feed(1, 120), feed(2, 25)
    left_df, right_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in (left_rows, right_rows)
    )
    pairs = [
        (left_row[0], right_row[0])
        for left_row in left_rows
        for right_row in right_rows
        if left_row[1] == right_row[1] and abs(left_row[2] - right_row[2]) <= tolerance
    ]
    assert_rows(
        interval_join(left_df, right_df, "tx", tolerance).select(
            "left.seq", "right.seq"
        ),
        pairs,
    )
    unmatched_rows = [row for row in left_rows if row[0] not in dict(pairs)]
    assert_rows(interval_anti_join(left_df, right_df, "tx", tolerance), unmatched_rows)
