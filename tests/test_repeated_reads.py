"""Tests for how many times a micro-batch scans its input and the state from previous batches.

All events and malformed lines are synthetic.
"""

import pytest
from pyspark.sql.functions import udf

from tests.support import assert_rows
from tidewatch.jobs import ingest, payments, shop
from tidewatch.sources import feeds
from tidewatch.streaming.batches import MicroBatch


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Return a helper that patches a function to count every row Spark reads from its result."""

    def patch(target, name):
        read_count = spark.sparkContext.accumulator(0)
        original = getattr(target, name)
        count_udf = udf(
            lambda: read_count.add(1) or True, "boolean"
        ).asNondeterministic()
        monkeypatch.setattr(
            target, name, lambda *args: original(*args).filter(count_udf())
        )
        return read_count

    return patch


def test_reconciliation_reads_each_state_row_once(spark, site, count_reads):
    def run_batch(payment_input, receipt_input):
        payment_input = site.land(
            feeds.PAYMENTS,
            *((seq, None, None, tx, ts) for seq, tx, ts in payment_input),
        )
        receipt_input = site.land(
            feeds.RECEIPTS, *((seq, tx, None, ts) for seq, tx, ts in receipt_input)
        )
        payments.reconcile(
            spark, payment_input, receipt_input, site.output, site.catch_up
        )

    read_count = count_reads(MicroBatch, "earlier")
    invalid_rows = [(7, None, 10), (8, "", 10), (9, "a", None)]
    run_batch([(1, "a", 10), (2, "b", 10), *invalid_rows], [(1, "a", 11), (2, "c", 10)])
    run_batch([(3, "a", 9), (4, "c", 12)], [(3, "b", 12), (4, "b", 12), *invalid_rows])
    expected_by_outcome = {
        "matched": [(3, 1), (2, 3), (4, 2)],
        "unmatched_pay": [(1, None)],
        "unmatched_receipt": [(None, 4)],
    }
    for outcome, expected in expected_by_outcome.items():
        assert_rows(site.table(outcome).select("pay_seq", "receipt_seq"), expected)
    assert read_count.value == 3


def test_count_visitors_per_view_limits_scans_per_batch(spark, site, count_reads):
    read_count = count_reads(ingest, "sort_out")

    def count_scans(seq):
        read_count.value = 0
        source = site.land(feeds.BEHAVIOR_LINES, (seq, f"{seq},1,1,pv,0"))
        shop.count_visitors_per_view(spark, source, site.output, site.catch_up)
        return read_count.value

    assert [count_scans(1), count_scans(2)] == [4, 5]
    assert_rows(site.table("running"), [(1, 5_000, 1), (2, 5_000, 2)])


def test_skewed_window_count_spans_batches_with_repeat_visitors_and_malformed_lines(
    spark, site, any_split
):
    def run_batch(*lines):
        source = site.land(feeds.BEHAVIOR_LINES, *lines)
        shop.count_visitors_per_view(spark, source, site.output, site.catch_up)

    def make_skewed_views(seqs):
        return [(seq, f"{seq // 4},1,1,pv,0") for seq in seqs]

    run_batch((-4, None), (-3, ""), (-2, ",1,1,pv,0"))
    run_batch((-1, "7,1,1,pv,5"), *make_skewed_views(range(30)))
    run_batch(*make_skewed_views(range(30, 60)), (60, "7,1,1,pv,10"), (61, None))
    sparse_window_rows = [(-1, 10_000, 1), (60, 15_000, 1)]
    assert_rows(
        site.table("running"),
        [*((seq, 5_000, seq // 4 + 1) for seq in range(60)), *sparse_window_rows],
    )
    assert_rows(site.table("visitors"), [(5_000, 15), (10_000, 1), (15_000, 1)])
    assert_rows(site.table("quarantine").select("seq"), [(-4,), (-3,), (-2,), (61,)])
