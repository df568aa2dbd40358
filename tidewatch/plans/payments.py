"""Queries on payments and receipts."""

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import payments
from tidewatch.jobs import payments as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import PAYMENTS, RECEIPTS
from tidewatch.sources.files import Files
from tidewatch.sources.storage import scratch_path
from tidewatch.streaming.replay import Replay


def _unmatched_sql(left_table: str, right_table: str) -> str:
    return f"""
    SELECT * FROM {left_table} e WHERE tx_id <> '' AND ts_ms IS NOT NULL AND NOT EXISTS (
        FROM {right_table} o WHERE o.tx_id = e.tx_id AND abs(o.ts_ms - e.ts_ms) <= 5000)"""


def tx_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payment-receipt pairs with the same transaction ID within five seconds."""
    return payments.find_all_matches(
        PAYMENTS.table(spark, data_dir), RECEIPTS.table(spark, data_dir)
    )


TX_MATCHED_SQL = """
    SELECT p.seq AS pay_seq, r.seq AS receipt_seq, tx_id, order_id, pay_channel,
           r.ts_ms - p.ts_ms AS lag_ms
    FROM payments p JOIN receipts r USING (tx_id) WHERE tx_id <> '' AND abs(lag_ms) <= 5000"""


def tx_unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no matching receipt within five seconds."""
    return payments.find_unmatched(
        PAYMENTS.table(spark, data_dir), RECEIPTS.table(spark, data_dir)
    )


TX_UNMATCHED_PAYS_SQL = _unmatched_sql("payments", "receipts")


def tx_unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no matching payment within five seconds."""
    return payments.find_unmatched(
        RECEIPTS.table(spark, data_dir), PAYMENTS.table(spark, data_dir)
    )


TX_UNMATCHED_RECEIPTS_SQL = _unmatched_sql("receipts", "payments")


def tx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reconciliation ledger of one-to-one matches and unmatched events."""
    return payments.build_ledger(
        PAYMENTS.table(spark, data_dir), RECEIPTS.table(spark, data_dir)
    )


def stream_tx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``tx_reconciliation`` by combining the streaming job's three outputs."""
    replay = Replay(spark)
    sources = [
        replay.files(feed.table(spark, data_dir)) for feed in (PAYMENTS, RECEIPTS)
    ]
    replay.run(jobs.reconcile, *sources, replay.output)
    return replay.read(*payments.OUTCOMES)


# Two-pointer merge per transaction: match the next payment and receipt, or skip the earlier one.
TX_RECONCILIATION_SQL = """
    WITH RECURSIVE
    p AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts_ms, seq) AS i
          FROM payments WHERE tx_id <> '' AND ts_ms IS NOT NULL),
    r AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts_ms, seq) AS j
          FROM receipts WHERE tx_id <> '' AND ts_ms IS NOT NULL),
    walk AS (
        SELECT tx_id, 1 AS i, 1 AS j FROM p WHERE p.i = 1
        UNION ALL
        SELECT tx_id, walk.i + if(p.ts_ms <= r.ts_ms + 5000, 1, 0),
               walk.j + if(r.ts_ms <= p.ts_ms + 5000, 1, 0)
        FROM walk JOIN p USING (tx_id, i) JOIN r USING (tx_id, j)),
    pairs AS (
        SELECT p.seq AS pay, r.seq AS receipt
        FROM walk JOIN p USING (tx_id, i) JOIN r USING (tx_id, j)
        WHERE abs(p.ts_ms - r.ts_ms) <= 5000)
    SELECT CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
                ELSE 'matched' END AS outcome,
           coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, order_id, p.ts_ms AS pay_ms,
           r.seq AS receipt_seq, pay_channel, r.ts_ms AS receipt_ms
    FROM p LEFT JOIN pairs ON pay = p.seq FULL JOIN r ON receipt = r.seq"""


def stream_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's final status per order, using a five-minute payment timeout."""
    replay = Replay(spark)
    replay.run(
        jobs.follow_orders, replay.files(PAYMENTS.table(spark, data_dir)), replay.output
    )
    return replay.read("orders")


STREAM_ORDER_TIMEOUTS_SQL = """
    SELECT o.order_id, created_ms, min(p.ts_ms) AS paid_ms,
           CASE WHEN paid_ms IS NULL THEN 'unpaid'
                WHEN paid_ms - created_ms <= 300000 THEN 'paid' ELSE 'paid_late' END AS outcome
    FROM (SELECT order_id, min(ts_ms) AS created_ms FROM payments
          WHERE order_id <> '' AND event_type = 'create' AND ts_ms IS NOT NULL GROUP BY 1) o
    LEFT JOIN payments p
      ON p.order_id = o.order_id AND p.event_type = 'pay' AND p.ts_ms >= created_ms
    GROUP BY o.order_id, created_ms"""


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the settlement job and return the stored ledger's hourly totals."""
    output_dir = scratch_path(spark)
    jobs.settle(
        spark,
        Files(PAYMENTS.path(data_dir)),
        Files(RECEIPTS.path(data_dir)),
        output_dir,
    )
    return spark.read.parquet(f"{output_dir}/summary")


_TIMED_LEDGER = (
    f"(SELECT *, coalesce(pay_ms, receipt_ms) AS ts_ms FROM ({TX_RECONCILIATION_SQL}))"
)
SETTLEMENT_SUMMARY_SQL = f"""
    SELECT window_end_ms, count(*) FILTER (outcome = 'matched') AS matched_pairs,
           count(*) FILTER (outcome = 'unmatched_pay') AS unmatched_pays,
           count(*) FILTER (outcome = 'unmatched_receipt') AS unmatched_receipts,
           max(abs(pay_ms - receipt_ms)) AS max_gap_ms
    FROM {sql.windowed(_TIMED_LEDGER, 3600)} GROUP BY 1"""
