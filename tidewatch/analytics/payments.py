"""Reconciliation of the order service's payments with the providers' receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, try_subtract, when

from tidewatch.functions.time import Duration, millis
from tidewatch.operators.matching import (
    match_one_to_one,
    interval_join,
    interval_anti_join,
)
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.windows import Windows

TOLERANCE = "5 seconds"
ORDER_TIMEOUT = "5 minutes"
HOURLY_WINDOWS = Windows("1 hour")

MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
OUTCOMES = (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)
PAID = "paid"
PAID_LATE = "paid_late"
UNPAID = "unpaid"


def filter_valid_transactions(events: DataFrame) -> DataFrame:
    """Return the payments or receipts with a non-empty transaction ID and a timestamp."""
    return filter_not_null(events, "ts_ms").filter(col("tx_id") != "")


def find_all_matches(
    payments: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Join each payment to every receipt with the same ``tx_id`` within ``tolerance``."""
    pairs = interval_join(
        filter_valid_transactions(payments),
        filter_valid_transactions(receipts),
        "tx_id",
        tolerance,
    )
    return pairs.select(
        col("left.seq").alias("pay_seq"),
        col("right.seq").alias("receipt_seq"),
        "tx_id",
        "left.order_id",
        "right.pay_channel",
        (col("right.ts_ms") - col("left.ts_ms")).alias("lag_ms"),
    )


def find_unmatched(
    events: DataFrame, candidates: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Return the events with no ``tx_id`` match in ``candidates`` within ``tolerance``."""
    return interval_anti_join(
        filter_valid_transactions(events),
        filter_valid_transactions(candidates),
        "tx_id",
        tolerance,
    )


def build_ledger(
    payments: DataFrame, receipts: DataFrame, tolerance: Duration = TOLERANCE
) -> DataFrame:
    """Return one row per one-to-one match or unmatched event, with its ``outcome``."""
    valid_payments = filter_valid_transactions(payments).select(
        "seq", "tx_id", "order_id", "ts_ms"
    )
    valid_receipts = filter_valid_transactions(receipts).select(
        "seq", "tx_id", "pay_channel", "ts_ms"
    )
    outcome = (
        when(isnull("right"), UNMATCHED_PAY)
        .when(isnull("left"), UNMATCHED_RECEIPT)
        .otherwise(MATCHED)
    )
    return match_one_to_one(valid_payments, valid_receipts, "tx_id", tolerance).select(
        outcome.alias("outcome"),
        "tx_id",
        col("left.seq").alias("pay_seq"),
        "left.order_id",
        col("left.ts_ms").alias("pay_ms"),
        col("right.seq").alias("receipt_seq"),
        "right.pay_channel",
        col("right.ts_ms").alias("receipt_ms"),
    )


def split_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into payments and receipts with the input schemas of ``build_ledger``."""
    payments = filter_not_null(ledger, "pay_seq")
    receipts = filter_not_null(ledger, "receipt_seq")
    return (
        payments.selectExpr("pay_seq AS seq", "tx_id", "order_id", "pay_ms AS ts_ms"),
        receipts.selectExpr(
            "receipt_seq AS seq", "tx_id", "pay_channel", "receipt_ms AS ts_ms"
        ),
    )


def summarize_settlement(
    ledger: DataFrame, windows: Windows = HOURLY_WINDOWS
) -> DataFrame:
    """Aggregate ledger outcomes per window. Matched pairs are windowed by payment time."""
    outcome = col("outcome")
    return windows.aggregate(
        ledger.withColumn("ts_ms", coalesce("pay_ms", "receipt_ms")),
        [],
        count_if(outcome == MATCHED).alias("matched_pairs"),
        count_if(outcome == UNMATCHED_PAY).alias("unmatched_pays"),
        count_if(outcome == UNMATCHED_RECEIPT).alias("unmatched_receipts"),
        F.max(F.abs(col("receipt_ms") - col("pay_ms"))).alias("max_gap_ms"),
    )


def filter_order_events(payments: DataFrame) -> DataFrame:
    """Return the ``create`` and ``pay`` events with a non-empty order ID and a timestamp."""
    is_order_event = (col("order_id") != "") & col("event_type").isin("create", "pay")
    return (
        filter_not_null(payments, "ts_ms")
        .filter(is_order_event)
        .select("order_id", "event_type", "ts_ms")
    )


def compute_order_outcomes(
    events: DataFrame, timeout: Duration = ORDER_TIMEOUT
) -> DataFrame:
    """Return ``created_ms``, ``paid_ms`` and ``outcome`` for each created order.

    ``paid_ms`` is the time of the first payment at or after the order's creation.
    """
    event_time = col("ts_ms")
    is_payment = col("event_type") == "pay"
    orders = (
        events.filter(~is_payment)
        .groupBy("order_id")
        .agg(F.min(event_time).alias("created_ms"))
    )
    payments = (
        events.filter(is_payment)
        .join(orders, "order_id")
        .filter(event_time >= col("created_ms"))
    )
    outcome = (
        when(isnull("paid_ms"), UNPAID)
        .when(try_subtract("paid_ms", "created_ms") <= millis(timeout), PAID)
        .otherwise(PAID_LATE)
    )
    return (
        orders.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id", "created_ms")
        .agg(F.min(event_time).alias("paid_ms"))
        .withColumn("outcome", outcome)
    )


def filter_overdue_orders(orders: DataFrame, created_before_ms: int) -> DataFrame:
    """Return orders paid late, plus unpaid orders created before ``created_before_ms``."""
    is_timed_out = (col("outcome") == UNPAID) & (col("created_ms") < created_before_ms)
    return orders.filter(is_timed_out | (col("outcome") == PAID_LATE))
