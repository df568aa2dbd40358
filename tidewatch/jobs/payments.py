"""Jobs for the payment and receipt feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    unix_millis,
    when,
)

from tidewatch.analytics import payments as rules
from tidewatch.functions.time import MAX_TIME_MS, MIN_TIME_MS, Duration, millis
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.skew import salted_join
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import PAYMENTS, RECEIPTS
from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import KeyedTable, RangeSet, hash_partition_expr
from tidewatch.sources.storage import store
from tidewatch.streaming.batches import MicroBatch, foreach_batch, union_feeds
from tidewatch.streaming.revisions import compute_changes
from tidewatch.streaming.run import Run

_LAST_EVENT_MS = "greatest(pay_ms, receipt_ms)"


def settle(
    spark: SparkSession,
    payments: Files,
    receipts: Files,
    output: str,
    *,
    tolerance: Duration = rules.TOLERANCE,
    windows: Windows = rules.HOURLY_WINDOWS,
) -> None:
    """Match payments and receipts one-to-one, and write the ``ledger`` and its per-window ``summary``."""
    inputs = payments.read(spark, PAYMENTS), receipts.read(spark, RECEIPTS)
    entries = store(rules.build_ledger(*inputs, tolerance), f"{output}/ledger")
    rules.summarize_settlement(entries, windows).write.parquet(f"{output}/summary")


def reconcile(
    spark: SparkSession,
    payments: Files,
    receipts: Files,
    output: str,
    run: Run,
    *,
    tolerance: Duration = rules.TOLERANCE,
) -> None:
    """Match streaming payments and receipts one-to-one.

    Pairs are stored in the keyed table ``matched``. An event stays in ``unmatched_pay`` or
    ``unmatched_receipt`` while it has no match. A late event is matched as if it had arrived on
    time, and any entries affected by the new match are corrected.
    """
    keys = ["pay_seq", "receipt_seq"]
    tables = {
        outcome: KeyedTable(spark, f"{output}/{outcome}", keys, _LAST_EVENT_MS)
        for outcome in rules.OUTCOMES
    }

    def update_ledger(batch: MicroBatch) -> None:
        batch.cache(batch.rows)
        inputs = [batch.feed(name) for name in feeds]
        if all(map(batch.finds_empty, tables.values())):
            # Materialize the cache now, or the scans of both inputs race to populate it and read files twice.
            batch.rows.count()
            changes = rules.build_ledger(*inputs, tolerance)
        else:
            new_events = batch.rows.select(
                coalesce("payments.tx_id", "receipts.tx_id").alias("tx_id"),
                coalesce("payments.ts_ms", "receipts.ts_ms").alias("ts_ms"),
            )
            affected = batch.cache(
                _get_affected_entries(
                    batch, [*tables.values()], new_events, millis(tolerance)
                )
            )
            input_pairs = zip(rules.split_ledger(affected), inputs)
            inputs = [
                existing.unionByName(incoming.select(existing.columns))
                for existing, incoming in input_pairs
            ]
            changes = compute_changes(rules.build_ledger(*inputs, tolerance), affected)
        batch.cache(changes)
        for outcome, table in tables.items():
            batch.upsert(table, changes.filter(col("outcome") == outcome))

    feeds = {
        "payments": rules.filter_valid_transactions(
            payments.stream(spark, PAYMENTS, run.max_files)
        ),
        "receipts": rules.filter_valid_transactions(
            receipts.stream(spark, RECEIPTS, run.max_files)
        ),
    }
    run.execute(spark, ledger=foreach_batch(union_feeds(**feeds), run, update_ledger))


def follow_orders(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    timeout: Duration = rules.ORDER_TIMEOUT,
) -> None:
    """Maintain order outcomes in the keyed table ``orders`` and overdue orders in ``alerts``.

    An unpaid order is overdue once event time advances ``timeout`` past its creation, or the feed ends.
    Future timestamps do not advance event time. Late events update both tables.
    """
    event_log = KeyedTable(
        spark, f"{run.checkpoint}/events", place=hash_partition_expr("order_id")
    )
    orders, alerts = (
        KeyedTable(spark, f"{output}/{name}", ["order_id"], "created_ms")
        for name in ("orders", "alerts")
    )

    def update_orders(batch: MicroBatch) -> None:
        non_future_ts = when(col("event.ts_ms") <= col("now_ms"), col("event.ts_ms"))
        end_signal_count, max_event_ms = (
            batch.cache(batch.rows).agg(count("end"), F.max(non_future_ts)).first()
        )
        prev_cutoff_ms = batch.recall().get("due", MIN_TIME_MS)
        cutoff_ms = (
            prev_cutoff_ms
            if max_event_ms is None
            else max(prev_cutoff_ms, max_event_ms - millis(timeout))
        )
        cutoff_ms = MAX_TIME_MS if end_signal_count else cutoff_ms

        new_events = batch.upsert(event_log, batch.feed("event"))
        affected_ids = new_events.select("order_id").distinct()
        prev_events = batch.cache(batch.matching(event_log, affected_ids, ["order_id"]))
        prev_outcomes = batch.cache(rules.compute_order_outcomes(prev_events, timeout))
        current_outcomes = batch.cache(
            rules.compute_order_outcomes(new_events.unionByName(prev_events), timeout)
        )
        batch.upsert(orders, compute_changes(current_outcomes, prev_outcomes))

        timeout_candidates = batch.earlier(
            orders, RangeSet.joined([(prev_cutoff_ms, cutoff_ms)])
        )
        timeout_candidates = batch.cache(
            timeout_candidates.join(affected_ids, "order_id", "left_anti")
        )
        current_overdue = rules.filter_overdue_orders(
            current_outcomes.unionByName(timeout_candidates), cutoff_ms
        )
        prev_overdue = rules.filter_overdue_orders(
            prev_outcomes.unionByName(timeout_candidates), prev_cutoff_ms
        )
        batch.upsert(alerts, compute_changes(current_overdue, prev_overdue))
        batch.remember(due=cutoff_ms)

    events = rules.filter_order_events(source.stream(spark, PAYMENTS, run.max_files))
    stream = union_feeds(event=events, end=run.end_signal(spark))
    with_processing_time = stream.withColumn("now_ms", unix_millis(current_timestamp()))
    run.execute(spark, orders=foreach_batch(with_processing_time, run, update_orders))


def _get_affected_entries(
    batch: MicroBatch, tables: list[KeyedTable], new_df: DataFrame, tolerance_ms: int
) -> DataFrame:
    """Return the ledger entries that new events can change.

    For each transaction, these are the entries from its earliest new event onward, plus unmatched events
    still within tolerance. Changes do not propagate across days without entries, so an outlier timestamp
    causes little recomputation.
    """
    new_ranges = RangeSet.of(new_df, col("ts_ms"))
    active_days = reduce(
        RangeSet.__or__, (table.extent() for table in tables), new_ranges
    )
    bounds = (
        (new_ranges.first_within(*span), span[1])
        for span in active_days.widened(tolerance_ms, tolerance_ms).ranges
    )
    scan_ranges = RangeSet.joined(
        (start - tolerance_ms, end) for start, end in bounds if start is not None
    )
    range_start = scan_ranges.start_of(col("ts_ms")).alias("_era")
    first_event_times = new_df.groupBy("tx_id", range_start).agg(
        F.min("ts_ms").alias("_since")
    )

    entries = reduce(
        DataFrame.union, (batch.earlier(table, scan_ranges) for table in tables)
    )
    candidates = filter_not_null(
        entries.withColumn("_era", scan_ranges.start_of(expr(_LAST_EVENT_MS))), "_era"
    )
    # Cache because the salted join counts and samples these entries before joining them.
    batch.cache(candidates)
    lookback_ms = when(col("outcome") == rules.MATCHED, 0).otherwise(tolerance_ms)
    is_affected = expr(_LAST_EVENT_MS) >= col("_since") - lookback_ms
    return (
        salted_join(candidates, first_event_times, ["tx_id", "_era"])
        .filter(is_affected)
        .select(entries.columns)
    )
