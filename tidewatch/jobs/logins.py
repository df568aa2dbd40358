"""Jobs for the login feed. Logins without a user or a valid timestamp go to ``quarantine``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import logins
from tidewatch.functions.time import Duration, millis
from tidewatch.operators.patterns import Pattern
from tidewatch.sources.feeds import LOGIN_EVENTS
from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import KeyedTable
from tidewatch.streaming.batches import MicroBatch, foreach_batch
from tidewatch.streaming.revisions import (
    read_nearby_events,
    compute_incremental_changes,
)
from tidewatch.streaming.run import Run, write_to_table


def alert_on_login_failures(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    within: Duration = logins.WITHIN,
) -> None:
    """Upsert the second of any two consecutive failed logins into the keyed table ``alerts``.

    An alert is written immediately and retracted if a late login falls between the two failures.
    """

    def build_alerts(attempts: DataFrame) -> DataFrame:
        second_failures = logins.detect_repeated_failures(attempts, within).select(
            "user_id", "second.*"
        )
        return second_failures.select("seq", "user_id", "ip", "event_type", "ts_ms")

    table = KeyedTable(spark, f"{output}/alerts", ["seq"], "ts_ms")
    _run_match_stream(spark, source, output, run, table, build_alerts, within)


def match_login_patterns(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    patterns: Sequence[Pattern] = logins.PATTERNS,
) -> None:
    """Maintain all pattern matches in the keyed table ``matches``.

    A late login adds the matches it completes and retracts those it invalidates.
    """
    table = KeyedTable(spark, f"{output}/matches", ["pattern", "last_seq"], "last_ms")
    max_span_ms = max(millis(pattern.within) for pattern in patterns)
    _run_match_stream(
        spark,
        source,
        output,
        run,
        table,
        lambda df: logins.matches(df, patterns),
        max_span_ms,
    )


def _run_match_stream(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    table: KeyedTable,
    match_fn: Callable[[DataFrame], DataFrame],
    max_span: Duration,
) -> None:
    event_log = KeyedTable(spark, f"{run.checkpoint}/attempts", place="ts_ms")

    def update_matches(batch: MicroBatch) -> None:
        new_events = batch.upsert(event_log, batch.rows)
        batch.upsert(
            table,
            compute_incremental_changes(
                batch,
                match_fn,
                new_events,
                read_nearby_events(batch, event_log, new_events, "user_id", max_span),
            ),
        )

    events = source.stream(spark, LOGIN_EVENTS, run.max_files)
    run.execute(
        spark,
        matches=foreach_batch(logins.filter_valid_logins(events), run, update_matches),
        quarantine=write_to_table(
            logins.get_invalid_logins(events), f"{output}/quarantine"
        ),
    )
