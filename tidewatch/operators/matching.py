"""Join events from two sources by key and timestamp proximity.

All functions require a non-null key and ``ts_ms``, and treat the tolerance as inclusive. Results
hold each side's row in a struct column named ``left`` or ``right``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    stack,
    struct,
    try_subtract,
    when,
)

from tidewatch.functions.time import Duration, floor_to, millis
from tidewatch.operators.skew import salted_join
from tidewatch.operators.timeline import WindowFrame, Timeline
from tidewatch.sources.storage import store, materialize_split

# Processing order for expiries and arrivals that share a timestamp.
_LEFT_EXPIRES, _RIGHT_EXPIRES, _LEFT_ARRIVES, _RIGHT_ARRIVES = range(4)


def interval_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: Duration
) -> DataFrame:
    """Return all left/right pairs that share a key and are at most ``tolerance`` apart.

    Joining on both the key and a short time bucket keeps the cost of a frequent key roughly
    proportional to its number of matching pairs.
    """
    tolerance_ms = millis(tolerance)
    left_df = left.select(
        key, _time_bucket_start(tolerance_ms), struct("*").alias("left")
    )
    right_df = right.select(
        key, _explode_time_buckets(tolerance_ms), struct("*").alias("right")
    )
    return (
        salted_join(left_df, right_df, [key, "_cell"])
        .filter(F.abs(col("right.ts_ms") - col("left.ts_ms")) <= tolerance_ms)
        .select(key, "left", "right")
    )


def interval_anti_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: Duration
) -> DataFrame:
    """Return the left events that have no right event with the same key within ``tolerance``.

    This avoids building pairs. Any tolerance interval that overlaps a time bucket covers its start
    or its end, so one min and one max timestamp determine coverage for every event in the bucket.
    """
    tolerance_ms = millis(tolerance)
    coverage = (
        right.select(key, "ts_ms", _explode_time_buckets(tolerance_ms))
        .withColumn("_covers_start", col("ts_ms") - tolerance_ms <= col("_cell"))
        .groupBy(key, "_cell")
        .agg(
            (F.max(when(col("_covers_start"), col("ts_ms"))) + tolerance_ms).alias(
                "_covered_to"
            ),
            (F.min(when(~col("_covers_start"), col("ts_ms"))) - tolerance_ms).alias(
                "_covered_from"
            ),
        )
    )
    ts = col("ts_ms")
    is_covered = (ts <= col("_covered_to")) | (ts >= col("_covered_from"))
    return (
        salted_join(
            left.select("*", _time_bucket_start(tolerance_ms)),
            coverage,
            [key, "_cell"],
            "left",
        )
        .filter(~coalesce(is_covered, lit(False)))
        .select(*left.columns)
    )


def match_one_to_one(
    left: DataFrame, right: DataFrame, key: str, tolerance: Duration
) -> DataFrame:
    """Match events one to one. Each event appears in exactly one row; an unmatched side is null.

    Within a key, events are ordered by ``ts_ms``, then left before right, then ``seq``. Each one
    matches the oldest queued event from the other side that is at most ``tolerance`` older, or is
    queued itself if there is none.

    Most keys have at most one event per side and are resolved in a single aggregation. Only the
    remaining keys go through FIFO matching.
    """
    events = left.select(key, "ts_ms", "seq", struct("*").alias("left")).unionByName(
        right.select(key, "ts_ms", "seq", struct("*").alias("right")),
        allowMissingColumns=True,
    )
    needs_fifo = (count("left") > 1) | (count("right") > 1)
    per_key = events.groupBy(key).agg(*_pair_aggregates(), needs_fifo.alias("_crowded"))
    fifo_keys, simple_keys = materialize_split(per_key, "_crowded")
    is_match = F.abs(try_subtract("left.ts_ms", "right.ts_ms")) <= millis(tolerance)
    stacked_pairs = stack(
        lit(2),
        *("left", when(is_match, col("right"))),
        *(lit(None), when(~is_match.eqNullSafe(True), col("right"))),
    )
    simple_matches = simple_keys.select(key, stacked_pairs.alias("left", "right"))
    # The keys are unique, so an inner join is safe. Spark would repeat a semi join for each branch
    # of the union.
    fifo_events = store(events.join(fifo_keys.select(key), key))
    fifo_matches = _match_fifo(fifo_events, key, tolerance)
    return simple_matches.filter(isnotnull("left") | isnotnull("right")).union(
        fifo_matches
    )


def asof_join(
    left: DataFrame, right: DataFrame, key: str, tolerance: Duration
) -> DataFrame:
    """Join each left event to the latest right event at most ``tolerance`` before it, or to null.

    Timestamp ties between right events go to the highest ``seq``. Left events must be unique by key
    and timestamp. Both sides are unioned into one timeline, which avoids building candidate pairs.
    """
    left_df = left.select(key, "ts_ms", lit(0).alias("seq"), struct("*").alias("left"))
    right_df = right.select(key, "ts_ms", "seq", struct("*").alias("right"))
    events = left_df.unionByName(right_df, allowMissingColumns=True)
    events = store(events.withColumn("_is_left", isnotnull("left")))
    candidate = when(~col("_is_left"), struct("ts_ms", "seq", "right"))
    timeline = Timeline.of(events, [key], ["ts_ms", "_is_left", "seq"]).running_max(
        _latest=candidate
    )
    within_tolerance = try_subtract("ts_ms", "_latest.ts_ms") <= millis(tolerance)
    right_match = when(within_tolerance, col("_latest.right")).alias("right")
    return timeline.rows.filter("_is_left").select(key, "left", right_match)


def _match_fifo(events: DataFrame, key: str, tolerance: Duration) -> DataFrame:
    """Match events in FIFO order using running counts instead of an explicit queue.

    With each side's events numbered in order, left ``i`` can only match right ``i + offset``. The
    offset is the number of right events that expired unmatched minus the number of left events that
    did. At every event, running counts bound the offset, and it changes only to stay within those
    bounds. That makes it a running clamp, which ``Timeline`` computes in parallel even for a
    placeholder key with no gaps in activity.
    """
    is_left = col("left").isNotNull()
    queue_events = _arrivals_and_expiries(events, key, is_left, millis(tolerance))

    def indicator(kind: int) -> Column:
        return (col("_kind") == kind).cast("int")

    left_count = col("_lefts")
    right_count = col("_rights")
    offset = col("_offset")
    arrivals = (
        Timeline.of(queue_events, [key], ["ts_ms", "_kind", "seq"])
        .running_sum(
            WindowFrame.BEFORE,
            _lefts=indicator(_LEFT_ARRIVES),
            _rights=indicator(_RIGHT_ARRIVES),
            _old_lefts=indicator(_LEFT_EXPIRES),
            _old_rights=indicator(_RIGHT_EXPIRES),
        )
        .running_clamp(
            "_offset", col("_old_rights") - left_count, right_count - col("_old_lefts")
        )
        .rows.filter(col("_kind") >= _LEFT_ARRIVES)
    )
    # The pair ID is the index of the queued event: 1, 2, ... for left and -1, -2, ... for right.
    left_backlog = left_count + offset - right_count
    pair_id = (
        when(is_left & (left_backlog < 0), -(left_count + offset + 1))
        .when(is_left, left_count + 1)
        .when(left_backlog > 0, right_count - offset + 1)
        .otherwise(-(right_count + 1))
    )
    return (
        arrivals.groupBy(key, pair_id.alias("_pair"))
        .agg(*_pair_aggregates())
        .drop("_pair")
    )


def _pair_aggregates() -> list[Column]:
    return [any_value(side, True).alias(side) for side in ("left", "right")]


def _arrivals_and_expiries(
    events: DataFrame, key: str, is_left: Column, tolerance_ms: int
) -> DataFrame:
    """Emit each event plus an empty expiry row at the first millisecond it is too old to match."""
    is_arrival = col("_arrives")
    arrival_kind = when(is_left, _LEFT_ARRIVES).otherwise(_RIGHT_ARRIVES)
    expiry_kind = when(is_left, _LEFT_EXPIRES).otherwise(_RIGHT_EXPIRES)
    return events.withColumn("_arrives", explode(lit([True, False]))).select(
        key,
        "seq",
        (col("ts_ms") + when(is_arrival, 0).otherwise(tolerance_ms + 1)).alias("ts_ms"),
        when(is_arrival, arrival_kind).otherwise(expiry_kind).alias("_kind"),
        when(is_arrival, col("left")).alias("left"),
        when(is_arrival, col("right")).alias("right"),
    )


def _time_bucket_start(tolerance_ms: int) -> Column:
    """Return the start of the event's time bucket, which is as wide as its tolerance interval."""
    return floor_to(col("ts_ms"), 2 * tolerance_ms + 1).alias("_cell")


def _explode_time_buckets(tolerance_ms: int) -> Column:
    """Emit a row for each of the one or two buckets the event's tolerance interval overlaps."""
    buckets = (
        floor_to(col("ts_ms") + shift, 2 * tolerance_ms + 1)
        for shift in (-tolerance_ms, tolerance_ms)
    )
    return explode(array_distinct(array(*buckets))).alias("_cell")
