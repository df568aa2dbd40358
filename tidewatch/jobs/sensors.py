"""Jobs for the sensor feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from tidewatch.analytics import sensors
from tidewatch.analytics.sensors import FIELDS, TimeDomain, Statistic
from tidewatch.functions.time import MAX_TIME_MS, HOUR, Duration
from tidewatch.operators import gates, trends
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.skew import salted_join
from tidewatch.operators.windows import Windows
from tidewatch.sources.feeds import SENSOR_READINGS, SENSOR_SWITCHES
from tidewatch.sources.files import Files
from tidewatch.sources.keyed_table import KeyedTable, RangeSet
from tidewatch.streaming.batches import MicroBatch, foreach_batch, union_feeds
from tidewatch.streaming.ordering import WatermarkAdvance, process_in_arrival_order
from tidewatch.streaming.revisions import (
    merge_partial_aggregates,
    read_events_in_blocks,
    compute_incremental_changes,
)
from tidewatch.streaming.run import Run, write_to_table
from tidewatch.streaming.windows import (
    DEFAULT_WATERMARK_DELAY,
    StreamingWindows,
    is_out_of_range,
)

# A sensor's temperature rises are recomputed in whole blocks of this duration.
_RISE_BLOCKS = Windows("5 minutes")
# Gate periods are partitioned by start time; the rare long ones share a sentinel partition at MAX_TIME_MS.
_GATE_PARTITION_TIME_EXPR = (
    f"if(try_subtract(close_ms, ts_ms) <= {HOUR}, ts_ms, {MAX_TIME_MS})"
)
_LONG_GATE_PERIOD_SPANS = RangeSet([(MAX_TIME_MS, MAX_TIME_MS)])


def export_readings(
    spark: SparkSession,
    source: Files,
    output: str,
    *,
    fields: Sequence[str] = ("sensor_id", "temperature"),
) -> None:
    """Write the selected ``fields`` of every reading to ``readings``."""
    sensors.select_fields(source.read(spark, SENSOR_READINGS), fields).write.parquet(
        f"{output}/readings"
    )


def summarize_temperatures(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    windows: Windows = sensors.WINDOWS,
    statistics: Sequence[Statistic] = (Statistic.AVG,),
    clock: TimeDomain = TimeDomain.ARRIVAL,
    delay: Duration = DEFAULT_WATERMARK_DELAY,
) -> None:
    """Write each sensor's temperature statistics to ``windows``, once per window as it closes.

    Readings with out-of-range timestamps go to ``quarantine``.
    """
    readings = _read_sensor_stream(spark, source, run)
    streaming_windows = StreamingWindows.of(windows, run, delay)
    summaries = sensors.compute_window_statistics(
        readings, streaming_windows, statistics, clock
    )
    run.execute(
        spark,
        windows=write_to_table(summaries, f"{output}/windows"),
        quarantine=write_to_table(
            readings.filter(is_out_of_range(clock.time_ms)), f"{output}/quarantine"
        ),
    )


def track_temperatures(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    windows: Windows = sensors.WINDOWS,
    statistics: Sequence[Statistic] = (Statistic.MIN,),
    clock: TimeDomain = TimeDomain.SENSOR,
) -> None:
    """Maintain each sensor's statistics and ``readings`` count in the keyed table ``windows``.

    Late readings are always included. Results are written without waiting for windows to close, so
    they are complete even if the source goes idle.
    """
    stats = [*dict.fromkeys([*statistics, Statistic.COUNT])]
    table = KeyedTable(
        spark, f"{output}/windows", ["sensor_id", "window_end_ms"], "window_end_ms"
    )

    def update_statistics(batch: MicroBatch) -> None:
        partial_aggregates = windows.aggregate(
            batch.rows, ["sensor_id"], *(stat.column for stat in stats)
        )
        merge_partial_aggregates(
            batch, table, partial_aggregates, [stat.merged for stat in stats]
        )

    valid_readings = sensors.filter_valid_readings(
        _read_sensor_stream(spark, source, run), clock
    )
    run.execute(spark, windows=foreach_batch(valid_readings, run, update_statistics))


def alarm_on_freezing(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    threshold: float = sensors.FREEZING_THRESHOLD,
) -> None:
    """Write all readings to ``main`` and those below the threshold to ``alarms``."""
    readings = _read_sensor_stream(spark, source, run)
    run.execute(
        spark,
        main=write_to_table(readings, f"{output}/main"),
        alarms=write_to_table(
            sensors.build_freezing_alarms(readings, threshold), f"{output}/alarms"
        ),
    )


def alert_on_rises(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    hold: Duration = sensors.MIN_RISE_DURATION,
) -> None:
    """Upsert temperature rises with no drop within ``hold`` into the keyed table ``alerts``.

    An alert is written when the rise is detected and takes effect at ``alert_ms``, ``hold`` after
    the rise. A drop before that time retracts it, no matter how late the reading arrives.
    """
    key = "sensor_id"
    event_log = KeyedTable(spark, f"{run.checkpoint}/readings", place="ts_ms")
    summary_table = KeyedTable(
        spark, f"{run.checkpoint}/outlines", [key, "ts_ms"], "ts_ms"
    )
    alerts_table = KeyedTable(spark, f"{output}/alerts", [key, "alert_ms"], "alert_ms")

    def build_alerts(readings: DataFrame) -> DataFrame:
        return sensors.format_rise_alerts(sensors.rises(readings, hold), hold)

    def update_alerts(batch: MicroBatch) -> None:
        new_readings = batch.upsert(event_log, batch.rows)
        new_summaries = trends.summarize_blocks(
            new_readings, key, "temperature", _RISE_BLOCKS
        )
        updated_blocks = merge_partial_aggregates(
            batch, summary_table, new_summaries, trends.summary_merge_aggregates()
        )
        stored_blocks = batch.earlier(summary_table).join(
            updated_blocks, key, "left_semi"
        )
        affected_blocks = batch.cache(
            trends.find_affected_blocks(stored_blocks, updated_blocks, key, hold)
        )
        context_readings = read_events_in_blocks(
            batch, event_log, affected_blocks, _RISE_BLOCKS.size_ms
        )
        batch.upsert(
            alerts_table,
            compute_incremental_changes(
                batch, build_alerts, new_readings, context_readings
            ),
        )

    valid_readings = sensors.filter_valid_readings(
        _read_sensor_stream(spark, source, run)
    )
    run.execute(spark, alerts=foreach_batch(valid_readings, run, update_alerts))


def gate_readings(
    spark: SparkSession, source: Files, switches: Files, output: str, run: Run
) -> None:
    """Append readings that fall within a gate period opened by a switch event to ``forwarded``.

    Each reading is emitted once, as soon as both it and a switch event covering it have arrived,
    regardless of their arrival order or the delay between them.
    """
    key = "sensor_id"
    readings_table = KeyedTable(spark, f"{run.checkpoint}/readings", place="ts_ms")
    periods_table = KeyedTable(
        spark, f"{run.checkpoint}/openings", place=_GATE_PARTITION_TIME_EXPR
    )

    def forward_readings(batch: MicroBatch) -> None:
        batch.cache(batch.rows)
        new_readings = batch.upsert(readings_table, batch.feed("readings"))
        new_periods = batch.upsert(periods_table, batch.feed("openings"))
        ts, close_ts = col("ts_ms"), col("close_ms")
        period_bounds = new_periods.groupBy(key).agg(
            F.min(ts).alias("_from"), F.max(close_ts).alias("_to")
        )
        stored_readings = batch.earlier(
            readings_table, RangeSet.of(new_periods, ts, close_ts)
        )
        stored_readings = salted_join(stored_readings, period_bounds, [key]).filter(
            "ts_ms BETWEEN _from AND _to"
        )
        candidates = batch.cache(
            new_readings.unionByName(stored_readings, allowMissingColumns=True)
        )
        stored_periods = batch.earlier(
            periods_table,
            RangeSet.of(candidates, ts).widened(HOUR) | _LONG_GATE_PERIOD_SPANS,
        )
        forwarded = gates.get_newly_passed_events(
            candidates, isnull("_from"), stored_periods, new_periods, key
        )
        batch.write(forwarded.select(*FIELDS), f"{output}/forwarded")

    feeds = union_feeds(
        readings=filter_not_null(
            _read_sensor_stream(spark, source, run), key, "ts_ms"
        ).select(*FIELDS),
        openings=gates.openings(
            switches.stream(spark, SENSOR_SWITCHES, run.max_files), key
        ),
    )
    run.execute(spark, forwarded=foreach_batch(feeds, run, forward_readings))


def route_late_readings(
    spark: SparkSession,
    source: Files,
    output: str,
    run: Run,
    *,
    delay: Duration = sensors.ROUTING_DELAY,
) -> None:
    """Write readings that are behind the watermark to ``late`` and all others to ``main``."""

    def process_batch(
        batch: MicroBatch, _: WatermarkAdvance, arrivals: DataFrame
    ) -> None:
        routed = batch.cache(sensors.route_by_lateness(arrivals, delay))
        for route in sensors.ROUTES:
            batch.write(routed.filter(col("route") == route), f"{output}/{route}")

    readings = _read_sensor_stream(spark, source, run).select(*FIELDS)
    run.execute(
        spark, routes=process_in_arrival_order(run, delay, process_batch, readings)
    )


def _read_sensor_stream(spark: SparkSession, source: Files, run: Run) -> DataFrame:
    return source.stream(spark, SENSOR_READINGS, run.max_files)
