"""Queries that measure late-arriving data and its impact in the sensor and keyed feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.analytics import keyed, sensors
from tidewatch.functions.time import SECOND
from tidewatch.jobs.keyed import correct_late_counts, count_keys, keep_last_arrivals
from tidewatch.jobs.sensors import route_late_readings
from tidewatch.operators.lateness import sweep_watermark_delays, with_max_event_time
from tidewatch.plans import sql
from tidewatch.sources.feeds import KEYED_LINES, SENSOR_READINGS
from tidewatch.streaming.replay import Replay

_KEYED_ARRIVALS = sql.windowed(sql.arrivals(sql.KEYED_EVENTS), 10)


def _lateness_audit_sql(event_time_expr: str) -> str:
    return f"""
    SELECT seq, sensor_id, ts_ms, newest_ms - 60000 AS watermark_ms, newest_ms - ts_ms AS lag_ms,
           coalesce(ts_ms < watermark_ms, false) AS is_late
    FROM {sql.arrivals("sensor_readings", event_time_expr)} WHERE ts_ms IS NOT NULL"""


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event-time lag and the 60-second watermark at its arrival."""
    return sensors.lateness_audit(SENSOR_READINGS.table(spark, data_dir))


LATENESS_AUDIT_SQL = _lateness_audit_sql("ts_ms")


def marker_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lateness audit with only ``sensor_1`` readings advancing the watermark."""
    return sensors.lateness_audit(
        SENSOR_READINGS.table(spark, data_dir), marker="sensor_1"
    )


MARKER_LATENESS_AUDIT_SQL = _lateness_audit_sql(
    "if(sensor_id = 'sensor_1', ts_ms, NULL)"
)


def sensor_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's faulty, freezing and late reading counts and latest temperature."""
    return sensors.summarize_health(SENSOR_READINGS.table(spark, data_dir))


SENSOR_HEALTH_SUMMARY_SQL = f"""
    SELECT sensor_id, count(*) AS readings, count(*) - count(*) FILTER (usable) AS faulty,
           count(*) FILTER (usable AND temperature < 32) AS freezing,
           count(*) FILTER (usable AND newest_ms - ts_ms > 60000) AS late,
           max(ts_ms) FILTER (usable) AS last_ms,
           last(temperature ORDER BY ts_ms, seq) FILTER (usable) AS last_temperature
    FROM (SELECT *, ts_ms IS NOT NULL AND isfinite(temperature) AS usable
          FROM {sql.arrivals("sensor_readings")})
    WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor feed's median and tail arrival delay per minute, for watermark tuning."""
    return sensors.compute_delay_percentiles(SENSOR_READINGS.table(spark, data_dir))


def late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading to ``main`` or ``late`` using a five-second watermark."""
    return sensors.route_by_lateness(
        with_max_event_time(SENSOR_READINGS.table(spark, data_dir))
    )


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings through the streaming job and return its main and late outputs."""
    replay = Replay(spark)
    source = replay.files(SENSOR_READINGS.table(spark, data_dir))
    replay.run(route_late_readings, source, replay.output)
    return replay.read(*sensors.ROUTES)


LATE_ROUTING_SQL = f"""
    SELECT seq, sensor_id, ts_ms, temperature, if(ts_ms < newest_ms - 5000, 'late', 'main') AS route
    FROM {sql.arrivals("sensor_readings")}"""


def late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events kept and dropped by a five-second watermark, per key and ten-second window."""
    return keyed.count_watermark_drops(_load_keyed_arrivals(spark, data_dir))


LATE_DROP_SQL = f"""
    SELECT event_key, window_end_ms,
           count(*) FILTER (newest_ms IS NULL OR window_end_ms > newest_ms - 5000) AS kept,
           count(*) FILTER (window_end_ms <= newest_ms - 5000) AS dropped
    FROM {_KEYED_ARRIVALS} GROUP BY event_key, window_end_ms"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, closed-window and expired events for each candidate watermark delay."""
    delays_ms = [seconds * SECOND for seconds in (0, 2, 5, 60)]
    arrivals = _load_keyed_arrivals(spark, data_dir)
    return sweep_watermark_delays(
        arrivals, keyed.WINDOWS, delays_ms, keyed.ALLOWED_LATENESS
    ).select(
        (col("delay_ms") / SECOND).cast("int").alias("delay_s"),
        *(
            col(name).alias(f"{name}_lines")
            for name in ("total", "late", "closed", "expired")
        ),
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
    SELECT delay_s, count(seq) AS total_lines,
           count(*) FILTER (ts_ms < newest_ms - delay_s * 1000) AS late_lines,
           count(*) FILTER (window_end_ms <= newest_ms - delay_s * 1000) AS closed_lines,
           count(*) FILTER (window_end_ms + 5000 <= newest_ms - delay_s * 1000) AS expired_lines
    FROM (VALUES (0), (2), (5), (60)) delays(delay_s) LEFT JOIN {_KEYED_ARRIVALS} ON true
    GROUP BY delay_s"""


def stream_bounded_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per key and ten-second window using Spark's native watermark.

    The watermark advances only once per micro-batch.
    """
    replay = Replay(spark, deliveries=3)
    replay.run(
        count_keys, replay.files(KEYED_LINES.table(spark, data_dir)), replay.output
    )
    return replay.read("counts")


def window_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event time of each key's last arrival before its ten-second window closed."""
    return keyed.select_last_timestamps(
        keyed.get_last_arrivals(keyed.kept(_load_keyed_arrivals(spark, data_dir)))
    )


def stream_window_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``window_last`` by replaying the keyed feed through the streaming job."""
    replay = Replay(spark)
    source = replay.text_files(KEYED_LINES.table(spark, data_dir))
    replay.run(keep_last_arrivals, source, replay.output)
    return replay.read("last")


WINDOW_LAST_SQL = f"""
    SELECT event_key, window_end_ms, arg_max(ts_ms, seq) AS last_ms FROM {_KEYED_ARRIVALS}
    WHERE newest_ms IS NULL OR window_end_ms > newest_ms - 5000 GROUP BY ALL"""


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per key and ten-second window, emitting an update for each late event.

    The allowed lateness is five seconds.
    """
    return keyed.compute_late_updates(_load_keyed_arrivals(spark, data_dir))


def stream_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``late_updates`` window firings as appended by the streaming job."""
    replay = Replay(spark)
    source = replay.text_files(KEYED_LINES.table(spark, data_dir))
    replay.run(correct_late_counts, source, replay.output)
    return replay.read("firings")


LATE_UPDATES_SQL = f"""
    WITH accepted AS (
        SELECT *, coalesce(newest_ms >= window_end_ms, false) AS is_late FROM {_KEYED_ARRIVALS}
        WHERE newest_ms IS NULL OR newest_ms < window_end_ms + 5000),
    fired AS (
        SELECT event_key, window_end_ms, row_number() OVER arrival AS cnt FROM accepted
        WINDOW arrival AS (PARTITION BY event_key, window_end_ms ORDER BY seq)
        QUALIFY lead(is_late, 1, true) OVER arrival)
    SELECT event_key, window_end_ms,
           row_number() OVER (PARTITION BY event_key, window_end_ms ORDER BY cnt) AS firing,
           cnt, if(firing = 1, 'first', 'second') AS label
    FROM fired"""


def _load_keyed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = KEYED_LINES.table(spark, data_dir)
    return with_max_event_time(KEYED_LINES.layout.events(lines), like=lines)
