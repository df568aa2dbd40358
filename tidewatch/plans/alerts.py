"""Queries for sensor alerts and for readings gated by control messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.analytics import sensors
from tidewatch.jobs import sensors as jobs
from tidewatch.plans import sql
from tidewatch.sources.feeds import SENSOR_READINGS, SENSOR_SWITCHES
from tidewatch.streaming.replay import Replay

_SERIES = f"""(
    SELECT *, row_number() OVER in_order AS n, lag(temperature) OVER in_order AS previous,
           lead(ts_ms) OVER in_order AS next_ms
    FROM {sql.VALID_READINGS} WINDOW in_order AS (PARTITION BY sensor_id ORDER BY ts_ms, seq))"""

_GATE_INTERVALS = """(
    SELECT sensor_id, ts_ms AS open_ms,
           CAST(least(CAST(ts_ms AS HUGEINT) + duration_ms, 9223372036854775807) AS BIGINT)
           AS close_ms
    FROM sensor_switches WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND duration_ms > 0)"""


def freezing_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alarm per reading below freezing."""
    return sensors.build_freezing_alarms(SENSOR_READINGS.table(spark, data_dir))


def stream_freezing_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings through the streaming job and return its freezing alarm side output."""
    replay = Replay(spark)
    source = replay.files(SENSOR_READINGS.table(spark, data_dir))
    replay.run(jobs.alarm_on_freezing, source, replay.output)
    return replay.read("alarms")


FREEZING_ALARMS_SQL = """
    SELECT seq, sensor_id, ts_ms, temperature, 'Freezing Alarm for ' || sensor_id AS message
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND temperature < 32"""


def freezing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive below-freezing readings into episodes."""
    return sensors.freezing_episodes(SENSOR_READINGS.table(spark, data_dir))


FREEZING_EPISODES_SQL = f"""
    SELECT sensor_id, arg_min(seq, n) AS first_seq, min(ts_ms) AS start_ms, max(ts_ms) AS last_ms,
           count(*) AS readings, min(temperature) AS min_temperature,
           arg_max_null(next_ms, n) AS thawed_ms
    FROM (SELECT *, n - row_number() OVER (PARTITION BY sensor_id ORDER BY n) AS episode
          FROM {_SERIES} WHERE temperature < 32)
    GROUP BY sensor_id, episode"""


def rising_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts and triggering readings for temperature rises with no drop within a second."""
    rises = sensors.rises(
        sensors.filter_valid_readings(SENSOR_READINGS.table(spark, data_dir))
    )
    trigger_cols = (col(name).alias(f"rise_{name}") for name in ("seq", "temperature"))
    return rises.select("sensor_id", "alert_ms", *trigger_cols)


# The recursive CTE scans each sensor's readings, tracking the pending timer and its trigger.
RISING_ALERTS_SQL = f"""
    WITH RECURSIVE series AS {_SERIES},
    walk AS (
        SELECT sensor_id, n, next_ms,
               CAST(NULL AS STRUCT(alert_ms BIGINT, seq BIGINT, temperature DOUBLE)) AS pending
        FROM series WHERE n = 1
        UNION ALL
        SELECT s.sensor_id, s.n, s.next_ms, CASE
            WHEN s.temperature < s.previous THEN NULL
            WHEN pending.alert_ms > s.ts_ms THEN pending
            WHEN s.temperature > s.previous
            THEN struct_pack(alert_ms := s.ts_ms + 1000, s.seq, s.temperature) END
        FROM walk w JOIN series s ON s.sensor_id = w.sensor_id AND s.n = w.n + 1)
    SELECT sensor_id, pending.alert_ms, pending.seq AS rise_seq,
           pending.temperature AS rise_temperature
    FROM walk WHERE pending.alert_ms <= coalesce(next_ms, pending.alert_ms)"""


def stream_rising_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings through the streaming job and return its rising temperature alerts."""
    replay = Replay(spark)
    source = replay.files(SENSOR_READINGS.table(spark, data_dir))
    replay.run(jobs.alert_on_rises, source, replay.output)
    return replay.read("alerts")


STREAM_RISING_ALERTS_SQL = f"""
    SELECT sensor_id, alert_ms,
           '传感器id为:' || sensor_id || '的传感器温度值已经连续1s上升了。' AS message
    FROM ({RISING_ALERTS_SQL})"""


def switch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings taken while their sensor's gate was open, with the gate's closing time."""
    return sensors.forwarded(*_load_readings_and_switches(spark, data_dir))


SWITCH_GATE_SQL = f"""
    SELECT seq, sensor_id, ts_ms, temperature, max(close_ms) AS open_until_ms
    FROM sensor_readings JOIN {_GATE_INTERVALS} USING (sensor_id)
    WHERE open_ms <= ts_ms AND ts_ms < close_ms GROUP BY ALL"""


def stream_switch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings forwarded by the streaming job, with switches replayed out of order."""
    replay = Replay(spark)
    readings, switches = _load_readings_and_switches(spark, data_dir)
    sources = replay.files(readings), replay.shuffled_files(switches)
    replay.run(jobs.gate_readings, *sources, replay.output)
    return replay.read("forwarded")


STREAM_SWITCH_GATE_SQL = f"SELECT * EXCLUDE (open_until_ms) FROM ({SWITCH_GATE_SQL})"


def gate_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings forwarded during each period in which a gate was open."""
    return sensors.summarize_gate_periods(*_load_readings_and_switches(spark, data_dir))


GATE_PERIOD_STATS_SQL = f"""
    WITH spans AS {_GATE_INTERVALS},
    starts AS (
        SELECT DISTINCT sensor_id, open_ms FROM spans s WHERE NOT EXISTS (
            FROM spans o WHERE o.sensor_id = s.sensor_id
            AND o.open_ms < s.open_ms AND s.open_ms <= o.close_ms)),
    ends AS (
        SELECT sensor_id, close_ms FROM spans s WHERE NOT EXISTS (
            FROM spans o WHERE o.sensor_id = s.sensor_id
            AND o.open_ms <= s.close_ms AND s.close_ms < o.close_ms)),
    periods AS (
        SELECT sensor_id, open_ms, min(close_ms) AS close_ms
        FROM starts JOIN ends USING (sensor_id) WHERE ends.close_ms > open_ms GROUP BY ALL)
    SELECT p.sensor_id, open_ms, close_ms, count(seq) AS readings,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM periods p LEFT JOIN {sql.VALID_READINGS} r
      ON r.sensor_id = p.sensor_id AND open_ms <= ts_ms AND ts_ms < close_ms
    GROUP BY ALL"""


def _load_readings_and_switches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return SENSOR_READINGS.table(spark, data_dir), SENSOR_SWITCHES.table(
        spark, data_dir
    )
