"""Queries that filter sensor readings and aggregate them per window."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import sensors
from tidewatch.analytics.sensors import TimeDomain, Statistic
from tidewatch.jobs import sensors as jobs
from tidewatch.operators.windows import Windows
from tidewatch.plans import sql
from tidewatch.sources.feeds import SENSOR_READINGS
from tidewatch.streaming.replay import Replay


class _SummaryConfig(NamedTuple):
    """Parameters for a windowed temperature aggregation."""

    windows: Windows
    statistics: Sequence[Statistic]
    clock: TimeDomain


_AVG_CONFIG = _SummaryConfig(Windows("15 seconds"), [Statistic.AVG], TimeDomain.ARRIVAL)
_MIN_MAX_CONFIG = _SummaryConfig(
    Windows("5 seconds"), [Statistic.MIN, Statistic.MAX], TimeDomain.ARRIVAL
)
_MIN_CONFIG = _SummaryConfig(Windows("15 seconds"), [Statistic.MIN], TimeDomain.SENSOR)
_WALL_CLOCK_CONFIG = _SummaryConfig(
    Windows("15 seconds"), list(Statistic), TimeDomain.WALL
)

_ARRIVAL_TIME_READINGS = f"""(
    SELECT sensor_id, temperature, {sql.ARRIVAL_MS} AS ts_ms
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND isfinite(temperature))"""


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensor ID and temperature of each reading."""
    return sensors.select_fields(SENSOR_READINGS.table(spark, data_dir))


PROJECT_READINGS_SQL = "SELECT sensor_id, temperature FROM sensor_readings"


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings above 20 degrees."""
    return sensors.filter_above_temperature(SENSOR_READINGS.table(spark, data_dir))


FILTER_THRESHOLD_SQL = """
    SELECT seq, sensor_id, ts_ms, temperature FROM sensor_readings
    WHERE temperature > 20 AND NOT isnan(temperature)"""


def filter_even_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings from even-numbered sensors."""
    return sensors.filter_even_sensors(SENSOR_READINGS.table(spark, data_dir))


FILTER_EVEN_ID_SQL = """
    SELECT seq, sensor_id, ts_ms, temperature FROM sensor_readings
    WHERE regexp_full_match(split_part(sensor_id, '_', 2), '[0-9]*[02468]')"""


def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average temperature per sensor in 15-second arrival-time windows."""
    return sensors.compute_window_statistics(
        SENSOR_READINGS.table(spark, data_dir), *_AVG_CONFIG
    )


def stream_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``window_avg`` with the streaming job."""
    return _replay_summary_job(spark, data_dir, _AVG_CONFIG)


WINDOW_AVG_SQL = f"""
    SELECT sensor_id, window_end_ms, avg(temperature) AS avg_temperature
    FROM {sql.windowed(_ARRIVAL_TIME_READINGS, 15)} GROUP BY ALL"""


def window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max temperature per sensor in five-second arrival-time windows."""
    return sensors.compute_window_statistics(
        SENSOR_READINGS.table(spark, data_dir), *_MIN_MAX_CONFIG
    )


def stream_window_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``window_min_max`` with the streaming job."""
    return _replay_summary_job(spark, data_dir, _MIN_MAX_CONFIG)


WINDOW_MIN_MAX_SQL = f"""
    SELECT sensor_id, window_end_ms,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature
    FROM {sql.windowed(_ARRIVAL_TIME_READINGS, 5)} GROUP BY ALL"""


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum temperature per sensor in 15-second event-time windows."""
    return sensors.compute_window_statistics(
        SENSOR_READINGS.table(spark, data_dir), *_MIN_CONFIG
    )


def stream_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``window_min`` with the streaming job."""
    return _replay_tracking_job(spark, data_dir, _MIN_CONFIG).drop("readings")


WINDOW_MIN_SQL = f"""
    SELECT sensor_id, window_end_ms, min(temperature) AS min_temperature
    FROM {sql.windowed(sql.VALID_READINGS, 15)} GROUP BY ALL"""


def stream_wall_clock_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics per sensor in 15-second processing-time windows (nondeterministic)."""
    return _replay_tracking_job(spark, data_dir, _WALL_CLOCK_CONFIG)


def sensor_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's fitted temperature at each 15s window's end, and a 15s forecast."""
    return sensors.forecast_trend(SENSOR_READINGS.table(spark, data_dir))


SENSOR_TREND_FORECAST_SQL = f"""
    SELECT sensor_id, window_end_ms, count(*) AS readings,
           regr_intercept(temperature, ts_ms - window_end_ms) AS level,
           regr_intercept(temperature, ts_ms - window_end_ms - 15000) AS forecast
    FROM {sql.windowed(sql.VALID_READINGS, 15)}
    GROUP BY sensor_id, window_end_ms HAVING count(DISTINCT ts_ms) > 1"""


def _replay_summary_job(
    spark: SparkSession, data_dir: str, config: _SummaryConfig
) -> DataFrame:
    replay = Replay(spark)
    source = replay.files(SENSOR_READINGS.table(spark, data_dir), config.clock.time_ms)
    replay.run(jobs.summarize_temperatures, source, replay.output, **config._asdict())
    return replay.read("windows")


def _replay_tracking_job(
    spark: SparkSession, data_dir: str, config: _SummaryConfig
) -> DataFrame:
    replay = Replay(spark)
    source = replay.files(SENSOR_READINGS.table(spark, data_dir))
    replay.run(jobs.track_temperatures, source, replay.output, **config._asdict())
    return replay.read("windows")
