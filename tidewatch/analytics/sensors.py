"""Temperature sensor analytics: filters, window statistics, alerts and feed health.

A *reading* has ``seq``, ``sensor_id``, ``ts_ms``, ``temperature`` in Fahrenheit and ``arrived_at``.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    format_string,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    unix_millis,
    when,
)

from tidewatch.functions.numbers import is_above, is_finite
from tidewatch.functions.time import SECOND, Duration, millis
from tidewatch.operators import gates, lateness, trends
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.windows import Windows

FIELDS = ("seq", "sensor_id", "ts_ms", "temperature")
FREEZING_THRESHOLD = 32.0
MIN_RISE_DURATION = "1 second"
AUDIT_DELAY = "60 seconds"
ROUTING_DELAY = "5 seconds"
ROUTES = MAIN, LATE = "main", "late"
WINDOWS = Windows("15 seconds")
MINUTE_WINDOWS = Windows("1 minute")

# Alert templates. RISING_MESSAGE translates to "Sensor <id>'s temperature has been rising for <n>s."
FREEZING_MESSAGE = "Freezing Alarm for %s"
RISING_MESSAGE = "传感器id为:%s的传感器温度值已经连续%ss上升了。"


class TimeDomain(StrEnum):
    """The time used to assign readings to windows: event, ingestion or processing time."""

    SENSOR = "sensor"
    ARRIVAL = "arrival"
    WALL = "wall"
    """Processing time. A replayed micro-batch keeps its original timestamp."""

    @property
    def time_ms(self) -> Column:
        """The reading's timestamp in this time domain, in epoch milliseconds."""
        if self is TimeDomain.SENSOR:
            return col("ts_ms")
        return unix_millis(
            "arrived_at" if self is TimeDomain.ARRIVAL else current_timestamp()
        )


class Statistic(StrEnum):
    """A per-window temperature statistic, named after its Spark aggregate function."""

    AVG = "avg"
    MIN = "min"
    MAX = "max"
    COUNT = "count"

    @property
    def column(self) -> Column:
        """The aggregate expression, aliased to its output column name."""
        return call_function(self.value, col("temperature")).alias(self.label)

    @property
    def label(self) -> str:
        """The name of the output column."""
        return "readings" if self is Statistic.COUNT else f"{self}_temperature"

    @property
    def merged(self) -> Column:
        """The expression that merges partial aggregates, weighting averages by ``readings``."""
        if self is Statistic.AVG:
            weighted_sum = F.sum(col(self.label) * col("readings"))
            return (weighted_sum / F.sum("readings")).alias(self.label)
        merge_function = "sum" if self is Statistic.COUNT else self.value
        return call_function(merge_function, col(self.label)).alias(self.label)


def filter_valid_readings(
    readings: DataFrame, time_domain: TimeDomain = TimeDomain.SENSOR
) -> DataFrame:
    """Return readings with a sensor ID, a finite temperature and a timestamp in ``time_domain``."""
    timestamped = readings.withColumn("ts_ms", time_domain.time_ms).select(*FIELDS)
    return filter_not_null(timestamped, "sensor_id", "ts_ms").filter(
        is_finite(col("temperature"))
    )


def select_fields(
    readings: DataFrame, fields: Sequence[str] = ("sensor_id", "temperature")
) -> DataFrame:
    """Select the given fields without filtering any rows."""
    return readings.select(*fields)


def filter_above_temperature(readings: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Return readings with a temperature strictly above ``threshold``."""
    return readings.filter(is_above(col("temperature"), threshold)).select(*FIELDS)


def filter_even_sensors(readings: DataFrame) -> DataFrame:
    """Return readings whose sensor ID has an even number (any length) after the first underscore."""
    is_even = col("sensor_id").rlike(r"^[^_]*_[0-9]*[02468](_|\z)")
    return readings.filter(is_even).select(*FIELDS)


def compute_window_statistics(
    readings: DataFrame,
    windows: Windows,
    statistics: Sequence[Statistic],
    time_domain: TimeDomain,
) -> DataFrame:
    """Compute the given statistics over valid readings, per sensor and window."""
    aggregates = (statistic.column for statistic in statistics)
    return windows.aggregate(
        filter_valid_readings(readings, time_domain), ["sensor_id"], *aggregates
    )


def build_freezing_alarms(
    readings: DataFrame, threshold: float = FREEZING_THRESHOLD
) -> DataFrame:
    """Build one alarm per reading that has a sensor ID and is strictly below ``threshold``."""
    freezing_readings = filter_not_null(readings, "sensor_id").filter(
        col("temperature") < threshold
    )
    return freezing_readings.select(
        *FIELDS, format_string(FREEZING_MESSAGE, "sensor_id").alias("message")
    )


def freezing_episodes(
    readings: DataFrame, threshold: float = FREEZING_THRESHOLD
) -> DataFrame:
    """Group each run of consecutive freezing readings from a sensor into a single incident."""
    is_freezing = col("temperature") < threshold
    return trends.find_runs(
        filter_valid_readings(readings), "sensor_id", is_freezing, "temperature"
    ).select(
        "sensor_id",
        "first_seq",
        "start_ms",
        "last_ms",
        col("cnt").alias("readings"),
        col("lowest").alias("min_temperature"),
        col("ended_ms").alias("thawed_ms"),
    )


def rises(
    valid_readings: DataFrame, min_duration: Duration = MIN_RISE_DURATION
) -> DataFrame:
    """Return readings that start a rise sustained for ``min_duration``, with their ``alert_ms``."""
    return trends.find_sustained_rises(
        valid_readings, "sensor_id", "temperature", min_duration
    )


def format_rise_alerts(
    sustained_rises: DataFrame, min_duration: Duration = MIN_RISE_DURATION
) -> DataFrame:
    """Format an alert message for each sustained temperature rise."""
    seconds = lit(f"{millis(min_duration) / SECOND:g}")
    message = format_string(RISING_MESSAGE, "sensor_id", seconds)
    return sustained_rises.select("sensor_id", "alert_ms", message.alias("message"))


def forecast_trend(
    readings: DataFrame, windows: Windows = WINDOWS, horizon: Duration = "15 seconds"
) -> DataFrame:
    """Fit a linear temperature trend per sensor and window, and extrapolate it.

    ``level`` is the fitted value at the window end, and ``forecast`` the value ``horizon`` later.
    """
    fitted_trends = trends.fit_linear_trends(
        filter_valid_readings(readings), "sensor_id", "temperature", windows
    )
    forecast = col("level") + col("slope") * millis(horizon)
    return (
        fitted_trends.withColumn("forecast", forecast)
        .withColumnRenamed("cnt", "readings")
        .drop("slope")
    )


def forwarded(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Return readings that fall in an open interval of their sensor's gate, with its end time."""
    open_intervals = gates.openings(switches, "sensor_id")
    return gates.filter_by_open_intervals(
        readings.select(*FIELDS), open_intervals, "sensor_id"
    )


def summarize_gate_periods(readings: DataFrame, switches: DataFrame) -> DataFrame:
    """Aggregate the forwarded readings for each period in which a sensor's gate was open."""
    aggregates = (
        statistic.column
        for statistic in (Statistic.COUNT, Statistic.MIN, Statistic.MAX)
    )
    open_intervals = gates.openings(switches, "sensor_id")
    return gates.aggregate_open_periods(
        filter_valid_readings(readings), open_intervals, "sensor_id", *aggregates
    )


def lateness_audit(
    readings: DataFrame, delay: Duration = AUDIT_DELAY, marker: str | None = None
) -> DataFrame:
    """Return the watermark in effect when each timestamped reading arrived.

    If ``marker`` is given, only readings from that sensor advance the watermark.
    """
    timestamped = filter_not_null(readings, "ts_ms").select("seq", "sensor_id", "ts_ms")
    is_marker = None if marker is None else col("sensor_id") == marker
    return lateness.audit_lateness(
        lateness.with_max_event_time(timestamped, markers=is_marker, like=readings),
        delay,
    )


def route_by_lateness(
    readings: DataFrame, delay: Duration = ROUTING_DELAY
) -> DataFrame:
    """Set each reading's ``route``: ``late`` if it is behind the watermark, otherwise ``main``."""
    route = when(lateness.is_late(delay), LATE).otherwise(MAIN)
    return readings.select(*FIELDS, route.alias("route"))


def summarize_health(readings: DataFrame, delay: Duration = AUDIT_DELAY) -> DataFrame:
    """Return each sensor's faulty, freezing and late counts, and its latest valid reading."""
    is_valid = coalesce(isnotnull("ts_ms") & is_finite(col("temperature")), lit(False))
    latest = F.max(when(is_valid, struct("ts_ms", "seq", "temperature")))
    return (
        filter_not_null(lateness.with_max_event_time(readings), "sensor_id")
        .groupBy("sensor_id")
        .agg(
            count("*").alias("readings"),
            count_if(~is_valid).alias("faulty"),
            count_if(is_valid & (col("temperature") < FREEZING_THRESHOLD)).alias(
                "freezing"
            ),
            count_if(is_valid & lateness.is_late(delay)).alias("late"),
            latest["ts_ms"].alias("last_ms"),
            latest["temperature"].alias("last_temperature"),
        )
    )


def compute_delay_percentiles(
    readings: DataFrame,
    windows: Windows = MINUTE_WINDOWS,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of sensor-to-collector delay per arrival-time window.

    Each result is an observed delay with a rank error of at most 0.05% of the window's readings.
    """
    arrival_ms = TimeDomain.ARRIVAL.time_ms
    delays = filter_not_null(readings, "ts_ms").select(
        (arrival_ms - col("ts_ms")).alias("delay_ms"), arrival_ms.alias("ts_ms")
    )
    quantiles = percentile_approx("delay_ms", [pct / 100 for pct in percentiles], 2_000)
    return windows.aggregate(
        delays,
        [],
        count("*").alias("readings"),
        *(
            quantiles[index].alias(f"p{pct}_ms")
            for index, pct in enumerate(percentiles)
        ),
    )
