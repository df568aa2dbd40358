"""Queries that apply Python user-defined functions (UDFs) through the custom operators."""

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidewatch.analytics import sensors
from tidewatch.operators import custom
from tidewatch.operators.windows import Windows
from tidewatch.plans import sql
from tidewatch.sources.feeds import SENSOR_READINGS, TEXT_LINES
from tidewatch.sources.files import Files
from tidewatch.streaming.custom import aggregate_stream, apply_to_stream_windows
from tidewatch.streaming.replay import Replay
from tidewatch.streaming.run import Run


def udf_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use UDFs to filter out invalid readings and convert temperatures to Celsius."""

    def is_valid_reading(sensor_id: pd.Series, temperature: pd.Series) -> pd.Series:
        return sensor_id.notna() & np.isfinite(temperature)

    def to_celsius(fahrenheit: pd.Series) -> pd.Series:
        return (fahrenheit - 32) * 5 / 9

    readings = SENSOR_READINGS.table(spark, data_dir)
    valid_readings = custom.filter_with(
        readings, ["sensor_id", "temperature"], is_valid_reading
    )
    celsius_readings = custom.map_with(
        valid_readings, ["temperature"], to_celsius, "celsius double"
    )
    return celsius_readings.select("seq", "sensor_id", "celsius")


UDF_MAP_FILTER_SQL = """
    SELECT seq, sensor_id, (temperature - 32) * 5 / 9 AS celsius
    FROM sensor_readings WHERE sensor_id IS NOT NULL AND isfinite(temperature)"""


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a UDTF to split each line into one row per token."""

    def tokenize(seq: int, line: str | None) -> Iterator[tuple[int, int, str]]:
        if line == "" or (line and line.strip(" ")):
            for position, token in enumerate(line.rstrip(" ").split(" ")):
                yield seq, position, token

    lines = TEXT_LINES.table(spark, data_dir).select("seq", "line")
    return custom.flat_map(lines, tokenize, "seq bigint, pos int, token string")


class SensorIdParser:
    """Parses the numeric suffix of IDs such as ``sensor_12`` and caches the results."""

    def __init__(self) -> None:
        self._pattern = re.compile("sensor_([0-9]{1,18})")
        self._known: dict[str | None, int | None] = {None: None}

    def read(self, sensor_id: str | None) -> int | None:
        """Return the numeric suffix, or ``None`` if the ID is null or malformed."""
        if sensor_id not in self._known:
            match = self._pattern.fullmatch(sensor_id)
            self._known[sensor_id] = int(match[1]) if match else None
        return self._known[sensor_id]

    def close(self) -> None:
        """Clear the cache."""
        self._known.clear()


def partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sensor numbers using a UDF whose parser is initialized once per task."""
    parsed_readings = custom.map_with_resource(
        SENSOR_READINGS.table(spark, data_dir),
        "sensor_id",
        "sensor_no bigint",
        setup=SensorIdParser,
        compute=SensorIdParser.read,
        teardown=SensorIdParser.close,
    )
    return parsed_readings.select("seq", "sensor_no", "temperature")


PARTITION_MAP_SQL = """
    SELECT seq, try_cast(regexp_extract(sensor_id, '^sensor_([0-9]{1,18})$', 1) AS BIGINT)
           AS sensor_no, temperature
    FROM sensor_readings"""


def _add_temperature(accumulator: tuple, value: float) -> tuple:
    count, total, minimum, maximum = accumulator
    return count + 1, total + value, min(minimum, value), max(maximum, value)


def _merge_temperatures(one: tuple, other: tuple) -> tuple:
    counts, totals, minimums, maximums = zip(one, other)
    return sum(counts), sum(totals), min(minimums), max(maximums)


def _finalize_temperatures(accumulator: tuple) -> tuple:
    count, total, minimum, maximum = accumulator
    return count, total / count, maximum - minimum


COUNT_MEAN_SPREAD = custom.Aggregate(
    start=lambda: (0, 0.0, math.inf, -math.inf),
    add=_add_temperature,
    merge=_merge_temperatures,
    result=_finalize_temperatures,
    schema="cnt bigint, avg_temperature double, spread double",
)


def udaf_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use an incremental UDAF to compute count, mean and spread per sensor and 15-second window."""
    readings = sensors.filter_valid_readings(SENSOR_READINGS.table(spark, data_dir))
    return custom.aggregate_windows(
        readings, "sensor_id", "temperature", sensors.WINDOWS, COUNT_MEAN_SPREAD
    )


def stream_udaf_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``udaf_window`` aggregate in a custom streaming job that merges in late readings."""

    def job(session: SparkSession, source: Files, output_dir: str, run: Run) -> None:
        readings = sensors.filter_valid_readings(
            source.stream(session, SENSOR_READINGS, run.max_files)
        )
        agg_args = "sensor_id", "temperature", sensors.WINDOWS, COUNT_MEAN_SPREAD
        run.execute(
            session,
            windows=aggregate_stream(readings, *agg_args, f"{output_dir}/windows", run),
        )

    return _replay_job(spark, data_dir, job).drop("accumulator")


UDAF_WINDOW_SQL = f"""
    SELECT sensor_id, window_end_ms, count(*) AS cnt, avg(temperature) AS avg_temperature,
           max(temperature) - min(temperature) AS spread
    FROM {sql.windowed(sql.VALID_READINGS, 15)} GROUP BY ALL"""


def _compute_median_and_max_jump(
    _sensor: str, start_ms: int, _end_ms: int, rows: custom.Rows
) -> custom.Rows:
    temperatures = np.fromiter((temperature for _, _, temperature in rows), float)
    count = len(temperatures)
    max_jump = np.abs(temperatures[1:] - temperatures[:-1]).max() if count > 1 else None
    temperatures.sort()
    yield start_ms, (
        temperatures[(count - 1) // 2] + temperatures[count // 2]
    ) / 2, max_jump


_WINDOW_APPLY_ARGS = (
    "sensor_id",
    ["temperature"],
    Windows("5 seconds"),
    _compute_median_and_max_jump,
    "window_start_ms bigint, median_temperature double, max_jump double",
)
_WINDOW_APPLY_COLUMNS = [
    "sensor_id",
    "window_start_ms",
    "window_end_ms",
    "median_temperature",
    "max_jump",
]


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a full-window UDF to compute the median and maximum jump per five-second window."""
    readings = sensors.filter_valid_readings(SENSOR_READINGS.table(spark, data_dir))
    return custom.apply_window_function(readings, *_WINDOW_APPLY_ARGS).select(
        _WINDOW_APPLY_COLUMNS
    )


def stream_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``window_apply`` UDF in a custom streaming job, recomputing on late readings."""

    def job(session: SparkSession, source: Files, output_dir: str, run: Run) -> None:
        readings = sensors.filter_valid_readings(
            source.stream(session, SENSOR_READINGS, run.max_files)
        )
        run.execute(
            session,
            windows=apply_to_stream_windows(
                readings, *_WINDOW_APPLY_ARGS, f"{output_dir}/windows", run
            ),
        )

    return _replay_job(spark, data_dir, job).select(_WINDOW_APPLY_COLUMNS)


WINDOW_APPLY_SQL = f"""
    SELECT sensor_id, window_end_ms - 5000 AS window_start_ms, window_end_ms,
           median(temperature) AS median_temperature, max(abs(temperature - previous)) AS max_jump
    FROM (SELECT *, lag(temperature)
                    OVER (PARTITION BY sensor_id, window_end_ms ORDER BY ts_ms, seq) AS previous
          FROM {sql.windowed(sql.VALID_READINGS, 5)})
    GROUP BY sensor_id, window_end_ms"""


def _replay_job(
    spark: SparkSession, data_dir: str, job: Callable[..., None]
) -> DataFrame:
    replay = Replay(spark)
    replay.run(job, replay.files(SENSOR_READINGS.table(spark, data_dir)), replay.output)
    return replay.read("windows")
