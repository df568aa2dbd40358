"""Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_session(
    app_name: str = "tidewatch", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. The library also accepts any user-provided session."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording the Python call site of every expression slows down each micro-batch.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One micro-batch can generate more classes than the codegen cache holds by default.
        "spark.sql.codegen.cache.maxEntries": "1000",
        # Iterative jobs checkpoint in every iteration; let Spark clean up unreferenced checkpoints.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(overrides or {})
    )
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def clone_session(spark: SparkSession, values: Mapping[str, object]) -> SparkSession:
    """Clone the session with config overrides, without affecting the caller's queries."""
    new_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if _is_copyable_config(spark, key)
    }
    for key, value in (inherited | dict(values)).items():
        new_session.conf.set(key, str(value))
    return new_session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_copyable_config(spark: SparkSession, key: str) -> bool:
    return key.startswith("spark.tidewatch.") or spark.conf.isModifiable(key)
