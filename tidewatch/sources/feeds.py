"""Input feed definitions and their schemas.

``seq`` is the collector's arrival sequence number: non-null and unique within a feed.
``arrived_at`` is the collector's ingestion timestamp. Every other column may contain null,
duplicate or malformed values.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tidewatch.sources import layouts
from tidewatch.sources.layouts import Layout


@dataclass(frozen=True)
class Feed:
    """A named input feed and its DDL schema."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The column names declared in the schema."""
        return DataType.fromDDL(self.schema).names

    def path(self, data_dir: str) -> str:
        """Return the feed's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's historical data using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


@dataclass(frozen=True)
class LineFeed(Feed):
    """A feed of raw text lines with an expected record layout."""

    layout: Layout

    def events(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Parse the stored lines into typed columns, dropping malformed lines."""
        return self.layout.events(self.table(spark, data_dir))


ACCESS_LOG = LineFeed("access_log", "seq bigint, line string", layouts.ACCESS)
BEHAVIOR_LINES = LineFeed("behavior_lines", "seq bigint, line string", layouts.BEHAVIOR)
KEYED_LINES = LineFeed("keyed_lines", "seq bigint, line string", layouts.KEYED)
LINE_FEEDS = (BEHAVIOR_LINES, ACCESS_LOG, KEYED_LINES)

AD_CLICKS = Feed(
    "ad_clicks",
    "seq bigint, user_id string, ad_id string, province string, city string, ts_ms bigint",
)
EVENTS = Feed(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
)
LOGIN_EVENTS = Feed(
    "login_events",
    "seq bigint, user_id string, ip string, event_type string, event_time string",
)
MARKETING_EVENTS = Feed(
    "marketing_events", "user_id string, behavior string, channel string, ts_ms bigint"
)
PAYMENTS = Feed(
    "payments",
    "seq bigint, order_id string, event_type string, tx_id string, ts_ms bigint",
)
RECEIPTS = Feed(
    "receipts", "seq bigint, tx_id string, pay_channel string, ts_ms bigint"
)
SENSOR_READINGS = Feed(
    "sensor_readings",
    "seq bigint, sensor_id string, ts_ms bigint, temperature double, arrived_at timestamp",
)
SENSOR_SWITCHES = Feed(
    "sensor_switches", "sensor_id string, duration_ms bigint, ts_ms bigint"
)
TEXT_LINES = Feed(
    "text_lines", "seq bigint, conn_id string, line string, arrived_at timestamp"
)
USER_BEHAVIOR = Feed(
    "user_behavior",
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts_s bigint",
)
