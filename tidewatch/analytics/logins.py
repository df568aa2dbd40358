"""Account security analytics: detect rapid login failures and link the targeted accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    isnull,
    lit,
    substr,
    when,
)

from tidewatch.analytics import ads
from tidewatch.functions.text import epoch_seconds_ms, non_empty
from tidewatch.functions.time import SECOND, Duration, utc_day
from tidewatch.operators.graphs import connected_components
from tidewatch.operators.patterns import Pattern, match_pattern, match_patterns
from tidewatch.operators.routing import filter_not_null
from tidewatch.operators.skew import salted_join

WITHIN = "10 seconds"


def build_event_type_pattern(
    name: str, event_types: Sequence[str], within: Duration = WITHIN
) -> Pattern:
    """Build a pattern that matches logins with exactly this sequence of event types."""
    escaped = (
        event_type.replace("\\", "\\\\").replace("'", "\\'")
        for event_type in event_types
    )
    return Pattern(
        name, [f"event_type = '{event_type}'" for event_type in escaped], within
    )


PATTERNS = (
    build_event_type_pattern("takeover", ["fail", "fail", "success"]),
    build_event_type_pattern("burst", ["fail"] * 5),
)


def with_event_timestamp(logins: DataFrame) -> DataFrame:
    """Add ``ts_ms`` by parsing ``event_time`` as epoch seconds; invalid values become null."""
    return logins.withColumn("ts_ms", epoch_seconds_ms(col("event_time")))


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Keep logins with a non-null user and a valid timestamp."""
    return filter_not_null(with_event_timestamp(logins), "user_id", "ts_ms").drop(
        "event_time"
    )


def get_invalid_logins(logins: DataFrame) -> DataFrame:
    """Return the logins rejected by ``filter_valid_logins``, with a ``reason`` column."""
    reason = when(isnull("user_id"), "user_id is null").when(
        isnull("ts_ms"), "event_time is not 1 to 10 digits of epoch seconds"
    )
    return filter_not_null(
        with_event_timestamp(logins).withColumn("reason", reason), "reason"
    ).drop("ts_ms")


def detect_repeated_failures(
    login_attempts: DataFrame, within: Duration = WITHIN
) -> DataFrame:
    """Find pairs of consecutive failures per user, returned as structs ``first`` and ``second``."""
    is_failure = col("event_type") == "fail"
    return match_pattern(
        login_attempts, ["user_id"], {"first": is_failure, "second": is_failure}, within
    )


def detect_takeovers(login_attempts: DataFrame, within: Duration = WITHIN) -> DataFrame:
    """Find two failures immediately followed by a success, which suggests a guessed password."""
    is_failure, is_success = (
        col("event_type") == outcome for outcome in ("fail", "success")
    )
    steps = {"first": is_failure, "second": is_failure, "success": is_success}
    span_s = ((col("success.ts_ms") - col("first.ts_ms")) / SECOND).cast("bigint")
    return match_pattern(login_attempts, ["user_id"], steps, within).select(
        "user_id",
        *(col(f"{step}.seq").alias(f"{step}_seq") for step in steps),
        col("success.ip").alias("success_ip"),
        span_s.alias("span_s"),
    )


def matches(
    login_attempts: DataFrame, patterns: Sequence[Pattern] = PATTERNS
) -> DataFrame:
    """Return each per-user pattern match with its last login and the ``seqs`` of all its logins."""
    last_event = element_at("events", -1)
    return match_patterns(login_attempts, "user_id", patterns).select(
        "pattern",
        "user_id",
        last_event["seq"].alias("last_seq"),
        last_event["ip"].alias("last_ip"),
        last_event["ts_ms"].alias("last_ms"),
        col("events.seq").alias("seqs"),
    )


def find_attack_rings(failures: DataFrame) -> DataFrame:
    """Group users with repeated failures into rings (connected components) by shared source IP.

    The ring ID is its minimum ``user_id``. A user with no shared IP forms a single-user ring.
    """
    # Users and IPs are nodes in the same graph, so prefix their IDs to avoid collisions.
    user_node = concat(lit("u"), "user_id")
    ip_node = concat(lit("a"), non_empty(col("second.ip")))
    edges = failures.select(
        user_node.alias("src"), coalesce(ip_node, user_node).alias("dst")
    )
    user_id = when(col("node").startswith("u"), substr("node", lit(2)))
    members = connected_components(edges).select("component", user_id.alias("user_id"))
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("user_id").alias("ring_users"),
        count_if(isnull("user_id")).alias("ring_ips"),
    )
    return salted_join(filter_not_null(members, "user_id"), rings, ["component"]).drop(
        "component"
    )


def summarize_daily_risk(failures: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count login alerts and ads with capped clicks per account and UTC day."""
    alerts = failures.select(
        "user_id",
        utc_day(col("second.ts_ms")).alias("risk_day"),
        lit(True).alias("is_login"),
    )
    capped_ads = ads.count_daily_clicks(clicks).filter(col("dropped") > 0)
    signals = alerts.union(capped_ads.select("user_id", "click_day", lit(False)))
    return signals.groupBy("user_id", "risk_day").agg(
        count_if("is_login").alias("login_alerts"),
        count_if(~col("is_login")).alias("capped_ads"),
    )
