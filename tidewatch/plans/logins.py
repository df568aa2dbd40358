"""Queries on the login history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidewatch.analytics import logins
from tidewatch.jobs import logins as jobs
from tidewatch.plans.ads import BLACKLIST_WARNINGS_SQL
from tidewatch.sources.feeds import AD_CLICKS, LOGIN_EVENTS
from tidewatch.streaming.replay import Replay

_ATTEMPTS_CTE = """
    WITH RECURSIVE attempts AS (
        SELECT *, try_cast(event_time AS BIGINT) AS ts_s,
               row_number() OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS n
        FROM login_events
        WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]{1,10}'))"""


def login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's pairs of consecutive failed logins less than ten seconds apart."""
    field_suffixes = {"seq": "seq", "ip": "ip", "ts_ms": "ms"}
    attempt_columns = (
        col(f"{step}.{field}").alias(f"{step}_{suffix}")
        for step in ("first", "second")
        for field, suffix in field_suffixes.items()
    )
    return _load_repeated_failures(spark, data_dir).select("user_id", *attempt_columns)


LOGIN_FAILURES_SQL = f"""{_ATTEMPTS_CTE}
    SELECT a.user_id, a.seq AS first_seq, a.ip AS first_ip, a.ts_s * 1000 AS first_ms,
           b.seq AS second_seq, b.ip AS second_ip, b.ts_s * 1000 AS second_ms
    FROM attempts a JOIN attempts b ON b.user_id = a.user_id AND b.n = a.n + 1
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND b.ts_s - a.ts_s < 10"""


def stream_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay login events through the streaming job and return its failed-login alerts."""
    replay = Replay(spark)
    source = replay.files(LOGIN_EVENTS.table(spark, data_dir))
    replay.run(jobs.alert_on_login_failures, source, replay.output)
    return replay.read("alerts").drop("ts_ms")


STREAM_LOGIN_FAILURES_SQL = f"""
    SELECT second_seq AS seq, user_id, second_ip AS ip, 'fail' AS event_type
    FROM ({LOGIN_FAILURES_SQL})"""


def login_takeover_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two failed logins immediately followed by a success, all within ten seconds."""
    return logins.detect_takeovers(
        logins.filter_valid_logins(LOGIN_EVENTS.table(spark, data_dir))
    )


LOGIN_TAKEOVER_PATTERN_SQL = f"""{_ATTEMPTS_CTE}
    SELECT a.user_id, a.seq AS first_seq, b.seq AS second_seq, c.seq AS success_seq,
           c.ip AS success_ip, c.ts_s - a.ts_s AS span_s
    FROM attempts a
    JOIN attempts b ON b.user_id = a.user_id AND b.n = a.n + 1
    JOIN attempts c ON c.user_id = a.user_id AND c.n = a.n + 2
    WHERE a.event_type = 'fail' AND b.event_type = 'fail' AND c.event_type = 'success'
      AND span_s < 10"""


def stream_login_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account takeovers and bursts of five failed logins with the streaming job."""
    replay = Replay(spark)
    source = replay.files(LOGIN_EVENTS.table(spark, data_dir))
    replay.run(
        jobs.match_login_patterns, source, replay.output, patterns=logins.PATTERNS
    )
    return replay.read("matches")


STREAM_LOGIN_PATTERNS_SQL = f"""{_ATTEMPTS_CTE},
    patterns(pattern, types) AS (
        VALUES ('takeover', ['fail', 'fail', 'success']), ('burst', repeat(['fail'], 5)))
    SELECT pattern, z.user_id, z.seq AS last_seq, z.ip AS last_ip, z.ts_s * 1000 AS last_ms,
           list(a.seq ORDER BY a.n) AS seqs
    FROM (SELECT *, unnest(range(len(types))) AS back FROM patterns, attempts) z
    JOIN attempts a ON a.user_id = z.user_id AND a.n = z.n - back
    WHERE a.event_type = types[len(types) - back] AND z.ts_s - a.ts_s < 10
    GROUP BY ALL HAVING count(*) = max(len(types))"""


def account_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login alerts and click-cap warnings per account and day."""
    return logins.summarize_daily_risk(
        _load_repeated_failures(spark, data_dir), AD_CLICKS.table(spark, data_dir)
    )


ACCOUNT_RISK_DAILY_SQL = f"""
    SELECT user_id, risk_day, coalesce(a.n, 0) AS login_alerts, coalesce(w.n, 0) AS capped_ads
    FROM (SELECT user_id, CAST(epoch_ms(second_ms) AS DATE) AS risk_day, count(*) AS n
          FROM ({LOGIN_FAILURES_SQL}) GROUP BY ALL) a
    FULL JOIN (SELECT user_id, click_day AS risk_day, count(*) AS n
               FROM ({BLACKLIST_WARNINGS_SQL}) GROUP BY ALL) w USING (user_id, risk_day)"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacked accounts into connected components linked by shared IP addresses."""
    return logins.find_attack_rings(_load_repeated_failures(spark, data_dir))


LOGIN_ATTACK_RINGS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_id, nullif(second_ip, '') AS ip FROM ({LOGIN_FAILURES_SQL})),
    neighbours AS (
        SELECT DISTINCT a.user_id, b.user_id AS other FROM links a JOIN links b USING (ip)),
    reached AS (
        SELECT user_id, user_id AS other FROM links
        UNION SELECT r.user_id, n.other FROM reached r JOIN neighbours n ON n.user_id = r.other),
    members AS (SELECT user_id, min(other) AS ring_id FROM reached GROUP BY user_id),
    rings AS (
        SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
        FROM members JOIN links USING (user_id) GROUP BY ring_id)
    SELECT user_id, ring_id, ring_users, ring_ips FROM members JOIN rings USING (ring_id)"""


def _load_repeated_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return logins.detect_repeated_failures(
        logins.filter_valid_logins(LOGIN_EVENTS.table(spark, data_dir))
    )
