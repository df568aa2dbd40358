"""Shared SQL fragments for the DuckDB reference queries, which are intentionally naive."""

BEHAVIOR_EVENTS = """(
    SELECT seq, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS INTEGER) AS category_id, f[4] AS behavior,
           try_cast(regexp_extract(f[5], '^[0-9]{1,10}$') AS BIGINT) * 1000 AS ts_ms
    FROM (SELECT seq, string_split(line, ',') AS f FROM behavior_lines
          WHERE regexp_matches(line, '^([+-]?[0-9]+,){3}[^,]*,[0-9]{1,10}(,|$)'))
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL)"""

REQUESTS = """(
    SELECT seq, f[1] AS ip, f[3] AS user_id, f[6] AS method, f[7] AS url,
           epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) - if(f[5][1] = '-', -60000, 60000)
               * (try_cast(f[5][2:3] AS INTEGER) * 60 + try_cast(f[5][4:5] AS INTEGER)) AS ts_ms
    FROM (SELECT seq, string_split(line, ' ') AS f FROM access_log
          WHERE regexp_matches(line, '^([^ ]+ ){6}[^ ]'))
    WHERE regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
      AND regexp_full_match(f[5], '[+-][0-9]{2}[0-5][0-9]') AND f[5][2:] <= '1800'
      AND ts_ms IS NOT NULL)"""

KEYED_EVENTS = """(
    SELECT seq, split_part(line, ' ', 1) AS event_key,
           try_cast(regexp_extract(line, ' ([0-9]{1,10})', 1) AS BIGINT) * 1000 AS ts_ms
    FROM keyed_lines WHERE regexp_matches(line, '^[^ ]+ [0-9]{1,10}( |$)'))"""

ARCHIVED_VIEWS = """(
    SELECT user_id, item_id, category_id, ts_s * 1000 AS ts_ms
    FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL)"""
LINE_VIEWS = f"(FROM {BEHAVIOR_EVENTS} WHERE behavior = 'pv')"
ALL_VIEWS = f"(FROM {ARCHIVED_VIEWS} UNION ALL BY NAME FROM {LINE_VIEWS})"

VALID_READINGS = """(
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(temperature))"""
ARRIVAL_MS = "epoch_us(arrived_at) // 1000"


def windowed(events: str, size_s: int, slide_s: int | None = None) -> str:
    """Build a subquery with one row per timestamped event and window, adding ``window_end_ms``."""
    slide_ms = (slide_s or size_s) * 1000
    return f"""(
    SELECT e.*, ts_ms - (ts_ms % {slide_ms} + {slide_ms}) % {slide_ms} + steps * {slide_ms} AS window_end_ms
    FROM {events} e, generate_series(1, {size_s * 1000 // slide_ms}) s(steps)
    WHERE ts_ms IS NOT NULL)"""


def ranked(
    windowed_events: str, key: str, top_n: int, groups: str = "window_end_ms"
) -> str:
    """Build a query for the ``top_n`` most frequent keys per group."""
    return f"""
    SELECT {groups},
           row_number() OVER (PARTITION BY {groups} ORDER BY count(*) DESC, {key}) AS rnk,
           {key}, count(*) AS cnt
    FROM {windowed_events} WHERE {key} IS NOT NULL GROUP BY {groups}, {key} QUALIFY rnk <= {top_n}"""


def arrivals(events: str, time_expr: str = "ts_ms") -> str:
    """Build a subquery adding ``newest_ms``, the maximum ``time_expr`` among earlier arrivals."""
    return f"""(
    SELECT *, max({time_expr}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS newest_ms
    FROM {events})"""


def label(time_ms: str) -> str:
    """Build an expression that formats epoch milliseconds for display on dashboards."""
    return f"strftime(epoch_ms({time_ms}), '%Y/%m/%d-%H:%M:%S')"
