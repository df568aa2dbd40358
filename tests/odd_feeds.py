"""Generate edge-case test data for every feed. All values and malformed lines are synthetic."""

import math
import random
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tidewatch.sources import feeds
from tidewatch.sources.feeds import Feed

MIDNIGHT_S = 1_741_996_800
EDGE_CASE_NAMES = ["a", "A", "a ", "", "\u00e9", "e\u0301", "\uffff", "🧊", None]


def write(output_dir: Path, rows: int, seed: int = 1) -> str:
    """Write every feed with about ``rows`` rows and return the output directory."""
    rng = random.Random(seed)
    for feed, make_row in _build_row_generators(rng, rows).items():
        records = []
        for index in range(rows // 8 if feed is feeds.SENSOR_SWITCHES else rows):
            records += [make_row(index)] * rng.choice([1] * 9 + [3])
        if feed.columns[0] == "seq":
            records = [(7 * (index - 20), *row) for index, row in enumerate(records)]
        rng.shuffle(records)
        write_feed(Path(feed.path(str(output_dir))), feed, records)
    return str(output_dir)


def write_feed(path: Path, feed: Feed, rows: Iterable[tuple]) -> None:
    """Write rows as one Parquet file with the feed's declared schema."""
    schema = to_arrow_schema(DataType.fromDDL(feed.schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def _build_row_generators(
    rng: random.Random, rows: int
) -> dict[Feed, Callable[[int], tuple]]:
    def fuzz(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def gen_key(hot_key: str) -> str | None:
        return hot_key if rng.random() < 0.45 else rng.choice(EDGE_CASE_NAMES)

    def gen_ts_s(index: int, span_s: int) -> int:
        """Return epoch seconds near midnight that increase with the row index, minus a random lag."""
        lag = rng.choice([0, 0, 0, 1, 2, 5, 6, 10, 15, span_s // 2])
        return MIDNIGHT_S - span_s // 2 + index * span_s // rows - lag

    def gen_ts_ms(index: int, span_s: int) -> int | None:
        ts_ms = gen_ts_s(index, span_s) * 1000 + rng.choice([0, 0, 0, 1, 500, 999])
        return fuzz(ts_ms, ts_ms, ts_ms, None, 0, -1, -5000)

    def gen_arrival_time(index: int) -> datetime:
        return datetime.fromtimestamp(gen_ts_s(index, 90), UTC) + timedelta(
            microseconds=999_600
        )

    def gen_ts_string(index: int, span_s: int) -> str:
        ts_s = gen_ts_s(index, span_s)
        return fuzz(
            f"{ts_s}",
            "",
            "0",
            "174",
            f"{ts_s}000",
            f"{ts_s}.5",
            f"{ts_s}\u2028",
            "１７",
            "-5",
        )

    def gen_line(separator: str, *fields: object) -> str:
        line = separator.join(map(str, fields))
        double_separator_line = line.replace(separator, separator * 2, 1)
        return fuzz(
            line,
            "",
            line[:9],
            f"{line}{separator}x",
            f"{separator}{line}",
            double_separator_line,
        )

    def gen_numeric_field(*valid_values: int) -> object:
        return fuzz(
            rng.choice(valid_values),
            "007",
            "+7",
            "-3",
            " 7",
            "7.0",
            "",
            2**31,
            2**63,
            -(2**63),
        )

    def gen_log_line(index: int) -> str:
        zone, offset_minutes = rng.choice(
            [("+0000", 0), ("+0530", 330), ("-1800", -1080)]
        )
        local_time = datetime.fromtimestamp(
            gen_ts_s(index, 200) + offset_minutes * 60, UTC
        )
        invalid_times = [
            "29/02/2025:00:00:00",
            "14/03/2025:24:00:00",
            "14/Mar/2025:00:00:00",
        ]
        time = fuzz(
            f"{local_time:%d/%m/%Y:%H:%M:%S}", "31/12/1969:23:59:58", *invalid_times
        )
        zone = fuzz(zone, zone, "UTC", "+1801", "+0060")
        return gen_line(
            " ",
            gen_key("192.0.2.1"),
            "-",
            gen_key("-"),
            time,
            zone,
            "GET",
            gen_key("/"),
        )

    def gen_text() -> str | None:
        words = rng.choices(
            ["", "tea", "Tea", "a\tb", "c\xa0d", '"q"\\', "茶", "🧊\u2028"], k=7
        )
        return fuzz(" ".join(words[: rng.randint(1, 7)]), None, "", "   ")

    def gen_sensor_id() -> str | None:
        edge_case_ids = [
            "Sensor_2",
            "sensor_2 ",
            "sensor_4_b",
            "sensor",
            "_8",
            "sensor_" + "8" * 19,
            None,
        ]
        return fuzz(
            rng.choice(["sensor_1", "sensor_1", "sensor_2", "sensor_" + "9" * 18]),
            *edge_case_ids,
        )

    def gen_temperature() -> float | None:
        return fuzz(
            rng.choice([0.0, 20.0, 31.5, 32.0, 33.25]),
            None,
            math.nan,
            math.inf,
            -math.inf,
        )

    user_ids = [83967803, 18221725, 42, 7]
    payloads = [
        '{"k": "1"}',
        '{"k": 1.0}',
        '{"k": 1e0}',
        '{"k": 1} x',
        '[{"k": 1}]',
        "{'k': 1}",
        None,
        '{"k":1},0] [',
    ]
    return {
        feeds.USER_BEHAVIOR: lambda n: (
            fuzz(rng.choice(user_ids), None, -1, -2, n),
            fuzz(rng.randint(1, 6), None, 2**40),
            fuzz(rng.randint(1, 2), None),
            fuzz("pv", "buy", "cart", "PV", "pv ", None),
            fuzz(gen_ts_s(n, 9000) - 2 * 86_400, None, -1, 0),
        ),
        feeds.BEHAVIOR_LINES: lambda n: (
            fuzz(
                gen_line(
                    ",",
                    gen_numeric_field(*user_ids),
                    gen_numeric_field(2, 3, 7, 10),
                    gen_numeric_field(1),
                    fuzz("pv", "", "pv "),
                    gen_ts_string(n, 700),
                ),
                None,
            ),
        ),
        feeds.ACCESS_LOG: lambda n: (gen_log_line(n),),
        feeds.KEYED_LINES: lambda n: (
            gen_line(" ", gen_key("busy"), gen_ts_string(n, 120)),
        ),
        feeds.TEXT_LINES: lambda n: (gen_key("busy"), gen_text(), gen_arrival_time(n)),
        feeds.AD_CLICKS: lambda n: (
            gen_key("bot"),
            fuzz("1", "01", "", None),
            gen_key("x"),
            None,
            gen_ts_ms(n, 90),
        ),
        feeds.MARKETING_EVENTS: lambda n: (
            gen_key("bot"),
            fuzz(
                rng.choice(["BROWSE", "CLICK", "PURCHASE"]),
                "UNINSTALL",
                "uninstall",
                None,
            ),
            gen_key("store"),
            gen_ts_ms(n, 40),
        ),
        feeds.LOGIN_EVENTS: lambda n: (
            fuzz(gen_key("shared"), f"user{n // 9}"),
            fuzz(f"192.0.2.{rng.randint(1, 250)}", "", None),
            fuzz(rng.choice(["fail", "fail", "success"]), "FAIL", None),
            fuzz(gen_ts_string(n, 600), None),
        ),
        feeds.PAYMENTS: lambda n: (
            fuzz(f"o{n % 90}", None, ""),
            rng.choice(["create", gen_key("pay"), gen_key("pay")]),
            rng.choice([gen_key("0"), gen_key("0"), f"t{n // 2}"]),
            gen_ts_ms(n, 500),
        ),
        feeds.RECEIPTS: lambda n: (
            rng.choice([gen_key("0"), gen_key("0"), f"t{n // 2}"]),
            gen_key("card"),
            gen_ts_ms(n, 500),
        ),
        feeds.SENSOR_READINGS: lambda n: (
            gen_sensor_id(),
            gen_ts_ms(n, 150),
            gen_temperature(),
            gen_arrival_time(n),
        ),
        feeds.SENSOR_SWITCHES: lambda n: (
            gen_sensor_id(),
            (
                2**63 - 1
                if n == 45
                else fuzz(rng.choice([1, 1000, 2000, 5000]), 0, -1000, None)
            ),
            gen_ts_ms(8 * n, 150),
        ),
        feeds.EVENTS: lambda n: (
            n // 2,
            fuzz(datetime.fromtimestamp(gen_ts_s(n, 9000), UTC), None),
            1,
            fuzz("view", "click", None),
            0.0,
            fuzz(f'{{"k": {rng.randint(-2, 3)}}}', f'{{"k": {2**63}}}', *payloads),
        ),
    }
