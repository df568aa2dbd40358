"""Tests for line parsing and quarantining. All malformed lines are synthetic."""

import gzip

import pytest

from tests.support import assert_rows, collect_sorted_rows, run_sql
from tidewatch.jobs.ingest import load_lines
from tidewatch.plans import sql
from tidewatch.plans.ingest import ingest_rejects
from tidewatch.session import settings
from tidewatch.sources import layouts
from tidewatch.sources.feeds import KEYED_LINES
from tidewatch.sources.files import LineFiles

# Each input line maps to its parsed event or to the prefix of its rejection reason.
CASES = {
    "behavior": (
        layouts.BEHAVIOR,
        {
            "+007,-2,3,,4,extra": (7, -2, 3, "", 4000),
            "1,2,3,pv": "fewer than 5",
            "x,2,3,pv,4": "user_id",
            "1, 2,3,pv,4": "item_id",
            "1,2,2147483648,pv,4": "category_id",
            "1,2,3,pv,17419104000": "time",
            "1,2,3,pv,4\x85": "time",
            None: "the line is null",
        },
    ),
    "access": (
        layouts.ACCESS,
        {
            "192.0.2.1 - - 29/02/2024:05:30:01 +0530 GET /a b": (
                "192.0.2.1",
                "-",
                1709164801000,
                "GET",
                "/a",
            ),
            "192.0.2.1  - - 29/02/2024:05:30:01 +0530 GET /a": "ident",
            "192.0.2.1 - - 29/02/2025:05:30:01 +0530 GET /a": "time",
            "192.0.2.1 - - 28/02/2025:05:30:60 +0530 GET /a": "time",
            "192.0.2.1 - - 28/02/2025:05:30:01 -1801 GET /a": "zone",
            "192.0.2.1 - - 28/02/2025:05:30:01 -1800 GET ": "url",
        },
    ),
    "keyed": (
        layouts.KEYED,
        {"ø 5 ": ("ø", 5000), " 5": "event_key", "k ５": "time", "k\t5": "fewer"},
    ),
}


@pytest.mark.parametrize(("layout", "outcomes"), CASES.values(), ids=CASES)
def test_each_line_is_parsed_or_rejected_with_reason(spark, layout, outcomes):
    lines_df = spark.createDataFrame([(line,) for line in outcomes], "line string")
    parsed_rows = layout.parse(lines_df).collect()
    assert len(parsed_rows) == len(outcomes)
    for line, event, reason in parsed_rows:
        assert (
            reason.startswith(outcomes[line])
            if reason
            else tuple(event) == outcomes[line]
        )


def test_quarantine_contains_exactly_the_invalid_lines(spark, odd_dir):
    valid_events_sql = {
        "behavior_lines": sql.BEHAVIOR_EVENTS,
        "access_log": sql.REQUESTS,
        "keyed_lines": sql.KEYED_EVENTS,
    }
    query = " UNION ALL ".join(
        f"SELECT '{feed}', seq, line FROM {feed} ANTI JOIN {events} USING (seq)"
        for feed, events in valid_events_sql.items()
    )
    rejected_df = ingest_rejects(spark, odd_dir).filter("reason <> ''").drop("reason")
    assert_rows(rejected_df, collect_sorted_rows(run_sql(query, odd_dir)))


def test_load_lines_keeps_every_line_and_never_overwrites_output(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a 1\n\nb\n")
    args = spark, LineFiles(str(tmp_path / "lines.txt")), str(tmp_path)
    load_lines(*args, feed=KEYED_LINES)
    output_df = spark.read.parquet(str(tmp_path / "lines")).select(
        "status", "event_key", "line"
    )
    assert_rows(
        output_df,
        [("accepted", "a", None), ("rejected", None, ""), ("rejected", None, "b")],
    )
    with pytest.raises(Exception, match="already exists"):
        load_lines(*args, feed=KEYED_LINES)


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(600)]
    (tmp_path / "1.log").write_text("\n".join(lines[:50]))
    (tmp_path / "2.log").write_text("\n".join(lines[50:500]))
    (tmp_path / "3.log.gz").write_bytes(gzip.compress("\n".join(lines[500:]).encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        rows = (
            LineFiles(str(tmp_path)).read(spark, KEYED_LINES).orderBy("seq").collect()
        )
    assert [row.line for row in rows] == lines
