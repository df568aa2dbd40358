"""Test the command-line interface. All input lines are synthetic."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, assert_rows
from tidewatch import cli, jobs
from tidewatch.plans.readings import WINDOW_MIN_MAX_SQL
from tidewatch.sources.feeds import LOGIN_EVENTS


def discover_jobs():
    """Yield the names of public functions in the job modules that are annotated to return None."""
    for module in pkgutil.iter_modules(jobs.__path__, "tidewatch.jobs."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public_in_module = (
                function.__module__ == module.name and not name.startswith("_")
            )
            if is_public_in_module and function.__annotations__["return"] is None:
                yield name


def test_every_job_has_subcommand_with_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name.replace("_", "-"), "--help"])
    assert "--checkpoint" in capsys.readouterr().out


def test_reports_hot_items_from_text_file(spark, tmp_path):
    source = tmp_path / "behavior.csv"
    output = tmp_path / "out"
    source.write_text("1,7,1,pv,0\n2,7,1,pv,70\n3,8,1,pv,61\n3,8,1,pv,62\nnot a line\n")
    options = ["--windows", "2 minutes every 1 minute", "--top", "1"]
    cli.main(
        ["report-hot-items", "--source", str(source), "--output", str(output), *options]
    )
    text = "".join(path.read_text() for path in sorted(output.glob("text/*.txt")))
    entries = [("01", 7, 1), ("02", 7, 2), ("03", 8, 2)]
    assert text == "".join(
        f"{'=' * 24}\n时间:1970-01-01 00:{minute}:00.0\nNo1: 商品ID={item} 浏览量={views}\n{'=' * 24}\n"
        for minute, item, views in entries
    )


def test_streaming_job_on_bounded_feed_matches_sql(spark, odd_dir, tmp_path):
    cli.main(
        [
            *(
                "summarize-temperatures",
                "--source",
                f"{odd_dir}/sensor_readings.parquet",
            ),
            *("--output", str(tmp_path), "--checkpoint", str(tmp_path / "checkpoint")),
            *("--until", "end", "--windows", "5 seconds", "--statistics", "min", "max"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "windows")), WINDOW_MIN_MAX_SQL, odd_dir
    )


def test_job_reads_json_source(spark, tmp_path):
    source = tmp_path / "readings.json"
    source.write_text('{"seq": 1, "sensor_id": "s", "temperature": 3.5}')
    options = ["--source-format", "json", "--fields", "temperature"]
    cli.main(
        [
            "export-readings",
            "--source",
            str(source),
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "readings")), [(3.5,)])


def test_queries_run_by_name(spark, odd_dir, capsys):
    cli.main(["query", "--name", "page_views", "--data-dir", odd_dir])
    assert "window_end_ms" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="hot_items"):
        cli.main(["query", "--name", "unknown", "--data-dir", odd_dir])


def test_watch_processes_appended_batches(spark, tmp_path):
    table = tmp_path / "alerts"
    checkpoint = tmp_path / "checkpoint"
    options = [
        "--table",
        str(table),
        "--checkpoint",
        str(checkpoint),
        "--until",
        "caught-up",
    ]
    for batch in ("first", "second"):
        spark.range(2).write.parquet(str(table / f"batch={batch}"))
        cli.main(["watch", *options])
    assert len([*checkpoint.glob("queries/console/commits/[0-9]")]) == 2


def test_lines_are_selected_by_size(spark, site):
    source = site.land_lines("a b c", "", "a  b").folder
    options = ["--label", "small", "--small-up-to", "2"]
    cli.main(["select-by-size", "--source", source, "--output", site.output, *options])
    assert_rows(site.table("selected").select("line"), [("a  b",), ("",)])


def test_custom_pattern_matches_are_readable_with_show_and_watch(spark, site, capsys):
    event_types = ["fail", "it's locked", "fail"]
    logins = (
        (n, "u", None, event_type, f"{n}0") for n, event_type in enumerate(event_types)
    )
    source = site.land(LOGIN_EVENTS, *logins)
    patterns = [
        "--patterns",
        "lock=fail,it's locked within 1 minute",
        "quick=fail,it's locked",
    ]
    cli.main(
        [
            *(
                "match-login-patterns",
                "--source",
                source.folder,
                "--output",
                site.output,
            ),
            *patterns,
            *("--checkpoint", site.end.checkpoint, "--until", "caught-up"),
        ]
    )
    assert_rows(site.table("matches").select("pattern", "seqs"), [("lock", [0, 1])])
    table_args = ["--table", f"{site.output}/matches"]
    cli.main(["show", *table_args])
    assert "lock" in capsys.readouterr().out
    cli.main(
        [
            "watch",
            *table_args,
            "--checkpoint",
            f"{site.root}/watch",
            "--until",
            "caught-up",
        ]
    )
    assert (site.root / "watch/queries/console/commits/0").exists()
