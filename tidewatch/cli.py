"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from enum import Enum
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tidewatch import plans
from tidewatch.analytics.logins import build_event_type_pattern
from tidewatch.functions.time import Duration, millis
from tidewatch.jobs import (
    ads,
    ingest,
    keyed,
    logins,
    marketing,
    messages,
    payments,
    sensors,
    shop,
    web,
)
from tidewatch.operators.patterns import Pattern
from tidewatch.operators.windows import Windows
from tidewatch.session import get_session
from tidewatch.sources.feeds import LINE_FEEDS, LineFeed
from tidewatch.sources.files import Files, LineFiles
from tidewatch.sources.keyed_table import read_output_stream, read_output
from tidewatch.sources.search import SearchIndex, open_index
from tidewatch.sources.topics import Topic, open_topic
from tidewatch.streaming.run import Run, Until


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in ``tidewatch.plans``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            has_query_signature = [*inspect.signature(function).parameters] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries


def query(spark: SparkSession, name: str, data_dir: str, *, output: str = "") -> None:
    """Run a built-in query over a directory of stored feeds, and show or write its result."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def show(spark: SparkSession, table: str, *, rows: int = 20) -> None:
    """Print up to ``rows`` rows from the current snapshot of a job's output table."""
    read_output(spark, table).show(rows, truncate=False)


def watch(spark: SparkSession, table: str, run: Run, *, rows: int = 20) -> None:
    """Stream an output table's changes to the console, up to ``rows`` rows per micro-batch."""
    writer = read_output_stream(spark, table).writeStream.format("console")
    writer = writer.options(numRows=rows, truncate=False)
    run.execute(spark, console=writer)


COMMANDS: Sequence[Callable[..., None]] = (
    query,
    show,
    watch,
    ingest.load_lines,
    ingest.load_lines_live,
    ingest.collect_rejects,
    shop.report_hot_items,
    shop.publish_hot_items,
    shop.count_visitors,
    shop.count_visitors_live,
    shop.track_bitmap_visitors,
    shop.track_item_totals,
    shop.count_visitors_per_view,
    shop.cut_sessions,
    shop.summarize_traffic,
    shop.sketch_visitors,
    shop.predict_purchases,
    shop.recommend_items,
    web.report_top_urls,
    web.rank_urls_live,
    web.index_requests,
    marketing.total_marketing_activity,
    marketing.count_channels,
    ads.cap_clicks,
    ads.attribute_purchases,
    ads.score_click_fraud,
    logins.alert_on_login_failures,
    logins.match_login_patterns,
    payments.settle,
    payments.reconcile,
    payments.follow_orders,
    sensors.export_readings,
    sensors.summarize_temperatures,
    sensors.track_temperatures,
    sensors.alarm_on_freezing,
    sensors.alert_on_rises,
    sensors.gate_readings,
    sensors.route_late_readings,
    keyed.count_keys,
    keyed.keep_last_arrivals,
    keyed.correct_late_counts,
    messages.count_words,
    messages.sum_volumes,
    messages.keep_transcripts,
    messages.select_by_size,
    messages.publish_file,
    messages.forward_to_topic,
    messages.consume_topic,
    messages.index_lines,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tidewatch").setLevel(logging.INFO)
    job_kwargs = {
        param.name: _resolve_argument(param, args)
        for param in _get_job_parameters(args.job)
    }
    args.job(get_session(f"tidewatch {args.command}"), **job_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tidewatch", description="Event analytics on PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in COMMANDS:
        name = job.__name__.replace("_", "-")
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for param in _get_job_parameters(job):
            _add_option(subparser, param)
    return parser


def windows(text: str) -> Windows:
    """Parse a window specification such as ``15 seconds`` or ``1 hour every 5 minutes``."""
    return Windows(*text.split(" every "))


def line_feed(name: str) -> LineFeed:
    """Look up a line feed by name."""
    [feed] = (feed for feed in LINE_FEEDS if feed.name == name)
    return feed


def login_pattern(text: str) -> Pattern:
    """Parse a ``name=type,type,...`` pattern with an optional ``within <duration>`` suffix."""
    name, _, spec = text.partition("=")
    event_types, *within = spec.split(" within ")
    return build_event_type_pattern(
        name, event_types.split(",") if event_types else [], *map(millis, within)
    )


# Maps each parameter type to its argparse converter and help text.
_TYPE_CONVERTERS = {
    Duration: (millis, "milliseconds, or such as '5 seconds'"),
    Pattern: (
        login_pattern,
        "such as 'guess=fail,success' or 'burst=fail,fail within 1 minute'",
    ),
    Windows: (windows, "such as '15 seconds' or '1 hour every 5 minutes'"),
    LineFeed: (line_feed, " or ".join(feed.name for feed in LINE_FEEDS)),
    Topic: (
        open_topic,
        "kafka://host:port[,...]/name[?client.setting=value&...], or a folder",
    ),
    SearchIndex: (open_index, "http(s)://host:port[,...]/name, or folder/name"),
}


def _get_job_parameters(job: Callable[..., None]) -> list[inspect.Parameter]:
    return [*inspect.signature(job).parameters.values()][1:]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    param_type = param.annotation
    if param_type is Run:
        _add_run_options(parser)
    elif param_type in (Files, LineFiles):
        parser.add_argument(flag, required=True, help="a file or folder")
        parser.add_argument(
            f"{flag}-format", default=param_type.format, help="default: %(default)s"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        kwargs: dict[str, Any] = {}
        if get_origin(param_type) is Sequence:
            [param_type], kwargs["nargs"] = get_args(param_type), "+"
        if isinstance(param_type, type) and issubclass(param_type, Enum):
            kwargs["choices"] = list(param_type)
        converter, help_text = _TYPE_CONVERTERS.get(param_type, (param_type, ""))
        if param.default is param.empty:
            kwargs["required"] = True
        else:
            defaults = param.default if "nargs" in kwargs else [param.default]
            default_text = " ".join(map(str, defaults))
            kwargs["default"], help_text = (
                param.default,
                f"{help_text} (default: {default_text})",
            )
        parser.add_argument(flag, type=converter, help=help_text, **kwargs)


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the folder that holds the progress"
    )
    parser.add_argument(
        "--until",
        type=Until,
        choices=list(Until),
        default=Run.until,
        help="run until stopped (the default), until caught up, or to the end of a complete feed",
    )
    parser.add_argument(
        "--interval", type=millis, default=Run.interval, help="default: %(default)s"
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files per feed and micro-batch"
    )
    parser.add_argument(
        "--max-messages", type=int, help="the most Kafka messages per micro-batch"
    )


def _resolve_argument(param: inspect.Parameter, args: argparse.Namespace) -> Any:
    if param.annotation is Run:
        limits = args.max_files, args.max_messages
        return Run(args.checkpoint, args.until, args.interval, *limits)
    value = getattr(args, param.name)
    if param.annotation in (Files, LineFiles):
        return Files(value, getattr(args, f"{param.name}_format"))
    return value
