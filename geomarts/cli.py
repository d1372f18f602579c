"""CLI with one subcommand per job. Options are generated from each job's function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import Any, get_args

from pyspark.sql import DataFrame

from geomarts.marts.scorecard import city_scorecard
from geomarts.plans import (
    audit,
    build,
    incremental,
    maintenance,
    refresh,
    removal,
    source_stage,
)
from geomarts.quality.rules import validate_stage
from geomarts.reports import REPORTS, write_report
from geomarts.session import get_or_create_session
from geomarts.streaming import firsts, hourly, marts, replies
from geomarts.streaming.source import StageStream

BATCH_JOBS = (
    build.build_events_city,
    source_stage.load_source_stage,
    build.build_dm_user,
    build.build_dm_region,
    build.build_dm_rec_sys,
    refresh.refresh_all_marts,
    incremental.apply_delivery,
    maintenance.backfill_events_city,
    maintenance.compact_events_city,
    maintenance.reindex_events_city,
    removal.remove_users,
    validate_stage,
    audit.audit_marts,
    city_scorecard,
)
STREAMS = (
    marts.stream_events_city,
    marts.stream_dm_user,
    marts.stream_friend_suggestions,
    hourly.stream_city_hourly_activity,
    firsts.stream_registrations,
    firsts.stream_campaign_entries,
    replies.stream_message_replies,
)


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Option value parsers by parameter type. Booleans become flags; other types are not exposed.
_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: utc_time,
}


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping `T | None` to `T`."""
    return (get_args(parameter.annotation) or (parameter.annotation,))[0]


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        param
        for param in parameters
        if _get_parameter_type(param) in (bool, *_TYPE_PARSERS)
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for param in _get_cli_parameters(function):
        flag = "--" + param.name.replace("_", "-")
        arg_type = _get_parameter_type(param)
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param.default is param.empty:
            parser.add_argument(flag, type=_TYPE_PARSERS[arg_type], required=True)
        else:
            parser.add_argument(
                flag,
                type=_TYPE_PARSERS[arg_type],
                default=param.default,
                help="default: %(default)s",
            )


def _call_with_options(
    function: Callable, first_arg: Any, args: argparse.Namespace
) -> Any:
    return function(
        first_arg,
        **{
            param.name: getattr(args, param.name)
            for param in _get_cli_parameters(function)
        },
    )


def _add_command(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand that uses the function's docstring as its help text."""
    docstring = inspect.getdoc(function)
    return subparsers.add_parser(
        name,
        help=docstring.splitlines()[0].replace("%", "%%"),
        description=docstring,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="geomarts", description="Geo-social data marts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for job in (*BATCH_JOBS, *STREAMS):
        command = _add_command(subparsers, job.__name__.replace("_", "-"), job)
        command.set_defaults(job=job)
        if job in STREAMS:
            _add_options(command, StageStream)
        _add_options(command, job)

    report_parser = _add_command(subparsers, "report", write_report)
    report_parser.set_defaults(job=write_report)
    report_subparsers = report_parser.add_subparsers(
        dest="name", metavar="name", required=True
    )
    for name, query in REPORTS.items():
        command = _add_command(report_subparsers, name, query)
        command.add_argument("--data-dir", required=True)
        command.add_argument("--output-path", required=True)
        command.add_argument(
            "--events-city-path", help="a stored events_city to start from"
        )
        command.add_argument("--marts-path", help="stored marts to answer from")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command. Streams run until caught up, or indefinitely if an interval is set."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("geomarts").setLevel(logging.INFO)
    spark = get_or_create_session(f"geomarts {args.command}")
    if args.job in STREAMS:
        _call_with_options(
            args.job, _call_with_options(StageStream, spark, args), args
        ).awaitTermination()
        return
    result = _call_with_options(args.job, spark, args)
    if isinstance(result, DataFrame):
        result.orderBy(result.columns).show(n=10_000, truncate=False)
