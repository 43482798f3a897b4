"""Run rowloom's jobs, streams and queries, and maintain their target tables."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rowloom.catalog import QUERIES
from rowloom.jobs import denormalize
from rowloom.register import Register
from rowloom.session import build_session
from rowloom.sources.targets import Target
from rowloom.streaming import feeds

JOBS = {
    "person-scores": denormalize.person_scores,
    "labelled-scores": denormalize.labelled_scores,
    "city-scores": denormalize.city_scores,
    "nested-scores": denormalize.nested_scores,
}
STREAMS = {
    "stream-persons": feeds.persons,
    "stream-line-health": feeds.line_health,
    "stream-scores": feeds.scores,
    "stream-pairs": feeds.pairs,
    "stream-changes": feeds.changes,
    "stream-daily-scores": feeds.daily_scores,
    "stream-payments": feeds.payments,
}
_TARGET_HELP = "path of the target table"
_VIEW_HELP = (
    "publish the target under this catalog name, and keep that current from now on"
)
_DATA_HELP = "folder with the register's <table>.parquet tables"


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.command]
    target = Target(spark, args.target, args.view)
    report = job(spark, args.input, target, args.overwrite, strict=args.strict)
    print(json.dumps(report, indent=2))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    register = Register(spark, args.data)
    target = Target(spark, args.target, args.view)
    STREAMS[args.command](register, target, args.every).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.data)
    if args.target:
        Target(spark, args.target).write(result_df)
    else:
        result_df.show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    Target(spark, args.target).compact()


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in Target(spark, args.target).unused_folders():
        print(folder)


def _add_subcommand(
    subparsers, name: str, handler: Callable, help_source: Callable
) -> argparse.ArgumentParser:
    summary = help_source.__doc__.splitlines()[0].replace("``", "")
    subparser = subparsers.add_parser(name, help=summary, description=summary)
    subparser.set_defaults(action=handler)
    return subparser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, job in JOBS.items():
        subparser = _add_subcommand(subparsers, name, _run_job, job)
        subparser.add_argument(
            "--input", required=True, help="folder with the <table>.json exports"
        )
        subparser.add_argument("--target", required=True, help=_TARGET_HELP)
        subparser.add_argument(
            "--overwrite",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="replace the target's content (the default), or append to it",
        )
        subparser.add_argument(
            "--strict", action="store_true", help="fail on keys of the wrong type"
        )
        subparser.add_argument("--view", help=_VIEW_HELP)

    for name, feed in STREAMS.items():
        subparser = _add_subcommand(subparsers, name, _run_stream, feed)
        subparser.add_argument("--data", required=True, help=_DATA_HELP)
        subparser.add_argument("--target", required=True, help=_TARGET_HELP)
        subparser.add_argument("--view", help=_VIEW_HELP)
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    query_parser = subparsers.add_parser(
        "query", help="Run one of the ready-made queries."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query in QUERIES.items():
        subparser = _add_subcommand(query_subparsers, name, _run_query, query)
        subparser.add_argument("--data", required=True, help=_DATA_HELP)
        subparser.add_argument(
            "--target", help="store the result here instead of showing its start"
        )

    for subparser in (
        _add_subcommand(subparsers, "compact", _compact, Target.compact),
        _add_subcommand(
            subparsers, "unused-folders", _list_unused, Target.unused_folders
        ),
    ):
        subparser.add_argument("--target", required=True, help=_TARGET_HELP)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.action(spark or build_session(f"rowloom {args.command}"), args)
