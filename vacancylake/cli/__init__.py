"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from vacancylake.cli import commands, options
from vacancylake.session import build_session

_FOLDER_OPTIONS = (options.landing, options.warehouse)
_LOAD_OPTIONS = (*_FOLDER_OPTIONS, options.url_prefix, options.storage_limit)
_STREAMING_OPTIONS = (options.checkpoint, options.batch_bytes)
_EXTRACTION_OPTIONS = (options.extractor, options.reading_limit)

SUBCOMMANDS = {
    "init": (commands.init, [options.warehouse, options.load_from]),
    "harvest": (
        commands.harvest_board,
        [*_FOLDER_OPTIONS, options.url_prefix, options.board],
    ),
    "fetch-register": (commands.fetch_register, [options.landing, options.source]),
    "check-register": (commands.check_register, [options.landing, options.output]),
    "ingest": (commands.ingest_responses, [*_LOAD_OPTIONS, *_STREAMING_OPTIONS]),
    "add": (commands.add_postings, [options.warehouse, options.source]),
    "extract": (commands.extract_backlog, [*_FOLDER_OPTIONS, *_EXTRACTION_OPTIONS]),
    "sponsors": (commands.sync_sponsors, _FOLDER_OPTIONS),
    "models": (commands.build_models, [options.warehouse, options.models]),
    "daily": (
        commands.daily_run,
        [*_LOAD_OPTIONS, *_STREAMING_OPTIONS, *_EXTRACTION_OPTIONS],
    ),
    "repair": (commands.repair, _LOAD_OPTIONS),
    "clean": (commands.clean, [options.warehouse]),
    "history": (commands.update_history, _FOLDER_OPTIONS),
    "watch": (
        commands.watch,
        [options.warehouse, options.watch, options.batch_bytes, options.output],
    ),
    "compact": (commands.compact, [options.warehouse]),
    "check": (commands.check, [options.data]),
    "dashboard": (commands.dashboard, [options.warehouse, options.output]),
    "search": (commands.find_jobs, [options.data, options.search, options.output]),
    "query": (commands.query, [options.data, options.query, options.output]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vacancylake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.set)
    )
    return args.run(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vacancylake", description="Job-market analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, option_groups) in SUBCOMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_group in option_groups:
            add_group(subparser)
    return parser
