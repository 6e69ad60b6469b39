"""Command-line interface with one subcommand per job, each taking its input and output paths."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from orderloom.cli import batch, models, streams, tables
from orderloom.errors import OrderloomError
from orderloom.queries.catalog import all_queries
from orderloom.runtime import files
from orderloom.runtime.session import start_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = start_session(args.command)
    try:
        if getattr(args, "input", None) and getattr(args, "output", None):
            files.require_source_outside_target(spark, args.input, args.output)
        args.job(spark, args)
    except OrderloomError as error:
        print(f"orderloom {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, tables, models, streams):
        module.commands.add_to(subparsers)
    subparsers.add_parser(
        "queries", help="List the ready-made queries with their purposes."
    )
    return parser


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")
