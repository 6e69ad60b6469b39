"""Subcommand registration, shared CLI options and output helpers."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.items import read_items
from orderloom.sources.parquet import read_parquet, write_parquet
from orderloom.sources.tables import TABLES

Job = Callable[[SparkSession, Namespace], None]


class Option(NamedTuple):
    flag: str
    settings: dict


class CommandGroup:
    """A group of subcommands."""

    def __init__(self) -> None:
        self._jobs: dict[str, tuple[Job, Sequence[Option]]] = {}

    def add(self, name: str, *options: Option) -> Callable[[Job], Job]:
        """Register the decorated function as a subcommand, using its docstring as help text."""

        def register(job: Job) -> Job:
            self._jobs[name] = job, options
            return job

        return register

    def add_to(self, subparsers) -> None:
        for name, (job, options) in self._jobs.items():
            description = inspect.getdoc(job)
            help_text = description.replace("%", "%%")
            parser = subparsers.add_parser(
                name, help=help_text, description=description
            )
            parser.set_defaults(job=job)
            for flag, settings in options:
                parser.add_argument(flag, **settings)


def option(flag: str, help_text: str, **settings) -> Option:
    return Option(flag, {"help": help_text, **settings})


def flag_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


def path_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, required=True, metavar="LOCATION")


OUTPUT = path_option("--output", "folder for the results")
OPTIONAL_OUTPUT = option(
    "--output", "also store the whole result here, as Parquet", metavar="LOCATION"
)
SHOW_ROWS = option(
    "--show", "rows to print (default %(default)s)", type=int, default=500
)
ENCODING = option(
    "--encoding", "character set of CSV files (default %(default)s)", default="UTF-8"
)
ALLOW_UNMARKED = flag_option(
    "--unmarked", "accept an input folder that has no _SUCCESS marker"
)
ITEMS = (
    path_option("--input", "feature folder, item store or feature store"),
    ALLOW_UNMARKED,
)
STORED_ITEMS = path_option("--items", "Parquet item store that the changes apply to")
VIEWS = path_option("--views", "Parquet table of saved dashboard views")
MODEL = path_option("--model", "folder of the saved model")


def read_input_items(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the items specified by the ``ITEMS`` options."""
    return read_items(spark, args.input, unmarked=args.unmarked)


def read_validated_table(
    spark: SparkSession, path: str, source_table: str
) -> DataFrame:
    """Read a Parquet table and validate that it has the columns of ``source_table``."""
    return read_parquet(spark, path, required=TABLES[source_table])


def show(df: DataFrame, args: Namespace) -> None:
    df.show(args.show, truncate=False)


def show_and_save(
    df: DataFrame, args: Namespace, name: str, *sort_columns: str
) -> None:
    """Print the first rows and, if ``--output`` is set, write all rows to ``<output>/<name>``."""
    if args.output:
        df = write_parquet(df, f"{args.output}/{name}")
    show(df.orderBy(*sort_columns) if sort_columns else df, args)


def print_json(payload: dict) -> None:
    print(json.dumps(payload, indent=2, default=str))
