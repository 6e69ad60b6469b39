"""Batch subcommands, from export ingestion through to reports and the dashboard."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import SparkSession

from orderloom.cli.options import (
    ENCODING,
    ITEMS,
    OUTPUT,
    SHOW_ROWS,
    OPTIONAL_OUTPUT,
    ALLOW_UNMARKED,
    CommandGroup,
    Option,
    read_input_items,
    path_option,
    option,
    print_json,
    show,
    show_and_save,
    flag_option,
)
from orderloom.operators import dashboard, deliveries, handoff
from orderloom.plans import cleaning, features, ingestion, reporting
from orderloom.plans.chain import StagePipeline
from orderloom.queries.catalog import all_queries
from orderloom.runtime import files
from orderloom.runtime.workspace import create_small_df
from orderloom.schema import CLEAN_SCHEMA, FEATURES_SCHEMA, ColumnTypes
from orderloom.sources.exports import read_deliveries, read_export
from orderloom.sources.json_lines import read_all_lines
from orderloom.sources.parquet import write_parquet
from orderloom.sources.stages import FORMATS, read_stage

commands = CommandGroup()

_CSV = (
    ENCODING,
    flag_option(
        "--single-line",
        "no field holds a line break, which makes large files cheaper to read",
    ),
)
_EXPORT = (
    path_option("--input", "CSV export, or Parquet table of export records"),
    *_CSV,
)
_TALLIES = flag_option(
    "--tallies", "the input is the folder of tallies that precompute stored"
)
_PREVIEW = flag_option("--preview", "print the first five rows that were written")


def _format_option(default: str) -> Option:
    help_text = "how the items are stored (default %(default)s)"
    return option("--format", help_text, choices=FORMATS, default=default)


@commands.add(
    "profile",
    path_option("--input", "one CSV file, or a folder"),
    *_CSV,
    OPTIONAL_OUTPUT,
    SHOW_ROWS,
)
def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show the size, inferred schema and first five records of CSV exports."""
    if files.is_file(spark, args.input):
        profile = ingestion.describe_export(spark, args.input, **_csv_options(args))
        print_json({"rows": profile.row_count, "columns": len(profile.schema)})
        print(profile.schema.treeString())
        profile.preview.show(truncate=False, vertical=True)
        if args.output:
            dtypes = [
                (field.name, field.dataType.simpleString()) for field in profile.schema
            ]
            columns_df = create_small_df(
                spark, dtypes, "column_name string, inferred_type string"
            )
            write_parquet(columns_df, f"{args.output}/columns")
    else:
        files_df = read_deliveries(spark, args.input, args.encoding)
        headers = deliveries.check_headers(files_df, "file_name")
        show_and_save(headers, args, "headers", "file_name")
        show_and_save(
            deliveries.profile(files_df), args, "columns", "file_id", "column_position"
        )
        previews = deliveries.preview(files_df)
        show_and_save(
            previews, args, "previews", "file_id", "record_number", "column_position"
        )


@commands.add(
    "land",
    path_option("--input", "folder of delivered CSV files"),
    ENCODING,
    OUTPUT,
    SHOW_ROWS,
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files with different layouts into one table and list the rejected files."""
    files_df = read_deliveries(spark, args.input, args.encoding)
    show(ingestion.land_deliveries(files_df, args.output).refused, args)


@commands.add("clean", *_EXPORT, OUTPUT, _format_option("json"), _PREVIEW)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Parse an export into typed items, dropping duplicate and incomplete records."""
    result = cleaning.run_cleaning(
        spark, args.input, args.output, file_format=args.format, **_csv_options(args)
    )
    print_json(asdict(result))
    _preview(spark, args, CLEAN_SCHEMA)


@commands.add("quarantine", *_EXPORT, OUTPUT, SHOW_ROWS)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the records that cleaning rejects, with their rejection reasons."""
    rejected_df = cleaning.quarantine(
        read_export(spark, args.input, **_csv_options(args)), args.output
    )
    show(rejected_df.groupBy("missing_fields", "unreadable_fields").count(), args)


@commands.add(
    "check-handoff",
    path_option("--input", "clean folder of JSON lines"),
    OPTIONAL_OUTPUT,
    SHOW_ROWS,
)
def _check_handoff(spark: SparkSession, args: Namespace) -> None:
    """Report leftover files, malformed lines and schema drift in a JSON Lines directory."""
    lines = read_all_lines(spark, args.input)
    show_and_save(handoff.check_files(lines), args, "files", "file_name")
    drift_df = handoff.detect_schema_drift(lines).filter("is_drift")
    show_and_save(drift_df, args, "drift", "file_name", "field_name")


@commands.add(
    "features",
    path_option("--input", "clean folder"),
    ALLOW_UNMARKED,
    OUTPUT,
    _format_option("json"),
    _PREVIEW,
)
def _build_features(spark: SparkSession, args: Namespace) -> None:
    """Add calendar, delivery, value and profit features to the cleaned items."""
    result = features.run_features(
        spark, args.input, args.output, file_format=args.format, unmarked=args.unmarked
    )
    print_json(asdict(result))
    _preview(spark, args, FEATURES_SCHEMA)


@commands.add("reports", *ITEMS, OUTPUT, SHOW_ROWS)
def _publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Publish the country, category, delivery and monthly reports."""
    for name in reporting.run_reports(
        spark, args.input, args.output, unmarked=args.unmarked
    ):
        print(name)
        show(reporting.read_report(spark, args.output, name), args)


@commands.add(
    "chain",
    *_EXPORT,
    OUTPUT,
    _format_option("parquet"),
    flag_option("--resume", "keep the stages that are finished and current"),
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the cleaning, feature and report stages, then reconcile row counts and sales totals."""
    options = {"file_format": args.format, **_csv_options(args)}
    pipeline = StagePipeline(spark, args.input, args.output, **options)
    print_json({"stages_run": pipeline.run(resume=args.resume)})
    pipeline.reconcile().show(truncate=False)


@commands.add(
    "filter-options",
    *ITEMS,
    _TALLIES,
    flag_option("--json", "print three whole lists"),
    OPTIONAL_OUTPUT,
    SHOW_ROWS,
)
def _list_filter_options(spark: SparkSession, args: Namespace) -> None:
    """List the countries, categories and years available as dashboard filters."""
    if args.tallies:
        options = reporting.MaterializedDashboard(spark, args.input).filter_options()
    else:
        options = dashboard.filter_options(read_input_items(spark, args))
    if args.json:
        print_json(reporting.filter_lists(options))
    else:
        show_and_save(options, args, "options", "filter_name", "place")


@commands.add(
    "dashboard",
    *ITEMS,
    option("--countries", "destination countries; all if none", nargs="*", default=[]),
    option("--categories", "product categories; all if none", nargs="*", default=[]),
    option("--years", "order years; all if none", nargs="*", default=[], type=int),
    _TALLIES,
    flag_option(
        "--json",
        "print JSON: each panel with its own columns, or from tallies the whole page",
    ),
    OPTIONAL_OUTPUT,
    SHOW_ROWS,
)
def _build_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Compute the dashboard's eight panels for the selected filters."""
    selection = dashboard.FilterSelection(args.countries, args.categories, args.years)
    if args.tallies:
        page = reporting.MaterializedDashboard(spark, args.input).page(selection)
    else:
        page = reporting.refresh_dashboard(
            spark, args.input, selection, unmarked=args.unmarked
        )
    if not args.json:
        show_and_save(page, args, "page", "panel", "place")
    elif args.tallies:
        print_json(
            {"page": [row.asDict() for row in page.orderBy("panel", "place").collect()]}
        )
    else:
        print_json(
            reporting.build_dashboard_payload(
                selection.apply(read_input_items(spark, args))
            )
        )


@commands.add(
    "query",
    option(
        "name", "one of: %(choices)s", choices=sorted(all_queries()), metavar="NAME"
    ),
    path_option("--tables", "folder of the source tables"),
    option("--output", "store the result here as Parquet instead of printing it"),
    SHOW_ROWS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a directory of source tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        write_parquet(result, args.output)
    else:
        show(result, args)


def _csv_options(args: Namespace) -> dict:
    return {"encoding": args.encoding, "quoted_line_breaks": not args.single_line}


def _preview(spark: SparkSession, args: Namespace, schema: ColumnTypes) -> None:
    if args.preview:
        output_df = read_stage(spark, args.output, schema)
        output_df.show(deliveries.PREVIEW_RECORDS, truncate=False, vertical=True)
