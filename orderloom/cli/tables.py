"""Subcommands for writing, exporting and maintaining tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from orderloom.cli.options import (
    ITEMS,
    OUTPUT,
    SHOW_ROWS,
    OPTIONAL_OUTPUT,
    STORED_ITEMS,
    VIEWS,
    CommandGroup,
    read_input_items,
    path_option,
    option,
    print_json,
    show,
    show_and_save,
    read_validated_table,
)
from orderloom.plans import features, incremental, reporting
from orderloom.runtime import files
from orderloom.sources.parquet import read_parquet, write_parquet
from orderloom.sources.snapshots import SnapshotTable

commands = CommandGroup()

_CHANGES = path_option("--changes", "Parquet table of item changes")
_LOAD = option(
    "--load", "name of this load; a name seen before is skipped", required=True
)


@commands.add(
    "feature-store",
    *ITEMS,
    OUTPUT,
    option("--year", "rebuild only this year", type=int),
)
def _build_feature_store(spark: SparkSession, args: Namespace) -> None:
    """Write the items with all features to a Parquet table partitioned by year."""
    if args.year is None:
        features.write_store(read_input_items(spark, args), args.output)
    else:
        features.rebuild_year(read_input_items(spark, args), args.output, args.year)
    print_json({"years": features.stored_years(spark, args.output)})


@commands.add("precompute", *ITEMS, OUTPUT)
def _precompute(spark: SparkSession, args: Namespace) -> None:
    """Materialize the dashboard's aggregates, its cube and its 10% sample of the items."""
    items = read_input_items(spark, args)
    reporting.MaterializedDashboard.store(items, f"{args.output}/tallies")
    reporting.write_cube(items, f"{args.output}/cube")
    reporting.write_sample(items, f"{args.output}/sample")


@commands.add("export-json", path_option("--input", "any Parquet table"), OUTPUT)
def _export_json(spark: SparkSession, args: Namespace) -> None:
    """Export a table as size-limited JSON Lines files."""
    rows_written = reporting.export_json(read_parquet(spark, args.input), args.output)
    print_json({"rows_written": rows_written})


@commands.add("export-views", *ITEMS, VIEWS, OUTPUT, SHOW_ROWS)
def _export_views(spark: SparkSession, args: Namespace) -> None:
    """Export the items matching each saved view, one directory per view."""
    views = read_validated_table(spark, args.views, "dashboard_views")
    extracts = reporting.export_views(read_input_items(spark, args), views, args.output)
    show(extracts.groupBy("view_id").count().orderBy("view_id"), args)


@commands.add(
    "merge-load",
    path_option("--input", "Parquet table of export records"),
    OUTPUT,
    _LOAD,
)
def _merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge one load of export records into the incremental clean table."""
    records = read_validated_table(spark, args.input, "raw_order_items")
    print_json(
        {"merged": incremental.CleanTable(spark, args.output).merge(args.load, records)}
    )


@commands.add("apply-changes", STORED_ITEMS, _CHANGES, OUTPUT, _LOAD)
def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply one load of changes to a copy of the item store, created on the first run."""
    changes = read_validated_table(spark, args.changes, "order_item_changes")
    store = incremental.ItemStore(spark, args.output)
    store.start_from(read_validated_table(spark, args.items, "order_items"))
    print_json({"applied": store.apply(args.load, changes)})


@commands.add("restate", STORED_ITEMS, _CHANGES, OUTPUT, SHOW_ROWS)
def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate the stored monthly report to reflect all changes to date."""
    items = read_validated_table(spark, args.items, "order_items")
    report = incremental.RestatedMonthlySales(spark, args.output)
    report.start_from(items)
    replaced_months = report.refresh(
        items, read_validated_table(spark, args.changes, "order_item_changes")
    )
    print_json({"months_replaced": sorted(replaced_months)})
    show(report.read().orderBy("order_year", "order_month"), args)


@commands.add("history", STORED_ITEMS, _CHANGES, OUTPUT)
def _build_history(spark: SparkSession, args: Namespace) -> None:
    """Write every version of each item with its validity period (SCD Type 2)."""
    for source in (args.items, args.changes):
        files.require_source_outside_target(spark, source, args.output)
    items = read_validated_table(spark, args.items, "order_items")
    changes = read_validated_table(spark, args.changes, "order_item_changes")
    print_json(
        {"versions": incremental.write_history(items, changes, args.output).count()}
    )


@commands.add(
    "as-of",
    path_option("--input", "stored history of the items"),
    option(
        "--at",
        "moment such as 2025-06-30T23:59",
        required=True,
        type=datetime.fromisoformat,
    ),
    OUTPUT,
)
def _snapshot_as_of(spark: SparkSession, args: Namespace) -> None:
    """Write a point-in-time snapshot of the items, usable by any job that reads an item store."""
    items = write_parquet(
        incremental.items_as_of(spark, args.input, args.at), args.output
    )
    print_json({"items": items.count()})


@commands.add(
    "compact", path_option("--table", "output of merge-load or apply-changes")
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact an incremental table's loads into its base to speed up reads."""
    target = _open_incremental_table(spark, args.table)
    if not isinstance(target, SnapshotTable):
        target.table.compact()


@commands.add(
    "show",
    path_option("--table", "lasting table, or a stream's report"),
    OPTIONAL_OUTPUT,
    SHOW_ROWS,
)
def _show(spark: SparkSession, args: Namespace) -> None:
    """Print the current rows of a table maintained by incremental loads or a stream."""
    show_and_save(_open_incremental_table(spark, args.table).read(), args, "rows")


def _open_incremental_table(spark: SparkSession, path: str):
    store = incremental.ItemStore(spark, path)
    snapshot_table = SnapshotTable(spark, path)
    if store.table.layers.exists():
        return store
    return (
        incremental.CleanTable(spark, path)
        if "copies" in snapshot_table.read().columns
        else snapshot_table
    )
