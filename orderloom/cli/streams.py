"""Structured Streaming subcommands that process files arriving in an inbox directory."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.cli.options import (
    ENCODING,
    MODEL,
    OUTPUT,
    STORED_ITEMS,
    VIEWS,
    CommandGroup,
    path_option,
    option,
    flag_option,
    read_validated_table,
)
from orderloom.plans.training import load_forecasting_model
from orderloom.schema import to_ddl
from orderloom.sources.tables import TABLES
from orderloom.streaming import (
    corrections,
    deliveries,
    exports,
    features,
    items,
    models,
)
from orderloom.streaming.inbox import read_csv_inbox, read_inbox, read_json_inbox

commands = CommandGroup()

_STREAM = (
    path_option(
        "--inbox", "folder in which files arrive: CSV for stream-land, else Parquet"
    ),
    OUTPUT,
    option("--every", "keep running at this interval, such as '5 minutes'"),
    option("--max-batch-bytes", "work off a backlog in batches of this size", type=int),
)


@commands.add("stream-land", *_STREAM, ENCODING)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream CSV files with different layouts into one table and list the rejected files."""
    files_df = read_csv_inbox(spark, args.inbox, args.max_batch_bytes, args.encoding)
    _run_stream(partial(deliveries.start_landing, inbox=args.inbox), args, files_df)


@commands.add("stream-clean", *_STREAM)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Clean and deduplicate incoming export records, appending new items to the output."""
    _run_stream(
        exports.start_cleaning, args, _read_input_stream(spark, args, "raw_order_items")
    )


@commands.add("stream-countries", *_STREAM)
def _update_country_report(spark: SparkSession, args: Namespace) -> None:
    """Update the country report from incoming export records."""
    _run_stream(
        exports.start_country_report,
        args,
        _read_input_stream(spark, args, "raw_order_items"),
    )


@commands.add("stream-health", *_STREAM)
def _monitor_health(spark: SparkSession, args: Namespace) -> None:
    """Count incoming, rejected and late export records per day."""
    _run_stream(
        exports.start_export_health,
        args,
        _read_input_stream(spark, args, "raw_order_items"),
    )


@commands.add(
    "stream-features",
    *_STREAM,
    flag_option("--json", "the inbox receives JSON-lines files"),
)
def _append_features(spark: SparkSession, args: Namespace) -> None:
    """Append features for incoming handoff lines and quarantine malformed lines."""
    if args.json:
        lines = read_json_inbox(spark, args.inbox, args.max_batch_bytes)
    else:
        lines = _read_input_stream(spark, args, "handoff_json_lines")
    _run_stream(features.start_features, args, lines)


@commands.add("stream-view-totals", *_STREAM, VIEWS)
def _update_view_totals(spark: SparkSession, args: Namespace) -> None:
    """Update the KPIs of each saved view as items arrive."""
    views = read_validated_table(spark, args.views, "dashboard_views")
    _run_stream(
        items.start_view_totals,
        args,
        _read_input_stream(spark, args, "order_items"),
        views,
    )


@commands.add("stream-weekly-risk", *_STREAM)
def _monitor_weekly_risk(spark: SparkSession, args: Namespace) -> None:
    """Monitor late-delivery risk per shipping mode over sliding seven-day windows."""
    _run_stream(
        items.start_weekly_risk, args, _read_input_stream(spark, args, "order_items")
    )


@commands.add("stream-delivery", *_STREAM, STORED_ITEMS)
def _update_delivery_report(spark: SparkSession, args: Namespace) -> None:
    """Update the delivery report from incoming item changes."""
    changes = _read_input_stream(spark, args, "order_item_changes")
    base_items = read_validated_table(spark, args.items, "order_items")
    _run_stream(corrections.start_delivery_report, args, changes, base_items)


@commands.add("stream-score", *_STREAM, MODEL)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming open items and update the expected number of late items per day."""
    model = load_forecasting_model(spark, args.model)
    _run_stream(
        models.start_scoring,
        args,
        _read_input_stream(spark, args, "open_order_items"),
        model,
    )


@commands.add("stream-retrain", *_STREAM)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain as labelled items arrive, and promote the new model only if it performs better."""
    _run_stream(
        models.start_retraining, args, _read_input_stream(spark, args, "order_items")
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, source_table: str
) -> DataFrame:
    return read_inbox(
        spark, args.inbox, to_ddl(TABLES[source_table]), args.max_batch_bytes
    )


def _run_stream(start: Callable[..., StreamingQuery], args: Namespace, *inputs) -> None:
    start(*inputs, args.output, args.every).awaitTermination()
