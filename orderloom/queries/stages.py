"""Queries that run the cleaning and feature stages and return their stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.derived import CLEAN_LABELS, FEATURE_EXPRESSIONS
from orderloom.plans import features
from orderloom.plans.chain import StagePipeline
from orderloom.plans.cleaning import run_cleaning
from orderloom.plans.reporting import export_json
from orderloom.queries import _inputs
from orderloom.runtime.scaling import ensure_parallelism
from orderloom.runtime.workspace import new_folder
from orderloom.schema import CLEAN_SCHEMA, FEATURES_SCHEMA
from orderloom.sources.exports import write_csv_export
from orderloom.sources.json_lines import read_json_lines, read_lines, restore_folder
from orderloom.sources.tables import read_table, table_location


def clean_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Export the raw records as CSV, run the cleaning job on them and return its output."""
    folder = new_folder(spark, "cleaning")
    write_csv_export(_inputs.records(spark, tables), f"{folder}/export")
    run_cleaning(spark, f"{folder}/export", f"{folder}/clean")
    return read_json_lines(spark, f"{folder}/clean", CLEAN_SCHEMA)


def build_features(spark: SparkSession, tables: str) -> DataFrame:
    """Write the hand-off lines to files, run the feature job on them and return its output."""
    folder = new_folder(spark, "features")
    restore_folder(_inputs.handoff_lines(spark, tables), f"{folder}/handoff")
    features.run_features(spark, f"{folder}/handoff", f"{folder}/features")
    return read_json_lines(spark, f"{folder}/features", FEATURES_SCHEMA)


def raw_to_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline end to end and reconcile row counts, item counts and sales per stage."""
    export_path = table_location(tables, "raw_order_items")
    pipeline = StagePipeline(spark, export_path, new_folder(spark, "chain"))
    pipeline.run()
    return pipeline.reconcile()


def write_feature_store(spark: SparkSession, tables: str) -> DataFrame:
    """Write the feature store, rebuild its latest year and return the derived columns."""
    items = ensure_parallelism(read_table(spark, tables, "order_items"))
    store_path = new_folder(spark, "store")
    schema = features.write_store(items, store_path).schema
    if years := features.stored_years(spark, store_path):
        features.rebuild_year(items, store_path, years[-1])
    stored_features = spark.read.schema(schema).parquet(store_path)
    return stored_features.select(
        "order_item_id", "order_date", *CLEAN_LABELS, *FEATURE_EXPRESSIONS
    )


def export_json_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Export the item store as JSON Lines and return each item's line and field count."""
    folder = new_folder(spark, "export")
    export_json(ensure_parallelism(read_table(spark, tables, "order_items")), folder)
    return read_lines(spark, folder).select(
        F.get_json_object("json_text", "$.order_item_id")
        .cast("bigint")
        .alias("order_item_id"),
        F.size(F.json_object_keys("json_text")).alias("field_count"),
        "json_text",
    )
