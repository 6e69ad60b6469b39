"""Readers that load and prepare the source tables for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.features import with_features, with_partial_features
from orderloom.runtime.scaling import ensure_parallelism
from orderloom.sources.tables import read_table


def items(spark: SparkSession, tables: str) -> DataFrame:
    return with_features(read_table(spark, tables, "order_items"))


def open_items(spark: SparkSession, tables: str) -> DataFrame:
    return with_partial_features(read_table(spark, tables, "open_order_items"))


def views(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "dashboard_views")


def changes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "order_item_changes")


def records(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, "raw_order_items"))


def deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, "order_csv_files"))


def handoff_lines(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, tables, "handoff_json_lines"))
