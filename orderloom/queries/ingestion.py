"""Queries over incoming CSV files and JSON hand-off files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import deliveries, handoff
from orderloom.plans.ingestion import land_deliveries
from orderloom.queries import _inputs
from orderloom.runtime.workspace import new_folder
from orderloom.sources.tables import read_table


def profile_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the size and inferred schema of each incoming CSV file."""
    return deliveries.profile(_inputs.deliveries(spark, tables))


def preview_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five records of each incoming CSV file, field by field."""
    return deliveries.preview(_inputs.deliveries(spark, tables))


def check_csv_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Check each CSV header for missing or duplicate required columns."""
    return deliveries.check_headers(_inputs.deliveries(spark, tables))


def load_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Load valid files into the landing table, mapping item fields by each file's own header."""
    return land_deliveries(
        _inputs.deliveries(spark, tables), new_folder(spark, "landing")
    ).records


def check_json_folder(spark: SparkSession, tables: str) -> DataFrame:
    """List the hand-off's input and ignored files with their blank and malformed line counts."""
    return handoff.check_files(read_table(spark, tables, "handoff_json_lines"))


def json_field_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Detect schema drift in hand-off files: missing fields, new fields and type changes."""
    return handoff.detect_schema_drift(_inputs.handoff_lines(spark, tables))
