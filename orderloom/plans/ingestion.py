"""Ingestion jobs that profile and validate CSV exports and load valid ones into a landing table."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from orderloom.functions import csv_text
from orderloom.operators.deliveries import (
    PREVIEW_RECORDS,
    landing_rows,
    find_rejected_files,
)
from orderloom.runtime.scaling import run_concurrently
from orderloom.sources.exports import read_csv, scan_csv
from orderloom.sources.parquet import write_parquet


class ExportDescription(NamedTuple):
    row_count: int
    schema: StructType
    preview: DataFrame


class LandingResult(NamedTuple):
    records: DataFrame
    refused: DataFrame


def describe_export(
    spark: SparkSession, export_path: str, **csv_options
) -> ExportDescription:
    """Return the row count, inferred schema and preview of a CSV export of any size in one pass."""
    raw_df = read_csv(spark, export_path, **csv_options)
    columns = [raw_df[i] for i in range(len(raw_df.columns))]
    widest_type_exprs = [F.max(csv_text.infer_type_index(column)) for column in columns]
    row_count, *type_indices = raw_df.agg(F.count("*"), *widest_type_exprs).first()
    types = [
        "string" if i is None else csv_text.WIDENING_TYPES[i] for i in type_indices
    ]
    schema = StructType(
        list(map(StructField, raw_df.columns, map(DataType.fromDDL, types)))
    )
    preview = scan_csv(spark, export_path, **csv_options).limit(PREVIEW_RECORDS)
    return ExportDescription(row_count, schema, preview)


def land_deliveries(deliveries: DataFrame, output: str) -> LandingResult:
    """Write records from valid files to ``<output>/records`` as input for the cleaning job.

    Rejected files are listed in ``<output>/refused`` with their missing or duplicate fields.
    """
    write_tasks = [
        partial(write_parquet, landing_rows(deliveries), f"{output}/records"),
        partial(write_parquet, find_rejected_files(deliveries), f"{output}/refused"),
    ]
    return LandingResult(*run_concurrently(deliveries.sparkSession, write_tasks))
