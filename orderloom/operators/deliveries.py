"""Validate, parse and profile delivered CSV files.

Each file has its own column layout and is represented as a row of ``file_id`` and ``csv_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.schema import ITEM_FIELDS

PREVIEW_RECORDS = 5


def check_headers(deliveries: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Check that each file's header has every item field exactly once, and report mismatches."""
    mapped_fields = F.col("named")
    required = F.lit(sorted(ITEM_FIELDS))

    def is_duplicate(field: Column) -> Column:
        return F.size(F.filter(mapped_fields, lambda name: name == field)) > 1

    return _with_header_mapping(deliveries).select(
        "file_id",
        *passthrough_cols,
        "is_accepted",
        F.array_join(F.array_except(required, mapped_fields), ",").alias(
            "missing_fields"
        ),
        F.array_join(F.filter(required, is_duplicate), ",").alias("repeated_fields"),
        (F.size(mapped_fields) - F.size(F.array_compact(mapped_fields))).alias(
            "extra_columns"
        ),
    )


def find_rejected_files(deliveries: DataFrame) -> DataFrame:
    """Return files with invalid headers, with their names and missing or duplicate fields."""
    return (
        check_headers(deliveries, "file_name")
        .filter("NOT is_accepted")
        .drop("is_accepted")
    )


def landing_rows(deliveries: DataFrame) -> DataFrame:
    """Parse accepted files into string item fields, mapping columns by each file's header."""
    field_indexes = F.transform(
        F.lit(list(ITEM_FIELDS)),
        lambda field: F.array_position("named", field).cast("int") - 1,
    )
    accepted = _with_header_mapping(deliveries).filter("is_accepted")
    records = _explode_records(accepted.withColumn("layout", field_indexes)).filter(
        "record_index IS NOT NULL"
    )
    values, layout = F.col("values"), F.col("layout")
    fields = [
        csv_text.value_at(values, layout[i]).alias(name)
        for i, name in enumerate(ITEM_FIELDS)
    ]
    return records.select("file_id", *fields)


def profile(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and report the file's row and column counts."""
    column_keys = ["file_id", "column_position", "column_name"]
    max_type_index = F.max(csv_text.infer_type_index(F.col("value")))
    inferred_type = F.get(F.lit(list(csv_text.WIDENING_TYPES)), max_type_index)
    return (
        _explode_cells(deliveries)
        .groupBy(*column_keys, "column_count")
        .agg(
            F.coalesce(inferred_type, F.lit("string")).alias("inferred_type"),
            F.count("record_number").alias("row_count"),
        )
        .select(*column_keys, "inferred_type", "row_count", "column_count")
    )


def preview(deliveries: DataFrame, num_records: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first ``num_records`` records of each file, one row per record and column."""
    truncated = deliveries.withColumn(
        "csv_text", csv_text.head_text(F.col("csv_text"), num_records)
    )
    cells = _explode_cells(truncated).filter("record_number IS NOT NULL")
    return cells.select(
        "file_id", "record_number", "column_position", "column_name", "value"
    )


def _with_header_mapping(deliveries: DataFrame) -> DataFrame:
    """Add ``named``, the item field for each header (null if unmapped), and ``is_accepted``."""
    mapped_fields = F.transform(
        csv_text.header_names(F.col("csv_text")), csv_text.item_field_named
    )
    is_valid_header = F.sort_array(F.array_compact("named")) == F.lit(
        sorted(ITEM_FIELDS)
    )
    return deliveries.withColumn("named", mapped_fields).withColumn(
        "is_accepted", is_valid_header
    )


def _explode_cells(deliveries: DataFrame) -> DataFrame:
    """Explode files to one row per record and column; header-only files get one row per column."""
    records = _explode_records(
        deliveries.withColumn("layout", csv_text.header_names(F.col("csv_text")))
    )
    cells = records.select("*", F.posexplode("layout").alias("place", "column_name"))
    return cells.select(
        "file_id",
        (F.col("record_index") + 1).alias("record_number"),
        (F.col("place") + 1).alias("column_position"),
        "column_name",
        F.size("layout").alias("column_count"),
        csv_text.value_at(F.col("values"), F.col("place")).alias("value"),
    )


def _explode_records(files_with_layout: DataFrame) -> DataFrame:
    """Explode files to one row per record, with its ``values`` and the file's ``layout``.

    A file without records gets a single row with null ``record_index`` and ``values``.
    """
    raw_records = csv_text.split_data_records(F.col("csv_text"))
    exploded = F.posexplode_outer(raw_records).alias("record_index", "record")
    records = files_with_layout.select("file_id", "layout", exploded)
    return records.withColumn("values", csv_text.split_values(F.col("record"))).drop(
        "record"
    )
