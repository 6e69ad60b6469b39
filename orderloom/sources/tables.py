"""Schemas and a reader for the source tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.runtime import files
from orderloom.schema import ID_SCHEMA, ITEM_SCHEMA, OUTCOME_FIELDS, ColumnTypes, to_ddl

TABLES: dict[str, ColumnTypes] = {
    "order_items": {**ID_SCHEMA, **ITEM_SCHEMA},
    "raw_order_items": {
        **ID_SCHEMA,
        **dict.fromkeys(ITEM_SCHEMA, "string"),
        "product_name": "string",
        "delivery_note": "string",
        "exported_at": "timestamp_ntz",
    },
    "order_csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "handoff_json_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "json_text": "string",
    },
    "order_item_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **ID_SCHEMA,
        **ITEM_SCHEMA,
    },
    "open_order_items": {
        **ID_SCHEMA,
        **{
            name: sql_type
            for name, sql_type in ITEM_SCHEMA.items()
            if name not in OUTCOME_FIELDS
        },
    },
    "dashboard_views": {
        "view_id": "bigint",
        "view_name": "string",
        "countries": "array<string>",
        "categories": "array<string>",
        "order_years": "array<int>",
    },
}


def table_location(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table with its declared schema to avoid a schema inference job."""
    location = table_location(folder, name)
    files.require_exists(spark, location)
    return spark.read.schema(to_ddl(TABLES[name])).parquet(location)
