"""Data quality checks for export records that cleaning drops, merges or fails to catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import concat_matching_names
from orderloom.functions.export_fields import is_missing, is_unreadable, read_field
from orderloom.operators.cleaning import complete_items
from orderloom.runtime.scaling import broadcast_if_small
from orderloom.runtime.workspace import checkpoint_to_parquet
from orderloom.schema import CRITICAL_FIELDS, ITEM_SCHEMA, ITEM_FIELDS

# Distinct items rarely match on all of these fields.
_BLOCKING_FIELDS = ("order_date", "customer_city", "order_city", "benefit_per_order")


def duplicate_counts() -> list[Column]:
    """Return aggregates over ``distinct_items``: rows before, rows after and duplicates removed."""
    rows_before = F.coalesce(F.sum("copies"), F.lit(0))
    rows_after = F.count("*")
    return [
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("duplicates_removed"),
    ]


def null_counts() -> list[Column]:
    """Return aggregates that count the nulls in each field of typed items."""
    return [F.count_if(F.isnull(name)).alias(name) for name in ITEM_FIELDS]


def unreadable_values(records: DataFrame) -> DataFrame:
    """Report each unparseable number or date with its count and first and last export times."""
    parsed_fields = [
        name for name, sql_type in ITEM_SCHEMA.items() if sql_type != "string"
    ]
    invalid_values = {
        name: F.when(is_unreadable(name), F.col(name)) for name in parsed_fields
    }
    return (
        records.withColumns(invalid_values)
        .unpivot("exported_at", parsed_fields, "field_name", "raw_value")
        .filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .agg(
            F.count("*").alias("records"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )


def with_faults(records: DataFrame) -> DataFrame:
    """Add columns listing each record's missing and unparseable critical fields."""
    return records.select(
        "*",
        concat_matching_names(is_missing, CRITICAL_FIELDS).alias("missing_fields"),
        concat_matching_names(is_unreadable, CRITICAL_FIELDS).alias(
            "unreadable_fields"
        ),
    )


def find_merged_items(records: DataFrame) -> DataFrame:
    """Find distinct items that match on all fields, and the sales lost by deduplicating them.

    The first pass reads only the blocking fields and shuffles their hash. The few records whose
    hash occurs under multiple IDs are then compared in full, so the result is exact.
    """
    hashed_records = records.withColumn(
        "digest", F.xxhash64(*map(read_field, _BLOCKING_FIELDS))
    )
    candidates = _filter_groups(
        hashed_records, "digest", F.min("order_item_id") < F.max("order_item_id")
    )
    return (
        complete_items(candidates, "order_item_id")
        .groupBy(*ITEM_FIELDS, "order_item_id")
        .agg(F.count("*").alias("copies"))
        .groupBy(*ITEM_FIELDS)
        .agg(
            F.min("order_item_id").alias("first_item_id"),
            F.count("order_item_id").alias("item_count"),
            F.sum("copies").alias("record_count"),
        )
        .filter("item_count > 1")
        .select(
            "first_item_id",
            "order_date",
            "category_name",
            "sales_per_customer",
            "item_count",
            "record_count",
            (F.col("sales_per_customer") * (F.col("item_count") - 1)).alias(
                "lost_sales"
            ),
        )
    )


def find_conflicting_versions(records: DataFrame) -> DataFrame:
    """Find items exported in multiple versions, which cleaning keeps and reports double-count.

    The first pass reads only the IDs to find duplicates; only those records are then parsed.
    """
    row_count = F.count("*")

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, row_count - 1)
        return (F.min(name) < F.max(name)) | is_partly_null

    records_with_id = records.filter("order_item_id IS NOT NULL")
    duplicates = _filter_groups(records_with_id, "order_item_id", row_count > 1)
    versions = (
        complete_items(duplicates, "order_item_id", "exported_at")
        .groupBy("order_item_id", *ITEM_FIELDS)
        .agg(F.max("exported_at").alias("exported_at"))
    )
    return (
        versions.groupBy("order_item_id")
        .agg(
            row_count.alias("version_count"),
            concat_matching_names(has_conflict, ITEM_FIELDS).alias("differing_fields"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .filter("version_count > 1")
    )


def _filter_groups(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Keep rows whose group satisfies an aggregate condition."""
    matching_keys = (
        df.groupBy(key).agg(condition.alias("is_met")).filter("is_met").select(key)
    )
    return df.join(
        broadcast_if_small(checkpoint_to_parquet(matching_keys)), key, "left_semi"
    )
