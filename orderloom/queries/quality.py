"""Data quality queries that audit the cleaning stage and profile the item store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import cleaning, profiling, quality
from orderloom.plans.cleaning import quarantine
from orderloom.queries import _inputs
from orderloom.runtime.workspace import new_folder
from orderloom.sources.tables import read_table


def duplicate_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Count the raw records removed by deduplication."""
    deduplicated = cleaning.distinct_items(_inputs.records(spark, tables))
    return deduplicated.agg(*quality.duplicate_counts())


def null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count nulls per field after deduplication and before incomplete items are dropped."""
    deduplicated = cleaning.distinct_items(_inputs.records(spark, tables))
    return deduplicated.agg(*quality.null_counts())


def unreadable_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw numeric and date strings that fail to parse and become null."""
    return quality.unreadable_values(_inputs.records(spark, tables))


def quarantine_rejected_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine records that cleaning would silently drop and return their rejection reasons."""
    quarantined = quarantine(
        _inputs.records(spark, tables), new_folder(spark, "quarantine")
    )
    return quarantined.select(
        "order_item_id", "exported_at", "missing_fields", "unreadable_fields"
    )


def merged_items_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find items with different IDs that deduplication merges, and the resulting lost sales."""
    return quality.find_merged_items(_inputs.records(spark, tables))


def conflicting_item_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Find items with multiple versions after deduplication because a later export changed them."""
    return quality.find_conflicting_versions(_inputs.records(spark, tables))


def profile_item_store(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the item store: row count, schema, and per-column null counts and value ranges."""
    return profiling.column_profile(read_table(spark, tables, "order_items"))


def spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find names that differ in case, whitespace or accents and so split report groups."""
    return profiling.spelling_variants(read_table(spark, tables, "order_items"))
