"""Cast, deduplicate and validate export records.

Exports have no reliable key, so two records are duplicates if all their item fields match after
casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import all_not_null
from orderloom.functions.export_fields import read_field
from orderloom.operators.features import with_labels
from orderloom.runtime.scaling import with_optimization_barrier
from orderloom.schema import CRITICAL_FIELDS, ITEM_FIELDS


def is_complete() -> Column:
    """Check that all critical fields of a typed item are non-null."""
    return all_not_null(CRITICAL_FIELDS)


def is_accepted() -> Column:
    """Check that all critical fields of a raw string record parse to non-null values."""
    return all_not_null(map(read_field, CRITICAL_FIELDS))


def cast_item_fields(
    records: DataFrame, *passthrough_cols: str, fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Select the item fields cast to their types, followed by the passthrough columns."""
    return records.select(
        *(read_field(name).alias(name) for name in fields), *passthrough_cols
    )


def complete_items(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast the item fields and keep the records that have all critical fields."""
    return with_optimization_barrier(
        cast_item_fields(records, *passthrough_cols)
    ).filter(is_complete())


def distinct_items(records: DataFrame) -> DataFrame:
    """Cast and deduplicate records, including incomplete ones, counting occurrences in ``copies``.

    Map-side partial aggregation combines duplicates before the shuffle, so heavily duplicated
    records do not cause skew.
    """
    return (
        cast_item_fields(records)
        .groupBy(*ITEM_FIELDS)
        .agg(F.count("*").alias("copies"))
    )


def clean(deduplicated: DataFrame) -> DataFrame:
    """Build the clean table from deduplicated, typed items: drop incomplete rows and add labels."""
    return with_labels(deduplicated.filter(is_complete()).select(*ITEM_FIELDS))


def to_observations(records: DataFrame) -> DataFrame:
    """Convert each complete record to a single observation of its item at the export time."""
    return complete_items(records, "exported_at").select(
        *ITEM_FIELDS,
        F.lit(1).cast("bigint").alias("copies"),
        F.col("exported_at").alias("first_exported_at"),
        F.col("exported_at").alias("last_exported_at"),
    )


def merge_sightings(observations: DataFrame) -> DataFrame:
    """Aggregate observations into each item's export count and first and last export times."""
    return observations.groupBy(*ITEM_FIELDS).agg(
        F.sum("copies").alias("copies"),
        F.min("first_exported_at").alias("first_exported_at"),
        F.max("last_exported_at").alias("last_exported_at"),
    )
