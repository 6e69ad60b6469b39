"""Data profiling for typed tables: column statistics and inconsistent spellings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, TimestampNTZType

from orderloom.schema import ITEM_SCHEMA

TEXT_FIELDS = tuple(
    name for name, sql_type in ITEM_SCHEMA.items() if sql_type == "string"
)

# Metric name -> (applicable column type, aggregate function, result type).
_COLUMN_METRICS = {
    "empty_count": (StringType, lambda text: F.count_if(text == ""), "bigint"),
    "max_length": (StringType, lambda text: F.max(F.length(text)), "int"),
    "min_number": (NumericType, F.min, "double"),
    "max_number": (NumericType, F.max, "double"),
    "earliest": (TimestampNTZType, F.min, "timestamp_ntz"),
    "latest": (TimestampNTZType, F.max, "timestamp_ntz"),
}

# Matches what a wrong encoding turns into U+FFFD: letters with combining marks, or any non-ASCII.
_NON_ASCII_PATTERN = r"\p{L}\p{M}++|\P{ASCII}"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count and value range, using a single scan."""
    column_stats = [
        _column_stats_struct(df[index], field, index + 1)
        for index, field in enumerate(df.schema)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def spelling_variants(
    items: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Find spelling variants that split report groups, each paired with its most common spelling.

    Values match if they differ only in case, whitespace and accents. A value corrupted by a wrong
    encoding is matched to the most frequent intact spelling it could have come from.
    """
    values = items.unpivot([], list(fields), "field_name", "spelling").filter(
        "spelling IS NOT NULL"
    )
    spelling_counts = values.groupBy("field_name", "spelling").agg(
        F.count("*").alias("items")
    )
    stripped = F.regexp_replace("spelling", r"[\s\p{Z}]++", "")
    is_corrupted = F.col("spelling").contains(_REPLACEMENT_CHAR)
    preference_order = [is_corrupted, F.desc("items"), "spelling"]

    masked_key = F.lower(
        F.regexp_replace(stripped, _NON_ASCII_PATTERN, _REPLACEMENT_CHAR)
    )
    best_match = F.first(stripped).over(
        Window.partitionBy("field_name", masked_key).orderBy(*preference_order)
    )
    normalized_name = F.collate(
        F.when(is_corrupted, best_match).otherwise(stripped), "UNICODE_CI_AI"
    )
    name_window = Window.partitionBy("field_name", "name").orderBy(*preference_order)
    canonical_cols = [
        F.first(column).over(name_window).alias(f"usual_{column}")
        for column in ("spelling", "items")
    ]
    comparison_df = spelling_counts.withColumn("name", normalized_name).select(
        *spelling_counts.columns, *canonical_cols
    )
    return comparison_df.filter("spelling <> usual_spelling")


def _column_stats_struct(column: Column, field: StructField, position: int) -> Column:
    metrics = []
    for name, (input_type, agg_func, sql_type) in _COLUMN_METRICS.items():
        value = (
            agg_func(column) if isinstance(field.dataType, input_type) else F.lit(None)
        )
        metrics.append(value.cast(sql_type).alias(name))
    return F.struct(
        F.lit(position).alias("column_position"),
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.count_if(column.isNull()).alias("null_count"),
        *metrics,
    )
