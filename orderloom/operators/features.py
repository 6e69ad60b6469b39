"""Add derived label and feature columns to items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.derived import CLEAN_LABELS, FEATURE_EXPRESSIONS
from orderloom.schema import ITEM_SCHEMA

_NULL_FIELD_EXPRS = {
    name: f"cast(NULL AS {sql_type})" for name, sql_type in ITEM_SCHEMA.items()
}


def with_labels(items: DataFrame) -> DataFrame:
    """Add the delay column and the risk and profit labels if they are not already present."""
    return _with_missing_columns(items, CLEAN_LABELS)


def with_features(items: DataFrame) -> DataFrame:
    """Add all missing label and feature columns. Spark prunes any that are unused."""
    return _with_missing_columns(with_labels(items), FEATURE_EXPRESSIONS)


def with_partial_features(items: DataFrame) -> DataFrame:
    """Add labels and features to partial rows (e.g. open items), with missing fields as null."""
    return with_features(_with_missing_columns(items, _NULL_FIELD_EXPRS))


def _with_missing_columns(
    items: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    existing = set(items.columns)
    missing = {
        name: F.expr(expr) for name, expr in expressions.items() if name not in existing
    }
    return items.withColumns(missing) if missing else items
