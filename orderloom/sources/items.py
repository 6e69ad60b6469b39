"""Read order items for reports, the dashboard and models from any supported storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.features import with_features, with_partial_features
from orderloom.schema import FEATURES_SCHEMA, ITEM_FIELDS, OUTCOME_FIELDS
from orderloom.sources.parquet import read_parquet
from orderloom.sources.stages import read_stage

_PRE_SHIPMENT_FIELDS = tuple(name for name in ITEM_FIELDS if name not in OUTCOME_FIELDS)


def read_items(
    spark: SparkSession, location: str, *, unmarked: bool = False
) -> DataFrame:
    """Read items with all features from an item store, a feature store or a feature folder.

    Cleaned rows have no id but are deduplicated, so a hash of their fields serves as a surrogate
    ``order_item_id`` for tie-breaking and sampling.
    """
    return _with_surrogate_id(
        read_stage(spark, location, FEATURES_SCHEMA, unmarked=unmarked), ITEM_FIELDS
    )


def read_training_items(
    spark: SparkSession, location: str, *, unmarked: bool = False
) -> DataFrame:
    """Like ``read_items``, but keep delivery outcomes from leaking into surrogate ids or splits."""
    stage_df = read_stage(spark, location, FEATURES_SCHEMA, unmarked=unmarked)
    return _with_surrogate_id(stage_df, _PRE_SHIPMENT_FIELDS)


def read_open_items(spark: SparkSession, location: str) -> DataFrame:
    """Read unshipped items from Parquet and add the features available before shipment."""
    required = ["order_item_id", *_PRE_SHIPMENT_FIELDS]
    return with_partial_features(read_parquet(spark, location, required=required))


def _with_surrogate_id(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    items_df = with_features(df)
    if "order_item_id" in items_df.columns:
        return items_df
    return items_df.withColumn("order_item_id", F.xxhash64(*key_columns))
