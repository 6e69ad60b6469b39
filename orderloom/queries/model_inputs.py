"""Queries on the classifier's input features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import diagnostics, encoding
from orderloom.models.inputs import (
    AFTER_DELIVERY,
    NUMERIC_INPUTS,
    select_training_examples,
    with_split,
)
from orderloom.operators.estimates import approx_quantile_boundaries
from orderloom.queries import _inputs
from orderloom.runtime.scaling import ensure_parallelism


def training_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the label and sixteen input features for every item with none of them missing."""
    return select_training_examples(_inputs.items(spark, tables))


def training_exclusions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and late rate of items excluded from training, per shipping mode."""
    return diagnostics.training_exclusions(_inputs.items(spark, tables))


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assign eligible items to a deterministic 80/20 train/test split."""
    eligible = _inputs.items(spark, tables).filter(AFTER_DELIVERY.is_example)
    return with_split(eligible.select("order_item_id", "late_delivery_risk"))


def category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the values of each categorical feature by descending frequency."""
    return encoding.vocabulary(training_rows(spark, tables))


def encode_open_items(spark: SparkSession, tables: str) -> DataFrame:
    """One-hot encode open items using the vocabulary fitted on historical data."""
    vocabulary = category_index(spark, tables)
    return encoding.one_hot_listing(_inputs.open_items(spark, tables), vocabulary)


def feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the nonzero entries of each item's feature vector."""
    return encoding.vector_listing(training_rows(spark, tables))


def delay_rule_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the rule 'late if actual days > scheduled days' as a baseline and label check."""
    return diagnostics.delay_rule_accuracy(_inputs.items(spark, tables))


def input_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature to detect label leakage."""
    return diagnostics.input_auc(_inputs.items(spark, tables))


def input_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure feature drift between historical and open items."""
    return diagnostics.input_drift(
        _inputs.items(spark, tables), _inputs.open_items(spark, tables)
    )


def approx_input_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate quantile boundaries that split each numeric feature into 32 bins."""
    return approx_quantile_boundaries(
        select_training_examples(ensure_parallelism(_inputs.items(spark, tables))),
        NUMERIC_INPUTS,
    )
