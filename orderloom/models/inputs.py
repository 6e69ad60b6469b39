"""Model feature sets, training example selection, and train/test and cross-validation splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import all_not_null
from orderloom.functions.sampling import DEFAULT_SEED, draw

TEST_FRACTION = 0.2

# The classifier's inputs, in feature vector order.
NUMERIC_INPUTS = (
    "order_item_quantity",
    "order_item_total",
    "real_shipping_days",
    "scheduled_shipping_days",
    "benefit_per_order",
    "sales_per_customer",
    "shipping_delay",
    "profit_margin",
    "shipping_efficiency",
    "order_month",
    "order_quarter",
)
CATEGORICAL_INPUTS = (
    "category_name",
    "customer_segment",
    "order_country",
    "shipping_mode",
    "payment_type",
)

POST_DELIVERY_INPUTS = ("real_shipping_days", "shipping_delay", "shipping_efficiency")


@dataclass(frozen=True)
class InputSet:
    """A named set of model input columns."""

    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = CATEGORICAL_INPUTS

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def is_scorable(self) -> Column:
        """Whether all input columns are non-null."""
        return all_not_null(self.columns)

    @property
    def is_example(self) -> Column:
        """Whether the item has a valid label and all input columns are non-null."""
        return has_label() & self.is_scorable


# Includes actual shipping days, which leak the label, so this set is for auditing past deliveries.
# Items with zero scheduled days have a null shipping efficiency and are excluded.
AFTER_DELIVERY = InputSet("after-delivery", NUMERIC_INPUTS)

# Inputs available at order time, suitable for forecasting.
PRE_SHIPMENT = InputSet(
    "pre-shipment",
    tuple(name for name in NUMERIC_INPUTS if name not in POST_DELIVERY_INPUTS),
)

INPUT_SETS = {inputs.name: inputs for inputs in (AFTER_DELIVERY, PRE_SHIPMENT)}


def has_label() -> Column:
    """Check that the late delivery label is 0 or 1; other values are export errors."""
    return F.col("late_delivery_risk").isin(0, 1)


def select_training_examples(
    items: DataFrame, inputs: InputSet = AFTER_DELIVERY, *passthrough_cols: str
) -> DataFrame:
    """Select the id, ``label``, inputs and passthrough columns of items usable for training."""
    label = F.col("late_delivery_risk").cast("double").alias("label")
    return items.filter(inputs.is_example).select(
        "order_item_id", label, *inputs.columns, *passthrough_cols
    )


def with_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_test``. The split is deterministic by item id, so it is stable across runs."""
    return df.withColumn(
        "is_test", draw("order_item_id", "split", seed) < test_fraction
    )


def with_fold(df: DataFrame, num_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigned deterministically by item id."""
    return df.withColumn(
        "fold", (draw("order_item_id", "fold", seed) * num_folds).cast("int")
    )
