"""Model-independent diagnostics for labels and input features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.models.encoding import unpivot_inputs
from orderloom.models.evaluation import rate_scores, score_counts
from orderloom.models.inputs import (
    AFTER_DELIVERY,
    CATEGORICAL_INPUTS,
    InputSet,
    select_training_examples,
    has_label,
)
from orderloom.operators.distributions import with_running_totals
from orderloom.runtime.workspace import checkpoint_to_parquet, create_small_df

# Numeric inputs available as fields on open items; the others are derived or seasonal.
DRIFT_NUMERIC_INPUTS = (
    "order_item_quantity",
    "order_item_total",
    "scheduled_shipping_days",
    "benefit_per_order",
    "sales_per_customer",
)

# Maps each confusion matrix cell to its (predicted, label) pair.
_CONFUSION_MATRIX_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (1, 0),
    "true_negatives": (0, 0),
    "false_negatives": (0, 1),
}


def training_exclusions(
    items_df: DataFrame, inputs: InputSet = AFTER_DELIVERY
) -> DataFrame:
    """Return counts and late rates of training-eligible and excluded items per shipping mode."""
    flagged_df = items_df.withColumn(
        "is_eligible", F.coalesce(inputs.is_example, F.lit(False))
    )
    is_eligible = F.col("is_eligible")
    is_same_day = F.col("scheduled_shipping_days").eqNullSafe(0)
    is_late = F.col("late_delivery_risk").eqNullSafe(1).cast("int")
    return flagged_df.groupBy("shipping_mode").agg(
        F.count("*").alias("items"),
        F.count_if(is_eligible).alias("eligible_items"),
        F.count_if(~is_eligible & is_same_day).alias("zero_schedule_items"),
        F.count_if(~is_eligible & ~is_same_day).alias("other_excluded_items"),
        F.avg(F.when(is_eligible, is_late)).alias("eligible_late_rate"),
        F.avg(F.when(~is_eligible, is_late)).alias("excluded_late_rate"),
    )


def delay_rule_accuracy(items_df: DataFrame) -> DataFrame:
    """Evaluate the rule ``shipping_delay > 0`` against the label, per status and overall."""
    prediction = (F.col("shipping_delay") > 0).cast("int")
    label = F.col("late_delivery_risk")
    confusion_counts = [
        F.count_if((prediction == predicted) & (label == actual)).alias(name)
        for name, (predicted, actual) in _CONFUSION_MATRIX_CELLS.items()
    ]
    valid_df = items_df.filter(has_label() & F.isnotnull("shipping_delay"))
    by_status_df = valid_df.groupBy("delivery_status").agg(*confusion_counts)
    overall_df = by_status_df.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in _CONFUSION_MATRIX_CELLS
        )
    )

    n_correct = F.col("true_positives") + F.col("true_negatives")
    n_incorrect = F.col("false_positives") + F.col("false_negatives")
    return (
        by_status_df.select(F.lit(False).alias("is_total"), "*")
        .unionByName(
            overall_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("accuracy", F.try_divide(n_correct, n_correct + n_incorrect))
    )


def input_auc(items_df: DataFrame, inputs: InputSet = AFTER_DELIVERY) -> DataFrame:
    """Compute each numeric input's univariate ROC AUC. Values near 0 or 1 signal label leakage."""
    unpivoted_df = unpivot_inputs(
        select_training_examples(items_df, inputs), inputs.numeric, "label"
    )
    metrics_df = rate_scores(
        score_counts(unpivoted_df, "input_name", score="input_value"), ["input_name"]
    )
    return _fill_missing_inputs(
        metrics_df, inputs.numeric, ["late_items", "other_items"], "area_under_roc"
    )


def input_drift(
    history_df: DataFrame,
    open_items_df: DataFrame,
    categorical_cols: Sequence[str] = CATEGORICAL_INPUTS,
    numeric_cols: Sequence[str] = DRIFT_NUMERIC_INPUTS,
) -> DataFrame:
    """Compute the exact distribution drift of each input, from 0 (no drift) to 1.

    Uses total variation distance for categorical inputs and Kolmogorov-Smirnov distance for
    numeric inputs.
    """
    totals = [F.sum("old").alias("history_values"), F.sum("new").alias("open_values")]

    histograms_df = _histograms(
        history_df, open_items_df, categorical_cols, numeric_cols
    )
    categorical_df = histograms_df.filter("text IS NOT NULL")
    abs_diff = F.abs(
        F.try_divide("old", "history_values") - F.try_divide("new", "open_values")
    )
    tv_distance = F.sum(abs_diff) / 2
    categorical_drift_df = (
        categorical_df.join(
            categorical_df.groupBy("input_name").agg(*totals), "input_name"
        )
        .groupBy("input_name", "history_values", "open_values")
        .agg(F.when(tv_distance > 1, 1.0).otherwise(tv_distance).alias("distance"))
    )

    numeric_df = histograms_df.filter("number IS NOT NULL")
    abs_diff = F.abs(
        F.try_divide("old_so_far", "old_in_all")
        - F.try_divide("new_so_far", "new_in_all")
    )
    numeric_drift_df = (
        with_running_totals(numeric_df, ["input_name"], "number", ["old", "new"])
        .groupBy("input_name")
        .agg(*totals, F.max(abs_diff).alias("distance"))
    )
    return _fill_missing_inputs(
        categorical_drift_df.unionByName(numeric_drift_df),
        [*categorical_cols, *numeric_cols],
        ["history_values", "open_values"],
        "distance",
    )


def _histograms(
    history_df: DataFrame,
    open_items_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Count historical (``old``) and open (``new``) items per input value, in one scan of each."""
    text_structs = (
        F.struct(F.lit(name), name, F.lit(None)) for name in categorical_cols
    )
    number_structs = (F.struct(F.lit(name), F.lit(None), name) for name in numeric_cols)
    schema = "struct<input_name: string, text: string, number: double>"
    unpivoted = F.inline(
        F.array(*(value.cast(schema) for value in (*text_structs, *number_structs)))
    )
    return checkpoint_to_parquet(
        history_df.select(unpivoted, F.lit(False).alias("is_new"))
        .union(open_items_df.select(unpivoted, F.lit(True)))
        .groupBy("input_name", "text", "number")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )


def _fill_missing_inputs(
    metrics_df: DataFrame,
    input_names: Sequence[str],
    count_cols: Sequence[str],
    metric_col: str,
) -> DataFrame:
    """Add a row with zero counts and a null metric for each input that has no values."""
    inputs_df = create_small_df(
        metrics_df.sparkSession, zip(input_names), "input_name string"
    )
    joined_df = inputs_df.join(metrics_df, "input_name", "left").select(
        "input_name", *count_cols, metric_col
    )
    return joined_df.fillna(0, list(count_cols))
