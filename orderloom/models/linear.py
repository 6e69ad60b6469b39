"""Interpretable, L2-regularised linear models on one-hot inputs, fitted with ``pyspark.ml``.

A *level* is a value of a categorical input. Its coefficient is obtained by scoring a row with only
that value set, so levels stay in a DataFrame regardless of cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import TrainingError
from orderloom.functions.conditions import all_not_null
from orderloom.models.encoding import Encoder, unpivot_inputs
from orderloom.models.inputs import InputSet, select_training_examples
from orderloom.runtime.workspace import (
    checkpoint_to_parquet,
    new_folder,
    create_small_df,
)

LOGISTIC_INPUTS = InputSet(
    "logistic",
    (
        "order_item_quantity",
        "order_item_total",
        "scheduled_shipping_days",
        "benefit_per_order",
    ),
)
DELAY_FACTORS = ("shipping_mode", "category_name", "order_country", "order_city")

# Rare levels barely affect the loss, so the tolerance must be much tighter than the default 1e-6.
_SOLVER_PARAMS = {"tol": 1e-13, "maxIter": 10_000}


def odds_ratios(
    items: DataFrame, inputs: InputSet = LOGISTIC_INPUTS, penalty: float = 0.005
) -> DataFrame:
    """Compute late delivery odds ratios for each level and each standardised numeric input.

    The fit minimises mean log loss plus ``penalty`` times the sum of squared coefficients; the
    intercept is not regularised. The result is empty unless both classes are present.
    """
    spark = items.sparkSession
    schema = "input_name string, input_value string, items bigint, odds_ratio double"
    train_df = select_training_examples(items, inputs)
    stats = train_df.agg(
        F.count("*").alias("item_count"),
        F.avg("label").alias("late_rate"),
        *(_mean_and_stddev(name).alias(name) for name in inputs.numeric),
    ).first()
    if stats.late_rate in (None, 0, 1):
        return create_small_df(spark, [], schema)

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    scaled = train_df.withColumns({name: standardise(name) for name in inputs.numeric})
    levels = _aggregate_levels(
        train_df.withColumn("items", F.lit(1)), inputs.categorical, "items"
    )
    levels = levels.withColumns(dict.fromkeys(inputs.numeric, F.lit(0.0)))
    encoder = Encoder.fit(levels, inputs, spare_slots=False)
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, **_SOLVER_PARAMS
    )
    model = _fit_model(estimator, encoder.transform(scaled))

    coefficient = vector_to_array(F.col("rawPrediction"))[1] - model.intercept
    scored = model.transform(encoder.transform(levels))
    terms = zip(
        ("intercept", *inputs.numeric), (model.intercept, *model.coefficients.toArray())
    )
    numeric_rows = [
        (name, None, stats.item_count, float(value)) for name, value in terms
    ]
    level_coefficients = scored.select(
        "input_name", "input_value", "items", coefficient
    )
    coefficients = create_small_df(spark, numeric_rows, schema).union(
        level_coefficients
    )
    return coefficients.withColumn("odds_ratio", F.exp("odds_ratio"))


def delay_effects(
    items: DataFrame, factors: Sequence[str] = DELAY_FACTORS, penalty: float = 0.001
) -> DataFrame:
    """Estimate each level's effect on shipping delay in days, controlling for the other factors.

    An item's delay is modelled as the overall mean plus one effect per factor. The fit minimises
    mean squared error plus ``penalty`` times the sum of squared effects (ridge regression).

    Items with identical factor values are aggregated into one weighted row. The penalty is applied
    by adding one pseudo-observation with a zero label per level. The objective is the same, but
    Spark's feature scaling then balances rare and common levels, so the fit converges in far fewer
    iterations.
    """
    grouped = items.filter(all_not_null(["shipping_delay", *factors])).groupBy(*factors)
    group_totals = checkpoint_to_parquet(
        grouped.agg(F.count("*").alias("items"), F.sum("shipping_delay").alias("days"))
    )
    levels = _aggregate_levels(group_totals, factors, "items", "days")
    mean = F.col("days") / F.col("items")
    columns = ["factor_name", "factor_value", "items", "avg_delay", "effect_days"]
    overall_stats = group_totals.agg(
        F.sum("items"), F.sum("days"), F.min(mean) < F.max(mean)
    )
    item_count, total_delay, has_variance = overall_stats.first()
    if not has_variance:
        return levels.select(
            "input_name", "input_value", "items", mean, F.lit(0.0)
        ).toDF(*columns)

    observed_rows = group_totals.select(
        *factors, mean - total_delay / item_count, "items"
    )
    penalty_rows = levels.select(*factors, F.lit(0.0), F.lit(penalty * item_count))
    train_df = observed_rows.union(penalty_rows).toDF(*factors, "label", "weight")
    encoder = Encoder.fit(
        levels, InputSet("delay", (), tuple(factors)), spare_slots=False
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="l-bfgs", **_SOLVER_PARAMS
    )
    scored = _fit_model(estimator, encoder.transform(train_df)).transform(
        encoder.transform(levels)
    )
    return scored.select("input_name", "input_value", "items", mean, "prediction").toDF(
        *columns
    )


def _fit_model(estimator: LogisticRegression | LinearRegression, train_df: DataFrame):
    """Fit to convergence, then save and reload to drop the session-bound training summary."""
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise TrainingError(
            f"The linear model did not settle in {estimator.getMaxIter()} passes."
        )
    model_path = new_folder(train_df.sparkSession, "linear-model")
    model.save(model_path)
    return type(model).load(model_path)


def _mean_and_stddev(name: str) -> Column:
    """Return a struct of the mean and population standard deviation (null if constant)."""
    return F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))


def _aggregate_levels(
    df: DataFrame, factors: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Sum ``sum_cols`` per level. Each row sets its own factor column and leaves the rest null."""
    grouped = unpivot_inputs(df, factors, *sum_cols).groupBy(
        "input_name", "input_value"
    )
    levels = checkpoint_to_parquet(
        grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    factor_cols = {
        name: F.when(F.col("input_name") == name, F.col("input_value"))
        for name in factors
    }
    return levels.withColumns(factor_cols)
