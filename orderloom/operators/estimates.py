"""Metrics that scale cheaply because they are computed from sketches, samples or counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.conditions import all_not_null
from orderloom.functions.sampling import DEFAULT_SEED, draw
from orderloom.operators import views as saved_views
from orderloom.operators.insights import ROUTE_KEYS
from orderloom.operators.summaries import Count, Mean, Money, OrZero, AggregationSpec
from orderloom.runtime.scaling import run_concurrently
from orderloom.runtime.workspace import create_small_df

# 2**14 registers give a standard error of 0.8% in 8 kB per sketch.
_SKETCH_PRECISION = 14
_DISTINCT_COUNT_METRICS = ("customers", "orders", "destinations")

SAMPLE_ONE_IN = 10
_SAMPLE_TOTALS = AggregationSpec(
    keys=[],
    figures={
        "sample_items": OrZero(Count()),
        "sample_sales": OrZero(Money("sales_per_customer")),
        "late_delivery_rate": OrZero(Mean("late_delivery_risk")),
    },
)


def build_monthly_hll_sketches(items: DataFrame) -> DataFrame:
    """Return monthly item counts and HyperLogLog sketches of customers, orders and destinations."""
    # The length prefix prevents collisions between pairs that concatenate to the same string.
    destination = F.concat(
        F.length("order_country"), F.lit(":"), "order_country", "order_city"
    )
    return items.groupBy("order_year", "order_month").agg(
        F.count("*").alias("items"),
        F.hll_sketch_agg("customer_id", _SKETCH_PRECISION).alias("customers"),
        F.hll_sketch_agg("order_id", _SKETCH_PRECISION).alias("orders"),
        F.hll_sketch_agg(destination, _SKETCH_PRECISION).alias("destinations"),
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers, orders and destinations per month, per year and overall."""
    agg_exprs = [
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_METRICS
        ),
    ]
    month_keys = ["order_year", "order_month"]
    period_totals = sketches.groupingSets(
        [month_keys, ["order_year"]], *month_keys
    ).agg(*agg_exprs)
    return period_totals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)


def approx_quantile_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 32,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return approximate boundaries that split each column into equal-frequency bins.

    A boundary's rank error is at most ``relative_error`` times the row count. Spark merges the
    per-task summaries with a tree aggregation, so no single task receives them all.
    """
    spark = df.sparkSession
    probabilities = [i / num_bins for i in range(1, num_bins)]
    row_count, quantiles = run_concurrently(
        spark,
        [
            df.count,
            lambda: df.approxQuantile(list(columns), probabilities, relative_error),
        ],
    )
    return create_small_df(
        spark,
        [
            (column, cut_number, row_count, value)
            for column, values in zip(columns, quantiles, strict=True)
            for cut_number, value in enumerate(values, start=1)
        ],
        "input_name string, cut_number int, items bigint, cut_value double",
    )


def frequent_routes(items: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of the items with a known route.

    Exact counts are affordable because route cardinality is bounded by the number of locations
    rather than items, and each task pre-aggregates before the shuffle.
    """
    routed_items = items.filter(all_not_null(ROUTE_KEYS))
    route_counts = routed_items.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("estimated_items")
    )
    total_items = route_counts.agg(F.sum("estimated_items")).scalar()
    return route_counts.withColumn("total_items", total_items).filter(
        F.col("estimated_items") * one_in >= F.col("total_items")
    )


def sample(
    items: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Deterministically sample items with probability ``1 / one_in``."""
    return items.filter(draw("order_item_id", "sample", seed) * one_in < 1)


def estimate_totals_from_sample(
    sample_df: DataFrame, views: DataFrame, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Estimate each view's headline metrics by scaling up a sample."""
    return saved_views.totals(sample_df, views, _SAMPLE_TOTALS).select(
        "view_id",
        "sample_items",
        (F.col("sample_items") * one_in).alias("estimated_orders"),
        (F.col("sample_sales") * one_in).alias("estimated_sales"),
        "late_delivery_rate",
    )
