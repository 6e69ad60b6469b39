"""Delivery service-level metrics and the impact of late deliveries.

All operators take items with features. A *lane* is a (shipping mode, destination country) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import from_cents, to_cents

LANE_KEYS = ("shipping_mode", "order_country")

_MIN_EXPECTED_ITEMS = 5


def quarterly_delivery_performance(items: DataFrame) -> DataFrame:
    """Compute punctuality, efficiency and exact delay percentiles per quarter and shipping mode."""
    keys = ("order_year", "order_quarter", "shipping_mode")
    histogram = _histogram(
        items,
        keys,
        "shipping_delay",
        F.count_if(F.col("delivery_performance") == "On or Ahead").alias("punctual"),
        F.count_if(F.col("high_risk_delivery") == "Yes").alias("high_risk"),
        F.sum("shipping_efficiency").alias("efficiency_sum"),
        F.count("shipping_efficiency").alias("efficiency_count"),
    )
    return histogram.groupBy(*keys).agg(
        F.sum("punctual").alias("on_or_ahead_orders"),
        (F.sum("items") - F.sum("punctual")).alias("delayed_orders"),
        F.sum("high_risk").alias("high_risk_orders"),
        _ratio_of_sums("efficiency_sum", "efficiency_count").alias(
            "avg_shipping_efficiency"
        ),
        _percentile(50).alias("median_delay"),
        _percentile(95).alias("p95_delay"),
    )


def recommended_days(items: DataFrame, percentile: int = 90) -> DataFrame:
    """Return each lane's average scheduled days, on-time rate and recommended shipping days.

    The recommendation is the given ``percentile`` of the lane's actual shipping days. It is flagged
    ``is_reliable`` if there are enough non-null durations for one to fall above that percentile.
    """
    histogram = _histogram(
        items,
        LANE_KEYS,
        "real_shipping_days",
        F.sum("scheduled_shipping_days").alias("promised_sum"),
        F.count("scheduled_shipping_days").alias("promised_count"),
        F.count_if(F.col("shipping_delay") <= 0).alias("kept"),
        F.count("shipping_delay").alias("measured"),
    )
    return histogram.groupBy(*LANE_KEYS).agg(
        F.sum("items").alias("items"),
        _ratio_of_sums("promised_sum", "promised_count").alias("avg_scheduled_days"),
        _ratio_of_sums("kept", "measured").alias("kept_rate"),
        _percentile(50).alias("median_days"),
        _percentile(percentile).alias("recommended_days"),
        (F.sum("timed") * (100 - percentile) >= 100).alias("is_reliable"),
    )


def late_rate_alerts(
    items: DataFrame, baseline_weeks: int = 12, min_z_score: float = 3.0
) -> DataFrame:
    """Compare each lane's weekly late rate to a trailing baseline and flag significant increases.

    ``z_score`` comes from a pooled two-proportion z-test, so low-volume lanes need a larger rise.
    The test requires expected counts of at least five late and five other items in both the week
    and the baseline; smaller weeks are listed but raise no alert. Weeks start on Monday.
    """
    week_start = F.trunc(F.to_date("order_date"), "week").alias("week_start")
    weekly_counts = items.groupBy(*LANE_KEYS, week_start).agg(
        F.count("*").alias("items"), F.count_if(_is_late()).alias("late")
    )
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy(F.unix_date("week_start"))
    baseline_window = lane_window.rangeBetween(-7 * baseline_weeks, -1)
    comparison_df = weekly_counts.select(
        "*",
        F.coalesce(F.sum("items").over(baseline_window), F.lit(0)).alias(
            "baseline_items"
        ),
        F.sum("late").over(baseline_window).alias("baseline_late"),
    )

    item_count = F.col("items")
    baseline_count = F.col("baseline_items")
    late_rate = F.col("late") / item_count
    baseline_rate = F.try_divide("baseline_late", baseline_count)
    pooled_rate = (F.col("late") + F.col("baseline_late")) / (
        item_count + baseline_count
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / item_count + F.try_divide(F.lit(1), baseline_count))
    )
    z_score = F.try_divide(late_rate - baseline_rate, F.sqrt(variance))
    total_late = F.col("late") + F.col("baseline_late")
    total_items = item_count + baseline_count
    minority_count = F.least(total_late, total_items - total_late).cast("double")
    is_testable = (
        F.least(item_count, baseline_count) * minority_count
        >= _MIN_EXPECTED_ITEMS * total_items
    )
    return comparison_df.select(
        *LANE_KEYS,
        "week_start",
        "items",
        late_rate.alias("late_rate"),
        "baseline_items",
        baseline_rate.alias("baseline_rate"),
        z_score.alias("z_score"),
        F.coalesce(is_testable & (z_score >= min_z_score), F.lit(False)).alias(
            "is_alert"
        ),
    )


def order_fulfilment(items: DataFrame) -> DataFrame:
    """Compute the share of orders with no late items, per quarter and order size.

    One late item makes the whole order late, so this is lower than the item-level on-time rate.
    An order belongs to the quarter of its first item; an item with no order ID is its own order.
    """
    fallback_key = F.when(F.isnull("order_id"), F.col("order_item_id"))
    orders = items.groupBy("order_id", fallback_key).agg(
        F.min("order_date").alias("placed_at"),
        F.count("*").alias("items"),
        F.count_if(_is_late()).alias("late"),
        F.sum(to_cents("sales_per_customer")).alias("cents"),
    )
    item_count = F.col("items")
    late_count = F.col("late")
    order_size = (
        F.when(item_count == 1, "1 item")
        .when(item_count <= 5, "2-5 items")
        .otherwise("6+ items")
    )
    return orders.groupBy(
        F.year("placed_at").alias("order_year"),
        F.quarter("placed_at").alias("order_quarter"),
        order_size.alias("order_size"),
    ).agg(
        F.count("*").alias("orders"),
        F.sum(item_count).alias("items"),
        F.avg((late_count == 0).cast("int")).alias("on_time_order_rate"),
        _ratio_of_sums(item_count - late_count, item_count).alias("on_time_item_rate"),
        from_cents(F.sum(F.when(late_count > 0, F.col("cents")).otherwise(0))).alias(
            "late_order_sales"
        ),
    )


def repeat_orders(items: DataFrame, within_days: int = 90) -> DataFrame:
    """Compute yearly repeat purchase rates after purchases with and without a late item.

    A purchase is everything a known customer orders on one day, which limits each window partition
    to one row per day. Purchases whose follow-up period has not yet elapsed are ``pending``.
    """
    customer_items = items.filter("customer_id IS NOT NULL").withColumn(
        "day", F.to_date("order_date")
    )
    purchases = customer_items.groupBy("customer_id", "day").agg(
        F.bool_or(_is_late()).alias("was_late")
    )
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    outcomes = purchases.withColumn(
        "last_day", customer_items.agg(F.max("day")).scalar()
    ).select(
        F.year("day").alias("order_year"),
        "was_late",
        (F.datediff("last_day", "day") < within_days).alias("is_pending"),
        F.when(F.datediff(next_purchase_day, "day") <= within_days, 1)
        .otherwise(0)
        .alias("repeats"),
    )
    return outcomes.groupBy("order_year", "was_late").agg(
        F.count("*").alias("purchases"),
        F.count_if("is_pending").alias("pending"),
        F.avg(F.when(~F.col("is_pending"), F.col("repeats"))).alias("repeat_rate"),
    )


def _is_late() -> Column:
    return F.col("late_delivery_risk") == 1


def _ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(F.sum(numerator), F.sum(denominator))


def _histogram(
    items: DataFrame, keys: Sequence[str], days_col: str, *agg_exprs: Column
) -> DataFrame:
    """Build a per-group histogram of ``days_col``, with cumulative counts for ``_percentile``.

    Day values are integers, so the histogram is small and the items themselves are never sorted.
    """
    bin_counts = items.groupBy(*keys, F.col(days_col).alias("days")).agg(
        F.count("*").alias("items"), F.count(days_col).alias("timed"), *agg_exprs
    )
    group_window = Window.partitionBy(*keys)
    return bin_counts.select(
        "*",
        F.sum("timed").over(group_window.orderBy("days")).alias("timed_so_far"),
        F.sum("timed").over(group_window).alias("timed_in_all"),
    )


def _percentile(percentile: int) -> Column:
    """Return the nearest-rank percentile of the non-null day values in a group's histogram."""
    meets_threshold = 100 * F.col("timed_so_far") >= percentile * F.col("timed_in_all")
    return F.min(F.when(meets_threshold, F.col("days")))
