"""Sales, route and customer analyses beyond the standard reports. All take items with features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import from_cents, to_cents
from orderloom.operators.summaries import Count, Mean, Money, Sum, AggregationSpec

ROUTE_KEYS = ("customer_country", "customer_city", "order_country", "order_city")

_SEGMENTS = AggregationSpec(
    keys=["customer_segment", "order_value_segment", "profit_category"],
    figures={
        "total_orders": Count(),
        "loss_orders": Sum("is_loss_order"),
        "total_sales": Money("sales_per_customer"),
        "total_benefit": Money("benefit_per_order"),
        "avg_profit_margin": Mean("profit_margin"),
    },
)
_ROUTES = AggregationSpec(
    keys=ROUTE_KEYS,
    figures={
        "total_orders": Count(),
        "total_order_value": Money("order_item_total"),
        "avg_shipping_delay": Mean("shipping_delay"),
        "late_delivery_rate": Mean("late_delivery_risk"),
    },
)
_TOP_CATEGORIES = AggregationSpec(
    keys=["category_name"],
    figures={"orders": Count(), "sales": Money("sales_per_customer")},
    ranked_by="sales",
    top=10,
)


def segment_profitability(items: DataFrame) -> DataFrame:
    """Aggregate profit and losses by customer segment, order value segment and profit category."""
    return _SEGMENTS.of(items)


def route_performance(items: DataFrame) -> DataFrame:
    """Compute each route's delay and late rate, along with its destination country's late rate."""
    country_window = Window.partitionBy("order_country")
    late_count, non_null_count = (
        F.sum(name).over(country_window)
        for name in Mean("late_delivery_risk").tallies()
    )
    country_rate = F.try_divide(late_count, non_null_count).alias("country_late_rate")
    return _ROUTES.tally(items).select(*_ROUTES.keys, *_ROUTES.values(), country_rate)


def top_categories_by_country(items: DataFrame) -> DataFrame:
    """Return the top-selling categories and their sales share per destination country and year."""
    market_keys = ("order_country", "order_year")
    market_cents = F.sum("sales_per_customer_cents").over(
        Window.partitionBy(*market_keys)
    )
    metrics_df = _TOP_CATEGORIES.tally(items, *market_keys).select(
        *market_keys,
        "category_name",
        *_TOP_CATEGORIES.values(),
        from_cents(market_cents).alias("market_sales"),
    )
    return _TOP_CATEGORIES.rank(metrics_df, *market_keys).select(
        *market_keys,
        "place",
        "category_name",
        "orders",
        "sales",
        F.try_divide("sales", "market_sales").alias("sales_share"),
    )


def monthly_sales_growth(items: DataFrame) -> DataFrame:
    """Compute monthly sales, year-to-date sales and year-over-year growth for each category."""
    keys = ("category_name", "order_year", "order_month")
    monthly_sales = items.groupBy(*keys).agg(
        F.sum(to_cents("sales_per_customer")).alias("cents")
    )
    ytd_window = Window.partitionBy("category_name", "order_year").orderBy(
        "order_month"
    )
    same_month_window = Window.partitionBy("category_name", "order_month").orderBy(
        "order_year"
    )
    prior_year_window = same_month_window.rangeBetween(-1, -1)

    # Repartition by category so both windows share one shuffle.
    comparison_df = monthly_sales.repartition("category_name").select(
        *keys,
        from_cents(F.col("cents")).alias("sales"),
        from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date_sales"),
        from_cents(F.sum("cents").over(prior_year_window)).alias("previous_year_sales"),
    )
    sales = F.col("sales")
    prior_sales = F.col("previous_year_sales")
    return comparison_df.withColumn(
        "growth", F.when(prior_sales > 0, (sales - prior_sales) / prior_sales)
    )


def customer_order_summary(items: DataFrame) -> DataFrame:
    """Aggregate items to orders, then orders to customers.

    Large customers do not cause skew: the first aggregation distributes their items by order, and
    the second pre-aggregates within each task before the shuffle.
    """
    orders = items.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("items"),
        F.bool_or(F.col("late_delivery_risk") == 1).alias("is_late"),
        F.sum(to_cents("sales_per_customer")).alias("sales_cents"),
        F.sum(to_cents("benefit_per_order")).alias("benefit_cents"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return orders.groupBy("customer_id").agg(
        F.sum("items").alias("items"),
        F.count("order_id").alias("orders"),
        F.count_if(F.col("is_late") & F.isnotnull("order_id")).alias("late_orders"),
        from_cents(F.sum("sales_cents")).alias("total_sales"),
        from_cents(F.sum("benefit_cents")).alias("total_benefit"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
    )
