"""Dashboard filters and panels for a single filter selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.summaries import (
    Count,
    Mean,
    Money,
    OrZero,
    AggregationSpec,
    compute_partial_aggregates,
)
from orderloom.runtime.workspace import checkpoint_to_parquet

# Maps each dashboard filter to the column it filters on.
FILTERS = {
    "countries": "order_country",
    "categories": "category_name",
    "years": "order_year",
}

ORDERS = Count()
SALES = Money("sales_per_customer")
LATE_RATE = Mean("late_delivery_risk", 4)
DELAY = Mean("shipping_delay", 2)
MARGIN = Mean("profit_margin", 4)

TOTALS = AggregationSpec(
    keys=[],
    figures={
        "total_orders": OrZero(ORDERS),
        "total_sales": OrZero(SALES),
        "late_delivery_rate": OrZero(LATE_RATE),
        "avg_shipping_delay": OrZero(DELAY),
        "avg_profit_margin": OrZero(MARGIN),
    },
)
CATEGORY_SALES = AggregationSpec(
    ["category_name"], {"sales": SALES}, ranked_by="sales", top=10
)
DELIVERY_STATUS = AggregationSpec(
    ["delivery_status"], {"orders": ORDERS}, ranked_by="orders"
)
COUNTRY_PERFORMANCE = AggregationSpec(
    ["order_country"],
    {"orders": ORDERS, "sales": SALES, "late_delivery_rate": LATE_RATE},
    ranked_by="orders",
    top=12,
)
MONTHLY_TREND = AggregationSpec(
    ["order_year", "order_month"], {"orders": ORDERS, "sales": SALES}
)
RISK_BY_MODE = AggregationSpec(
    ["shipping_mode"],
    {"orders": ORDERS, "late_delivery_rate": LATE_RATE, "avg_delay": DELAY},
    ranked_by="late_delivery_rate",
)

GROUPED_PANELS = {
    "category_sales": CATEGORY_SALES,
    "delivery_status": DELIVERY_STATUS,
    "country_performance": COUNTRY_PERFORMANCE,
    "monthly_sales": MONTHLY_TREND,
    "risk_by_mode": RISK_BY_MODE,
}

TOP_ORDERS = 25
TOP_ORDER_COLUMNS = (
    "order_date",
    "category_name",
    "order_country",
    "shipping_mode",
    "delivery_status",
    "sales_per_customer",
    "shipping_delay",
    "profit_margin",
)

_CUBE = AggregationSpec(
    keys=list(FILTERS.values()),
    figures={
        "total_orders": ORDERS,
        "total_sales": SALES,
        "late_delivery_rate": Mean("late_delivery_risk"),
        "avg_shipping_delay": Mean("shipping_delay"),
        "avg_profit_margin": Mean("profit_margin"),
    },
)


@dataclass(frozen=True)
class FilterSelection:
    """The filter values selected by a user. An empty list disables that filter."""

    countries: Sequence[str] = ()
    categories: Sequence[str] = ()
    years: Sequence[int] = ()

    def apply(self, items: DataFrame) -> DataFrame:
        """Filter items. Predicates are pushed down and prune a feature store's year partitions."""
        for name, column in FILTERS.items():
            if selected := getattr(self, name):
                items = items.filter(F.col(column).isin(list(selected)))
        return items


def filter_options(items: DataFrame) -> DataFrame:
    """Return the distinct values available for each filter, numbered in ascending order."""
    columns = list(FILTERS.values())
    values = items.groupingSets([[column] for column in columns], *columns).count()
    filter_names = [
        F.when(F.isnotnull(column), name) for name, column in FILTERS.items()
    ]
    options = values.withColumn("filter_name", F.coalesce(*filter_names))
    return options.filter("filter_name IS NOT NULL").select(
        "filter_name",
        F.concat_ws("", *columns).alias("option_value"),
        F.row_number()
        .over(Window.partitionBy("filter_name").orderBy(*columns))
        .alias("place"),
    )


def by_sales_desc() -> list[Column]:
    """Return the sort order for the top-orders panel, with item id as the tiebreaker."""
    return [F.desc("sales_per_customer"), F.asc("order_item_id")]


def build_panels(items: DataFrame) -> dict[str, DataFrame]:
    """Return the eight panels keyed by name, each with its own schema and in display order.

    Partial aggregates for all panels except top orders are computed once, eagerly.
    """
    partials = checkpoint_to_parquet(
        compute_partial_aggregates(items, {"totals": TOTALS, **GROUPED_PANELS})
    )

    def get_partials(panel: str) -> DataFrame:
        return partials.filter(F.col("summary") == panel)

    grouped = {}
    for name, spec in GROUPED_PANELS.items():
        ordered = spec.finish(get_partials(name)).orderBy(*spec.order())
        grouped[name] = ordered.limit(spec.top) if spec.top else ordered
    countries = get_partials("country_performance")
    top_orders = items.orderBy(*by_sales_desc()).limit(TOP_ORDERS)
    return {
        "totals": TOTALS.finish(TOTALS.merge(get_partials("totals"))),
        "country_count": countries.agg(F.count("order_country").alias("country_count")),
        **grouped,
        "top_orders": top_orders.select(*TOP_ORDER_COLUMNS),
    }


def cube(items: DataFrame) -> DataFrame:
    """Compute KPIs for each combination of country, category and year, including 'all' subtotals.

    The eight grouping sets are rolled up from the finest grain, so items are aggregated once
    rather than eight times.
    """
    flags = dict(zip(("by_country", "by_category", "by_year"), _CUBE.keys, strict=True))
    flag_cols = [(F.grouping(key) == 0).alias(flag) for flag, key in flags.items()]
    partials = _CUBE.tally(items).cube(*_CUBE.keys).agg(*flag_cols, *_CUBE.merging())
    return _CUBE.finish(partials, *flags)
