"""Build a full dashboard page as one DataFrame, from items or precomputed partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.conditions import lookup
from orderloom.functions.money import round_half_up, round_to_cents
from orderloom.operators.dashboard import (
    COUNTRY_PERFORMANCE,
    DELAY,
    GROUPED_PANELS,
    LATE_RATE,
    MARGIN,
    ORDERS,
    SALES,
    TOP_ORDERS,
)
from orderloom.operators.summaries import AggregationSpec, compute_partial_aggregates
from orderloom.operators.views import FILTER_DIMENSIONS, join_items_to_views

# Metric columns of a page. Each panel populates the ones it displays and leaves the rest null.
_PAGE_METRICS = {
    "orders": ORDERS,
    "sales": SALES,
    "late_rate": LATE_RATE,
    "delay": DELAY,
    "margin": MARGIN,
}
_ALL_METRICS_SUMMARY = AggregationSpec(COUNTRY_PERFORMANCE.keys, _PAGE_METRICS)

_SINGLE_ROW_PANELS = ("totals", "country_count")


def page(items: DataFrame) -> DataFrame:
    """Return all eight panels as one DataFrame, with one row per ``panel`` and ``place``.

    This is a single query over one file listing, so all panels reflect the same snapshot. One scan
    produces the seven aggregated panels, and a second, narrower scan produces the top orders.
    """
    partials = compute_partial_aggregates(
        items, {**GROUPED_PANELS, "country_performance": _ALL_METRICS_SUMMARY}
    )
    return _build_pages(
        partials,
        _select_top_orders(_select_sales_columns(items)),
        _single_page_frame(items),
    )


def aggregate_cells(items: DataFrame) -> DataFrame:
    """Pre-aggregate items to serve any filter selection; ``summary`` identifies each row's panel.

    A selection is a set of (country, category, year) cells, so each cell holds its own top orders
    and partial aggregates for every panel. The output size does not grow with the item count.
    """
    cell_specs = {
        name: AggregationSpec(
            list(dict.fromkeys([*FILTER_DIMENSIONS, *spec.keys])), _PAGE_METRICS
        )
        for name, spec in GROUPED_PANELS.items()
        if name != "category_sales"
    }
    is_cell_grain = F.col("summary") == "country_performance"
    panels = F.array_compact(
        F.array("summary", F.when(is_cell_grain, "category_sales"))
    )
    partials = compute_partial_aggregates(items, cell_specs).withColumn(
        "summary", F.explode(panels)
    )

    rank = F.row_number().over(
        Window.partitionBy(*FILTER_DIMENSIONS).orderBy(F.desc("sales"), "order_item_id")
    )
    ranked = (
        _select_sales_columns(items)
        .withColumn("place", rank)
        .filter(F.col("place") <= TOP_ORDERS)
    )
    candidate_orders = ranked.drop("place").withColumn("summary", F.lit("top_orders"))
    return partials.unionByName(candidate_orders, allowMissingColumns=True)


def build_page_from_cells(cells: DataFrame) -> DataFrame:
    """Build the same result as ``page`` from any selection of cells from ``aggregate_cells``."""
    partials, candidate_orders = _split_aggregates_and_top_orders(cells)
    return _build_pages(
        partials, _select_top_orders(candidate_orders), _single_page_frame(cells)
    )


def build_view_pages(cells: DataFrame, views: DataFrame) -> DataFrame:
    """Build a page per saved view, keyed by ``view_id``, from the output of ``aggregate_cells``."""
    return _build_pages(
        *_split_aggregates_and_top_orders(join_items_to_views(cells, views), "view_id"),
        views.select("view_id"),
    )


def _split_aggregates_and_top_orders(
    cells: DataFrame, *page_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return the partial aggregates merged per panel group, and the per-cell top orders."""
    summary = F.col("summary")
    panel_by_key = {
        key: name for name, spec in GROUPED_PANELS.items() for key in spec.keys
    }
    keys = [
        F.when(summary == name, F.col(key)).alias(key)
        for key, name in panel_by_key.items()
    ]
    grouped = cells.filter(summary != "top_orders").groupBy(*page_keys, summary, *keys)
    return grouped.agg(*_ALL_METRICS_SUMMARY.merging()), cells.filter(
        summary == "top_orders"
    )


def _single_page_frame(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(0, 1, numPartitions=1).select()


def _build_pages(
    partials: DataFrame, candidate_orders: DataFrame, pages: DataFrame
) -> DataFrame:
    """Build one page per row of ``pages``, whose columns form the page key."""
    page_keys = pages.columns
    top_orders = _top_orders_panel(candidate_orders, page_keys)
    panel_rows = _aggregated_panels(partials, pages).unionByName(
        top_orders, allowMissingColumns=True
    )
    rank_window = Window.partitionBy(*page_keys, "panel").orderBy(
        F.desc("score"), "order_item_id", F.asc_nulls_last("label")
    )
    row_limits = {name: spec.top for name, spec in GROUPED_PANELS.items() if spec.top}
    max_rank = lookup({**row_limits, "top_orders": TOP_ORDERS}, F.col("panel"))
    return (
        panel_rows.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= F.coalesce(max_rank, "place"))
        .select(*page_keys, "panel", "place", "label", *_PAGE_METRICS)
    )


def _select_sales_columns(items: DataFrame) -> DataFrame:
    sales = round_to_cents("sales_per_customer").alias("sales")
    return items.select(
        *FILTER_DIMENSIONS, "order_item_id", sales, "shipping_delay", "profit_margin"
    )


def _select_top_orders(sales_df: DataFrame) -> DataFrame:
    """Return the top orders by sales. Each task emits only its local top N."""
    return sales_df.orderBy(F.desc("sales"), "order_item_id").limit(TOP_ORDERS)


def _top_orders_panel(
    candidate_orders: DataFrame, page_keys: Sequence[str]
) -> DataFrame:
    """Return the label, metrics and ranking ``score`` for each candidate order."""
    return candidate_orders.select(
        *page_keys,
        F.lit("top_orders").alias("panel"),
        F.col("order_item_id").cast("string").alias("label"),
        "sales",
        F.col("shipping_delay").cast("double").alias("delay"),
        round_half_up(F.col("profit_margin"), 4).alias("margin"),
        F.col("sales").alias("score"),
        "order_item_id",
    )


def _aggregated_panels(partials: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the label, metrics and ranking ``score`` per group of the seven aggregated panels."""
    panel = F.col("panel")
    is_totals = panel == "totals"
    values = {metric: metric.value() for metric in _PAGE_METRICS.values()}
    metric_exprs = {}
    for metric_name, metric in _PAGE_METRICS.items():
        panel_names = [
            name
            for name, spec in GROUPED_PANELS.items()
            if metric in spec.figures.values()
        ]
        totals_expr = F.when(is_totals, F.zeroifnull(values[metric]))
        metric_exprs[metric_name] = totals_expr.when(
            panel.isin(panel_names), values[metric]
        )
    metric_exprs["orders"] = metric_exprs["orders"].when(
        panel == "country_count", F.col("countries")
    )

    ranked_specs = {
        name: spec for name, spec in GROUPED_PANELS.items() if spec.ranked_by
    }
    score = _value_for_panel(
        {
            name: values[spec.figures[spec.ranked_by]]
            for name, spec in ranked_specs.items()
        }
    )
    metric_cols = [
        expr.alias(metric_name) for metric_name, expr in metric_exprs.items()
    ]
    merged = _aggregate_by_panel(partials, pages)
    return merged.select(
        *pages.columns, "panel", "label", *metric_cols, score.alias("score")
    )


def _aggregate_by_panel(partials: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge partial aggregates by page, panel and label.

    The two single-row panels are rolled up from the country groups. A placeholder row for each
    ensures that they appear even when no items match the filters.
    """
    is_country = F.col("summary") == "country_performance"
    rollup_panels = F.when(is_country, F.lit(list(_SINGLE_ROW_PANELS))).otherwise(
        F.array()
    )
    placeholders = pages.withColumn("panel", F.explode(F.lit(list(_SINGLE_ROW_PANELS))))

    labels = {name: F.col(spec.keys[0]) for name, spec in GROUPED_PANELS.items()}
    year = F.lpad("order_year", 4, "0")
    month = F.lpad("order_month", 2, "0")
    labels["monthly_sales"] = F.concat(year, F.lit("-"), month)
    return (
        partials.withColumn(
            "panel", F.explode(F.concat(F.array("summary"), rollup_panels))
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*pages.columns, "panel", _value_for_panel(labels).alias("label"))
        .agg(
            *_ALL_METRICS_SUMMARY.merging(), F.count("order_country").alias("countries")
        )
    )


def _value_for_panel(values: Mapping[str, Column]) -> Column:
    """Return the value mapped to the row's panel, or null if there is none."""
    panel = F.col("panel")
    return F.coalesce(*(F.when(panel == name, value) for name, value in values.items()))
