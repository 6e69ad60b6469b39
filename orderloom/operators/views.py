"""Compute dashboard panels for all saved views at once.

A view (``view_id``, ``countries``, ``categories``, ``order_years``) selects the items that match
all of its filter lists. An empty or null list applies no filter, and a null value never matches.

View membership depends only on an item's *cell*: its (country, category, year) combination. Items
are therefore pre-aggregated per cell before being joined to the views, which makes the cost of the
scan independent of the number of views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators import dashboard
from orderloom.operators.summaries import AggregationSpec
from orderloom.runtime.scaling import broadcast_if_small
from orderloom.runtime.workspace import checkpoint_to_parquet

FILTER_DIMENSIONS = tuple(dashboard.FILTERS.values())

# Wildcard join key for views with no country filter. Keys for specific countries start with '='.
_ANY_COUNTRY = "*"


def join_items_to_views(items: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per item and matching view, with the ``view_id``."""
    return _join_views(items, broadcast_if_small(_explode_countries(views)))


def panel(items: DataFrame, views: DataFrame, spec: AggregationSpec) -> DataFrame:
    """Compute a grouped panel for every view, adding each group's ``place`` for ranked panels."""
    partials = spec.merge(
        _join_views(spec.tally(items, *FILTER_DIMENSIONS), _explode_countries(views)),
        "view_id",
    )
    metrics_df = spec.finish(partials, "view_id")
    return spec.rank(metrics_df, "view_id") if spec.ranked_by else metrics_df


def totals(
    items: DataFrame, views: DataFrame, spec: AggregationSpec = dashboard.TOTALS
) -> DataFrame:
    """Compute headline metrics and ``country_count`` for every view, including empty ones."""
    return rollup_view_totals(spec.tally(items, *FILTER_DIMENSIONS), views, spec)


def rollup_view_totals(
    cell_partials: DataFrame, views: DataFrame, spec: AggregationSpec = dashboard.TOTALS
) -> DataFrame:
    """Compute view totals from per-cell partial aggregates, such as streaming state."""
    view_partials = (
        _join_views(cell_partials, _explode_countries(views))
        .unionByName(views.select("view_id"), allowMissingColumns=True)
        .groupBy("view_id")
        .agg(*spec.merging(), F.count_distinct("order_country").alias("country_count"))
    )
    return view_partials.select("view_id", *spec.values(), "country_count")


def top_orders(
    items: DataFrame, views: DataFrame, top_n: int = dashboard.TOP_ORDERS
) -> DataFrame:
    """Return the ``top_n`` highest-value items for each view.

    A view's Nth-largest per-cell maximum is a lower bound on sales in its top N. The first pass
    reads only a few columns to find that bound and the cells that reach it. The second joins items
    to those cells and sorts only the few that qualify. Views with fewer than N cells have no lower
    bound; in either case, each task emits only its local top N.
    """
    cell_maxima = items.groupBy(*FILTER_DIMENSIONS).agg(
        F.max("sales_per_customer").alias("peak")
    )
    max_sales_window = Window.partitionBy("view_id").orderBy(F.desc("peak"))
    unbounded_window = max_sales_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidate_cells = checkpoint_to_parquet(
        _join_views(cell_maxima, _explode_countries(views))
        .withColumn("sales_floor", F.nth_value("peak", top_n).over(unbounded_window))
        .filter("sales_floor IS NULL OR peak >= sales_floor")
        .select("view_id", "sales_floor", F.struct(*FILTER_DIMENSIONS).alias("cell"))
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col("cell")[name]) for name in FILTER_DIMENSIONS
    ]
    candidate_items = items.join(
        broadcast_if_small(candidate_cells), join_conditions
    ).filter("sales_floor IS NULL OR sales_per_customer >= sales_floor")
    rank_window = Window.partitionBy("view_id").orderBy(*dashboard.by_sales_desc())
    return (
        candidate_items.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("view_id", "place", *dashboard.TOP_ORDER_COLUMNS)
    )


def _explode_countries(views: DataFrame) -> DataFrame:
    """Explode each view into one row per country, or a wildcard row if it has no country filter."""
    country_keys = F.transform(F.array_distinct("countries"), _country_key)
    join_keys = F.when(F.size("countries") > 0, country_keys).otherwise(
        F.lit([_ANY_COUNTRY])
    )
    return views.withColumn("country_key", F.explode(join_keys)).drop(
        "countries", "view_name"
    )


def _join_views(df: DataFrame, views_by_country: DataFrame) -> DataFrame:
    """Equi-join rows to views on the country or wildcard key, then filter by category and year."""
    join_keys = F.array(_country_key(F.col("order_country")), F.lit(_ANY_COUNTRY))
    return (
        df.withColumn("country_key", F.explode(join_keys))
        .join(views_by_country, "country_key")
        .filter(
            _matches_filter("categories", "category_name")
            & _matches_filter("order_years", "order_year")
        )
        .drop("country_key", "categories", "order_years")
    )


def _country_key(country: Column) -> Column:
    return F.concat(F.lit("="), country)


def _matches_filter(filter_col: str, value_col: str) -> Column:
    return F.when(
        F.size(filter_col) > 0, F.array_contains(filter_col, F.col(value_col))
    ).otherwise(True)
