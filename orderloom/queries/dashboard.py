"""Dashboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import dashboard, estimates, views
from orderloom.operators.summaries import AggregationSpec
from orderloom.plans import reporting
from orderloom.queries import _inputs
from orderloom.runtime.scaling import ensure_parallelism
from orderloom.runtime.workspace import new_folder
from orderloom.sources.tables import table_location


def dashboard_filter_options(spark: SparkSession, tables: str) -> DataFrame:
    """Return the countries, categories and years available as filters."""
    return dashboard.filter_options(_inputs.items(spark, tables))


def dashboard_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Compute all eight panels of the unfiltered start page."""
    path = table_location(tables, "order_items")
    return reporting.refresh_dashboard(spark, path, dashboard.FilterSelection())


def dashboard_from_tallies(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize aggregates once, then build all saved-view pages and filter options from them."""
    path = new_folder(spark, "tallies")
    stored = reporting.MaterializedDashboard.store(_inputs.items(spark, tables), path)
    options = stored.filter_options().toDF("panel", "label", "place")
    return stored.pages(_inputs.views(spark, tables)).unionByName(
        options, allowMissingColumns=True
    )


def dashboard_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the KPI cube over country, category and year."""
    return reporting.write_cube(_inputs.items(spark, tables), new_folder(spark, "cube"))


def dash_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the KPIs and country count for each saved view."""
    return views.totals(_inputs.items(spark, tables), _inputs.views(spark, tables))


def dash_category_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 categories by sales for each saved view."""
    return _build_top_n_panel(spark, tables, dashboard.CATEGORY_SALES)


def dash_delivery_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return the delivery status distribution for each saved view."""
    return _build_panel(spark, tables, dashboard.DELIVERY_STATUS)


def dash_country_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 12 destination countries by order count for each saved view."""
    return _build_top_n_panel(spark, tables, dashboard.COUNTRY_PERFORMANCE)


def dash_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return the monthly sales trend for each saved view."""
    return _build_panel(spark, tables, dashboard.MONTHLY_TREND)


def dash_risk_by_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Return the late-delivery risk by shipping mode for each saved view."""
    return _build_panel(spark, tables, dashboard.RISK_BY_MODE)


def dash_top_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 25 items by sales for each saved view."""
    return views.top_orders(_inputs.items(spark, tables), _inputs.views(spark, tables))


def export_view_items(spark: SparkSession, tables: str) -> DataFrame:
    """Write one extract of matching items per saved view and return the exported rows."""
    items = ensure_parallelism(_inputs.items(spark, tables))
    path = new_folder(spark, "extracts")
    return reporting.export_views(items, _inputs.views(spark, tables), path)


def sampled_dash_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each saved view's KPIs from a stored 10% sample."""
    sample = reporting.write_sample(
        _inputs.items(spark, tables), new_folder(spark, "sample")
    )
    return estimates.estimate_totals_from_sample(sample, _inputs.views(spark, tables))


def _build_panel(spark: SparkSession, tables: str, spec: AggregationSpec) -> DataFrame:
    return views.panel(_inputs.items(spark, tables), _inputs.views(spark, tables), spec)


def _build_top_n_panel(
    spark: SparkSession, tables: str, spec: AggregationSpec
) -> DataFrame:
    ranked_df = _build_panel(spark, tables, spec)
    return ranked_df.select("view_id", "place", *spec.keys, *spec.figures)
