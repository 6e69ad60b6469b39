"""Standard reports and analytical queries on the item store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import estimates, forecasting, insights, reports
from orderloom.plans import reporting
from orderloom.queries import _inputs
from orderloom.runtime.workspace import new_folder
from orderloom.sources.tables import table_location


def orders_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return volume, value, delay and late rate per destination country, highest volume first."""
    return reports.report(_inputs.items(spark, tables), reports.ORDERS_BY_COUNTRY)


def sales_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Return volume, sales and mean profit margin per category, highest sales first."""
    return reports.report(_inputs.items(spark, tables), reports.SALES_BY_CATEGORY)


def delivery_by_mode(spark: SparkSession, tables: str) -> DataFrame:
    """Return volume, delay and late rate per delivery status and shipping mode.

    Rows are sorted by descending volume.
    """
    return reports.report(_inputs.items(spark, tables), reports.DELIVERY_BY_MODE)


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Return volume, sales and share of loss-making items per month, in chronological order."""
    return reports.report(_inputs.items(spark, tables), reports.MONTHLY_SALES)


def publish_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the four standard reports in one run and return their union."""
    folder = new_folder(spark, "reports")
    published = reporting.run_reports(
        spark, table_location(tables, "order_items"), folder
    )
    return reports.stacked(
        {name: reporting.read_report(spark, folder, name) for name in published}
    )


def segment_profitability(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate profit and losses by customer segment, order value segment and profit category."""
    return insights.segment_profitability(_inputs.items(spark, tables))


def route_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Return delay and late rate per route, with the destination country's overall late rate."""
    return insights.route_performance(_inputs.items(spark, tables))


def frequent_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the routes that account for at least 0.05% of items."""
    return estimates.frequent_routes(_inputs.items(spark, tables))


def top_categories_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten categories by sales for each destination country and year."""
    return insights.top_categories_by_country(_inputs.items(spark, tables))


def monthly_sales_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Return monthly sales per category with year-over-year growth and a year-to-date total."""
    return insights.monthly_sales_growth(_inputs.items(spark, tables))


def customer_order_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate items, distinct orders, late orders, sales and profit per customer."""
    return insights.customer_order_summary(_inputs.items(spark, tables))


def approx_distinct_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct customers, orders and destinations from HyperLogLog sketches.

    Counts are reported per month, per year and overall.
    """
    folder = new_folder(spark, "reach")
    return estimates.reach(
        reporting.write_hll_sketches(_inputs.items(spark, tables), folder)
    )


def forecast_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast units per category and country for the next 12 months, backtested on the last 12."""
    return forecasting.demand_forecast(_inputs.items(spark, tables))
