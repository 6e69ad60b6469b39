"""Queries on delivery service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import service
from orderloom.queries import _inputs


def quarterly_delivery_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Return on-time counts, efficiency and delay percentiles per quarter and shipping mode."""
    return service.quarterly_delivery_performance(_inputs.items(spark, tables))


def recommended_scheduled_days(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend scheduled shipping days for a 90% on-time rate, per shipping mode and country."""
    return service.recommended_days(_inputs.items(spark, tables))


def late_rate_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return weekly late rates per shipping mode and country, flagging spikes above baseline."""
    return service.late_rate_alerts(_inputs.items(spark, tables))


def order_fulfilment(spark: SparkSession, tables: str) -> DataFrame:
    """Return the share of orders with no late items, per quarter and order size."""
    return service.order_fulfilment(_inputs.items(spark, tables))


def repeat_orders_after_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Compare 90-day repeat purchase rates for late and on-time purchases."""
    return service.repeat_orders(_inputs.items(spark, tables))
