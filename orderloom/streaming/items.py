"""Streaming dashboard metrics over typed order items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import views as saved_views
from orderloom.operators.dashboard import RISK_BY_MODE, TOTALS
from orderloom.operators.features import with_partial_features
from orderloom.streaming import sinks

WINDOW_DAYS = 7

_DELIVERY_FIELDS = (
    "late_delivery_risk",
    "real_shipping_days",
    "scheduled_shipping_days",
)

# Input columns required by each job.
VIEW_TOTAL_FIELDS = (
    "order_date",
    "order_country",
    "category_name",
    "sales_per_customer",
    "benefit_per_order",
    *_DELIVERY_FIELDS,
)
WEEKLY_RISK_FIELDS = ("order_date", "shipping_mode", *_DELIVERY_FIELDS)


def start_view_totals(
    items: DataFrame, views: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the summary metrics for all saved views.

    The state holds partial aggregates per country, category and year. It is independent of the
    views, so the job can be restarted with different views without a backfill.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.publish(saved_views.rollup_view_totals(batch_df, views), output, batch_id)

    partial_aggs = TOTALS.tally(
        with_partial_features(items.select(*VIEW_TOTAL_FIELDS)),
        *saved_views.FILTER_DIMENSIONS,
    )
    return sinks.start_complete_query(partial_aggs, output, publish_batch, every)


def start_weekly_risk(
    items: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains risk per shipping mode over seven-day sliding windows.

    A window starts every midnight. The state holds partial aggregates per day and mode, and these
    aggregates, rather than individual items, are exploded into their seven windows.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_starts = F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day")
        window_aggs = RISK_BY_MODE.merge(
            batch_df.withColumn("first_day", F.explode(window_starts)), "first_day"
        )
        metrics_df = window_aggs.select(
            F.col("first_day").cast("timestamp_ntz").alias("window_start"),
            F.date_add("first_day", WINDOW_DAYS)
            .cast("timestamp_ntz")
            .alias("window_end"),
            *RISK_BY_MODE.keys,
            *RISK_BY_MODE.values(),
        )
        sinks.publish(metrics_df, output, batch_id)

    dated_df = items.select(*WEEKLY_RISK_FIELDS, F.to_date("order_date").alias("day"))
    daily_aggs = RISK_BY_MODE.tally(with_partial_features(dated_df), "day")
    return sinks.start_complete_query(daily_aggs, output, publish_batch, every)
