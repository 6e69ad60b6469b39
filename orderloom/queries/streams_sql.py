"""DuckDB SQL for the final output of each streaming job, computed as a single batch."""

from orderloom.queries.common_sql import (
    CHANGED_ITEMS,
    CLEANED,
    HANDOFF_ITEMS,
    IS_COMPLETE,
    ITEMS,
    TYPED,
    round_half_up,
    labelled,
)
from orderloom.queries.dashboard_sql import DASH_TOTALS_SQL
from orderloom.queries.reports_sql import country_report, delivery_report

STREAM_CLEAN_ORDERS_SQL = f"SELECT * FROM {CLEANED}"

STREAM_ORDERS_BY_COUNTRY_SQL = country_report(CLEANED)

STREAM_DELIVERY_BY_MODE_SQL = delivery_report(labelled(CHANGED_ITEMS))

STREAM_EXPORT_HEALTH_SQL = f"""
    SELECT exported_at::DATE AS export_day, count(*) AS records,
        count(*) FILTER (NOT ({IS_COMPLETE})) AS rejected_records,
        count(*) FILTER (exported_at::DATE - order_date::DATE > 30) AS late_records,
        max(exported_at::DATE - order_date::DATE)::INT AS max_lag_days
    FROM {TYPED} GROUP BY ALL"""

STREAM_BUILD_FEATURES_SQL = f"""
    SELECT line_id, order_date, order_year, order_month, order_quarter, delivery_performance,
        order_value_segment, profit_margin, shipping_efficiency, is_loss_order
    FROM {HANDOFF_ITEMS}"""

STREAM_DASH_TOTALS_SQL = f"""
    SELECT view_id, total_orders, total_sales, country_count, late_delivery_rate, avg_shipping_delay
    FROM ({DASH_TOTALS_SQL})"""

STREAM_WEEKLY_RISK_BY_MODE_SQL = f"""
    SELECT first_day::TIMESTAMP AS window_start, (first_day + 7)::TIMESTAMP AS window_end,
        shipping_mode, count(*) AS orders,
        {round_half_up("avg(late_delivery_risk)", 4)} AS late_delivery_rate,
        {round_half_up("avg(shipping_delay)", 2)} AS avg_delay
    FROM (SELECT *, order_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM {ITEMS})
    GROUP BY ALL"""
