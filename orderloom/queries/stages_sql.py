"""DuckDB SQL for the output of the cleaning and feature stages."""

from orderloom.queries import reports_sql
from orderloom.queries.common_sql import (
    CLEANED,
    DISTINCT,
    HANDOFF_ITEMS,
    ITEMS,
    with_features,
    sum_money,
)

CLEAN_ORDERS_SQL = f"SELECT * FROM {CLEANED}"

BUILD_FEATURES_SQL = f"SELECT * EXCLUDE (line_id) FROM {HANDOFF_ITEMS}"

WRITE_FEATURE_STORE_SQL = f"""
    SELECT order_item_id, order_date, shipping_delay, high_risk_delivery, profit_category,
        order_year, order_month, order_quarter, delivery_performance, order_value_segment,
        profit_margin, shipping_efficiency, is_loss_order
    FROM {ITEMS}"""

_REPORT_COUNTS = "count(*), coalesce(sum(total_orders), 0)::BIGINT"

RAW_TO_REPORTS_SQL = f"""
    WITH features AS {with_features(CLEANED)}
    SELECT 'raw' AS stage, count(*) AS row_count, count(*) AS item_count, NULL AS total_sales
    FROM raw_order_items
    UNION ALL SELECT 'distinct', count(*), count(*), NULL FROM {DISTINCT}
    UNION ALL SELECT 'clean', count(*), count(*), {sum_money("sales_per_customer")} FROM features
    UNION ALL SELECT 'features', count(*), count(*), {sum_money("sales_per_customer")} FROM features
    UNION ALL SELECT 'orders_by_country', {_REPORT_COUNTS}, NULL
        FROM ({reports_sql.country_report("features")})
    UNION ALL SELECT 'sales_by_category', {_REPORT_COUNTS}, {sum_money("total_sales")}
        FROM ({reports_sql.category_report("features")})
    UNION ALL SELECT 'delivery_by_mode', {_REPORT_COUNTS}, NULL
        FROM ({reports_sql.delivery_report("features")})
    UNION ALL SELECT 'monthly_sales', {_REPORT_COUNTS}, {sum_money("total_sales")}
        FROM ({reports_sql.monthly_report("features")})"""
