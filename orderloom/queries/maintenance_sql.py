"""DuckDB SQL for the final state of each persistent table, computed as a single batch."""

from orderloom.queries.common_sql import (
    CHANGED_ITEMS,
    FIELDS,
    IS_COMPLETE,
    TYPED,
    with_features,
    round_half_up,
    labelled,
)
from orderloom.queries.reports_sql import MONTHLY_SALES_SQL, monthly_report

INCREMENTAL_CLEAN_LOAD_SQL = f"""
    SELECT {FIELDS}, count(*) AS copies, min(exported_at) AS first_exported_at,
        max(exported_at) AS last_exported_at
    FROM {TYPED} WHERE {IS_COMPLETE} GROUP BY ALL"""

UPSERT_ITEM_CHANGES_SQL = f"SELECT * FROM {CHANGED_ITEMS}"

REFRESH_MONTHLY_SALES_SQL = f"""
    SELECT order_year, order_month, coalesce(new.total_orders, 0) AS total_orders,
        coalesce(new.total_sales, 0) AS total_sales, new.loss_order_rate,
        coalesce(new.total_orders, 0) - coalesce(old.total_orders, 0) AS orders_change,
        {round_half_up("coalesce(new.total_sales, 0) - coalesce(old.total_sales, 0)", 2)} AS sales_change
    FROM ({monthly_report(with_features(labelled(CHANGED_ITEMS)))}) new
    FULL JOIN ({MONTHLY_SALES_SQL}) old USING (order_year, order_month)"""

ITEM_VERSION_HISTORY_SQL = f"""
    WITH states AS (
        (SELECT DISTINCT ON (order_item_id, changed_at) * FROM order_item_changes
            WHERE is_deleted OR ({IS_COMPLETE}) ORDER BY change_id DESC)
        UNION ALL BY NAME SELECT *, false AS is_deleted FROM order_items),
    periods AS (
        SELECT *, lead(changed_at) OVER in_time AS valid_to,
            count(*) FILTER (NOT is_deleted) OVER in_time AS version_number
        FROM states WINDOW in_time AS (PARTITION BY order_item_id ORDER BY changed_at NULLS FIRST))
    SELECT order_item_id, version_number::INT AS version_number, change_id,
        changed_at AS valid_from, valid_to, order_id, customer_id, {FIELDS}
    FROM periods WHERE NOT is_deleted"""
