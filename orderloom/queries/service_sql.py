"""DuckDB SQL for the delivery service level queries."""

from orderloom.queries.common_sql import ITEMS, sum_money

QUARTERLY_DELIVERY_PERFORMANCE_SQL = f"""
    SELECT * EXCLUDE (delays),
        delays[(len(delays) * 50 + 99) // 100] AS median_delay,
        delays[(len(delays) * 95 + 99) // 100] AS p95_delay
    FROM (
        SELECT order_year, order_quarter, shipping_mode,
            count(*) FILTER (shipping_delay <= 0) AS on_or_ahead_orders,
            count(*) FILTER (delivery_performance = 'Delayed') AS delayed_orders,
            count(*) FILTER (late_delivery_risk = 1) AS high_risk_orders,
            avg(shipping_efficiency) AS avg_shipping_efficiency,
            list(shipping_delay ORDER BY shipping_delay) FILTER (shipping_delay NOTNULL) AS delays
        FROM {ITEMS} GROUP BY ALL)"""

RECOMMENDED_SCHEDULED_DAYS_SQL = """
    SELECT * EXCLUDE (days), days[(len(days) * 50 + 99) // 100] AS median_days,
        days[(len(days) * 90 + 99) // 100] AS recommended_days,
        coalesce(len(days), 0) >= 10 AS is_reliable
    FROM (
        SELECT shipping_mode, order_country, count(*) AS items,
            avg(scheduled_shipping_days) AS avg_scheduled_days,
            avg((real_shipping_days <= scheduled_shipping_days)::INT) AS kept_rate,
            list_sort(list(real_shipping_days) FILTER (real_shipping_days NOTNULL)) AS days
        FROM order_items GROUP BY ALL)"""

LATE_RATE_ALERTS_SQL = """
    WITH weeks AS (
        SELECT shipping_mode, order_country, date_trunc('week', order_date)::DATE AS week_start,
            count(*) AS items, count(*) FILTER (late_delivery_risk = 1) AS late
        FROM order_items GROUP BY ALL),
    compared AS (
        SELECT now.*, sum(past.items)::BIGINT AS past_items, sum(past.late) AS past_late
        FROM weeks now LEFT JOIN weeks past
        ON past.shipping_mode IS NOT DISTINCT FROM now.shipping_mode
        AND past.order_country IS NOT DISTINCT FROM now.order_country
        AND now.week_start - past.week_start BETWEEN 7 AND 84
        GROUP BY ALL)
    SELECT shipping_mode, order_country, week_start, items, late / items AS late_rate,
        coalesce(past_items, 0) AS baseline_items, past_late / past_items AS baseline_rate,
        (late_rate - baseline_rate) / nullif(sqrt(p * (1 - p) * (1 / items + 1 / past_items)), 0)
            AS z_score,
        coalesce(z_score >= 3 AND least(items, past_items) * least(p, 1 - p) > 5 - 1e-9, false)
            AS is_alert
    FROM (SELECT *, (late + past_late) / (items + past_items) AS p FROM compared)"""

ORDER_FULFILMENT_SQL = f"""
    WITH keyed AS (
        SELECT *, coalesce('order ' || order_id, 'item ' || order_item_id) AS whole
        FROM order_items),
    marked AS (
        SELECT *, min(order_date) OVER own AS placed_at, count(*) OVER own AS size,
            bool_or(late_delivery_risk = 1) OVER own AS is_late
        FROM keyed WINDOW own AS (PARTITION BY whole))
    SELECT year(placed_at)::INT AS order_year, quarter(placed_at)::INT AS order_quarter,
        if(size >= 6, '6+ items', if(size >= 2, '2-5 items', '1 item')) AS order_size,
        count(DISTINCT whole) AS orders, count(*) AS items,
        count(DISTINCT whole) FILTER (NOT is_late) / count(DISTINCT whole) AS on_time_order_rate,
        avg((late_delivery_risk <> 1)::INT) AS on_time_item_rate,
        {sum_money("if(is_late, sales_per_customer, 0)")} AS late_order_sales
    FROM marked GROUP BY ALL"""

REPEAT_ORDERS_AFTER_DELAY_SQL = """
    WITH purchases AS (
        SELECT customer_id, order_date::DATE AS bought, bool_or(late_delivery_risk = 1) AS was_late
        FROM order_items WHERE customer_id IS NOT NULL GROUP BY ALL)
    SELECT year(bought)::INT AS order_year, was_late, count(*) AS purchases,
        count(*) FILTER (NOT is_settled) AS pending,
        avg(is_repeated::INT) FILTER (is_settled) AS repeat_rate
    FROM (
        SELECT *, bought + 90 <= (SELECT max(bought) FROM purchases) AS is_settled,
            EXISTS (
                FROM purchases later WHERE later.customer_id = own.customer_id
                AND later.bought - own.bought BETWEEN 1 AND 90) AS is_repeated
        FROM purchases own)
    GROUP BY ALL"""
