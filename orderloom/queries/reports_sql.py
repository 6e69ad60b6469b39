"""DuckDB SQL for the standard reports and analytical queries."""

from orderloom.queries.common_sql import ITEMS, round_half_up, sum_money

_DELIVERY_FIGURES = f"""
    {round_half_up("avg(shipping_delay)", 2)} AS avg_shipping_delay,
    {round_half_up("avg(late_delivery_risk)", 3)} AS late_delivery_rate"""


def country_report(items: str) -> str:
    return f"""
        SELECT order_country, count(*) AS total_orders,
            {sum_money("order_item_total")} AS total_order_value, {_DELIVERY_FIGURES}
        FROM {items} GROUP BY ALL"""


def category_report(items: str) -> str:
    return f"""
        SELECT category_name, count(*) AS total_orders,
            {sum_money("sales_per_customer")} AS total_sales,
            {round_half_up("avg(profit_margin)", 4)} AS avg_profit_margin
        FROM {items} GROUP BY ALL"""


def delivery_report(items: str) -> str:
    return f"""
        SELECT delivery_status, shipping_mode, count(*) AS total_orders, {_DELIVERY_FIGURES}
        FROM {items} GROUP BY ALL"""


def monthly_report(items: str) -> str:
    return f"""
        SELECT order_year, order_month, count(*) AS total_orders,
            {sum_money("sales_per_customer")} AS total_sales,
            {round_half_up("avg(is_loss_order)", 3)} AS loss_order_rate
        FROM {items} GROUP BY ALL"""


ORDERS_BY_COUNTRY_SQL = country_report(ITEMS)
SALES_BY_CATEGORY_SQL = category_report(ITEMS)
DELIVERY_BY_MODE_SQL = delivery_report(ITEMS)
MONTHLY_SALES_SQL = monthly_report(ITEMS)

PUBLISH_REPORTS_SQL = f"""
    SELECT report, order_country, category_name, delivery_status, shipping_mode, order_year,
        order_month, total_orders, total_order_value, total_sales, avg_shipping_delay,
        late_delivery_rate, avg_profit_margin, loss_order_rate
    FROM (
        SELECT 'orders_by_country' AS report, * FROM ({ORDERS_BY_COUNTRY_SQL})
        UNION ALL BY NAME SELECT 'sales_by_category' AS report, * FROM ({SALES_BY_CATEGORY_SQL})
        UNION ALL BY NAME SELECT 'delivery_by_mode' AS report, * FROM ({DELIVERY_BY_MODE_SQL})
        UNION ALL BY NAME SELECT 'monthly_sales' AS report, * FROM ({MONTHLY_SALES_SQL}))"""

SEGMENT_PROFITABILITY_SQL = f"""
    SELECT customer_segment, order_value_segment, profit_category, count(*) AS total_orders,
        count(*) FILTER (benefit_per_order < 0) AS loss_orders,
        {sum_money("sales_per_customer")} AS total_sales,
        {sum_money("benefit_per_order")} AS total_benefit, avg(profit_margin) AS avg_profit_margin
    FROM {ITEMS} GROUP BY ALL"""

ROUTE_PERFORMANCE_SQL = f"""
    SELECT customer_country, customer_city, order_country, order_city, count(*) AS total_orders,
        {sum_money("order_item_total")} AS total_order_value, avg(shipping_delay) AS avg_shipping_delay,
        avg(late_delivery_risk) AS late_delivery_rate, any_value(rate) AS country_late_rate
    FROM (SELECT *, avg(late_delivery_risk) OVER (PARTITION BY order_country) AS rate FROM {ITEMS})
    GROUP BY ALL"""

FREQUENT_ROUTES_SQL = """
    WITH routed AS (
        SELECT * FROM (
            SELECT customer_country, customer_city, order_country, order_city FROM order_items)
        WHERE COLUMNS(*) IS NOT NULL)
    SELECT * FROM (
        SELECT *, (SELECT count(*) FROM routed) AS total_items
        FROM (SELECT *, count(*) AS estimated_items FROM routed GROUP BY ALL))
    WHERE estimated_items >= 0.0005 * total_items"""

TOP_CATEGORIES_BY_COUNTRY_SQL = f"""
    SELECT order_country, order_year,
        row_number() OVER (
            PARTITION BY order_country, order_year ORDER BY sales DESC, category_name
        )::INT AS place,
        category_name, orders, sales, sales / nullif(market_sales, 0) AS sales_share
    FROM (
        SELECT order_country, order_year, category_name, market_sales, count(*) AS orders,
            {sum_money("sales_per_customer")} AS sales
        FROM (
            SELECT *, {sum_money("sales_per_customer", "OVER market")} AS market_sales
            FROM {ITEMS} WINDOW market AS (PARTITION BY order_country, order_year))
        GROUP BY ALL)
    QUALIFY place <= 10"""

MONTHLY_SALES_GROWTH_SQL = f"""
    WITH months AS (
        SELECT category_name, order_year, order_month,
            {sum_money("sales_per_customer")} AS sales, year_to_date_sales
        FROM (
            SELECT *, {sum_money("sales_per_customer", "OVER so_far")} AS year_to_date_sales
            FROM {ITEMS}
            WINDOW so_far AS (PARTITION BY category_name, order_year ORDER BY order_month))
        GROUP BY ALL)
    SELECT now.*, past.sales AS previous_year_sales,
        if(past.sales > 0, (now.sales - past.sales) / past.sales, NULL) AS growth
    FROM months now LEFT JOIN months past
    ON past.category_name = now.category_name AND past.order_month = now.order_month
    AND past.order_year = now.order_year - 1"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
    SELECT customer_id, count(*) AS items, count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (late_delivery_risk = 1) AS late_orders,
        {sum_money("sales_per_customer")} AS total_sales, {sum_money("benefit_per_order")} AS total_benefit,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM order_items GROUP BY ALL"""
