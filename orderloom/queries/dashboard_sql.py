"""DuckDB SQL reference implementations of the dashboard queries."""

from orderloom.queries.common_sql import ITEMS, VIEW_ITEMS, round_half_up, sum_money

_SALES = sum_money("sales_per_customer")
_LATE_RATE = round_half_up("avg(late_delivery_risk)", 4)
_DELAY = round_half_up("avg(shipping_delay)", 2)
_MARGIN = round_half_up("avg(profit_margin)", 4)


def _rank_sql(metric: str, key: str) -> str:
    return f"row_number() OVER (PARTITION BY view_id ORDER BY {metric} DESC, {key} NULLS LAST)::INT"


def _panel_sql(
    name: str, label: str, metrics: str, order_by: str, limit: str = "place"
) -> str:
    return f"""
        SELECT '{name}' AS panel, row_number() OVER (ORDER BY {order_by} NULLS LAST) AS place, *
        FROM (SELECT {label} AS label, {metrics} FROM items GROUP BY ALL) QUALIFY place <= {limit}"""


_PANELS = [
    f"""SELECT 'totals' AS panel, 1 AS place, count(*) AS orders, coalesce({_SALES}, 0) AS sales,
        coalesce({_LATE_RATE}, 0) AS late_rate, coalesce({_DELAY}, 0) AS delay,
        coalesce({_MARGIN}, 0) AS margin FROM items""",
    """SELECT 'country_count' AS panel, 1 AS place, count(DISTINCT order_country) AS orders
        FROM items""",
    _panel_sql(
        "category_sales",
        "category_name",
        f"{_SALES} AS sales",
        "sales DESC, label",
        "10",
    ),
    _panel_sql(
        "delivery_status", "delivery_status", "count(*) AS orders", "orders DESC, label"
    ),
    _panel_sql(
        "country_performance",
        "order_country",
        f"count(*) AS orders, {_SALES} AS sales, {_LATE_RATE} AS late_rate",
        "orders DESC, label",
        "12",
    ),
    _panel_sql(
        "risk_by_mode",
        "shipping_mode",
        f"{_LATE_RATE} AS late_rate, count(*) AS orders, {_DELAY} AS delay",
        "late_rate DESC, label",
    ),
    _panel_sql(
        "top_orders",
        "order_item_id::VARCHAR",
        f"{_SALES} AS sales, {_DELAY} AS delay, {_MARGIN} AS margin",
        "sales DESC, label::BIGINT",
        "25",
    ),
    _panel_sql(
        "monthly_sales",
        "strftime(order_date, '%Y-%m')",
        f"count(*) AS orders, {_SALES} AS sales",
        "label",
    ),
]

DASHBOARD_REFRESH_SQL = f"""
    WITH items AS {ITEMS}
    SELECT panel, place::INT AS place, label, orders, sales, late_rate, delay, margin
    FROM ({" UNION ALL BY NAME ".join(_PANELS)})"""

DASHBOARD_FILTER_OPTIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS filter_name, value::VARCHAR AS option_value,
            row_number() OVER (ORDER BY value)::INT AS place
        FROM (SELECT DISTINCT {value} AS value FROM order_items) WHERE value IS NOT NULL"""
    for name, value in [
        ("countries", "order_country"),
        ("categories", "category_name"),
        ("years", "year(order_date)"),
    ]
)

DASHBOARD_CUBE_SQL = f"""
    SELECT grouping(order_country) = 0 AS by_country, grouping(category_name) = 0 AS by_category,
        grouping(order_year) = 0 AS by_year, order_country, category_name, order_year,
        count(*) AS total_orders, {_SALES} AS total_sales,
        avg(late_delivery_risk) AS late_delivery_rate, avg(shipping_delay) AS avg_shipping_delay,
        avg(profit_margin) AS avg_profit_margin
    FROM {ITEMS} GROUP BY CUBE (order_country, category_name, order_year) HAVING count(*) > 0"""

DASH_TOTALS_SQL = f"""
    SELECT view_id, count(order_item_id) AS total_orders, coalesce({_SALES}, 0) AS total_sales,
        coalesce({_LATE_RATE}, 0) AS late_delivery_rate,
        coalesce({_DELAY}, 0) AS avg_shipping_delay, coalesce({_MARGIN}, 0) AS avg_profit_margin,
        count(DISTINCT order_country) AS country_count
    FROM dashboard_views LEFT JOIN {VIEW_ITEMS} USING (view_id) GROUP BY view_id"""

DASH_CATEGORY_SALES_SQL = f"""
    SELECT view_id, {_rank_sql("sales", "category_name")} AS place, category_name, sales
    FROM (SELECT view_id, category_name, {_SALES} AS sales FROM {VIEW_ITEMS} GROUP BY ALL)
    QUALIFY place <= 10"""

DASH_DELIVERY_STATUS_SQL = f"""
    SELECT *, {_rank_sql("orders", "delivery_status")} AS place
    FROM (SELECT view_id, delivery_status, count(*) AS orders FROM {VIEW_ITEMS} GROUP BY ALL)"""

DASH_COUNTRY_PERFORMANCE_SQL = f"""
    SELECT view_id, {_rank_sql("orders", "order_country")} AS place, * EXCLUDE (view_id)
    FROM (
        SELECT view_id, order_country, count(*) AS orders, {_SALES} AS sales,
            {_LATE_RATE} AS late_delivery_rate
        FROM {VIEW_ITEMS} GROUP BY ALL)
    QUALIFY place <= 12"""

DASH_MONTHLY_SALES_SQL = f"""
    SELECT view_id, order_year, order_month, count(*) AS orders, {_SALES} AS sales
    FROM {VIEW_ITEMS} GROUP BY ALL"""

DASH_RISK_BY_MODE_SQL = f"""
    SELECT *, {_rank_sql("late_delivery_rate", "shipping_mode")} AS place
    FROM (
        SELECT view_id, shipping_mode, count(*) AS orders, {_LATE_RATE} AS late_delivery_rate,
            {_DELAY} AS avg_delay
        FROM {VIEW_ITEMS} GROUP BY ALL)"""

DASH_TOP_ORDERS_SQL = f"""
    SELECT view_id, {_rank_sql("sales_per_customer", "order_item_id")} AS place, order_date,
        category_name, order_country, shipping_mode, delivery_status, sales_per_customer,
        shipping_delay, profit_margin
    FROM {VIEW_ITEMS} QUALIFY place <= 25"""

EXPORT_VIEW_ITEMS_SQL = f"""
    SELECT view_id, order_item_id, order_date, category_name, order_country, shipping_mode,
        delivery_status, sales_per_customer
    FROM {VIEW_ITEMS}"""
