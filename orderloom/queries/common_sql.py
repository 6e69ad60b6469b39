"""Shared DuckDB SQL subqueries, with business logic implemented independently of the Spark code."""

from orderloom.schema import CLEAN_SCHEMA, CRITICAL_FIELDS, ITEM_SCHEMA

FIELDS = ", ".join(ITEM_SCHEMA)
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in CRITICAL_FIELDS)
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def round_half_up(expr: str, scale: int) -> str:
    """Build SQL that rounds a double's decimal representation, with ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 12), {scale})::DOUBLE"


def sum_money(amount: str, over_clause: str = "") -> str:
    """Build SQL for the exact decimal sum of an amount, rounded to the cent."""
    return f"round(sum(({amount})::VARCHAR::DECIMAL(38, 12)) {over_clause}, 2)::DOUBLE"


def parse_field(name: str) -> str:
    """Build SQL that parses a raw export field into its schema type."""
    number = f"if(regexp_full_match({name}, {NUMBER_PATTERN}), TRY_CAST({name} AS DOUBLE), NULL)"
    date_pattern = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}'"
    return {
        "string": f"trim(nullif({name}, ''), ' ')",
        "double": f"if(isfinite({number}), {number} + 0, NULL)",
        "int": f"TRY_CAST(trunc({number}) AS INTEGER)",
        "timestamp_ntz": f"""if(
            regexp_full_match({name}, {date_pattern}) AND {name} NOT LIKE '%/0000%',
            try_strptime({name}, '%m/%d/%Y %H:%M'), NULL)""",
    }[ITEM_SCHEMA[name]]


def labelled(relation: str) -> str:
    return f"""(
        SELECT *,
            TRY_CAST(real_shipping_days::BIGINT - scheduled_shipping_days AS INT) AS shipping_delay,
            CASE late_delivery_risk WHEN 1 THEN 'Yes' ELSE 'No' END AS high_risk_delivery,
            CASE WHEN coalesce(benefit_per_order, 0) <= 0 THEN 'Low'
                 WHEN benefit_per_order <= 100 THEN 'Medium'
                 ELSE 'High' END || ' Profit' AS profit_category
        FROM {relation})"""


def with_features(relation: str) -> str:
    return f"""(
        SELECT *,
            year(order_date)::INT AS order_year,
            month(order_date)::INT AS order_month,
            quarter(order_date)::INT AS order_quarter,
            if(coalesce(shipping_delay, 1) > 0, 'Delayed', 'On or Ahead') AS delivery_performance,
            CASE WHEN coalesce(order_item_total, 0) < 100 THEN 'Low'
                 WHEN order_item_total < 500 THEN 'Medium'
                 ELSE 'High' END || ' Value' AS order_value_segment,
            if(coalesce(sales_per_customer, 0) = 0, 0, benefit_per_order / sales_per_customer)
                AS profit_margin,
            real_shipping_days / nullif(scheduled_shipping_days, 0) AS shipping_efficiency,
            (coalesce(benefit_per_order, 0) < 0)::INT AS is_loss_order
        FROM {relation})"""


def _json_field(name: str) -> str:
    text = f"(object ->> '{name}')"
    json_type = f"json_type(object, '{name}')"
    local_timestamp = f"try_strptime({text}[:19], '%Y-%m-%dT%H:%M:%S')"
    is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    return {
        "string": text,
        "int": f"if({is_integer}, TRY_CAST({text} AS INT), NULL)",
        "double": f"if({is_integer} OR {json_type} = 'DOUBLE', TRY_CAST({text} AS DOUBLE), NULL)",
        "timestamp_ntz": f"if({text} LIKE '____-__-__T__:__:__%', {local_timestamp}, NULL)",
    }[CLEAN_SCHEMA[name]]


TYPED = f"""(
    SELECT order_item_id, exported_at, {", ".join(f"{parse_field(f'{n}')} AS {n}" for n in ITEM_SCHEMA)}
    FROM raw_order_items)"""
DISTINCT = f"(SELECT DISTINCT {FIELDS} FROM {TYPED})"
CLEANED = labelled(f"(SELECT * FROM {DISTINCT} WHERE {IS_COMPLETE})")
ITEMS = with_features(labelled("order_items"))

HANDOFF_LINES = """(
    SELECT *, if(json_valid(json_text) AND regexp_matches(json_text, '^\\s*\\{'), json_text, NULL)
        AS object
    FROM handoff_json_lines)"""
HANDOFF_ITEMS = with_features(f"""(
    SELECT line_id, {", ".join(f"{_json_field(name)} AS {name}" for name in CLEAN_SCHEMA)}
    FROM {HANDOFF_LINES} WHERE object IS NOT NULL AND file_name LIKE '%.json')""")

VIEW_ITEMS = f"""(
    SELECT view_id, items.* FROM dashboard_views JOIN {ITEMS} items
    ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, order_country))
    AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category_name))
    AND (coalesce(len(order_years), 0) = 0 OR list_contains(order_years, order_year)))"""

CHANGED_ITEMS = f"""(
    WITH winners AS (
        SELECT * FROM order_item_changes WHERE is_deleted OR ({IS_COMPLETE})
        QUALIFY row_number() OVER (
            PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT order_item_id, order_id, customer_id, {FIELDS}, change_id AS last_change_id
    FROM winners WHERE NOT is_deleted
    UNION ALL
    SELECT order_item_id, order_id, customer_id, {FIELDS}, NULL
    FROM order_items ANTI JOIN winners USING (order_item_id))"""
