"""Order item fields and the schema of each stage's table.

A schema is an ordered mapping from column name to Spark SQL type. Timestamps have no time zone
(``timestamp_ntz``), so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

# Item fields in an export, as (column name, SQL type, CSV header).
_EXPORT_LAYOUT = (
    ("category_name", "string", "Category Name"),
    ("customer_city", "string", "Customer City"),
    ("customer_country", "string", "Customer Country"),
    ("customer_segment", "string", "Customer Segment"),
    ("order_city", "string", "Order City"),
    ("order_country", "string", "Order Country"),
    ("order_item_quantity", "int", "Order Item Quantity"),
    ("order_item_total", "double", "Order Item Total"),
    ("order_status", "string", "Order Status"),
    ("shipping_mode", "string", "Shipping Mode"),
    ("delivery_status", "string", "Delivery Status"),
    ("late_delivery_risk", "int", "Late_delivery_risk"),
    ("real_shipping_days", "int", "Days for shipping (real)"),
    ("scheduled_shipping_days", "int", "Days for shipment (scheduled)"),
    ("benefit_per_order", "double", "Benefit per order"),
    ("sales_per_customer", "double", "Sales per customer"),
    ("payment_type", "string", "Type"),
    ("order_date", "timestamp_ntz", "order date (DateOrders)"),
)

ITEM_SCHEMA: ColumnTypes = {name: sql_type for name, sql_type, _ in _EXPORT_LAYOUT}
ITEM_FIELDS = tuple(ITEM_SCHEMA)
CSV_HEADERS = {name: header for name, _, header in _EXPORT_LAYOUT}

# Required fields: an item missing any of these cannot be used in any report.
CRITICAL_FIELDS = (
    "category_name",
    "customer_country",
    "sales_per_customer",
    "delivery_status",
    "late_delivery_risk",
    "order_date",
)

# Known only once the item has been delivered.
OUTCOME_FIELDS = ("delivery_status", "late_delivery_risk", "real_shipping_days")

ID_SCHEMA: ColumnTypes = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "customer_id": "bigint",
}

CLEAN_SCHEMA: ColumnTypes = {
    **ITEM_SCHEMA,
    "shipping_delay": "int",
    "high_risk_delivery": "string",
    "profit_category": "string",
}

FEATURES_SCHEMA: ColumnTypes = {
    **CLEAN_SCHEMA,
    "order_year": "int",
    "order_month": "int",
    "order_quarter": "int",
    "delivery_performance": "string",
    "order_value_segment": "string",
    "profit_margin": "double",
    "shipping_efficiency": "double",
    "is_loss_order": "int",
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
