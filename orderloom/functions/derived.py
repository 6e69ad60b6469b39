"""Business rules that derive labels and features from item fields.

The rules are written in SQL so that analysts can read and change them. A comparison with null is
never true, so an item with a null input falls through to the rule's last label.
"""

# Added by the cleaning stage. Report consumers depend on these thresholds and label values.
CLEAN_LABELS = {
    "shipping_delay": "try_subtract(real_shipping_days, scheduled_shipping_days)",
    "high_risk_delivery": "if(late_delivery_risk = 1, 'Yes', 'No')",
    "profit_category": """
        CASE WHEN benefit_per_order > 100 THEN 'High Profit'
             WHEN benefit_per_order > 0 THEN 'Medium Profit'
             ELSE 'Low Profit' END""",
}

# Added by the feature stage, from the item fields and the labels above.
FEATURE_EXPRESSIONS = {
    "order_year": "year(order_date)",
    "order_month": "month(order_date)",
    "order_quarter": "quarter(order_date)",
    "delivery_performance": "if(shipping_delay <= 0, 'On or Ahead', 'Delayed')",
    "order_value_segment": """
        CASE WHEN order_item_total >= 500 THEN 'High Value'
             WHEN order_item_total >= 100 THEN 'Medium Value'
             ELSE 'Low Value' END""",
    "profit_margin": "if(sales_per_customer <> 0, benefit_per_order / sales_per_customer, 0D)",
    "shipping_efficiency": "try_divide(real_shipping_days, scheduled_shipping_days)",
    "is_loss_order": "if(benefit_per_order < 0, 1, 0)",
}
