"""DuckDB SQL for the queries on the classifier's input features and labels."""

from orderloom.models.diagnostics import DRIFT_NUMERIC_INPUTS
from orderloom.models.inputs import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from orderloom.queries.common_sql import ITEMS
from orderloom.schema import ITEM_SCHEMA

_REQUIRED_FIELDS = [
    name
    for name in ITEM_SCHEMA
    if name not in ("customer_city", "order_city", "order_status")
]
IS_ELIGIBLE = f"""(
    {" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_FIELDS)}
    AND late_delivery_risk IN (0, 1) AND scheduled_shipping_days <> 0)"""
ELIGIBLE = f"(SELECT * FROM {ITEMS} WHERE {IS_ELIGIBLE})"


def _unpivot_categoricals(table: str) -> str:
    return f"""(
        SELECT order_item_id, unnest({list(CATEGORICAL_INPUTS)}) AS input_name,
            unnest([{", ".join(CATEGORICAL_INPUTS)}]) AS input_value
        FROM {table})"""


def _drift_sql(input_name: str, window: str, distance_expr: str) -> str:
    return f"""
        SELECT '{input_name}' AS input_name, coalesce(sum(old), 0)::BIGINT AS history_values,
            coalesce(sum(new), 0)::BIGINT AS open_values, {distance_expr} AS distance
        FROM (
            SELECT *, abs(sum(old) OVER ({window}) / nullif(sum(old) OVER (), 0)
                - sum(new) OVER ({window}) / nullif(sum(new) OVER (), 0)) AS gap
            FROM (
                SELECT value, sum(1 - is_new) AS old, sum(is_new) AS new
                FROM (SELECT {input_name} AS value, 0 AS is_new FROM order_items
                      UNION ALL SELECT {input_name}, 1 FROM open_order_items)
                WHERE value IS NOT NULL GROUP BY value))"""


TRAINING_ROWS_SQL = f"""
    SELECT order_item_id, late_delivery_risk::DOUBLE AS label,
        {", ".join(NUMERIC_INPUTS + CATEGORICAL_INPUTS)}
    FROM {ELIGIBLE}"""

TRAINING_EXCLUSIONS_SQL = f"""
    SELECT shipping_mode, count(*) AS items, count(*) FILTER ({IS_ELIGIBLE}) AS eligible_items,
        count(*) FILTER (scheduled_shipping_days = 0) AS zero_schedule_items,
        items - eligible_items - zero_schedule_items AS other_excluded_items,
        avg((late_delivery_risk = 1)::INT) FILTER ({IS_ELIGIBLE}) AS eligible_late_rate,
        avg((late_delivery_risk = 1)::INT) FILTER (NOT {IS_ELIGIBLE}) AS excluded_late_rate
    FROM order_items GROUP BY shipping_mode"""

CATEGORY_INDEX_SQL = f"""
    SELECT input_name, input_value, count(*) AS items,
        row_number() OVER (PARTITION BY input_name ORDER BY count(*) DESC, input_value)::INT - 1
            AS value_index
    FROM {_unpivot_categoricals(ELIGIBLE)} GROUP BY input_name, input_value"""

ENCODE_OPEN_ITEMS_SQL = f"""
    WITH known AS ({CATEGORY_INDEX_SQL})
    SELECT order_item_id, input_name, coalesce(value_index, k, 0)::INT AS hot_index,
        coalesce(k, 0)::INT + 1 AS vector_size, value_index IS NULL AS is_unseen
    FROM {_unpivot_categoricals("open_order_items")} LEFT JOIN known USING (input_name, input_value)
    LEFT JOIN (SELECT input_name, count(*) AS k FROM known GROUP BY ALL) USING (input_name)"""

FEATURE_VECTORS_SQL = f"""
    WITH known AS ({CATEGORY_INDEX_SQL}),
    blocks AS (
        SELECT input_name, count(*) + 1 AS width,
            {len(NUMERIC_INPUTS)} - width + sum(count(*) + 1) OVER (
                ORDER BY list_position({list(CATEGORICAL_INPUTS)}, input_name)) AS first_slot
        FROM known GROUP BY input_name),
    slots AS (
        SELECT order_item_id, unnest(range({len(NUMERIC_INPUTS)})) AS slot,
            unnest([{", ".join(NUMERIC_INPUTS)}]) AS value
        FROM {ELIGIBLE}
        UNION ALL
        SELECT order_item_id, first_slot + value_index, 1
        FROM {_unpivot_categoricals(ELIGIBLE)} JOIN known USING (input_name, input_value)
        JOIN blocks USING (input_name))
    SELECT order_item_id, (SELECT max(first_slot + width) FROM blocks)::INT AS vector_size,
        list(slot::INT ORDER BY slot) AS slot_indexes, list(value ORDER BY slot) AS slot_values
    FROM slots WHERE value <> 0 GROUP BY order_item_id"""

DELAY_RULE_ACCURACY_SQL = """
    SELECT grouping(delivery_status) = 1 AS is_total, delivery_status,
        count(*) FILTER (predicted AND is_late) AS true_positives,
        count(*) FILTER (predicted AND NOT is_late) AS false_positives,
        count(*) FILTER (NOT predicted AND NOT is_late) AS true_negatives,
        count(*) FILTER (NOT predicted AND is_late) AS false_negatives,
        avg((predicted = is_late)::INT) AS accuracy
    FROM (
        SELECT delivery_status, real_shipping_days > scheduled_shipping_days AS predicted,
            late_delivery_risk = 1 AS is_late
        FROM order_items WHERE late_delivery_risk IN (0, 1))
    WHERE predicted IS NOT NULL GROUP BY ROLLUP (delivery_status)"""

# Compute AUC via the Mann-Whitney U statistic of the late items, using average ranks for ties.
INPUT_AUC_SQL = f"WITH eligible AS {ELIGIBLE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, count(*) FILTER (is_late) AS late_items,
            count(*) FILTER (NOT is_late) AS other_items,
            (sum(mean_rank) FILTER (is_late) - late_items * (late_items + 1) / 2)
                / nullif(late_items * other_items, 0) AS area_under_roc
        FROM (
            SELECT late_delivery_risk = 1 AS is_late,
                (rank() OVER (ORDER BY {name}) + count(*) OVER (ORDER BY {name})) / 2 AS mean_rank
            FROM eligible)""" for name in NUMERIC_INPUTS
)

INPUT_DRIFT_SQL = " UNION ALL ".join(
    [
        _drift_sql(name, "PARTITION BY value", "sum(gap) / 2")
        for name in CATEGORICAL_INPUTS
    ]
    + [_drift_sql(name, "ORDER BY value", "max(gap)") for name in DRIFT_NUMERIC_INPUTS]
)
