"""DuckDB SQL for the data quality checks on the raw export and the item store."""

from orderloom.queries.common_sql import (
    DISTINCT,
    FIELDS,
    IS_COMPLETE,
    TYPED,
    parse_field,
)
from orderloom.schema import CRITICAL_FIELDS, ID_SCHEMA, ITEM_SCHEMA


def _matching_field_names(condition_template: str, field_names) -> str:
    exprs = [
        f"if({condition_template.format(name=name, value=parse_field(name))}, '{name}', NULL)"
        for name in sorted(field_names)
    ]
    return f"concat_ws(',', {', '.join(exprs)})"


DUPLICATE_STATS_SQL = f"""
    SELECT (SELECT count(*) FROM raw_order_items) AS rows_before, count(*) AS rows_after,
        (SELECT count(*) FROM raw_order_items) - count(*) AS duplicates_removed
    FROM {DISTINCT}"""

NULL_PROFILE_SQL = f"""
    SELECT {", ".join(f"count(*) FILTER ({name} IS NULL) AS {name}" for name in ITEM_SCHEMA)}
    FROM {DISTINCT}"""

UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, {name} AS raw_value, count(*) AS records,
            min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
        FROM raw_order_items WHERE {name} <> '' AND {parse_field(name)} IS NULL GROUP BY {name}"""
    for name, sql_type in ITEM_SCHEMA.items()
    if sql_type != "string"
)

QUARANTINE_REJECTED_ROWS_SQL = f"""
    SELECT order_item_id, exported_at,
        {_matching_field_names("coalesce({name}, '') = ''", CRITICAL_FIELDS)} AS missing_fields,
        {_matching_field_names("{name} <> '' AND {value} IS NULL", CRITICAL_FIELDS)} AS unreadable_fields
    FROM raw_order_items
    WHERE {" OR ".join(f"{parse_field(name)} IS NULL" for name in CRITICAL_FIELDS)}"""

MERGED_ITEMS_AUDIT_SQL = f"""
    SELECT min(order_item_id) AS first_item_id, order_date, category_name, sales_per_customer,
        count(DISTINCT order_item_id) AS item_count, count(*) AS record_count,
        sales_per_customer * (item_count - 1) AS lost_sales
    FROM {TYPED} WHERE {IS_COMPLETE} GROUP BY {FIELDS} HAVING item_count >= 2"""

CONFLICTING_ITEM_VERSIONS_SQL = f"""
    SELECT order_item_id, count(DISTINCT row({FIELDS})) AS version_count,
        {_matching_field_names("count(DISTINCT [{name}]) > 1", ITEM_SCHEMA)} AS differing_fields,
        max(exported_at) AS last_exported_at
    FROM {TYPED} WHERE {IS_COMPLETE} AND order_item_id IS NOT NULL
    GROUP BY order_item_id HAVING version_count >= 2"""

_NUMBER_RANGE = "min(value)::DOUBLE AS min_number, max(value)::DOUBLE AS max_number"
_OTHER_RANGES = {
    "string": "count(*) FILTER (value = '') AS empty_count, max(length(value))::INT AS max_length",
    "timestamp_ntz": "min(value) AS earliest, max(value) AS latest",
}
_COLUMN_PROFILES = " UNION ALL BY NAME ".join(
    f"""SELECT {position} AS column_position, '{name}' AS column_name, '{sql_type}' AS data_type,
            count(*) AS row_count, count(*) - count(value) AS null_count,
            {_OTHER_RANGES.get(sql_type, _NUMBER_RANGE)}
        FROM (SELECT {name} AS value FROM order_items)"""
    for position, (name, sql_type) in enumerate(
        {**ID_SCHEMA, **ITEM_SCHEMA}.items(), start=1
    )
)

PROFILE_ITEM_STORE_SQL = f"""
    SELECT column_position, column_name, data_type, row_count, null_count, empty_count, max_length,
        min_number, max_number, earliest, latest
    FROM ({_COLUMN_PROFILES})"""

_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{name}' AS field_name, {name} AS spelling FROM order_items"
    for name, sql_type in ITEM_SCHEMA.items()
    if sql_type == "string"
)

SPELLING_VARIANTS_SQL = rf"""
    WITH spellings AS (
        SELECT *, count(*) AS items, contains(spelling, chr(65533)) AS is_garbled,
            lower(nfc_normalize(regexp_replace(spelling, '\s|\pZ', '', 'g'))) AS letters
        FROM ({_SPELLINGS}) GROUP BY ALL),
    named AS (
        SELECT *, replace(strip_accents(coalesce((
            SELECT intact.letters FROM spellings intact
            WHERE own.is_garbled AND NOT intact.is_garbled AND intact.field_name = own.field_name
            AND regexp_replace(intact.letters, '[^[:ascii:]]', chr(65533), 'g')
                = regexp_replace(own.letters, '[^[:ascii:]]', chr(65533), 'g')
            ORDER BY intact.items DESC, intact.spelling LIMIT 1), letters)), 'ß', 'ss') AS name
        FROM spellings own),
    usual AS (
        SELECT DISTINCT ON (field_name, name) * FROM named
        ORDER BY is_garbled, items DESC, spelling)
    SELECT field_name, own.spelling, own.items, usual.spelling AS usual_spelling,
        usual.items AS usual_items
    FROM named own JOIN usual USING (field_name, name) WHERE own.spelling <> usual.spelling"""
