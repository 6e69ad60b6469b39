"""Helpers for building test data and comparing results."""

import contextlib
import csv
import io
import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.schema import CSV_HEADERS, ITEM_SCHEMA, to_ddl
from orderloom.sources.tables import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}

# Default field values for a synthetic order item.
_DEFAULT_ITEM = {
    "category_name": "Tents",
    "customer_city": "Ashby",
    "customer_country": "Norland",
    "customer_segment": "Trade",
    "order_city": "Brill",
    "order_country": "Sudland",
    "order_item_quantity": 2,
    "order_item_total": 120.0,
    "order_status": "PAID",
    "shipping_mode": "Regular",
    "delivery_status": "Arrived late",
    "late_delivery_risk": 1,
    "real_shipping_days": 5,
    "scheduled_shipping_days": 4,
    "benefit_per_order": 30.0,
    "sales_per_customer": 120.0,
    "payment_type": "CARD",
    "order_date": datetime(2024, 3, 5, 9, 30),
}


def item(order_item_id=1, **overrides):
    return {
        "order_item_id": order_item_id,
        "order_id": 1,
        "customer_id": 1,
        **_DEFAULT_ITEM,
        **overrides,
    }


def as_text(value):
    if isinstance(value, datetime):
        return f"{value.month}/{value.day}/{value.year} {value.hour}:{value.minute:02}"
    return None if value is None else str(value)


def record(order_item_id=1, exported_at=datetime(2024, 4, 1), **overrides):
    """Build a raw export record from the default item's values as strings, applying any overrides."""
    raw_defaults = {name: as_text(value) for name, value in _DEFAULT_ITEM.items()}
    return {
        **item(order_item_id),
        **raw_defaults,
        **overrides,
        "exported_at": exported_at,
    }


def change(change_id, order_item_id, day, deleted=False, **overrides):
    """Build a CDC record whose event and arrival times are the given day of June 2024."""
    timestamp = datetime(2024, 6, day)
    payload = (
        {"order_item_id": order_item_id}
        if deleted
        else item(order_item_id, **overrides)
    )
    metadata = {
        "change_id": change_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "is_deleted": deleted,
    }
    return {**metadata, **payload}


def arrow_table(table_name, rows):
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[table_name].items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_source_df(spark, table_name, rows):
    """Create a DataFrame from the rows using the named source table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_name, rows), path)
    return str(path)


def write_source_tables(output_dir, **rows):
    """Write all source tables as Parquet and return the directory. Omitted tables are empty."""
    for table_name in TABLES:
        write_table(
            Path(output_dir, f"{table_name}.parquet"),
            table_name,
            rows.get(table_name, []),
        )
    return str(output_dir)


def read_table_rows(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def build_csv_export(records, fields=tuple(ITEM_SCHEMA), **csv_options):
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow(CSV_HEADERS.get(name, name) for name in fields)
    writer.writerows([row.get(name) for name in fields] for row in records)
    return buffer.getvalue()


def read_json_rows(directory):
    """Read records from a directory's JSON Lines part files, in file and line order."""
    part_files = sorted(Path(directory).glob("part-*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_query_plan(rows, mode="formatted"):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def run_sql(tables_dir, sql):
    """Run a DuckDB query over the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.sql(
                f"CREATE VIEW {table_name} AS FROM '{tables_dir}/{table_name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, ignoring order and floating-point noise."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert not mismatches[:3]


def assert_matches_sql(actual_df, tables_dir, sql):
    columns, expected = run_sql(tables_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), expected)


def area_under_roc(labels, scores):
    """Compute ROC AUC as the fraction of late/non-late pairs ranked correctly; ties count as half."""
    scores_pdf = pa.table({"label": list(labels), "score": list(scores)}).to_pandas()
    positives, negatives = (
        scores_pdf.score[scores_pdf.label == label].to_numpy() for label in (1, 0)
    )
    concordant_pairs = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return concordant_pairs / (len(positives) * len(negatives))


def _sort_key(row):
    def value_key(value):
        if value is None:
            return (1, 0)
        return (0, float(f"{value:.9g}") if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def _values_match(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
