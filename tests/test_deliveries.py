"""Test the CSV ingestion queries against Python's CSV parser."""

import csv
import io
import math
import re

import pytest

from orderloom.operators import deliveries
from orderloom.plans.ingestion import land_deliveries
from orderloom.queries import ingestion
from orderloom.schema import CSV_HEADERS, ITEM_SCHEMA
from orderloom.sources.exports import read_deliveries
from tests.support import (
    assert_same_rows,
    build_csv_export,
    make_source_df,
    record,
    read_table_rows,
)

FIELD_BY_HEADER = {
    header.encode().lower(): name for name, header in CSV_HEADERS.items()
}
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_csv_files(tables_dir):
    """Yield (file_id, header, records) per file, padding or truncating records to the header length."""
    for row in read_table_rows(tables_dir, "order_csv_files"):
        buffer = io.StringIO(row["csv_text"].removeprefix(chr(0xFEFF)), newline="")
        records = [
            [field or None for field in fields]
            for fields in csv.reader(buffer)
            if fields
        ]
        header, *data_rows = records or [[]]
        padding = [None] * len(header)
        yield row["file_id"], header, [
            (fields + padding)[: len(header)] for fields in data_rows
        ]


def map_header_to_fields(header):
    return [FIELD_BY_HEADER.get((name or "").encode().lower()) for name in header]


def inferred_type(values):
    def is_integer(text, bits):
        return re.fullmatch(r"[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits

    def is_double(text):
        return (
            text == "NaN"
            or re.fullmatch(NUMBER_PATTERN, text)
            and math.isfinite(float(text))
        )

    type_checks = {
        "int": lambda v: is_integer(v, 31),
        "bigint": lambda v: is_integer(v, 63),
    }
    type_checks["double"] = is_double
    non_null_values = [value for value in values if value is not None]
    matching_types = (
        dtype
        for dtype, check in type_checks.items()
        if all(map(check, non_null_values))
    )
    return next(matching_types, "string") if non_null_values else "string"


def test_profile(spark, tables):
    expected = [
        (
            file_id,
            i + 1,
            name,
            inferred_type([row[i] for row in data_rows]),
            len(data_rows),
            len(header),
        )
        for file_id, header, data_rows in parse_csv_files(tables)
        for i, name in enumerate(header)
    ]
    assert_same_rows(ingestion.profile_csv_exports(spark, tables).collect(), expected)


def test_preview(spark, tables):
    expected = [
        (file_id, row_number, position, name, value)
        for file_id, header, data_rows in parse_csv_files(tables)
        for row_number, row in enumerate(data_rows[:5], start=1)
        for position, (name, value) in enumerate(zip(header, row), start=1)
    ]
    assert_same_rows(ingestion.preview_csv_exports(spark, tables).collect(), expected)


def test_header_check(spark, tables):
    expected = []
    for file_id, header, _ in parse_csv_files(tables):
        fields = map_header_to_fields(header)
        missing = ",".join(sorted(name for name in ITEM_SCHEMA if name not in fields))
        duplicates = ",".join(
            sorted(name for name in ITEM_SCHEMA if fields.count(name) > 1)
        )
        expected.append(
            (
                file_id,
                not (missing or duplicates),
                missing,
                duplicates,
                fields.count(None),
            )
        )
    assert_same_rows(ingestion.check_csv_headers(spark, tables).collect(), expected)


@pytest.mark.parametrize(
    "values, expected",
    [
        (["+1", "-2147483648", "007", ""], "int"),
        (["1", "2147483648"], "bigint"),
        (["9223372036854775808"], "double"),
        (["1", " 2"], "double"),
        (["NaN"], "double"),
        (["1", "1e999"], "string"),
        (['""'], "string"),
    ],
)
def test_infers_narrowest_compatible_type(spark, values, expected):
    text = "\n".join(["amount", *values])
    files_df = make_source_df(
        spark, "order_csv_files", [{"file_id": 1, "csv_text": text}]
    )
    assert deliveries.profile(files_df).first().inferred_type == expected


def test_headers_ignore_ascii_case_only(spark):
    kelvin_sign = chr(0x212A)
    text = build_csv_export([]).replace("risk", f"ris{kelvin_sign}")
    files_df = make_source_df(
        spark, "order_csv_files", [{"file_id": 1, "csv_text": text}]
    )
    assert (
        deliveries.check_headers(files_df).first().missing_fields
        == "late_delivery_risk"
    )


def test_large_file_with_long_field_is_not_truncated(spark):
    city = 'a "long",\nway ' * 20_000
    records = [record(order_status=str(i)) for i in range(8000)]
    records.append(record(order_city=city))
    text = build_csv_export(records)
    assert len(text) > 2**20
    files_df = make_source_df(
        spark, "order_csv_files", [{"file_id": 1, "csv_text": text}]
    )
    expected = [(1, *(row[name] for name in ITEM_SCHEMA)) for row in records]
    assert_same_rows(deliveries.landing_rows(files_df).collect(), expected)


def test_land_deliveries_reports_rejected_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        build_csv_export([record()], [*reversed(ITEM_SCHEMA)]), "utf-8-sig"
    )
    (input_dir / "short.csv").write_text(
        build_csv_export([record()], list(ITEM_SCHEMA)[1:])
    )
    (input_dir / "empty.csv").write_text("")
    (input_dir / "notes.txt").write_text("not an export")

    result = land_deliveries(
        read_deliveries(spark, str(input_dir)), str(tmp_path / "landing")
    )

    assert [row.category_name for row in result.records.collect()] == ["Tents"]
    assert {row.file_name: row.missing_fields for row in result.refused.collect()} == {
        "short.csv": "category_name",
        "empty.csv": ",".join(sorted(ITEM_SCHEMA)),
        "notes.txt": ",".join(sorted(ITEM_SCHEMA)),
    }


@pytest.mark.parametrize(
    "encoding, read_as", [("ISO-8859-1", "Caf\xe9"), ("utf-8", "Caf\ufffd")]
)
def test_decodes_latin1_delivery_with_given_encoding(
    spark, tmp_path, encoding, read_as
):
    (tmp_path / "depot.csv").write_text(
        build_csv_export([record(order_city="Caf\xe9")]), "latin-1"
    )
    files_df = read_deliveries(spark, str(tmp_path), encoding)
    assert deliveries.landing_rows(files_df).first().order_city == read_as
