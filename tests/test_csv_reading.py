"""Test that CSV export parsing matches Python's csv module regardless of line endings."""

import csv
import io
import random

import pytest

from orderloom.plans.cleaning import run_cleaning
from orderloom.queries.stages_sql import CLEAN_ORDERS_SQL
from orderloom.schema import CLEAN_SCHEMA, ITEM_SCHEMA
from orderloom.sources import exports
from orderloom.sources.json_lines import read_json_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    build_csv_export,
    record,
    read_table_rows,
)


def write(path, text, encoding="utf-8"):
    path.write_bytes(text.encode(encoding))
    return str(path)


@pytest.mark.parametrize(
    "ending, quoting", [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
)
def test_records_round_trip(spark, awkward_tables, tmp_path, ending, quoting):
    multiline_record = record(order_city='a,"b",c\r\n\n' * 900, payment_type='"\n"')
    records = [
        multiline_record,
        *read_table_rows(awkward_tables, "raw_order_items")[:150],
    ]
    fields = ["Two\nlines", *reversed(ITEM_SCHEMA), "", "Note", "Note"]
    first_csv, second_csv = (
        build_csv_export(subset, fields, lineterminator=ending, quoting=quoting)
        for subset in (records[::2], records[1::2])
    )
    write(tmp_path / "first.csv", first_csv + ending * 2, "utf-8-sig")
    write(
        tmp_path / "second.csv",
        ending + second_csv.replace("Type", "TYPE").removesuffix(ending),
    )
    expected = [[row[name] or None for name in ITEM_SCHEMA] for row in records]
    rows_per_file = [
        exports.read_export(spark, str(path)).collect() for path in tmp_path.iterdir()
    ]
    assert_same_rows(rows_per_file[0] + rows_per_file[1], expected)


def test_cleaning_single_file_matches_sql(spark, awkward_tables, tmp_path):
    text = build_csv_export(read_table_rows(awkward_tables, "raw_order_items"))
    result = run_cleaning(
        spark, write(tmp_path / "export.csv", text), str(tmp_path / "clean")
    )
    assert result.raw_rows == 500
    clean_df = read_json_lines(spark, str(tmp_path / "clean"), CLEAN_SCHEMA)
    assert_matches_sql(clean_df, awkward_tables, CLEAN_ORDERS_SQL)


@pytest.mark.parametrize(
    "encoding, read_as", [("iso-8859-1", "Caf\xe9"), ("UTF-8", "Caf\ufffd")]
)
def test_decodes_latin1_export_with_given_encoding(spark, tmp_path, encoding, read_as):
    export_path = write(
        tmp_path / "export.csv",
        build_csv_export([record(order_city="Caf\xe9")]),
        "latin-1",
    )
    assert (
        exports.read_export(spark, export_path, encoding=encoding).first().order_city
        == read_as
    )


# Synthetic examples of malformed and inconsistent exports.
MESSY_CSV_CASES = {
    "LF header, CRLF records": "a,b\n1,2\r\n3,\r\n\r\n5\r\n",
    "CRLF header, LF records": '\r\na,b\r\n1,2\n\n3,"4"\n5,6',
    "CR only": "a,b,extra\r" + "1,2,3\r" * 3,
    "CR only, long": "a,b,extra\r" + "1,2,3\r" * 20_000,
    "unquoted quote": 'a,b\r\n5" nails,2\r\n3,6"\r\n',
}


def parse_csv_with_python(text):
    header, *records = (row for row in csv.reader(io.StringIO(text, newline="")) if row)
    padded = (row + [""] * len(header) for row in records)
    return header, [
        tuple(value or None for value in row[: len(header)]) for row in padded
    ]


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
@pytest.mark.parametrize("name", MESSY_CSV_CASES)
def test_malformed_csv_matches_python_parser(spark, tmp_path, name, quoted_line_breaks):
    export_path = write(tmp_path / "export.csv", MESSY_CSV_CASES[name])
    actual_df = exports.scan_csv(
        spark, export_path, quoted_line_breaks=quoted_line_breaks
    )
    assert (actual_df.columns, actual_df.collect()) == parse_csv_with_python(
        MESSY_CSV_CASES[name]
    )


def test_mixed_line_endings_inside_and_outside_quotes(spark, tmp_path):
    rng, expected = random.Random(0), []

    def generate_line():
        lengths = rng.choices(range(5), k=rng.choice([1, 2, 3, 3, 3, 4, 5]))
        values = ["".join(rng.choices('a",\\\r\n \0', k=k)) for k in lengths]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(values)
        return buffer.getvalue()[:-2] + rng.choice(["\n", "\r\n", "\n\r\n"])

    for i, header in enumerate(["x,y,z\n", "\r\nX,y,z\r\n", '"x","y","z"\r\n']):
        text = header + "".join(generate_line() for _ in range(5000))
        write(tmp_path / f"{i}.csv", text)
        expected += parse_csv_with_python(text)[1]
    assert_same_rows(exports.read_csv(spark, str(tmp_path)).collect(), expected)


def test_read_fails_on_mismatched_headers(spark, tmp_path):
    write(tmp_path / "a.csv", build_csv_export([record()]))
    write(tmp_path / "b.csv", build_csv_export([record()], [*reversed(ITEM_SCHEMA)]))
    with pytest.raises(Exception, match="CSV header does not conform"):
        exports.read_export(spark, str(tmp_path)).collect()
