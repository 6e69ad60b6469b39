"""Column expressions for parsing an entire CSV file stored as a single string value.

Fields are comma-delimited and quoted with ``"``; ``""`` escapes a quote in a quoted field. Records
end at an unquoted LF or CRLF. A leading byte-order mark and empty lines are skipped. All regex
quantifiers are possessive, so matching takes linear time and constant stack at any record length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.conditions import lookup
from orderloom.functions.export_fields import is_numeric_string
from orderloom.schema import CSV_HEADERS

_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_PREFIX}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?:{_BYTE_ORDER_MARK})?+((?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+)"

_MAX_INT = 2**31 - 1

# Candidate types for schema inference, ordered from narrowest to widest.
WIDENING_TYPES = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(WIDENING_TYPES))


def decoded(content: Column, encoding: str) -> Column:
    """Decode bytes to a string. Invalid UTF-8 is replaced with U+FFFD, as in Spark's CSV reader."""
    if encoding.upper() == "UTF-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content.cast("binary"), encoding)


def split_data_records(text: Column) -> Column:
    """Split CSV text into an array of raw records, excluding the header."""
    return F.slice(F.regexp_extract_all(text, F.lit(_RECORD)), 2, _MAX_INT)


def head_text(text: Column, num_records: int) -> Column:
    """Truncate CSV text to the header and the first ``num_records`` data records."""
    blank_lines = rf"(?:{_BYTE_ORDER_MARK})?+(?:\r?\n)*+"
    return F.regexp_extract(
        text, rf"\A(?:{blank_lines}{_RECORD}){{0,{num_records + 1}}}+", 0
    )


def split_values(record: Column) -> Column:
    """Split a record into unquoted fields. Records without quotes use a plain comma split."""
    unquoted = F.transform(_split_raw_fields(record), _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def value_at(values: Column, index: Column | int) -> Column:
    """Return the ``split_values`` element at a 0-based index, or null if empty or out of bounds."""
    return F.nullif(F.get(values, index), F.lit(""))


def strip_trailing_cr(value: Column) -> Column:
    """Strip one trailing CR, returning null if it was the only character."""
    stripped = F.nullif(F.left(value, F.length(value) - 1), F.lit(""))
    return F.when(value.endswith("\r"), stripped).otherwise(value)


def header_names(text: Column) -> Column:
    """Return the header names, with null for empty names. An empty file gives an empty array."""
    fields = _split_raw_fields(F.regexp_extract(text, _RECORD, 1))
    return F.transform(
        fields, lambda field: F.when(~field.isin("", '""'), _unquote(field))
    )


def item_field_named(header: Column) -> Column:
    """Map a header to its item field, ignoring ASCII case only. Unknown headers map to null."""
    lowercase_header = F.translate(
        header, string.ascii_uppercase, string.ascii_lowercase
    )
    return lookup(
        {name.lower(): field for field, name in CSV_HEADERS.items()}, lowercase_header
    )


def infer_type_index(value: Column) -> Column:
    """Return the ``WIDENING_TYPES`` index of the value's narrowest type, or null for null input.

    Numeric strings sort before ':', so most text is ruled out without evaluating a regex.
    """
    bigint_value = value.try_cast("bigint")
    is_integer = value.rlike(r"\A[+-]?[0-9]++\z") & bigint_value.isNotNull()
    return (
        F.when(value == "NaN", _DOUBLE)
        .when(value >= ":", _STRING)
        .when(
            is_integer,
            F.when(bigint_value.between(-_MAX_INT - 1, _MAX_INT), _INT).otherwise(
                _BIGINT
            ),
        )
        .when(is_numeric_string(value), _DOUBLE)
        .when(value.isNotNull(), _STRING)
    )


def _split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes. An empty record gives an empty array."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"(?!\A,\z),({_FIELD})")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
