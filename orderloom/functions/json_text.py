"""Column expressions for validating and parsing individual JSON Lines records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.export_fields import is_finite
from orderloom.schema import ColumnTypes, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}

# Candidate types for schema inference, ordered from narrowest to widest.
WIDENING_TYPES = ("bigint", "double", "string")
_BIGINT, _DOUBLE, _STRING = range(len(WIDENING_TYPES))

# Match the next member of a flat object, capturing its key, a string's quote and a decimal point.
_STRING_BODY = r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_PLAIN_VALUE = rf'(?:("){_STRING_BODY}"|-?(?:0|[1-9][0-9]*+)(?:(\.)[0-9]++)?+)'
_NEXT_MEMBER = rf'\G([{{,] *+"{_STRING_BODY}": *+){_PLAIN_VALUE}(?=[,}}])'

_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def is_blank(line: Column) -> Column:
    """Check whether the line contains only spaces, tabs and line endings."""
    return line.rlike(r"\A[ \t\r\n]*+\z")


def is_object(line: Column) -> Column:
    """Check whether the line is exactly one complete JSON object.

    ``from_json`` stops after the first value. Wrapping the line in an array that ends with a
    sentinel forces it to keep parsing, which detects trailing content. The sentinel contains the
    line's hash, so the line itself cannot forge it.
    """
    sentinel = F.xxhash64(line).cast("string")
    json_array = F.concat(F.lit("["), line, F.lit(',{"_end":"'), sentinel, F.lit('"}]'))
    objects = F.from_json(
        json_array, "array<struct<_end string>>", _STRICT_JSON_OPTIONS
    )
    sentinel_flags = F.transform(
        objects, lambda obj: F.when(obj.isNotNull(), obj["_end"].eqNullSafe(sentinel))
    )
    return sentinel_flags.eqNullSafe(F.lit([False, True]))


def to_storage_schema(schema: ColumnTypes) -> ColumnTypes:
    """Return the JSON storage schema, in which timestamps are strings."""
    return {
        name: "string" if sql_type == "timestamp_ntz" else sql_type
        for name, sql_type in schema.items()
    }


def parse_object(line: Column, schema: ColumnTypes) -> Column:
    """Parse the line into a struct, with null for missing fields and type mismatches."""
    return F.from_json(
        line,
        to_ddl({**to_storage_schema(schema), "_misfit": "string"}),
        _STRICT_JSON_OPTIONS,
    )


def is_fully_parsed(line: Column, parsed: Column) -> Column:
    """Check a cheap sufficient condition for ``is_object`` using the ``parse_object`` result.

    Most lines pass: they parse without errors and their only closing brace is the last character,
    so the parser cannot have stopped early.
    """
    before_brace = F.substring_index(line, "}", 1)
    ends_at_brace = F.octet_length(before_brace) + 1 == F.octet_length(line)
    return parsed["_misfit"].isNull() & line.startswith("{") & ends_at_brace


def wall_clock(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-ddTHH:mm:ss`` as ``timestamp_ntz``, ignoring any UTC offset."""
    return F.regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def cast_value(value: Column, sql_type: str) -> Column:
    """Cast a ``parse_object`` field to its target type. Doubles that overflow become null."""
    if sql_type == "timestamp_ntz":
        return wall_clock(value)
    if sql_type == "double":
        return F.when(is_finite(value), value)
    return value


def outline(line: Column) -> Column:
    """Replace strings and plain numbers with the placeholder values ``"10"``, ``10`` or ``1.0``.

    Field names and types are preserved, and the result is a valid object only if the input is.
    Replacement stops at the first nested, malformed or otherwise unsupported member.
    """
    return F.regexp_replace(line, _NEXT_MEMBER, r"$1$2\1$3\0$2")


def parse_tagged_members(line: Column) -> Column:
    """Parse the object's top-level members into an ordered array of (key, value) strings.

    Every JSON string, including keys, is prefixed with ``s`` to distinguish ``"3"`` from ``3``.
    """
    tagged = F.regexp_replace(line, f'"({_STRING_BODY})"', '"s$1"')
    return F.map_entries(
        F.from_json(tagged, "map<string,string>", _STRICT_JSON_OPTIONS)
    )


def strip_tag(tagged_key: Column) -> Column:
    """Strip the ``s`` prefix from a key returned by ``parse_tagged_members``."""
    return F.substr(tagged_key, F.lit(2))


def infer_type_index(tagged_value: Column) -> Column:
    """Return the ``WIDENING_TYPES`` index of the narrowest type that fits a tagged value."""
    return (
        F.when(F.substring(tagged_value, 1, 1).isin("s", "t", "f", "[", "{"), _STRING)
        .when(tagged_value.rlike(r"\A-?[0-9]++\z"), _BIGINT)
        .when(tagged_value.isNotNull(), _DOUBLE)
    )
