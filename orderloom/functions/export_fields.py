"""Column expressions for parsing an export's string fields into typed values.

A null or empty field is *missing*. A non-empty field that cannot be parsed as its type is
*unreadable*. Both parse to null, so a bad record never fails a job, regardless of ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.schema import ITEM_SCHEMA

_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Fast path for the most common number format. Matches are always finite, so no try_cast is needed.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]++)?\z"

# M/d/yyyy H:mm, capturing month, day, year and time. Year zero is invalid.
_DATE_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)


def is_finite(number: Column) -> Column:
    """Check that the number is neither NaN nor infinite."""
    return F.abs(number) < math.inf


def is_numeric_string(text: Column) -> Column:
    """Check for a finite number in decimal or scientific notation, allowing space padding."""
    return text.rlike(_PLAIN_NUMBER_PATTERN) | (
        text.rlike(_NUMBER_PATTERN) & is_finite(text.try_cast("double"))
    )


def read_text(text: Column) -> Column:
    """Trim spaces but not tabs. Empty input becomes null; space-only input becomes ''."""
    return F.when(text != "", F.trim(text))


def read_double(text: Column) -> Column:
    """Parse a string as a double. Adding zero normalizes -0 to 0.

    A plain cast would also accept tab padding, ``3d``, ``NaN`` and numbers that overflow.
    """
    return F.when(is_numeric_string(text), text.try_cast("double") + 0.0)


def read_int(text: Column) -> Column:
    """Parse a string as an int, truncating toward zero. Return null on 32-bit overflow."""
    is_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    truncated = text.try_cast("double").try_cast("int")
    return F.when(is_digit, text.cast("int")).when(
        text.rlike(_NUMBER_PATTERN), truncated
    )


def read_date(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` as ``timestamp_ntz``, returning null for an invalid date or time."""
    reordered = F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2 $4")
    return F.when(text.rlike(_DATE_PATTERN), reordered.try_cast("timestamp_ntz"))


_PARSERS = {
    "string": read_text,
    "double": read_double,
    "int": read_int,
    "timestamp_ntz": read_date,
}


def read_field(field: str) -> Column:
    """Parse the named string column as its ``ITEM_SCHEMA`` type."""
    return _PARSERS[ITEM_SCHEMA[field]](F.col(field))


def is_missing(field: str) -> Column:
    """Check whether the field is null or empty."""
    return F.isnull(field) | (F.col(field) == "")


def is_unreadable(field: str) -> Column:
    """Check whether the field is present but cannot be parsed as its type."""
    return ~is_missing(field) & F.isnull(read_field(field))
