"""Helpers for summing and rounding monetary amounts with results independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point error is at least this many decimal places beyond the displayed precision.
_GUARD_DECIMALS = 7


def to_cents(column_name: str) -> Column:
    """Convert an amount column to cents, keeping the double type.

    Double addition is exact for integers up to 2**53, so summing whole cents is as accurate as
    using decimals, at the speed of doubles and without decimal overflow. Fractional cents are kept.
    """
    amount = F.col(column_name)
    cents = amount * 100
    return F.when(_has_whole_cents(amount), F.rint(cents)).otherwise(cents)


def from_cents(cents: Column) -> Column:
    """Convert cents to an amount with two decimal places, rounding half away from zero."""
    return round_half_up(cents, 0) / 100


def exact_sum(column_name: str) -> Column:
    """Sum an amount column to the cent, returning null if there are no non-null values."""
    return from_cents(F.sum(to_cents(column_name)))


def round_to_cents(column_name: str) -> Column:
    """Round to two decimal places. Most amounts are whole cents and skip the costly ``F.round``."""
    amount = F.col(column_name)
    return F.when(_has_whole_cents(amount), amount).otherwise(F.round(amount, 2))


def round_half_up(number: Column, scale: int) -> Column:
    """Round half away from zero, even if floating-point error leaves a value just short of a tie."""
    return F.round(F.round(number, scale + _GUARD_DECIMALS), scale)


def _has_whole_cents(amount: Column) -> Column:
    return F.rint(amount * 100) / 100 == amount
