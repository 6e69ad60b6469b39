"""Helpers for building predicates and lookup expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[Column | str]) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(map(F.isnotnull, columns))


def concat_matching_names(
    predicate: Callable[[str], Column], names: Iterable[str]
) -> Column:
    """Return the names that satisfy the predicate, sorted and comma-separated, or '' if none do."""
    return F.concat_ws(",", *(F.when(predicate(name), name) for name in sorted(names)))


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up the key in a small map of literals, returning null if it is not found."""
    entries = map(F.lit, chain.from_iterable(mapping.items()))
    return F.try_element_at(F.create_map(*entries), key)
