"""Grouped metrics built from additive partial aggregates.

Every report or panel metric is a formula over plain sums, its partial aggregates (``tallies``).
Partial aggregates of the same spec can be merged by addition, so one definition supports batch
reports, roll-ups from finer groups, streaming state and retractions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.conditions import lookup
from orderloom.functions.money import from_cents, round_half_up, to_cents
from orderloom.schema import ColumnTypes


class Metric(ABC):
    """Base class for a numeric metric computed per group."""

    sql_type = "double"

    @abstractmethod
    def tallies(self) -> list[str]:
        """Return the column names of the partial aggregates that the metric needs."""

    @abstractmethod
    def terms(self) -> list[Column | str]:
        """Return the per-row expression to sum for each partial aggregate."""

    @abstractmethod
    def value(self) -> Column:
        """Compute the final value from the partial aggregate columns."""


@dataclass(frozen=True)
class Count(Metric):
    """The number of items."""

    sql_type = "bigint"

    def tallies(self) -> list[str]:
        return ["item_count"]

    def terms(self) -> list[Column | str]:
        return [F.lit(1)]

    def value(self) -> Column:
        return F.col(*self.tallies())


@dataclass(frozen=True)
class Sum(Metric):
    """The sum of a column, such as a 0/1 flag; null if there are no values."""

    column: str
    sql_type: str = "bigint"

    def tallies(self) -> list[str]:
        return [f"{self.column}_sum"]

    def terms(self) -> list[Column | str]:
        return [self.column]

    def value(self) -> Column:
        return F.col(*self.tallies())


@dataclass(frozen=True)
class Money(Metric):
    """The sum of a monetary column, exact to the cent; null if there are no values."""

    column: str

    def tallies(self) -> list[str]:
        return [f"{self.column}_cents"]

    def terms(self) -> list[Column | str]:
        return [to_cents(self.column)]

    def value(self) -> Column:
        return from_cents(F.col(*self.tallies()))


@dataclass(frozen=True)
class Mean(Metric):
    """The mean of the non-null values; null if there are none."""

    column: str
    decimals: int | None = None

    def tallies(self) -> list[str]:
        return [f"{self.column}_sum", f"{self.column}_count"]

    def terms(self) -> list[Column | str]:
        return [self.column, F.isnotnull(self.column).cast("int")]

    def value(self) -> Column:
        mean = F.try_divide(*self.tallies())
        return mean if self.decimals is None else round_half_up(mean, self.decimals)


@dataclass(frozen=True)
class OrZero(Metric):
    """A wrapper that replaces another metric's null result with 0."""

    figure: Metric

    @property
    def sql_type(self) -> str:
        return self.figure.sql_type

    def tallies(self) -> list[str]:
        return self.figure.tallies()

    def terms(self) -> list[Column | str]:
        return self.figure.terms()

    def value(self) -> Column:
        return F.zeroifnull(self.figure.value())


@dataclass(frozen=True)
class AggregationSpec:
    """Grouping keys and the named metrics to compute for each group.

    Groups sort by ``ranked_by`` descending, then by keys ascending, nulls last. ``top`` limits the
    number of groups in a ranking. Methods accept ``extra_keys``, such as a view ID, to group by.
    """

    keys: Sequence[str]
    figures: Mapping[str, Metric]
    ranked_by: str | None = None
    top: int | None = None

    def tallies(self) -> list[str]:
        """Return the partial aggregate column names, deduplicated across metrics."""
        names = (name for metric in self.figures.values() for name in metric.tallies())
        return list(dict.fromkeys(names))

    def shape(self, key_types: ColumnTypes) -> ColumnTypes:
        """Return the output schema as a mapping of column names to SQL types."""
        metric_types = {name: metric.sql_type for name, metric in self.figures.items()}
        return {**{key: key_types[key] for key in self.keys}, **metric_types}

    def of(self, items: DataFrame) -> DataFrame:
        """Aggregate the items into final metrics, in no particular order."""
        return self.finish(self.tally(items))

    def tally(
        self, items: DataFrame, *extra_keys: str, weight: str | None = None
    ) -> DataFrame:
        """Compute partial aggregates. Rows with -1 in the ``weight`` column are retracted."""
        return items.groupBy(*self._keys(extra_keys)).agg(
            *_sums(self.figures.values(), weight)
        )

    def merge(self, partials: DataFrame, *extra_keys: str) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""
        return partials.groupBy(*self._keys(extra_keys)).agg(*self.merging())

    def merging(self) -> list[Column]:
        """Return the aggregate expressions of ``merge``, for callers that do their own grouping."""
        return [F.sum(name).alias(name) for name in self.tallies()]

    def finish(self, partials: DataFrame, *extra_keys: str) -> DataFrame:
        """Compute final metrics from partial aggregates."""
        return partials.select(*self._keys(extra_keys), *self.values())

    def values(self) -> list[Column]:
        """Return the metric columns of ``finish``, for callers that also select other columns."""
        return [metric.value().alias(name) for name, metric in self.figures.items()]

    def order(self) -> list[Column]:
        metric_order = [F.desc(self.ranked_by)] if self.ranked_by else []
        return metric_order + [F.asc_nulls_last(key) for key in self.keys]

    def rank(self, metrics_df: DataFrame, *partition_keys: str) -> DataFrame:
        """Add each group's rank within its partition as ``place`` and apply any ``top`` limit."""
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*self.order())
        )
        ranked_df = metrics_df.withColumn("place", row_number)
        return ranked_df.filter(F.col("place") <= self.top) if self.top else ranked_df

    def _keys(self, extra_keys: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([*extra_keys, *self.keys]))


def compute_partial_aggregates(
    items: DataFrame, specs: Mapping[str, AggregationSpec]
) -> DataFrame:
    """Compute partial aggregates for specs with different keys in one scan and one shuffle.

    The ``summary`` column names the spec that a row belongs to; keys it does not use are null.
    """
    keys = list(dict.fromkeys(key for spec in specs.values() for key in spec.keys))
    metrics = [metric for spec in specs.values() for metric in spec.figures.values()]

    def grouping_id(spec: AggregationSpec) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in spec.keys
        )

    names_by_id = {grouping_id(spec): name for name, spec in specs.items()}
    groups = items.groupingSets([list(spec.keys) for spec in specs.values()], *keys)
    return groups.agg(
        lookup(names_by_id, F.grouping_id()).alias("summary"), *_sums(metrics)
    )


def _sums(metrics: Iterable[Metric], weight: str | None = None) -> list[Column]:
    """Build the sum expressions that compute the metrics' partial aggregates."""
    terms = {}
    for metric in dict.fromkeys(metrics):
        terms.update(zip(metric.tallies(), metric.terms(), strict=True))
    if weight:
        factor = F.col(weight).cast("bigint")
        terms = {name: F.try_multiply(factor, term) for name, term in terms.items()}
    return [F.sum(term).alias(name) for name, term in terms.items()]
