"""Queries that update a persistent table and return its final state."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.incremental import (
    CleanTable,
    ItemStore,
    RestatedMonthlySales,
    split_into_loads,
    write_history,
)
from orderloom.queries import _inputs
from orderloom.runtime.workspace import new_folder
from orderloom.sources.tables import read_table


def incremental_clean_load(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the raw export into the clean table in three incremental loads and return the table."""
    table = CleanTable(spark, new_folder(spark, "clean-table"))
    _at_least_once(
        split_into_loads(_inputs.records(spark, tables), "exported_at", 3), table.merge
    )
    return table.read()


def upsert_item_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the change feed to the item store in two incremental loads and return the store."""
    store = ItemStore(spark, new_folder(spark, "item-store"))
    store.start_from(read_table(spark, tables, "order_items"))
    _at_least_once(
        split_into_loads(_inputs.changes(spark, tables), "received_at", 2), store.apply
    )
    return store.read()


def refresh_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Apply late-arriving corrections to the stored monthly report and return it with deltas."""
    items = read_table(spark, tables, "order_items")
    report = RestatedMonthlySales(spark, new_folder(spark, "monthly-sales"))
    report.start_from(items)
    report.refresh(items, _inputs.changes(spark, tables))
    return report.read()


def item_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return every stored version of each item with its validity period (SCD Type 2)."""
    items = read_table(spark, tables, "order_items")
    folder = new_folder(spark, "history")
    return write_history(items, _inputs.changes(spark, tables), folder)


def _at_least_once(
    loads: Iterable[tuple[str, DataFrame]], apply_load: Callable[[str, DataFrame], bool]
) -> None:
    """Apply the loads in order, then replay the first to simulate a scheduler retry."""
    first_load, *remaining_loads = loads
    for load_name, load_df in (first_load, *remaining_loads, first_load):
        apply_load(load_name, load_df)
