"""Jobs that publish reports, precomputed dashboard tables and extracts."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import dashboard, dashboard_page, estimates
from orderloom.operators.reports import REPORTS
from orderloom.operators.summaries import compute_partial_aggregates
from orderloom.operators.views import join_items_to_views
from orderloom.runtime import files
from orderloom.runtime.scaling import run_concurrently
from orderloom.runtime.workspace import checkpoint_to_parquet
from orderloom.schema import FEATURES_SCHEMA
from orderloom.sources.items import read_items
from orderloom.sources.json_lines import (
    ROWS_PER_FILE,
    read_json_lines,
    write_json_lines,
)
from orderloom.sources.parquet import read_parquet, write_parquet
from orderloom.sources.stages import write_and_count

log = logging.getLogger(__name__)

EXTRACT_COLUMNS = (
    "order_item_id",
    "order_date",
    "category_name",
    "order_country",
    "shipping_mode",
    "delivery_status",
    "sales_per_customer",
)


def run_reports(
    spark: SparkSession, items_path: str, output: str, *, unmarked: bool = False
) -> dict[str, int]:
    """Overwrite one JSON Lines directory per report under ``output`` and return the row counts.

    All four reports are computed from a single scan of the items. Each is written in display order,
    as a single file if it fits within ``ROWS_PER_FILE``.
    """
    items = read_items(spark, items_path, unmarked=unmarked)
    for name in REPORTS:
        files.require_source_outside_target(spark, items_path, f"{output}/{name}")
    obs = Observation()
    counts = [F.count_if(F.col("summary") == name).alias(name) for name in REPORTS]
    agg_df = checkpoint_to_parquet(
        compute_partial_aggregates(items, REPORTS).observe(obs, *counts)
    )
    row_counts = obs.get

    def write_report(name: str) -> None:
        spec = REPORTS[name]
        report_df = spec.finish(agg_df.filter(F.col("summary") == name))
        if row_counts[name] <= ROWS_PER_FILE:
            sorted_df = report_df.coalesce(1).sortWithinPartitions(*spec.order())
        else:
            sorted_df = report_df.orderBy(*spec.order())
        write_json_lines(sorted_df, f"{output}/{name}")

    run_concurrently(spark, [partial(write_report, name) for name in REPORTS])
    log.info("Published the reports on %s in %s: %s", items_path, output, row_counts)
    return row_counts


def read_report(spark: SparkSession, reports_path: str, name: str) -> DataFrame:
    """Read a published report using its declared schema."""
    return read_json_lines(
        spark, f"{reports_path}/{name}", REPORTS[name].shape(FEATURES_SCHEMA)
    )


def refresh_dashboard(
    spark: SparkSession,
    items_path: str,
    selection: dashboard.FilterSelection,
    *,
    unmarked: bool = False,
) -> DataFrame:
    """Compute all dashboard panels for the selected countries, categories and years."""
    items = read_items(spark, items_path, unmarked=unmarked)
    return dashboard_page.page(selection.apply(items))


class MaterializedDashboard:
    """Serves exact results for any filter from stored aggregates, without rescanning the items.

    The aggregates are a single table whose files are listed when it is opened, so all queries see
    the same snapshot.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        files.require_exists(spark, path)
        files.require_success_marker(spark, path)
        self.cells = read_parquet(
            spark, path, required=["summary", *dashboard.FILTERS.values()]
        )

    @classmethod
    def store(cls, items: DataFrame, path: str) -> MaterializedDashboard:
        """Overwrite ``path`` with partial aggregates of the items."""
        write_parquet(dashboard_page.aggregate_cells(items), path)
        return cls(items.sparkSession, path)

    def page(self, selection: dashboard.FilterSelection) -> DataFrame:
        return dashboard_page.build_page_from_cells(selection.apply(self.cells))

    def pages(self, views: DataFrame) -> DataFrame:
        return dashboard_page.build_view_pages(self.cells, views)

    def filter_options(self) -> DataFrame:
        return dashboard.filter_options(
            self.cells.filter("summary = 'country_performance'")
        )


def filter_lists(options: DataFrame) -> dict[str, list]:
    """Collect all options into one list per filter, in display order, with years as integers."""
    values_by_filter: dict[str, list] = {name: [] for name in dashboard.FILTERS}
    for name, value, _ in options.orderBy("place").collect():
        values_by_filter[name].append(int(value) if name == "years" else value)
    return values_by_filter


def build_dashboard_payload(items: DataFrame) -> dict[str, list[dict]]:
    """Collect each panel's rows in display order as dicts for a web frontend to render."""
    panels = dashboard.build_panels(items)
    results = run_concurrently(
        items.sparkSession, [panel.collect for panel in panels.values()]
    )
    return {name: [row.asDict() for row in rows] for name, rows in zip(panels, results)}


def write_cube(items: DataFrame, output: str) -> DataFrame:
    """Write a cube of precomputed KPIs for all combinations of single-value filters."""
    return write_parquet(dashboard.cube(items), output)


def write_hll_sketches(items: DataFrame, output: str) -> DataFrame:
    """Write monthly HLL sketches for estimating distinct counts over any range of months."""
    return write_parquet(estimates.build_monthly_hll_sketches(items), output)


def write_sample(items: DataFrame, output: str) -> DataFrame:
    """Write the item sample used to compute previews."""
    return write_parquet(estimates.sample(items), output)


def export_views(items: DataFrame, views: DataFrame, output: str) -> DataFrame:
    """Overwrite the output with one partition per non-empty view, using a single scan."""
    extracts = join_items_to_views(items, views).select("view_id", *EXTRACT_COLUMNS)
    return write_parquet(extracts, output, "view_id")


def export_json(df: DataFrame, output: str) -> int:
    """Overwrite the output with ``df`` as JSON Lines and return the number of rows written."""
    rows_written = write_and_count(df, output)
    log.info("Exported %d rows to %s.", rows_written, output)
    return rows_written
