"""Test dashboard results for a given filter selection."""

import pytest

from orderloom.errors import MissingInputError
from orderloom.operators import dashboard
from orderloom.operators.dashboard import FilterSelection
from orderloom.plans.reporting import MaterializedDashboard, refresh_dashboard
from orderloom.queries import dashboard_sql
from orderloom.queries.common_sql import ITEMS, VIEW_ITEMS
from orderloom.queries.dashboard import dashboard_from_tallies
from orderloom.sources.items import read_items
from orderloom.sources.tables import table_location
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_source_tables,
)

SELECTIONS = [
    FilterSelection(countries=["North", "", "North"]),
    FilterSelection(
        ["North", "north", "Land 1"], ["North", "Shelf 2", "*"], [2024, 2025]
    ),
    FilterSelection(years=[2019]),
]


def write_filtered_tables(output_dir, tables_dir, selection):
    """Write source tables containing only the selected items and one unfiltered dashboard view."""

    def matches_filter(allowed_values, value):
        return not allowed_values or value in allowed_values

    items = [
        row
        for row in read_table_rows(tables_dir, "order_items")
        if matches_filter(selection.countries, row["order_country"])
        and matches_filter(selection.categories, row["category_name"])
        and matches_filter(selection.years, row["order_date"].year)
    ]
    return write_source_tables(
        output_dir, order_items=items, dashboard_views=[{"view_id": 1}]
    )


@pytest.mark.parametrize("selection", SELECTIONS)
def test_filtered_page_matches_sql(spark, awkward_tables, tmp_path, selection):
    page_df = refresh_dashboard(
        spark, table_location(awkward_tables, "order_items"), selection
    )
    filtered_tables = write_filtered_tables(tmp_path, awkward_tables, selection)
    assert_matches_sql(page_df, filtered_tables, dashboard_sql.DASHBOARD_REFRESH_SQL)


@pytest.mark.parametrize("selection", [FilterSelection(), SELECTIONS[-1]])
def test_panel_rows_are_in_display_order(spark, awkward_tables, tmp_path, selection):
    filtered_tables = write_filtered_tables(tmp_path, awkward_tables, selection)

    def order_by_rank(sql):
        return f"SELECT * EXCLUDE (view_id, place) FROM ({sql}) ORDER BY place"

    totals_sql = f"({dashboard_sql.DASH_TOTALS_SQL})"
    monthly_sales_sql = f"({dashboard_sql.DASH_MONTHLY_SALES_SQL})"
    reference_queries = {
        "totals": f"SELECT * EXCLUDE (view_id, country_count) FROM {totals_sql}",
        "country_count": f"SELECT country_count FROM {totals_sql}",
        "category_sales": order_by_rank(dashboard_sql.DASH_CATEGORY_SALES_SQL),
        "delivery_status": order_by_rank(dashboard_sql.DASH_DELIVERY_STATUS_SQL),
        "country_performance": order_by_rank(
            dashboard_sql.DASH_COUNTRY_PERFORMANCE_SQL
        ),
        "monthly_sales": f"SELECT * EXCLUDE (view_id) FROM {monthly_sales_sql} ORDER BY ALL",
        "risk_by_mode": order_by_rank(dashboard_sql.DASH_RISK_BY_MODE_SQL),
        "top_orders": order_by_rank(dashboard_sql.DASH_TOP_ORDERS_SQL),
    }
    items_df = selection.apply(
        read_items(spark, table_location(awkward_tables, "order_items"))
    )
    panels = dashboard.build_panels(items_df)
    actual = {name: (df.columns, df.collect()) for name, df in panels.items()}
    assert actual == {
        name: run_sql(filtered_tables, sql) for name, sql in reference_queries.items()
    }


def test_materialized_dashboard_matches_full_refresh(spark, awkward_tables, tmp_path):
    items_path = table_location(awkward_tables, "order_items")
    with pytest.raises(MissingInputError):
        MaterializedDashboard(spark, f"{tmp_path}/tallies")
    materialized = MaterializedDashboard.store(
        read_items(spark, items_path), f"{tmp_path}/tallies"
    )
    for selection in (FilterSelection(), *SELECTIONS):
        page_df = materialized.page(selection)
        assert all("/tallies/" in path for path in page_df.inputFiles())
        assert_same_rows(
            page_df.collect(), refresh_dashboard(spark, items_path, selection).collect()
        )


def test_all_view_pages_and_filter_options_match_sql(spark, tables):
    _, options = run_sql(tables, dashboard_sql.DASHBOARD_FILTER_OPTIONS_SQL)
    expected = [(None, name, rank, value, *[None] * 5) for name, value, rank in options]
    for view in read_table_rows(tables, "dashboard_views"):
        view_items_sql = f"(FROM {VIEW_ITEMS} WHERE view_id = {view['view_id']})"
        _, page_rows = run_sql(
            tables, dashboard_sql.DASHBOARD_REFRESH_SQL.replace(ITEMS, view_items_sql)
        )
        expected += [(view["view_id"], *row) for row in page_rows]
    assert_same_rows(dashboard_from_tallies(spark, tables).collect(), expected)
