"""Test that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from orderloom.models.inputs import NUMERIC_INPUTS
from orderloom.queries.common_sql import ITEMS, VIEW_ITEMS
from orderloom.queries.dashboard import sampled_dash_totals
from orderloom.queries.model_inputs import approx_input_quantiles
from orderloom.queries.model_inputs_sql import ELIGIBLE
from orderloom.queries.reports import approx_distinct_reach
from tests.support import run_sql


def test_approx_distinct_counts_within_tolerance(spark, tables):
    _, rows = run_sql(
        tables,
        f"""SELECT order_year, order_month, count(*), count(DISTINCT customer_id),
                count(DISTINCT order_id), count(DISTINCT order_country || chr(1) || order_city)
            FROM {ITEMS} GROUP BY ROLLUP (order_year, order_month)""",
    )
    exact_counts = {row[:2]: row[2:] for row in rows}
    approx_rows = approx_distinct_reach(spark, tables).collect()
    assert len(approx_rows) == len(exact_counts)
    for year, month, n_items, *estimates in approx_rows:
        expected_n_items, *distinct_counts = exact_counts[year, month]
        assert n_items == expected_n_items
        assert estimates == pytest.approx(distinct_counts, rel=0.05)


def test_approx_quantiles_within_rank_tolerance(spark, tables):
    _, rows = run_sql(tables, f"SELECT {', '.join(NUMERIC_INPUTS)} FROM {ELIGIBLE}")
    sorted_values = {
        name: sorted(column) for name, column in zip(NUMERIC_INPUTS, zip(*rows))
    }
    quantiles = sorted(approx_input_quantiles(spark, tables).collect())
    assert [row[:2] for row in quantiles] == [
        (name, k) for name in sorted(sorted_values) for k in range(1, 32)
    ]
    assert quantiles == sorted(
        quantiles, key=lambda row: (row.input_name, row.cut_value)
    )
    for name, quantile_index, n_items, value in quantiles:
        target_rank = n_items * quantile_index / 32
        tolerance = 0.001 * n_items + 1
        lower_rank = bisect_left(sorted_values[name], value)
        upper_rank = bisect_right(sorted_values[name], value)
        assert n_items == len(rows) and lower_rank < upper_rank
        assert (
            lower_rank <= target_rank + tolerance
            and upper_rank >= target_rank - tolerance
        )


def test_sampled_totals_within_tolerance(spark, tables):
    _, rows = run_sql(
        tables,
        f"""SELECT view_id, count(order_item_id), sum(sales_per_customer),
                sum(sales_per_customer ** 2), avg(late_delivery_risk)
            FROM dashboard_views LEFT JOIN {VIEW_ITEMS} USING (view_id) GROUP BY ALL""",
    )
    estimates = sorted(sampled_dash_totals(spark, tables).collect())
    for estimate, (view_id, n_items, sales, sum_squares, late_rate) in zip(
        estimates, sorted(rows), strict=True
    ):
        assert estimate.view_id == view_id
        assert estimate.estimated_orders == 10 * estimate.sample_items <= 10 * n_items
        if not estimate.sample_items:
            assert estimate[1:] == (0, 0, 0, 0)
        if n_items >= 1000:
            assert estimate.estimated_orders == pytest.approx(
                n_items, abs=15 * sqrt(n_items)
            )
            assert estimate.estimated_sales == pytest.approx(
                sales, abs=15 * sqrt(sum_squares)
            )
            assert estimate.late_delivery_rate == pytest.approx(
                late_rate, abs=8 / sqrt(n_items)
            )
