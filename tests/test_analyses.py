"""Test analytics operators on small synthetic datasets against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from orderloom.operators import forecasting, profiling, service
from orderloom.operators.features import with_features
from orderloom.queries.reports import forecast_demand
from tests.support import assert_same_rows, make_source_df, item, run_sql

MONDAY = datetime(2024, 1, 1)


def items(spark, overrides):
    """Build a feature DataFrame with one default item per dict of field overrides."""
    rows = [item(item_id, **fields) for item_id, fields in enumerate(overrides)]
    return with_features(make_source_df(spark, "order_items", rows))


def test_spelling_variants_match_across_case_whitespace_and_accents(spark):
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    acute = "\N{COMBINING ACUTE ACCENT}"
    variants = ["Peru", f"Peru{acute}", f"Per{replacement_char}", "PERÚ", "\tPe rú\xa0"]
    cities = [
        "Perú",
        "Perú",
        *variants,
        "Münster",
        "Münster",
        "Mönster",
        "Pera",
        None,
        f"X{replacement_char}",
    ]
    cities += [f"M{replacement_char}nster"] * 3
    variants_df = profiling.spelling_variants(
        items(spark, [{"order_city": city} for city in cities])
    )
    expected = [("order_city", spelling, 1, "Perú", 2) for spelling in variants]
    assert_same_rows(
        variants_df.collect(),
        [*expected, ("order_city", f"M{replacement_char}nster", 3, "Münster", 2)],
    )


def test_column_profile(spark):
    overrides = [
        {"order_city": "", "order_item_quantity": -1, "order_date": MONDAY},
        {"order_city": None, "order_item_quantity": None},
        {"order_city": "Åby", "order_item_quantity": 7},
    ]
    items_df = items(spark, overrides).select(
        "order_city", "order_item_quantity", "order_date"
    )
    latest = datetime(2024, 3, 5, 9, 30)
    assert profiling.column_profile(items_df).collect() == [
        (1, "order_city", "string", 3, 1, 1, 3, None, None, None, None),
        (2, "order_item_quantity", "int", 3, 1, None, None, -1.0, 7.0, None, None),
        (
            3,
            "order_date",
            "timestamp_ntz",
            3,
            0,
            None,
            None,
            None,
            None,
            MONDAY,
            latest,
        ),
    ]


def test_recommended_days_uses_90th_percentile(spark):
    high_volume = [
        {"real_shipping_days": days} for days in (1, 2, 2, 3, 3, 4, 5, 6, 7, 30, None)
    ]
    low_volume = [
        {"real_shipping_days": days, "shipping_mode": "Rare"} for days in range(1, 10)
    ]
    assert_same_rows(
        service.recommended_days(items(spark, high_volume + low_volume)).collect(),
        [
            ("Regular", "Sudland", 11, 4.0, 0.6, 3, 7, True),
            ("Rare", "Sudland", 9, 4.0, 4 / 9, 5, 9, False),
        ],
    )


def test_alerts_require_baseline_within_12_weeks_and_min_sample_size(spark):
    def build_week(mode, week_offset, n_late, n_on_time):
        sunday = MONDAY + timedelta(weeks=week_offset, days=6, hours=23)
        common_fields = {"shipping_mode": mode, "order_date": sunday}
        return [
            {**common_fields, "late_delivery_risk": label}
            for label in [1] * n_late + [0] * n_on_time
        ]

    overrides = build_week("near", 0, 4, 36) + build_week("near", 12, 20, 20)
    overrides += build_week("far", 0, 4, 36) + build_week("far", 13, 20, 20)
    overrides += build_week("tiny", 0, 0, 15) + build_week("tiny", 1, 1, 0)
    alerts_df = service.late_rate_alerts(items(spark, overrides)).filter(
        "week_start > '2024-01-01'"
    )
    assert_same_rows(
        alerts_df.drop("order_country").collect(),
        [
            (
                "near",
                date(2024, 3, 25),
                40,
                0.5,
                40,
                0.1,
                0.4 / (0.3 * 0.7 / 20) ** 0.5,
                True,
            ),
            ("far", date(2024, 4, 1), 40, 0.5, 0, None, None, False),
            ("tiny", date(2024, 1, 8), 1, 1.0, 15, 0.0, 4.0, False),
        ],
    )


def test_order_is_late_if_any_item_is_late(spark):
    overrides = [
        {"order_id": 1, "late_delivery_risk": 0, "order_date": datetime(2024, 3, 31)},
        {"order_id": 1, "late_delivery_risk": 1, "order_date": datetime(2024, 4, 1)},
        *[{"order_id": 2, "late_delivery_risk": 0}] * 5,
        *[{"order_id": 3, "late_delivery_risk": 0}] * 6,
        *({"order_id": None, "late_delivery_risk": label} for label in (0, 1)),
    ]
    assert_same_rows(
        service.order_fulfilment(items(spark, overrides)).collect(),
        [
            (2024, 1, "1 item", 2, 2, 0.5, 0.5, 120.0),
            (2024, 1, "2-5 items", 2, 7, 0.5, 6 / 7, 240.0),
            (2024, 1, "6+ items", 1, 6, 1.0, 1.0, 0.0),
        ],
    )


def test_repeat_order_window_includes_day_90(spark):
    purchases = [
        (1, 0, 1),
        (1, 0, 0),
        (1, 90, 0),
        (2, 0, 0),
        (2, 91, 0),
        (3, 1, 1),
        (3, 2, 0),
    ]
    overrides = [
        {
            "customer_id": customer_id,
            "order_date": MONDAY + timedelta(day),
            "late_delivery_risk": label,
        }
        for customer_id, day, label in (*purchases, (None, 300, 1))
    ]
    assert_same_rows(
        service.repeat_orders(items(spark, overrides)).collect(),
        [(2024, True, 2, 0, 1.0), (2024, False, 4, 3, 0.0)],
    )


def test_stable_seasonal_demand_is_forecast_exactly(spark):
    overrides = [
        {
            "order_date": datetime(year, month, 9),
            "order_item_quantity": 9 if month == 12 else 3,
        }
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    overrides.append({"order_country": None, "order_item_quantity": -4})
    assert_same_rows(
        forecasting.demand_forecast(items(spark, overrides)).collect(),
        [
            (
                "Tents",
                country,
                year,
                month,
                is_backtest,
                units if is_backtest else None,
                float(units),
            )
            for year, is_backtest in [(2024, True), (2025, False)]
            for month in range(1, 13)
            for country, units in [("Sudland", 9 if month == 12 else 3), (None, 0)]
        ],
    )


def test_backtest_does_not_leak_holdout_months(spark):
    rows = forecasting.demand_forecast(items(spark, [{}])).collect()
    assert sorted(row.forecast_units for row in rows) == [0.0] * 12 + [2.0] * 12
    assert not forecasting.demand_forecast(items(spark, [])).collect()


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_tables):
    _, rows = run_sql(
        sample_tables,
        """SELECT category_name, order_country, year(order_date) + 1, month(order_date),
            sum(greatest(order_item_quantity, 0))::BIGINT FROM order_items GROUP BY ALL""",
    )
    prior_year_units = {row[:4]: row[4] for row in rows}
    forecasts = forecast_demand(spark, sample_tables).collect()
    backtest_rows = [row for row in forecasts if row.is_backtest]
    forecast_sse = sum(
        (row.forecast_units - row.actual_units) ** 2 for row in backtest_rows
    )
    baseline_sse = sum(
        (prior_year_units.get(row[:4], 0) - row.actual_units) ** 2
        for row in backtest_rows
    )
    actual_total = sum(row.actual_units for row in backtest_rows)
    future_rows = set(forecasts) - set(backtest_rows)
    assert forecast_sse <= 0.7 * baseline_sse
    assert sum(row.forecast_units for row in backtest_rows) == pytest.approx(
        actual_total, rel=0.1
    )
    assert (
        actual_total
        < sum(row.forecast_units for row in future_rows)
        < 1.3 * actual_total
    )
