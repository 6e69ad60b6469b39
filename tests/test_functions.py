"""Boundary-value tests for column functions and derived features."""

import math
import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderloom.functions import export_fields, json_text, money
from orderloom.operators.features import with_features
from orderloom.runtime.workspace import create_small_df
from tests.support import make_source_df, item


def apply_column_function(spark, column_func, values, sql_type="string"):
    input_df = create_small_df(
        spark, [(value,) for value in values], f"value {sql_type}"
    )
    return dict(input_df.select("value", column_func(F.col("value"))).collect())


def test_read_text_trims_only_leading_and_trailing_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        "a\xa0": "a\xa0",
        "  ": "",
        "": None,
        None: None,
    }
    assert apply_column_function(spark, export_fields.read_text, expected) == expected


def test_read_double_parses_only_finite_numeric_strings(spark):
    expected = {" 1.5 ": 1.5, "+.5": 0.5, "3.": 3.0, "10350E-2": 103.5, "1e-999": 0.0}
    unparseable = [
        "NaN",
        "Infinity",
        "1e999",
        "1,204.50",
        "3d",
        "0x10",
        "\t1",
        "1\n",
        ".",
        " ",
        "",
    ]
    expected |= dict.fromkeys(unparseable)
    assert apply_column_function(spark, export_fields.read_double, expected) == expected


def test_numeric_parsing_matches_reference_regex_for_all_short_strings(spark):
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    alphabet = "07.-+edx \t\0,\N{ARABIC-INDIC DIGIT THREE}"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    doubles = {text: float(text) if pattern.fullmatch(text) else None for text in texts}
    doubles |= {"0x1p3": None, "9" * 299: float("9" * 299), "9" * 309: None}
    assert apply_column_function(spark, export_fields.read_double, doubles) == doubles
    ints = {
        text: None if n is None or abs(n) >= 2**31 else int(n)
        for text, n in doubles.items()
    }
    assert apply_column_function(spark, export_fields.read_int, doubles) == ints


def test_read_double_normalizes_negative_zero(spark):
    (zero,) = apply_column_function(
        spark, export_fields.read_double, ["-0.00"]
    ).values()
    assert math.copysign(1, zero) == 1


def test_read_int_truncates_toward_zero_within_int32_range(spark):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "two": None,
    }
    expected |= {
        "2147483648": None,
        "-2147483648": -(2**31),
        "-2147483649": None,
        "1e999": None,
    }
    assert apply_column_function(spark, export_fields.read_int, expected) == expected


def test_read_date_requires_exact_format_and_valid_date(spark):
    expected = {
        "1/31/2018 22:56": datetime(2018, 1, 31, 22, 56),
        "02/29/2024 00:00": datetime(2024, 2, 29),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    }
    expected |= dict.fromkeys(
        ["2/29/2023 1:00", "1/1/2024 24:00", "1/1/24 1:00", "1/1/0000 0:00"]
    )
    expected |= dict.fromkeys(
        [" 1/1/2024 1:00", "1/1/2024 1:00\n", "2024-01-01 01:00", "1/1/2024"]
    )
    assert apply_column_function(spark, export_fields.read_date, expected) == expected


def test_json_timestamps_preserve_wall_clock_time(spark):
    expected = dict.fromkeys(
        [
            "2023-05-04T10:11:12.000+05:30",
            "2023-05-04T10:11:12Z",
            "2023-05-04T10:11:12",
        ],
        datetime(2023, 5, 4, 10, 11, 12),
    )
    expected |= dict.fromkeys(
        ["2023-05-04", "2023-05-04 10:11:12", "2023-02-30T10:11:12", None]
    )
    assert apply_column_function(spark, json_text.wall_clock, expected) == expected


@pytest.mark.parametrize(
    "amounts, total",
    [
        ([0.1] * 1000, 100.0),
        ([1.005], 1.01),
        ([-1.0, -0.005], -1.01),
        ([0.004, 0.004], 0.01),
        ([1e12, 0.01, -1e12], 0.01),
        ([1e300], 1e300),
        ([None], None),
    ],
)
def test_exact_sum_preserves_precision_and_rounds_half_away_from_zero(
    spark, amounts, total
):
    amounts_df = create_small_df(
        spark, [(amount,) for amount in amounts], "amount double"
    )
    assert amounts_df.select(money.exact_sum("amount")).first()[0] == total


@pytest.mark.parametrize(
    "field, derived, expected",
    [
        (
            "real_shipping_days",
            "shipping_delay",
            {None: None, 3: -1, 9: 5, -(2**31): None},
        ),
        (
            "late_delivery_risk",
            "high_risk_delivery",
            {None: "No", 0: "No", 1: "Yes", 2: "No"},
        ),
        (
            "benefit_per_order",
            "profit_category",
            {
                None: "Low Profit",
                0.0: "Low Profit",
                100.0: "Medium Profit",
                100.01: "High Profit",
            },
        ),
        ("benefit_per_order", "is_loss_order", {None: 0, -0.01: 1, 0.0: 0}),
        ("benefit_per_order", "profit_margin", {None: None, -60.0: -0.5}),
        ("sales_per_customer", "profit_margin", {None: 0.0, 0.0: 0.0, -60.0: -0.5}),
        (
            "order_item_total",
            "order_value_segment",
            {
                None: "Low Value",
                99.99: "Low Value",
                100.0: "Medium Value",
                500.0: "High Value",
            },
        ),
        (
            "real_shipping_days",
            "delivery_performance",
            {None: "Delayed", 3: "On or Ahead", 4: "On or Ahead", 5: "Delayed"},
        ),
        (
            "scheduled_shipping_days",
            "shipping_efficiency",
            {None: None, 0: None, 2: 2.5},
        ),
        ("order_date", "order_quarter", {None: None, datetime(2024, 3, 31, 23, 59): 1}),
    ],
)
def test_derived_features_at_boundary_values(spark, field, derived, expected):
    items_df = make_source_df(
        spark, "order_items", [item(**{field: value}) for value in expected]
    )
    assert dict(with_features(items_df).select(field, derived).collect()) == expected
