"""Tests that the linear models converge to the same optimum as a dense solver."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.models import linear
from orderloom.queries.common_sql import ITEMS
from tests.support import run_sql


def load_complete_items(tables, columns):
    column_names, rows = run_sql(tables, f"SELECT {', '.join(columns)} FROM {ITEMS}")
    return pd.DataFrame(rows, columns=column_names).dropna()


def one_hot_encode(pdf, columns):
    return {
        (name, value): pdf[name] == value
        for name in columns
        for value in set(pdf[name])
    }


def compute_dense_odds_ratios(items_pdf):
    terms = {("intercept", None): np.ones(len(items_pdf))}
    for name in linear.LOGISTIC_INPUTS.numeric:
        values = items_pdf[name]
        terms[name, None] = (values - values.mean()) / (values.std(ddof=0) or 1)
    terms |= one_hot_encode(items_pdf, linear.LOGISTIC_INPUTS.categorical)
    x = np.column_stack(list(terms.values()))
    y = items_pdf.late_delivery_risk.to_numpy()
    ridge = np.diag([0] + [0.01] * (len(terms) - 1))
    weights = np.zeros(len(terms))
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)
    return dict(zip(terms, np.exp(weights)))


def compute_dense_effects(items_pdf):
    terms = one_hot_encode(items_pdf, linear.DELAY_FACTORS)
    x = np.column_stack(list(terms.values())).astype(float)
    y = (items_pdf.shipping_delay - items_pdf.shipping_delay.mean()).to_numpy()
    effects = np.linalg.solve(
        x.T @ x / len(y) + 0.001 * np.eye(len(terms)), x.T @ y / len(y)
    )
    return dict(zip(terms, effects))


def test_delay_effects_supports_high_cardinality_factors(spark):
    cities_df = spark.range(120_000).select(
        F.col("id").cast("string").alias("order_city"),
        (F.col("id") % 2).cast("string").alias("shipping_mode"),
        (F.col("id") % 2 * 2).alias("shipping_delay"),
    )
    effects_df = linear.delay_effects(cities_df, ["shipping_mode", "order_city"])
    assert effects_df.count() == 120_002
    slow_mode = effects_df.where(
        "factor_name = 'shipping_mode' AND factor_value = '1'"
    ).first()
    assert slow_mode.effect_days == pytest.approx(0.5 / (0.501 + 1 / 120_000), abs=1e-5)
