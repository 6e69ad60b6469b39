"""Tests for the random forest model and its jobs, evaluated on held-out items."""

from math import sqrt

import pandas as pd
import pytest
from orderloom.models import encoding
from orderloom.models.inputs import AFTER_DELIVERY, PRE_SHIPMENT
from orderloom.queries import model_inputs
from orderloom.queries.common_sql import ITEMS
from orderloom.queries.model_inputs_sql import ELIGIBLE
from orderloom.runtime import scaling
from orderloom.sources.items import read_open_items
from orderloom.sources.tables import table_location
from orderloom.streaming.sinks import read_report
from tests.support import (
    area_under_roc,
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_source_tables,
)


def query_to_pandas(tables, sql):
    columns, rows = run_sql(tables, sql)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def eligible(sample_tables):
    return query_to_pandas(sample_tables, f"FROM {ELIGIBLE}")


@pytest.fixture(scope="module")
def usable(sample_tables):
    labelled_pdf = query_to_pandas(
        sample_tables, f"FROM {ITEMS} WHERE late_delivery_risk IN (0, 1)"
    )
    return labelled_pdf.dropna(subset=list(PRE_SHIPMENT.columns))


@pytest.fixture(scope="module")
def rule_accuracy(eligible):
    return ((eligible.shipping_delay > 0) == eligible.late_delivery_risk).mean()


@pytest.fixture
def waiting(spark, awkward_tables):
    return read_open_items(spark, table_location(awkward_tables, "open_order_items"))


def compute_mode_baseline_auc(train_pdf, test_pdf):
    late_rates = train_pdf.groupby("shipping_mode").late_delivery_risk.mean()
    scores = test_pdf.shipping_mode.map(late_rates).fillna(
        train_pdf.late_delivery_risk.mean()
    )
    return area_under_roc(test_pdf.late_delivery_risk, scores)


def check_and_get_test_split(result, expected_items):
    """Validate item coverage, split ratio and predictions, then return the test split."""
    assert sorted(result.order_item_id) == sorted(expected_items.order_item_id)
    test_pdf = result[result.is_test]
    assert len(test_pdf) == pytest.approx(
        0.2 * len(result), abs=4 * sqrt(0.16 * len(result))
    )
    assert (
        result[~result.is_test][["late_probability", "prediction"]]
        .isna()
        .all(axis=None)
    )
    assert test_pdf.late_probability.between(0, 1).all()
    assert (test_pdf.prediction == (test_pdf.late_probability > 0.5)).all()
    return test_pdf


def test_split_is_proportional_and_independent_of_row_order(
    spark, sample_tables, eligible, tmp_path
):
    split_df = model_inputs.train_test_split(spark, sample_tables)
    joined_pdf = eligible.merge(split_df.toPandas(), validate="one_to_one")
    assert len(joined_pdf) == len(eligible) == split_df.count()
    for _, group in [
        *joined_pdf.groupby("late_delivery_risk"),
        *joined_pdf.groupby("order_year"),
    ]:
        assert group.is_test.sum() == pytest.approx(
            0.2 * len(group), abs=1 + 2 * sqrt(len(group))
        )

    reversed_tables = write_source_tables(
        tmp_path, order_items=read_table_rows(sample_tables, "order_items")[::-1]
    )
    assert set(model_inputs.train_test_split(spark, reversed_tables).collect()) == set(
        split_df.collect()
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_vector_listing_matches_encoded_feature_vectors(
    spark, awkward_tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", broadcast_bytes)
    training_df = model_inputs.training_rows(spark, awkward_tables)
    encoded_df = encoding.Encoder.fit(training_df, AFTER_DELIVERY).transform(
        training_df
    )
    expected = []
    for order_item_id, vector in encoded_df.select(
        "order_item_id", "features"
    ).collect():
        values = vector.toArray()
        (indices,) = values.nonzero()
        expected.append(
            (order_item_id, len(values), indices.tolist(), values[indices].tolist())
        )
    assert_same_rows(encoding.vector_listing(training_df).collect(), expected)
