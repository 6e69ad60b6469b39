"""Integration tests for batch jobs on real files: outputs, metrics and validation errors."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from orderloom.errors import (
    ReconciliationError,
    IncompleteInputError,
    UnsafeOutputError,
)
from orderloom.operators.features import with_features
from orderloom.plans import features, reporting
from orderloom.plans.chain import StagePipeline
from orderloom.plans.cleaning import quarantine, run_cleaning
from orderloom.plans.ingestion import describe_export
from orderloom.runtime import files
from orderloom.schema import FEATURES_SCHEMA, ID_SCHEMA, ITEM_SCHEMA
from orderloom.sources.items import read_items
from tests.support import (
    build_csv_export,
    get_file_mtimes,
    make_source_df,
    item,
    read_json_rows,
    record,
)

RECORDS = [
    record(),
    record(2, payment_type=" CARD ", order_item_quantity="2.0"),
    record(3, category_name="Stoves", order_item_quantity="two"),
    record(4, order_date="2/29/2023 1:00"),
    record(5, category_name="", sales_per_customer="NaN"),
]


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(build_csv_export(RECORDS))
    return str(path)


@pytest.fixture(params=["parquet", "json"])
def chain(spark, export, tmp_path, request):
    return StagePipeline(
        spark, export, str(tmp_path / "output"), file_format=request.param
    )


def test_describe_export_returns_row_count_schema_and_preview(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(build_csv_export([record(order_city="two\nlines")] * 7))
    description = describe_export(spark, str(export_path))
    dtypes = {field.name: field.dataType.simpleString() for field in description.schema}
    assert (description.row_count, len(dtypes), description.preview.count()) == (
        7,
        18,
        5,
    )
    assert (dtypes["Order Item Quantity"], dtypes["Order Item Total"]) == (
        "int",
        "double",
    )


def test_cleaning_reports_row_duplicate_and_null_counts(spark, export, tmp_path):
    result = run_cleaning(spark, export, str(tmp_path / "clean"))
    assert (result.raw_rows, result.distinct_rows, result.duplicates_removed) == (
        5,
        4,
        1,
    )
    assert (result.final_rows, result.final_columns, result.rows_written) == (2, 21, 2)
    invalid_columns = [
        "order_item_quantity",
        "order_date",
        "category_name",
        "sales_per_customer",
    ]
    assert result.null_counts == {
        name: int(name in invalid_columns) for name in ITEM_SCHEMA
    }


def test_cleaning_does_not_overwrite_its_input(spark, export, tmp_path):
    with pytest.raises(UnsafeOutputError):
        run_cleaning(spark, export, str(tmp_path))


def test_quarantine_preserves_raw_values(spark, tmp_path):
    quarantined_df = quarantine(
        make_source_df(spark, "raw_order_items", RECORDS), str(tmp_path)
    )
    columns = [
        "order_date",
        "sales_per_customer",
        "missing_fields",
        "unreadable_fields",
    ]
    assert quarantined_df.orderBy("order_item_id").select(columns).collect() == [
        ("2/29/2023 1:00", "120.0", "", "order_date"),
        ("3/5/2024 9:30", "NaN", "category_name", "sales_per_customer"),
    ]


def test_feature_job_counts_skipped_blank_and_malformed_lines(spark, tmp_path):
    clean_dir = tmp_path / "clean"
    clean_dir.mkdir()
    # The truncated line is synthetic test data.
    (clean_dir / "part-0.json").write_text(
        '{"shipping_delay": 0}\r\n\n{"shipping_de\n{}'
    )
    (clean_dir / "part-1.json.tmp").write_text("{}\n")
    result = features.run_features(
        spark, str(clean_dir), str(tmp_path / "features"), unmarked=True
    )
    assert result == features.FeatureResult(2, 2, blank_lines=1, broken_lines=1)
    performances = [
        row["delivery_performance"] for row in read_json_rows(tmp_path / "features")
    ]
    assert performances == ["On or Ahead", "Delayed"]


def test_pipeline_reconciliation_detects_row_count_mismatch(spark, chain):
    chain.run()
    assert [row.item_count for row in chain.reconcile().collect()] == [
        5,
        4,
        2,
        2,
        2,
        2,
        2,
        2,
    ]
    extra_df = with_features(make_source_df(spark, "order_items", [item()])).select(
        *FEATURES_SCHEMA
    )
    extra_df.write.mode("append").format(chain.file_format).save(chain.feature_folder)
    with pytest.raises(ReconciliationError, match="'features': 3"):
        chain.reconcile()


def test_rebuild_year_overwrites_only_target_partition(spark, tmp_path):
    item_2023 = item(1, order_date=datetime(2023, 12, 31, 23, 59))
    store_path = str(tmp_path)
    features.write_store(
        make_source_df(spark, "order_items", [item_2023, item(2), item(3)]), store_path
    )
    mtimes_before = get_file_mtimes(tmp_path / "order_year=2023")

    corrected = item(2, order_date=datetime(2024, 1, 1), benefit_per_order=-1.0)
    features.rebuild_year(
        make_source_df(spark, "order_items", [item_2023, corrected]), store_path, 2024
    )

    stored_df = read_items(spark, store_path)
    assert dict(stored_df.dtypes) == {**ID_SCHEMA, **FEATURES_SCHEMA}
    assert sorted(stored_df.select("order_item_id", "is_loss_order").collect()) == [
        (1, 0),
        (2, 1),
    ]
    assert get_file_mtimes(tmp_path / "order_year=2023") == mtimes_before
    assert features.stored_years(spark, store_path) == [2023, 2024]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 2
    )


@pytest.mark.parametrize("moves_done", [1, 2, 3])
def test_store_with_interrupted_partition_swap_is_rejected_until_year_is_rebuilt(
    spark, tmp_path, monkeypatch, moves_done
):
    items_df = make_source_df(
        spark, "order_items", [item(1, order_date=datetime(2023, 1, 1)), item(2)]
    )
    store_path = str(tmp_path / "store.parquet")
    remaining_moves = [files.move] * moves_done
    features.write_store(items_df, store_path)
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(files, "move", lambda *args: remaining_moves.pop()(*args))
        features.rebuild_year(items_df, store_path, 2024)
    with pytest.raises(IncompleteInputError, match="order_year=2024"):
        read_items(spark, store_path)
    with pytest.raises(IncompleteInputError, match="order_year=2024"):
        features.rebuild_year(items_df, store_path, 2023)
    features.rebuild_year(items_df, store_path, 2024)
    assert read_items(spark, store_path).count() == 2


def test_export_views_removes_stale_partitions_of_empty_views(spark, tmp_path):
    views = [{"view_id": 1}, {"view_id": 2, "categories": ["Tents"]}]
    for category in ("Tents", "Stoves"):
        items_df = with_features(
            make_source_df(spark, "order_items", [item(category_name=category)])
        )
        reporting.export_views(
            items_df, make_source_df(spark, "dashboard_views", views), str(tmp_path)
        )
    assert [partition_dir.name for partition_dir in tmp_path.glob("view_id=*")] == [
        "view_id=1"
    ]
