"""Tests for incremental tables with late, duplicate, out-of-order and interrupted loads."""

from datetime import datetime

import pytest

from orderloom.plans import incremental
from orderloom.plans.incremental import (
    CleanTable,
    ItemStore,
    RestatedMonthlySales,
    split_into_loads,
)
from orderloom.runtime import versions
from tests.support import change, get_file_mtimes, make_source_df, item, record

APRIL = datetime(2024, 4, 2)
MAY = datetime(2024, 5, 2)


def stop(*_):
    raise InterruptedError


def test_split_into_loads_assigns_each_row_to_one_load(spark):
    days = [datetime(2024, 1, day) for day in (1, 1, 2, 3, 4)]
    raw_df = make_source_df(
        spark, "raw_order_items", [record(n, day) for n, day in enumerate(days)]
    )
    loads = dict(split_into_loads(raw_df, "exported_at", 3))
    ids = [
        sorted(row.order_item_id for row in load_df.collect())
        for load_df in loads.values()
    ]
    assert ids == [[0, 1], [2], [3, 4]]


def test_clean_table_merge_is_atomic_idempotent_and_append_only(
    spark, tmp_path, monkeypatch
):
    table = CleanTable(spark, str(tmp_path))
    first_records = [record(1, APRIL), record(2, APRIL, order_date="1/1/2020 0:00")]
    table.merge("first", make_source_df(spark, "raw_order_items", first_records))
    rows_before = sorted(table.read().collect())
    mtimes_before = get_file_mtimes(tmp_path)

    second_df = make_source_df(
        spark, "raw_order_items", [record(3, MAY), record(4, MAY, order_status="HELD")]
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(versions, "add", stop)
        table.merge("second", second_df)
    assert sorted(table.read().collect()) == rows_before

    assert [table.merge("second", second_df), table.merge("second", second_df)] == [
        True,
        False,
    ]
    merged_df = table.read().select(
        "order_status", "copies", "first_exported_at", "last_exported_at"
    )
    assert sorted(merged_df.collect()) == [
        ("HELD", 1, MAY, MAY),
        ("PAID", 1, APRIL, APRIL),
        ("PAID", 2, APRIL, MAY),
    ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert table.table.layers.read({1}).count() == 2

    uncompacted_rows = sorted(table.read().collect())
    table.table.compact()
    assert (table.table.layers.parts(), sorted(table.read().collect())) == (
        {0},
        uncompacted_rows,
    )
    assert not table.merge("second", second_df)


@pytest.mark.parametrize("order", [[0, 1], [1, 0, 1]])
@pytest.mark.parametrize("compacts", [False, True])
def test_item_store_is_independent_of_load_order(spark, tmp_path, order, compacts):
    loads = [
        [
            change(1, 1, day=9, deleted=True),
            change(2, 2, day=5, deleted=True),
            change(3, 3, day=5, order_date=MAY),
            change(4, 7, day=5, deleted=True),
        ],
        [
            change(5, 1, day=8),
            change(6, 2, day=6),
            change(7, 3, day=5),
            change(8, 4, day=9, category_name=None),
            change(9, 8, day=9),
        ],
    ]
    items = [
        item(1),
        item(2),
        item(3, order_date=APRIL),
        item(4, order_date=datetime(2020, 1, 1)),
    ]
    store = ItemStore(spark, str(tmp_path))
    store.start_from(make_source_df(spark, "order_items", items))
    mtimes_before = get_file_mtimes(tmp_path)

    for step, load_idx in enumerate(order):
        assert store.apply(
            f"night: {step}",
            make_source_df(spark, "order_item_changes", loads[load_idx]),
        )
        if compacts:
            store.table.compact()

    latest_df = store.read().select("order_item_id", "last_change_id")
    assert sorted(latest_df.collect()) == [(2, 6), (3, 7), (4, None), (8, 9)]
    assert {row.change_id for row in store.invalid_changes().collect()} == {8}
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert not store.apply(
        "night: 0", make_source_df(spark, "order_item_changes", loads[0])
    )


def test_small_load_across_all_months_writes_only_changed_rows(spark, tmp_path):
    items = [item(n, order_date=datetime(2024, n % 12 + 1, 1)) for n in range(600)]
    store = ItemStore(spark, str(tmp_path))
    store.start_from(make_source_df(spark, "order_items", items))
    base_files = set(store.read().inputFiles())
    store.apply(
        "night",
        make_source_df(
            spark, "order_item_changes", [change(n, n, 1) for n in range(12)]
        ),
    )
    active_files = set(store.read().inputFiles())
    assert (
        base_files < active_files
        and spark.read.parquet(*active_files - base_files).count() == 12
    )
    assert store.read().count() == 600


def test_items_as_of_returns_point_in_time_snapshot(spark, tmp_path):
    changes = [
        change(2, 1, day=5, order_status="HELD"),
        change(1, 1, day=5, order_status="overtaken"),
        change(3, 1, day=7, deleted=True),
        change(4, 1, day=9, order_status="BACK"),
        change(5, 2, day=7, order_status="NEW"),
    ]
    changes_df = make_source_df(spark, "order_item_changes", changes)
    incremental.write_history(
        make_source_df(spark, "order_items", [item(1)]), changes_df, str(tmp_path)
    )
    for day, statuses in {
        4: ["PAID"],
        5: ["HELD"],
        7: ["NEW"],
        9: ["BACK", "NEW"],
    }.items():
        snapshot_df = incremental.items_as_of(
            spark, str(tmp_path), datetime(2024, 6, day)
        )
        assert sorted(row.order_status for row in snapshot_df.collect()) == statuses


def test_monthly_report_restates_only_changed_months(spark, tmp_path):
    items_df = make_source_df(
        spark, "order_items", [item(1), item(2, order_date=datetime(2020, 1, 1))]
    )
    report = RestatedMonthlySales(spark, str(tmp_path))
    report.start_from(items_df)

    def refresh(changes):
        return report.refresh(
            items_df, make_source_df(spark, "order_item_changes", changes)
        )

    move_to_april = change(1, 1, day=1, order_date=APRIL)
    assert refresh([move_to_april]) == {202403, 202404}
    assert refresh([move_to_april, move_to_april]) == set()

    move_to_may = change(2, 1, day=2, order_date=MAY, benefit_per_order=-1.0)
    assert refresh([move_to_april, move_to_may]) == {202404, 202405}
    assert sorted(report.read().collect()) == [
        (2020, 1, 1, 120.0, 0.0, 0, 0.0),
        (2024, 3, 0, 0.0, None, -1, -120.0),
        (2024, 5, 1, 120.0, 1.0, 1, 120.0),
    ]
