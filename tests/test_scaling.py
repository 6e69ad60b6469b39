"""Tests for physical query plans: scans, shuffles and disallowed operators."""

import re

import pytest

from orderloom.operators import changes, cleaning
from orderloom.operators.dashboard import FilterSelection
from orderloom.operators.deliveries import landing_rows
from orderloom.operators.features import with_features
from orderloom.operators.quality import with_faults
from orderloom.plans.features import write_store
from orderloom.queries import (
    dashboard,
    dashboard_sql,
    maintenance,
    maintenance_sql,
    quality,
    quality_sql,
    reports,
)
from orderloom.queries.catalog import all_queries
from orderloom.runtime import scaling
from orderloom.runtime.session import unless_set
from orderloom.sources.items import read_items
from orderloom.sources.tables import read_table
from tests.support import assert_matches_sql, change, make_source_df, get_query_plan

# Maximum number of shuffles in each query's final plan.
EXPECTED_SHUFFLE_COUNTS = {
    "check_csv_headers": 0,
    "training_rows": 0,
    "train_test_split": 0,
    "preview_csv_exports": 0,
    "profile_csv_exports": 1,
    "check_json_folder": 1,
    "profile_item_store": 1,
    "unreadable_values": 1,
    "segment_profitability": 1,
    "training_exclusions": 1,
    "duplicate_stats": 2,
    "null_profile": 2,
    "merged_items_audit": 2,
    "conflicting_item_versions": 2,
    "orders_by_country": 2,
    "quarterly_delivery_performance": 2,
    "recommended_scheduled_days": 2,
    "late_rate_alerts": 2,
    "order_fulfilment": 2,
    "route_performance": 2,
    "top_categories_by_country": 2,
    "monthly_sales_growth": 2,
    "customer_order_summary": 2,
    "dashboard_filter_options": 2,
    "dash_monthly_sales": 2,
    "category_index": 2,
    "json_field_drift": 2,
    "spelling_variants": 3,
    "dash_totals": 3,
    "dash_category_sales": 3,
    "dashboard_refresh": 3,
}


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plans_stay_in_jvm_and_within_shuffle_limit(spark, small_tables, name):
    plan = get_query_plan(all_queries()[name](spark, small_tables))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
    shuffles = re.findall(
        r"Arguments: (?:hashpartitioning|rangepartitioning|SinglePartition)", plan
    )
    assert len(shuffles) <= EXPECTED_SHUFFLE_COUNTS[name]


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("route_performance", "order_items", 1),
        ("profile_csv_exports", "order_csv_files", 1),
        ("preview_csv_exports", "order_csv_files", 1),
        ("input_drift", "order_items", 0),
        ("dashboard_from_tallies", "order_items", 0),
    ],
)
def test_final_plan_has_expected_table_scan_count(
    spark, small_tables, name, table, scans
):
    locations = re.findall(
        "Location: .*", get_query_plan(all_queries()[name](spark, small_tables))
    )
    assert locations and sum(f"{table}.parquet" in line for line in locations) == scans


def test_report_scan_prunes_unused_columns(spark, small_tables):
    (schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(reports.monthly_sales(spark, small_tables))
    )
    columns = re.findall(r"(\w+):", schema)
    assert columns == ["benefit_per_order", "sales_per_customer", "order_date"]


def test_filters_are_pushed_down_to_feature_store_scan(spark, small_tables, tmp_path):
    write_store(read_table(spark, small_tables, "order_items"), str(tmp_path))
    selection = FilterSelection(countries=["Norland", "Sudland"], years=[2023, 2024])
    plan = get_query_plan(selection.apply(read_items(spark, str(tmp_path))))
    assert re.search(r"PartitionFilters: \[order_year#\d+ IN \(2023,2024\)", plan)
    assert "PushedFilters: [In(order_country, [Norland,Sudland])]" in plan


def test_deduplication_uses_partial_aggregation_and_prunes_delivery_note(
    spark, small_tables
):
    plan = get_query_plan(
        cleaning.distinct_items(read_table(spark, small_tables, "raw_order_items"))
    )
    assert "partial_count" in plan and "delivery_note" not in plan


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_join_side_is_broadcast_only_within_size_threshold(spark):
    for max_bytes, is_broadcast in [(10_000, True), (100, False)]:
        right_df = scaling.broadcast_if_small(spark.range(100), max_bytes)
        joined_df = spark.range(1000).join(right_df, "id")
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize(
    "query, sql",
    [
        (dashboard.dash_top_orders, dashboard_sql.DASH_TOP_ORDERS_SQL),
        (maintenance.upsert_item_changes, maintenance_sql.UPSERT_ITEM_CHANGES_SQL),
        (quality.merged_items_audit, quality_sql.MERGED_ITEMS_AUDIT_SQL),
    ],
    ids=["views", "changes", "suspects"],
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_tables, monkeypatch, query, sql
):
    monkeypatch.setattr(scaling, "BROADCAST_BYTES", -1)
    assert_matches_sql(query(spark, awkward_tables), awkward_tables, sql)


def test_only_inputs_with_too_few_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        scaling.ensure_parallelism(
            spark.range(0, 99, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    partitioned_df = spark.range(0, 99, numPartitions=cores + 1)
    assert scaling.ensure_parallelism(partitioned_df) is partitioned_df


def test_expensive_fields_are_parsed_once(spark, small_tables):
    raw_df = read_table(spark, small_tables, "raw_order_items")
    assert get_query_plan(cleaning.complete_items(raw_df)).count("regexp_replace") == 1


def test_changed_item_lookup_pushes_down_id_range_filter(spark, small_tables):
    baseline_df = changes.baseline_versions(
        read_table(spark, small_tables, "order_items")
    )
    changes_df = make_source_df(
        spark, "order_item_changes", [change(1, 40, day=1), change(2, 70, day=1)]
    )
    plan = get_query_plan(
        changes.compute_changelog(
            baseline_df, changes.changed_versions(changes_df), ["order_date"]
        )
    )
    assert (
        "GreaterThanOrEqual(order_item_id,40), LessThanOrEqual(order_item_id,70)"
        in plan
    )
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize(
    "table, operator",
    [
        ("raw_order_items", cleaning.complete_items),
        ("raw_order_items", cleaning.distinct_items),
        ("raw_order_items", with_faults),
        ("order_csv_files", landing_rows),
        ("order_items", with_features),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, small_tables, table, operator
):
    with unless_set(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(
            operator(read_table(spark, small_tables, table)), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
