"""End-to-end CLI tests, from input files to printed output."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from orderloom import cli
from orderloom.plans.incremental import CleanTable, ItemStore
from orderloom.queries.catalog import all_queries
from orderloom.schema import ITEM_SCHEMA
from orderloom.sources.batches import read_batches
from orderloom.streaming.sinks import read_report
from tests.support import (
    change,
    build_csv_export,
    item,
    read_json_rows,
    record,
    write_table,
    write_source_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured output."""
    monkeypatch.setattr(cli, "start_session", lambda job: spark)

    def run_command(command, exit_code=0):
        args = [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        assert cli.main(args) == exit_code
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


@pytest.fixture(autouse=True)
def inputs(tmp_path):
    records = [
        record(order_item_total=str(n), late_delivery_risk=str(n % 2))
        for n in range(40)
    ]
    (tmp_path / "depot").mkdir()
    undated_records = [record(order_date="")] * 2
    (tmp_path / "depot" / "export.csv").write_text(
        build_csv_export(records + undated_records)
    )
    write_source_tables(
        tmp_path / "tables",
        order_items=[item(1), item(2)],
        raw_order_items=records,
        open_order_items=[item(3)],
        order_item_changes=[change(1, 2, day=1, deleted=True)],
        dashboard_views=[{"view_id": 7}],
    )


def test_individual_jobs_run_from_export_to_scoring(run, tmp_path):
    assert '"rows": 42' in run("profile --input ~/depot/export.csv")
    cleaning_stats = json.loads(
        run("clean --input ~/depot/export.csv --output ~/clean")
    )
    assert (cleaning_stats["duplicates_removed"], cleaning_stats["rows_written"]) == (
        1,
        40,
    )
    assert (
        json.loads(run("features --input ~/clean --output ~/features"))["rows_written"]
        == 40
    )
    assert "|Sudland      |40 " in run("reports --input ~/features --output ~/reports")
    assert "|years      |2024 " in run("filter-options --input ~/features")
    assert "Tents" in run(
        "dashboard --input ~/features --countries Sudland --years 2024"
    )
    assert "Tents" not in run("dashboard --input ~/features --categories Stoves")
    panels = json.loads(run("dashboard --input ~/features --json"))
    assert len(panels) == 8 and len(panels["top_orders"]) == 25
    assert panels["category_sales"] == [{"category_name": "Tents", "sales": 4800.0}]

    train_output = run(
        "train --input ~/features --output ~/risk --inputs pre-shipment --trees 3"
    )
    assert json.loads(train_output)["eligible_items"] == 40
    run(
        "score --input ~/tables/open_order_items.parquet --model ~/risk/model --output ~/scores"
    )
    assert [row["is_scored"] for row in read_json_rows(tmp_path / "scores")] == [True]
    run(
        "explain --input ~/tables/open_order_items.parquet --model ~/risk/model --output ~/why"
    )
    assert pq.read_table(tmp_path / "why")["order_item_id"].unique().to_pylist() == [3]


def test_stages_support_parquet_as_intermediate_format(run, tmp_path):
    clean_command = (
        "clean --input ~/depot/export.csv --output ~/clean --format parquet --preview"
    )
    assert run(clean_command).count("-RECORD") == 5
    run("features --input ~/clean --output ~/features")
    assert len(read_json_rows(tmp_path / "features")) == 40


def test_json_lines_directory_is_validated_and_streamed(spark, run, tmp_path):
    (tmp_path / "clean").mkdir()
    # The second line is deliberately truncated to simulate a corrupt record.
    (tmp_path / "clean" / "a.json").write_text(
        '{"shipping_delay": 0, "depot": 4}\n{"shipping_de'
    )
    (tmp_path / "clean" / "b.tmp").write_text("{}")
    report = run("check-handoff --input ~/clean").replace(" ", "")
    assert "|a.json|true|2|1|0|1|" in report and "|b.tmp|false|1|1|0|0|" in report
    assert "|a.json|depot|1|bigint|true|" in report

    run("stream-features --inbox ~/clean --output ~/out --json")
    for subdir in ("features", "broken_lines"):
        assert read_batches(spark, f"{tmp_path}/out/{subdir}").count() == 1


def test_chain_from_landed_deliveries(run):
    assert "Order Item Total" in run("profile --input ~/depot")
    run("land --input ~/depot --output ~/landing")
    assert "order_date" in run(
        "quarantine --input ~/landing/records --output ~/rejected"
    )
    chain_command = "chain --input ~/landing/records --output ~/out"
    assert "|monthly_sales    |1        |40 " in run(chain_command)
    assert '"stages_run": []' in run(f"{chain_command} --resume")


def test_feature_store_export_and_precompute_jobs(run, tmp_path):
    input_args = "--input ~/tables/order_items.parquet"
    assert json.loads(run(f"feature-store {input_args} --output ~/store")) == {
        "years": [2024]
    }
    run(f"feature-store {input_args} --output ~/store --year 2024")
    assert json.loads(run("export-json --input ~/store --output ~/json")) == {
        "rows_written": 2
    }
    views_args = "--views ~/tables/dashboard_views.parquet"
    assert "|7      |2    |" in run(
        f"export-views --input ~/store {views_args} --output ~/views"
    )
    run("precompute --input ~/store --output ~/dashboard")
    output_names = {path.name for path in (tmp_path / "dashboard").iterdir()}
    assert output_names == {"tallies", "cube", "sample"}
    aggregate_args = "--input ~/dashboard/tallies --tallies"
    filter_options = json.loads(run(f"filter-options {aggregate_args} --json"))
    assert filter_options == {
        "countries": ["Sudland"],
        "categories": ["Tents"],
        "years": [2024],
    }
    assert run(f"dashboard {aggregate_args} --years 2024") == run(
        "dashboard --input ~/store"
    )
    run(f"filter-options {input_args} --show 1 --output ~/lists")
    assert pq.read_table(tmp_path / "lists" / "options").num_rows == 3


def test_incremental_jobs(spark, run, tmp_path):
    merge_command = "merge-load --input ~/tables/raw_order_items.parquet --output ~/table --load monday"
    assert [json.loads(run(merge_command))["merged"] for _ in range(2)] == [True, False]
    assert CleanTable(spark, f"{tmp_path}/table").read().count() == 40

    cdc_args = "--items ~/tables/order_items.parquet --changes ~/tables/order_item_changes.parquet"
    run(f"apply-changes {cdc_args} --output ~/store --load monday")
    assert ItemStore(spark, f"{tmp_path}/store").read().count() == 1
    before_compaction = run("show --table ~/store")
    run("compact --table ~/store")
    assert run("show --table ~/store") == before_compaction
    assert json.loads(run(f"history {cdc_args} --output ~/history")) == {"versions": 2}
    assert '"items": 1' in run(
        "as-of --input ~/history --at 2024-06-01 --output ~/june"
    )
    assert "202403" in run(f"restate {cdc_args} --output ~/monthly")


def test_stream_processes_backlog_in_micro_batches(spark, run, tmp_path):
    for i in range(2):
        write_table(tmp_path / "inbox" / f"{i}.parquet", "raw_order_items", [record()])
    run("stream-health --inbox ~/inbox --output ~/health --max-batch-bytes 1")
    assert read_report(spark, f"{tmp_path}/health").first().records == 2
    assert "|2024-04-01|2 " in run("show --table ~/health/report")
    assert (tmp_path / "health" / "checkpoint" / "commits" / "1").exists()


def test_delivered_files_are_ingested_or_rejected_exactly_once(spark, run, tmp_path):
    (tmp_path / "depot" / "empty.csv").touch()
    (tmp_path / "depot" / "packed.csv.gz").write_bytes(b"made up")
    run("stream-land --inbox ~/depot --output ~/landing")
    (tmp_path / "depot" / "late.csv").write_text(
        build_csv_export([record()], [*reversed(ITEM_SCHEMA)])
    )
    run("stream-land --inbox ~/depot --output ~/landing")
    cleaning_stats = json.loads(run("clean --input ~/landing/records --output ~/clean"))
    assert (cleaning_stats["raw_rows"], cleaning_stats["rows_written"]) == (43, 41)
    rejected_files = read_batches(spark, f"{tmp_path}/landing/refused").collect()
    assert sorted(row.file_name for row in rejected_files) == [
        "empty.csv",
        "packed.csv.gz",
    ]


def test_runs_query_by_name(run):
    assert "|Tents        |2 " in run("query sales_by_category --tables ~/tables")


def test_failures_are_reported_without_a_traceback(run):
    assert "does not exist" in run(
        "reports --input ~/nowhere --output ~/reports", exit_code=1
    )
    overwrite_input_command = "clean --input ~/depot/export.csv --output ~/depot"
    assert "holds the input" in run(overwrite_input_command, exit_code=1)
    assert "does not exist" in run(
        "stream-health --inbox ~/nowhere --output ~/health", exit_code=1
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "stream-retrain" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("queries").splitlines())
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
