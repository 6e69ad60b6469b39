"""Tests for version commits, temporary Spark config overrides and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderloom.plans.cleaning import quarantine
from orderloom.plans.incremental import CleanTable
from orderloom.runtime import versions
from orderloom.runtime.session import limit_shuffle_partitions, unless_set
from orderloom.sources.stages import write_and_count
from tests.support import make_source_df, read_json_rows, record


@pytest.fixture
def unreliable_records(spark):
    """Return 1,000 records (every tenth undated) whose first task attempt fails near the end."""

    @F.udf("boolean")
    def fail_on_first_attempt(order_item_id):
        if order_item_id == 990 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost by the test")
        return True

    records = [record(n) if n % 10 else record(n, order_date="") for n in range(1000)]
    return (
        make_source_df(spark, "raw_order_items", records)
        .coalesce(1)
        .filter(fail_on_first_attempt("order_item_id"))
    )


def test_task_retry_writes_and_counts_rows_exactly_once(unreliable_records, tmp_path):
    assert write_and_count(unreliable_records, f"{tmp_path}/lines") == 1000
    assert len(read_json_rows(tmp_path / "lines")) == 1000
    assert quarantine(unreliable_records, f"{tmp_path}/rejected").count() == 100


def test_task_retry_does_not_inflate_duplicate_count(
    spark, unreliable_records, tmp_path
):
    table = CleanTable(spark, str(tmp_path))
    table.merge("night", unreliable_records)
    assert table.read().select("copies").collect() == [(900,)]


def test_latest_returns_new_version_after_each_commit(spark, tmp_path):
    versions_dir = str(tmp_path)
    current = versions.latest(spark, versions_dir)
    assert current == (0, {})
    for version_number in range(1, 19):
        versions.add(spark, versions_dir, current, {"made": version_number})
        current = versions.latest(spark, versions_dir)
        assert current == (version_number, {"made": version_number})


def test_conflicting_version_commit_is_rejected(spark, tmp_path):
    base_version = versions.latest(spark, str(tmp_path))
    versions.add(spark, str(tmp_path), base_version, {"writer": "first"})
    with pytest.raises(FileExistsError):
        versions.add(spark, str(tmp_path), base_version, {"writer": "second"})
    assert versions.latest(spark, str(tmp_path)) == (1, {"writer": "first"})


def test_temporary_overrides_respect_and_restore_session_config(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    conf_before = spark.conf.getAll
    with unless_set(spark, {partitions_key: "99", writers_key: "4"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(writers_key)) == (
            "8",
            "4",
        )
    for max_partitions, expected in [(2, "2"), (99, "8")]:
        with limit_shuffle_partitions(spark, max_partitions):
            assert spark.conf.get(partitions_key) == expected
    assert spark.conf.getAll == conf_before
