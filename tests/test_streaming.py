"""Tests that streaming jobs interrupted mid-batch neither lose nor duplicate input."""

import os

import pytest
from orderloom.plans.features import run_features
from orderloom.plans.ingestion import land_deliveries
from orderloom.sources.batches import list_completed_batches
from orderloom.sources.tables import read_table
from orderloom.streaming import deliveries, items, sinks
from tests.support import (
    get_file_mtimes,
    write_table,
)


def test_batch_without_success_marker_is_skipped(spark, tmp_path):
    for name in ("batch-0000000000/_SUCCESS", "batch-0000000001/part-0.json"):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).touch()
    assert list_completed_batches(spark, str(tmp_path)) == [
        f"file:{tmp_path}/batch-0000000000"
    ]


def test_replayed_batch_does_not_rewrite_files(spark, tmp_path):
    sinks.append(spark.range(3), str(tmp_path), batch_id=0)
    mtimes_before = get_file_mtimes(tmp_path)
    assert sinks.append(spark.range(3), str(tmp_path), batch_id=0).count() == 3
    assert get_file_mtimes(tmp_path) == mtimes_before
