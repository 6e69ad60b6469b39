"""Streaming output folders with one subfolder per micro-batch.

A retried batch reuses its subfolder and readers load only completed subfolders, which gives
exactly-once semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import MissingInputError
from orderloom.runtime import files


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/batch-{batch_id:010d}"


def list_completed_batches(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[str]:
    """List completed batch folders, optionally only those with a batch id below ``before``."""
    markers = files.list_matching(spark, folder, f"batch-*/{files.FINISHED_MARKER}")
    folders = [marker.rpartition("/")[0] for marker in markers]
    return [
        name
        for name in folders
        if before is None or int(name.rpartition("-")[2]) < before
    ]


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all completed Parquet batches."""
    batch_folders = list_completed_batches(spark, folder)
    if not batch_folders:
        raise MissingInputError(
            f"No finished batch in {folder}; run the stream that writes it."
        )
    return spark.read.parquet(*batch_folders)
