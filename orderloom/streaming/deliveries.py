"""Ingest CSV files into the landing table as depots deliver them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.deliveries import landing_rows, find_rejected_files
from orderloom.sources.batches import list_completed_batches, read_batches
from orderloom.sources.exports import empty_deliveries
from orderloom.streaming import sinks


def start_landing(
    deliveries: DataFrame,
    output: str,
    every: str | None = None,
    *,
    inbox: str | None = None,
) -> StreamingQuery:
    """Append records from valid files to ``<output>/records`` for the cleaning job to read.

    Rejected files are listed in ``<output>/refused``. The stream skips zero-byte files, so
    ``inbox``, if given, is scanned for them separately. The query is stateless.
    """
    rejected_path = f"{output}/refused"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        sinks.append(landing_rows(batch_df), f"{output}/records", batch_id)
        if inbox:
            empty_files = empty_deliveries(spark, inbox)
            if list_completed_batches(spark, rejected_path):
                empty_files = empty_files.join(
                    read_batches(spark, rejected_path), "file_id", "left_anti"
                )
            batch_df = batch_df.unionByName(empty_files)
        sinks.append(find_rejected_files(batch_df), rejected_path, batch_id)

    return sinks.start(deliveries, output, process_batch, every=every)
