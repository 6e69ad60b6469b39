"""Helpers for starting streaming queries and writing micro-batches with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.summaries import AggregationSpec
from orderloom.runtime import files
from orderloom.runtime.session import limit_shuffle_partitions, unless_set
from orderloom.sources.batches import batch_folder
from orderloom.sources.json_lines import write_json_lines
from orderloom.sources.parquet import write_parquet
from orderloom.sources.snapshots import SnapshotTable

_LOAD_NAME = "stream"

# Keep unbounded state in RocksDB on executor disks and checkpoint only the changelog.
# Row count tracking is disabled because it costs an extra lookup per write.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Rows are aggregated map-side before they reach the state store, so totals need few partitions.
# Each extra partition would write several more files per batch.
_CORES_PER_TOTALS_PARTITION = 4

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    output: str,
    handler: BatchHandler,
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Batches can be replayed, so ``handler`` must be idempotent."""
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(handler)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def start_complete_query(
    agg_df: DataFrame, output: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Start an aggregation with bounded state; ``handler`` receives all groups in every batch."""
    spark = agg_df.sparkSession
    num_partitions = math.ceil(
        spark.sparkContext.defaultParallelism / _CORES_PER_TOTALS_PARTITION
    )
    with limit_shuffle_partitions(spark, num_partitions):
        return start(agg_df, output, handler, mode="complete", every=every)


def start_update_query(
    agg_df: DataFrame, output: str, handler: BatchHandler, every: str | None = None
) -> StreamingQuery:
    """Start an aggregation with unbounded state; ``handler`` receives only the updated rows."""
    with unless_set(agg_df.sparkSession, _ROCKSDB_STATE_CONF):
        return start(agg_df, output, handler, mode="update", every=every)


def append(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Idempotently append a batch to a Parquet directory and read the batch back."""
    batch_path = _write_idempotent(
        batch_df, batch_folder(path, batch_id), write_parquet
    )
    return batch_df.sparkSession.read.schema(batch_df.schema).parquet(batch_path)


def append_json_lines(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append a batch to a JSON Lines directory."""
    _write_idempotent(batch_df, batch_folder(path, batch_id), write_json_lines)


def report_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the snapshot table that holds a job's published metrics."""
    return SnapshotTable(spark, f"{output}/report")


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics as of the job's last committed batch."""
    return report_table(spark, output).read().drop("tallies")


def is_published(spark: SparkSession, output: str, batch_id: int) -> bool:
    return report_table(spark, output).has_load(_LOAD_NAME, batch_id)


def publish(metrics_df: DataFrame, output: str, batch_id: int) -> None:
    """Replace the published metrics; readers see the previous snapshot until the commit completes."""
    report_table(metrics_df.sparkSession, output).commit(
        metrics_df, _LOAD_NAME, batch_id
    )


def merge_and_publish(
    spec: AggregationSpec, partial_aggs: DataFrame, output: str, batch_id: int
) -> None:
    """Idempotently merge a batch's partial aggregates into the published report.

    Partial aggregates are stored alongside the metrics. Groups with no remaining items are dropped.
    """
    spark = partial_aggs.sparkSession
    if is_published(spark, output, batch_id):
        _consume_batch(partial_aggs)
        return
    table = report_table(spark, output)
    if table.exists():
        existing_aggs = table.read().select(*spec.keys, "tallies.*")
        partial_aggs = spec.merge(partial_aggs.unionByName(existing_aggs))
    metrics_df = partial_aggs.filter("item_count > 0").select(
        *spec.keys, *spec.values(), F.struct(*spec.tallies()).alias("tallies")
    )
    publish(metrics_df, output, batch_id)


def _write_idempotent(
    batch_df: DataFrame, path: str, write_fn: Callable[[DataFrame, str], object]
) -> str:
    """Write the batch unless ``path`` already holds a completed write, and return ``path``.

    Completed files are never rewritten because a downstream stream may already have read them.
    """
    if files.is_write_complete(batch_df.sparkSession, path):
        _consume_batch(batch_df)
    else:
        write_fn(batch_df, path)
    return path


def _consume_batch(batch_df: DataFrame) -> None:
    """Consume the batch with a no-op write.

    Spark commits streaming state only if the whole batch is read, even when no output is needed.
    """
    batch_df.write.format("noop").mode("append").save()
