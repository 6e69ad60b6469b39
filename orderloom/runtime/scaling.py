"""Size-based tuning that keeps the same code efficient on a laptop and on a cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 2**20

# Size of one id or hash in a broadcast hash table.
BYTES_PER_KEY = 32

Result = TypeVar("Result")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work.

    Shuffles only if at least half of the cores would be idle. Parquet splits can be empty because
    a row group is never split, so when there are few splits only the non-empty ones are counted.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if (
        num_cores / 2 < num_partitions <= num_cores
        and len(df.inputFiles()) < num_partitions
    ):
        num_partitions = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if num_partitions <= num_cores / 2 else df


def with_optimization_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown.

    Spark pushes a filter below a projection by duplicating the expressions it references,
    regardless of their cost. It cannot push the filter below the generator that produces them.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


@contextmanager
def cached(
    rows: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist(storage_level)
    try:
        yield rows
    finally:
        rows.unpersist()


def fits_broadcast(size: int, max_bytes: int | None = None) -> bool:
    """Return whether ``size`` bytes fit the broadcast threshold (default ``BROADCAST_BYTES``)."""
    return size <= (BROADCAST_BYTES if max_bytes is None else max_bytes)


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure the DataFrame and return whether it is small enough to broadcast."""
    (size,) = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return fits_broadcast(size or 0, max_bytes)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Measure one side of a join and add a broadcast hint if it fits the threshold.

    This avoids shuffling the other side when Spark cannot estimate the size in advance. A larger
    DataFrame uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df, max_bytes) else df.hint("merge")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
