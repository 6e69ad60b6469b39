"""Spark session setup for the command-line jobs, and temporary config overrides."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_session(job_name: str) -> SparkSession:
    """Get or create a session named after the job; master and sizing come from ``spark-submit``.

    DataFrame debugging is disabled because capturing the Python call site of every column takes
    longer than planning most queries.
    """
    return (
        SparkSession.builder.appName(f"orderloom {job_name}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def unless_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults to unset config keys for the duration of the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a config value for the duration of the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def limit_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Cap the number of shuffle partitions for the duration of the block."""
    current_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS))
    return setting(spark, _SHUFFLE_PARTITIONS, min(current_partitions, max_partitions))
