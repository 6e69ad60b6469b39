"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import SchemaError
from orderloom.runtime import files
from orderloom.runtime.session import unless_set
from orderloom.sources.batches import list_completed_batches

# Let each task keep this many partition files open at once instead of sorting its rows first.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def has_parquet_extension(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def contains_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a Parquet file or folder, with or without subfolders."""
    return has_parquet_extension(location) or any(
        files.count_matching(spark, location, pattern)
        for pattern in ("*.parquet", "*/*.parquet")
    )


def read_parquet(
    spark: SparkSession, location: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet table, raising a clear error if it or a required column is missing."""
    files.require_exists(spark, location)
    files.require_no_interrupted_swap(spark, location)
    df = spark.read.parquet(*(list_completed_batches(spark, location) or [location]))
    columns = set(df.columns)
    if missing := [name for name in required if name not in columns]:
        raise SchemaError(f"{location} lacks required columns: {', '.join(missing)}")
    return df


def write_parquet(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite the folder with the rows, optionally partitioned, and read them back."""
    spark = rows.sparkSession
    with files.replacing(spark, folder) as staging_path:
        append_parquet(rows, staging_path, *partition_by)
    return spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)


def append_parquet(rows: DataFrame, folder: str, *partition_by: str) -> None:
    """Append the rows to the folder, optionally partitioned by the given columns."""
    with unless_set(rows.sparkSession, _CONCURRENT_WRITER_CONF if partition_by else {}):
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
