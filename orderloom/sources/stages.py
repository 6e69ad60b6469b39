"""Read and write the intermediate datasets passed between pipeline stages.

JSON Lines can be read by any program. Parquet is much smaller and lets the next stage read only
the columns it needs. Readers detect the format automatically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.runtime import files
from orderloom.schema import ITEM_FIELDS, ColumnTypes
from orderloom.sources.batches import list_completed_batches
from orderloom.sources.json_lines import read_json_lines, write_json_lines
from orderloom.sources.parquet import (
    contains_parquet,
    has_parquet_extension,
    read_parquet,
    write_parquet,
)

FORMATS = {"json": write_json_lines, "parquet": write_parquet}


def write_and_count(df: DataFrame, folder: str, file_format: str = "json") -> int:
    """Overwrite the folder with the DataFrame and return the row count.

    Rows are counted during the write, and retried tasks are not double-counted.
    """
    observation = Observation()
    FORMATS[file_format](df.observe(observation, F.count("*").alias("rows")), folder)
    return observation.get["rows"]


def read_stage(
    spark: SparkSession, location: str, schema: ColumnTypes, *, unmarked: bool = False
) -> DataFrame:
    """Read a stage's output. JSON Lines uses the given schema; Parquet uses its own.

    A folder without Spark's success marker is treated as incomplete, unless ``unmarked`` is set
    or it is a source table named ``*.parquet``.
    """
    files.require_exists(spark, location)
    if not contains_parquet(spark, location):
        return read_json_lines(spark, location, schema, unmarked=unmarked)
    if not (
        unmarked
        or has_parquet_extension(location)
        or list_completed_batches(spark, location)
    ):
        files.require_success_marker(spark, location)
    return read_parquet(spark, location, required=ITEM_FIELDS)
