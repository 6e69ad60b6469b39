"""Shared storage for checkpoints and intermediate tables, and a helper for small DataFrames."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.errors import ConfigurationError
from orderloom.runtime.files import unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share."
            )
        folder = tempfile.mkdtemp(prefix="orderloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{unique_name(prefix)}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared folder so that it survives executor loss.

    Parquet allows column pruning and gives the planner accurate size statistics.
    """
    folder = new_folder(df.sparkSession, "checkpoint")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of metrics or weights, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
