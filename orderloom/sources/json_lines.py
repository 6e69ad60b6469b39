"""Read and write JSON Lines folders, used for results that people and other programs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import MissingInputError
from orderloom.functions import json_text
from orderloom.runtime import files
from orderloom.schema import ColumnTypes, to_ddl
from orderloom.sources.batches import list_completed_batches

ROWS_PER_FILE = 50_000

READ_OPTIONS = {"pathGlobFilter": "*.json", "lineSep": "\n"}

# Select each line's file name and text from Spark's text source.
LINE_COLUMNS = ("_metadata.file_name AS file_name", "value AS json_text")


def write_json_lines(
    rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite the folder with UTF-8 files, one JSON object per row, omitting null fields."""
    with files.replacing(rows.sparkSession, folder) as staging_path:
        rows.write.mode("append").options(
            maxRecordsPerFile=rows_per_file,
            compression="none",
            ignoreNullFields=True,
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        ).json(staging_path)


def read_lines(
    spark: SparkSession, folder: str, *, unmarked: bool = False
) -> DataFrame:
    """Return ``file_name`` and ``json_text`` for every line in the folder's ``*.json`` files.

    A folder without Spark's success marker is treated as incomplete. Pass ``unmarked`` if it was
    written by a program that does not create the marker.
    """
    lines = spark.read.options(**READ_OPTIONS).text(
        _input_folders(spark, folder, unmarked)
    )
    return lines.selectExpr(*LINE_COLUMNS)


def read_all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but read every file in the folder, complete or not, for validation."""
    files.require_exists(spark, folder)
    return spark.read.text(folder, lineSep="\n").selectExpr(*LINE_COLUMNS)


def read_json_lines(
    spark: SparkSession, folder: str, schema: ColumnTypes, *, unmarked: bool = False
) -> DataFrame:
    """Read the folder with the given schema, failing on any malformed line.

    An explicit schema avoids an inference pass and preserves types, column order and all-null
    columns between stages.
    """
    reader = spark.read.schema(to_ddl(json_text.to_storage_schema(schema))).options(
        **READ_OPTIONS
    )
    df = reader.json(_input_folders(spark, folder, unmarked), mode="FAILFAST")
    timestamp_columns = [
        name for name, sql_type in schema.items() if sql_type == "timestamp_ntz"
    ]
    return df.withColumns(
        {name: json_text.wall_clock(F.col(name)) for name in timestamp_columns}
    )


def restore_folder(lines: DataFrame, folder: str) -> None:
    """Write archived lines (``file_name``, ``json_text``) to a new folder, byte for byte.

    Lines from ``*.json`` files go to ``*.json`` files and all others to ``*.json.tmp`` files.
    Each task writes its own files, so a large archived file does not bottleneck on a single task.
    """
    spark = lines.sparkSession
    staging_path = f"{folder}/_unpacked"
    suffix_col = F.when(F.col("file_name").endswith(".json"), "json").otherwise(
        "json.tmp"
    )
    writer = lines.select("json_text", suffix_col.alias("suffix")).write.partitionBy(
        "suffix"
    )
    writer.text(staging_path, compression="none")
    for index, part_file in enumerate(
        files.list_matching(spark, staging_path, "suffix=*/part-*")
    ):
        suffix = part_file.split("/")[-2].removeprefix("suffix=")
        files.move(spark, part_file, f"{folder}/part-{index:06d}.{suffix}")
    files.move(
        spark,
        f"{staging_path}/{files.FINISHED_MARKER}",
        f"{folder}/{files.FINISHED_MARKER}",
    )


def _input_folders(spark: SparkSession, folder: str, unmarked: bool) -> list[str]:
    if batch_folders := list_completed_batches(spark, folder):
        return batch_folders
    if not files.count_matching(spark, folder, "*.json"):
        raise MissingInputError(
            f"No .json file in {folder}; run the job that writes it."
        )
    if not unmarked:
        files.require_success_marker(spark, folder)
    return [folder]
