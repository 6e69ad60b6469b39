"""Read and write order system exports: raw item records with every field as a string."""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import SchemaError
from orderloom.functions import csv_text
from orderloom.functions.conditions import all_of
from orderloom.runtime import files
from orderloom.runtime.scaling import ensure_parallelism
from orderloom.runtime.session import setting
from orderloom.runtime.workspace import create_small_df
from orderloom.schema import CSV_HEADERS, ITEM_FIELDS
from orderloom.sources.parquet import contains_parquet, read_parquet

CSV_GLOB = "*.[cC][sS][vV]"

# Files start with a header row, and quotes inside quoted fields are escaped by doubling.
_DIALECT = {"header": True, "escape": '"'}

# Spark's parser drops one character from quoted fields, NUL by default. U+FFFF is never in text.
_PRESERVE_NUL_OPTIONS = {"charToEscapeQuoteEscaping": chr(0xFFFF)}


def read_export(spark: SparkSession, location: str, **csv_options) -> DataFrame:
    """Read a CSV export or Parquet landing table, with columns named after the item fields."""
    if contains_parquet(spark, location):
        return ensure_parallelism(read_parquet(spark, location, required=ITEM_FIELDS))
    return _map_columns_by_header(read_csv(spark, location, **csv_options), location)


def read_csv(spark: SparkSession, location: str, **csv_options) -> DataFrame:
    """Read with ``scan_csv``, repartitioning across all cores if there are few files."""
    return ensure_parallelism(scan_csv(spark, location, **csv_options))


def scan_csv(
    spark: SparkSession,
    location: str,
    *,
    quoted_line_breaks: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a CSV file of any size, or a folder of them, as string columns named by the header.

    Line endings may be any mix of LF and CRLF, or all CR. A header mismatch between files fails
    the read instead of misaligning columns. Supporting quoted line breaks limits each file to one
    task; disable ``quoted_line_breaks`` for exports known to have none so Spark can split files.
    """
    files.require_exists(spark, location)

    def build_reader(**options) -> DataFrameReader:
        defaults = {
            "multiLine": quoted_line_breaks,
            "encoding": encoding,
            "enforceSchema": False,
        }
        return spark.read.options(
            **(_DIALECT | _PRESERVE_NUL_OPTIONS | defaults | options)
        )

    # By default, Spark detects one line ending per file and normalizes those inside quotes.
    header_reader = build_reader(
        lineSep="\n", comment="\r", ignoreTrailingWhiteSpace=True
    )
    if quoted_line_breaks and (headers := _common_header(header_reader, location)):
        return _read_lf_delimited_records(
            build_reader(lineSep="\n", header=False), location, headers
        )
    return build_reader().csv(location)


def _common_header(reader: DataFrameReader, location: str) -> list[str] | None:
    """Return the header shared by all files, or None if it cannot be parsed as LF-terminated."""
    try:
        df = reader.csv(location)
    except Py4JJavaError:
        return None
    if any("\r" in name.replace("\r\n", "") for name in df.columns):
        return None
    if len(df.inputFiles()) > 1:
        # With one task per file, Spark validates every header and reads only one record after it.
        with setting(df.sparkSession, "spark.sql.files.maxPartitionBytes", 1):
            df.limit(1).count()
    return list(reader.csv(location, header=False).first() or ())


def _read_lf_delimited_records(
    reader: DataFrameReader, location: str, headers: list[str]
) -> DataFrame:
    """Read records, dropping headers, blank lines and the CR that CRLF leaves on unquoted fields.

    That CR appears in the parsed fields but not in the raw record, which excludes the line ending.
    Spark exposes the raw text of records with too few fields, so the schema has one more column
    than the header.
    """
    columns = [f"_c{index}" for index in range(len(headers) + 1)]
    schema = ", ".join(f"{name} string" for name in (*columns, "record"))
    parsed_df = reader.csv(location, schema, columnNameOfCorruptRecord="record")

    last_field = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in reversed(columns))
    )
    raw_cr_count, parsed_cr_count = (
        F.regexp_count(text, F.lit("\r"))
        for text in ("record", F.concat_ws("", *columns))
    )
    should_strip_cr = ~F.col("record").contains("\r") | (parsed_cr_count > raw_cr_count)
    flagged_df = parsed_df.withColumn("bare_end", F.when(should_strip_cr, last_field))
    fields = [
        F.when(
            F.col("bare_end") == name, csv_text.strip_trailing_cr(F.col(name))
        ).otherwise(F.col(name))
        for name in columns[:-1]
    ]
    is_header = all_of(
        F.lower(F.rtrim(column, F.lit(" \t\r"))) == F.lower(F.lit(name.rstrip(" \t\r")))
        for column, name in zip(columns, headers)
        if name
    )
    is_blank = (F.col(columns[0]) == "\r") & (F.col("record") == "")
    data_df = flagged_df.filter(~(is_header | is_blank).eqNullSafe(True))
    return data_df.select(*fields).toDF(
        *(name or default for name, default in zip(headers, columns))
    )


def write_csv_export(df: DataFrame, folder: str) -> None:
    """Overwrite the folder with the item fields as CSV, preserving whitespace and line breaks."""
    export_df = df.select(*CSV_HEADERS).toDF(*CSV_HEADERS.values())
    with files.replacing(df.sparkSession, folder) as staging_path:
        export_df.write.mode("append").options(**_DIALECT).csv(
            staging_path,
            quoteAll=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_deliveries(
    spark: SparkSession, location: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Recursively read delivered files of any layout, one row per file.

    Intended for the many small files that depots send; ``read_csv`` streams through large ones.
    """

    def read_binary_files(pattern: str) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return reader.load(location, pathGlobFilter=pattern)

    files.require_exists(spark, location)
    return as_deliveries(read_binary_files, encoding).union(
        empty_deliveries(spark, location)
    )


def as_deliveries(
    read_binary_files: Callable[[str], DataFrame], encoding: str = "UTF-8"
) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``csv_text`` using a glob-based binary file reader.

    Files not named ``*.csv`` are not read. They get empty text so that they are rejected rather
    than silently skipped.
    """
    non_csv_df = read_binary_files("*").filter(~F.lower("path").endswith(".csv"))
    text = csv_text.decoded(F.col("content"), encoding)
    return _to_deliveries_df(read_binary_files(CSV_GLOB), text).union(
        _to_deliveries_df(non_csv_df, F.lit(""))
    )


def empty_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Return a row for each zero-byte file (e.g. a failed upload), which Spark's readers skip."""
    paths_df = create_small_df(
        spark, zip(files.list_empty_files(spark, location)), "path string"
    )
    return _to_deliveries_df(paths_df, F.lit(""))


def _to_deliveries_df(paths_df: DataFrame, text: Column) -> DataFrame:
    name = F.substring_index("path", "/", -1)
    return paths_df.select(F.xxhash64("path"), name, text).toDF(
        "file_id", "file_name", "csv_text"
    )


def _map_columns_by_header(df: DataFrame, location: str) -> DataFrame:
    columns = [name.lower() if name.isascii() else name for name in df.columns]
    if invalid := [
        header for header in CSV_HEADERS.values() if columns.count(header.lower()) != 1
    ]:
        raise SchemaError(
            f"{location} lacks or repeats required columns: {', '.join(invalid)}"
        )
    indices = [columns.index(header.lower()) for header in CSV_HEADERS.values()]
    return df.select(*(df[index] for index in indices)).toDF(*CSV_HEADERS)
