"""Feature engineering job and typed feature store."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import handoff
from orderloom.operators.features import with_features
from orderloom.runtime import files
from orderloom.schema import CLEAN_SCHEMA
from orderloom.sources.json_lines import read_lines
from orderloom.sources.parquet import contains_parquet, write_parquet
from orderloom.sources.stages import read_stage, write_and_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureResult:
    """Counts of rows read, written and skipped by a feature run."""

    feature_rows: int
    rows_written: int
    blank_lines: int = 0
    broken_lines: int = 0


def run_features(
    spark: SparkSession,
    clean_path: str,
    output: str,
    *,
    file_format: str = "json",
    unmarked: bool = False,
) -> FeatureResult:
    """Add features to the cleaned items and overwrite the output.

    Runs in a single pass with no shuffle. For JSON Lines input, lines that are not a single
    complete object are counted and skipped.
    """
    files.require_source_outside_target(spark, clean_path, output)
    observation = Observation()
    if contains_parquet(spark, clean_path):
        clean_df = read_stage(spark, clean_path, CLEAN_SCHEMA, unmarked=unmarked)
        df = clean_df.observe(observation, F.count("*").alias("feature_rows"))
    else:
        lines = handoff.parse(read_lines(spark, clean_path, unmarked=unmarked))
        valid, *skipped = handoff.line_counts()
        df = handoff.clean_items(
            lines.observe(observation, valid.alias("feature_rows"), *skipped)
        )
    rows_written = write_and_count(with_features(df), output, file_format=file_format)
    result = FeatureResult(**observation.get, rows_written=rows_written)
    log.info("Added features to %s in %s: %s", clean_path, output, result)
    return result


def write_store(items: DataFrame, store_path: str) -> DataFrame:
    """Overwrite the store with the items and all their features, as Parquet partitioned by year."""
    return write_parquet(with_features(items), store_path, "order_year")


def stored_years(spark: SparkSession, store_path: str) -> list[int]:
    """Return the store's years in ascending order, parsed from its partition directory names."""
    partition_dirs = files.list_matching(spark, store_path, "order_year=[0-9]*")
    return sorted(int(path.rpartition("=")[2]) for path in partition_dirs)


def rebuild_year(items: DataFrame, store_path: str, year: int) -> None:
    """Recompute and overwrite one year's partition, leaving the other partitions unchanged.

    Filters on a date range so that predicate pushdown can skip row groups outside the year.
    """
    start, end = (
        F.lit(f"{bound:04}-01-01").cast("timestamp_ntz") for bound in (year, year + 1)
    )
    year_df = items.filter((F.col("order_date") >= start) & (F.col("order_date") < end))
    with files.replacing_part(
        items.sparkSession, store_path, f"order_year={year}"
    ) as staging_path:
        write_parquet(with_features(year_df).drop("order_year"), staging_path)
