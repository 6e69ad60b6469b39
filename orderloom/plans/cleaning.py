"""Cleaning job and quarantine for rejected records."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ReconciliationError
from orderloom.operators import cleaning, quality
from orderloom.runtime import files
from orderloom.schema import ITEM_FIELDS
from orderloom.sources.exports import read_export
from orderloom.sources.parquet import write_parquet
from orderloom.sources.stages import write_and_count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """Cleaning run metrics. ``null_counts`` are computed before incomplete items are dropped."""

    raw_rows: int
    distinct_rows: int
    duplicates_removed: int
    null_counts: dict[str, int]
    final_rows: int
    final_columns: int
    rows_written: int


def run_cleaning(
    spark: SparkSession,
    export_path: str,
    output: str,
    *,
    file_format: str = "json",
    **csv_options,
) -> CleaningResult:
    """Overwrite the output with the export's typed, deduplicated, complete items.

    Uses one scan and one shuffle; all counts are collected as observed metrics during the write.
    """
    files.require_source_outside_target(spark, export_path, output)
    deduped_df = cleaning.distinct_items(read_export(spark, export_path, **csv_options))
    complete_count = F.count_if(cleaning.is_complete()).alias("complete_rows")
    metric_exprs = [*quality.duplicate_counts(), *quality.null_counts(), complete_count]
    observation = Observation()
    clean_df = cleaning.clean(deduped_df.observe(observation, *metric_exprs))
    rows_written = write_and_count(clean_df, output, file_format=file_format)

    metrics = observation.get
    result = CleaningResult(
        raw_rows=metrics["rows_before"],
        distinct_rows=metrics["rows_after"],
        duplicates_removed=metrics["duplicates_removed"],
        null_counts={name: metrics[name] for name in ITEM_FIELDS},
        final_rows=metrics["complete_rows"],
        final_columns=len(clean_df.columns),
        rows_written=rows_written,
    )
    log.info("Cleaned %s into %s: %s", export_path, output, result)
    return result


def quarantine(raw_df: DataFrame, output: str) -> DataFrame:
    """Write rejected records to a quarantine table with their raw values and rejection reasons.

    Raises ``ReconciliationError`` unless the accepted and rejected counts sum to the input count.
    """
    observation = Observation()
    flagged_df = raw_df.withColumn("is_accepted", cleaning.is_accepted()).observe(
        observation,
        F.count("*").alias("received"),
        F.count_if("is_accepted").alias("accepted"),
    )
    rejected_df = flagged_df.filter("NOT is_accepted").drop("is_accepted")
    quarantine_df = write_parquet(quality.with_faults(rejected_df), output)
    received = observation.get["received"]
    accepted = observation.get["accepted"]
    rejected = quarantine_df.filter(
        "missing_fields <> '' OR unreadable_fields <> ''"
    ).count()
    log.info(
        "Of %d records, %d are accepted and %d in %s.",
        received,
        accepted,
        rejected,
        output,
    )
    if accepted + rejected != received:
        raise ReconciliationError(
            f"{accepted} accepted and {rejected} rejected records are not the {received} received."
        )
    return quarantine_df
