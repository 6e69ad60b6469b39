"""Resumable pipeline that runs cleaning, features and reports, and reconciles their outputs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ReconciliationError, IncompleteInputError
from orderloom.functions.money import exact_sum
from orderloom.operators.reports import REPORTS
from orderloom.plans.cleaning import run_cleaning
from orderloom.plans.features import run_features
from orderloom.plans.reporting import read_report, run_reports
from orderloom.runtime import files
from orderloom.runtime.workspace import create_small_df
from orderloom.schema import CLEAN_SCHEMA, FEATURES_SCHEMA
from orderloom.sources.stages import read_stage

log = logging.getLogger(__name__)

_STAGE_METADATA_FILE = "_stage.json"


class StagePipeline:
    """Pipeline from a CSV export to the ``clean``, ``features`` and ``reports`` output directories.

    On completion, each stage writes a metadata file with its input fingerprint to its output
    directories. Overwriting a directory also removes that file, so a resumed run can distinguish
    complete, up-to-date output from partial or stale output.

    Clean and feature outputs use ``file_format``; reports are always JSON Lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        export_path: str,
        output: str,
        *,
        file_format: str = "parquet",
        **csv_options,
    ) -> None:
        self.spark = spark
        self.export = export_path
        self.file_format = file_format
        self.csv_options = csv_options
        self.clean_folder = f"{output}/clean"
        self.feature_folder = f"{output}/features"
        self.report_folder = f"{output}/reports"

    def run(self, *, resume: bool = False) -> list[str]:
        """Run stages in order, skipping up-to-date ones on resume, and return those that ran."""
        files.require_exists(self.spark, self.export)
        report_paths = [f"{self.report_folder}/{name}" for name in REPORTS]
        stages = {
            "clean": (self.clean, self.export, [self.clean_folder]),
            "features": (self.add_features, self.clean_folder, [self.feature_folder]),
            "reports": (self.publish, self.feature_folder, report_paths),
        }
        return [
            name
            for name, stage in stages.items()
            if self._run_stage(*stage, resume=resume)
        ]

    def clean(self) -> dict:
        options = {"file_format": self.file_format, **self.csv_options}
        return asdict(
            run_cleaning(self.spark, self.export, self.clean_folder, **options)
        )

    def add_features(self) -> dict:
        paths = self.clean_folder, self.feature_folder
        return asdict(run_features(self.spark, *paths, file_format=self.file_format))

    def publish(self) -> dict:
        return run_reports(self.spark, self.feature_folder, self.report_folder)

    def reconcile(self) -> DataFrame:
        """Read back each stage's output and return its row count, item count and total sales.

        Raises ``ReconciliationError`` unless item counts match from the cleaning stage onward.
        """
        cleaning_result = self._result(self.clean_folder)
        tables = {
            "clean": read_stage(self.spark, self.clean_folder, CLEAN_SCHEMA),
            "features": read_stage(self.spark, self.feature_folder, FEATURES_SCHEMA),
            **{
                name: read_report(self.spark, self.report_folder, name)
                for name in REPORTS
            },
        }
        totals = reduce(
            DataFrame.union, map(_stage_totals, tables, tables.values())
        ).collect()

        item_counts = {row.stage: row.item_count for row in totals}
        if len(set(item_counts.values())) > 1:
            raise ReconciliationError(
                f"The stages disagree on the number of items: {item_counts}"
            )
        counts = {
            "raw": cleaning_result["raw_rows"],
            "distinct": cleaning_result["distinct_rows"],
        }
        return create_small_df(
            self.spark,
            [
                *((stage, count, count, None) for stage, count in counts.items()),
                *totals,
            ],
            "stage string, row_count bigint, item_count bigint, total_sales double",
        )

    def _run_stage(
        self,
        stage_fn: Callable[[], dict],
        source: str,
        outputs: Sequence[str],
        *,
        resume: bool,
    ) -> bool:
        fingerprint = f"{source}: {files.fingerprint(self.spark, source)}"
        if resume and all(
            self._note(path).get("made_from") == fingerprint for path in outputs
        ):
            log.info("Keeping %s, which is up to date.", ", ".join(outputs))
            return False
        metadata = {"made_from": fingerprint, "result": stage_fn()}
        for path in outputs:
            files.write_metadata(self.spark, f"{path}/{_STAGE_METADATA_FILE}", metadata)
        return True

    def _note(self, stage_dir: str) -> dict:
        """Return the stage metadata, or an empty dict if the stage did not complete."""
        path = f"{stage_dir}/{_STAGE_METADATA_FILE}"
        return (
            files.read_metadata(self.spark, path)
            if files.exists(self.spark, path)
            else {}
        )

    def _result(self, stage_dir: str) -> dict:
        if not (metadata := self._note(stage_dir)):
            raise IncompleteInputError(
                f"The stage that writes {stage_dir} has not finished."
            )
        return metadata["result"]


def _stage_totals(stage: str, table: DataFrame) -> DataFrame:
    """Compute the row count, item count and total sales of an item table or report."""
    columns = table.columns
    item_count = F.sum("total_orders") if "total_orders" in columns else F.count("*")
    sales_col = next(
        (c for c in ("sales_per_customer", "total_sales") if c in columns), None
    )
    return table.select(
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.coalesce(item_count, F.lit(0)).alias("item_count"),
        (exact_sum(sales_col) if sales_col else F.lit(None).cast("double")).alias(
            "total_sales"
        ),
    )
