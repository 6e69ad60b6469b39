"""Incrementally update the delivery report from a change data capture (CDC) stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import changes as feed
from orderloom.operators.features import with_features, with_partial_features
from orderloom.operators.reports import DELIVERY_BY_MODE
from orderloom.runtime import files
from orderloom.sources.parquet import append_parquet
from orderloom.streaming import sinks

_REPORT_FIELDS = (
    *DELIVERY_BY_MODE.keys,
    "late_delivery_risk",
    "real_shipping_days",
    "scheduled_shipping_days",
)
_VERSION_COLUMNS = ("order_item_id", *_REPORT_FIELDS, *feed.CDC_METADATA_COLUMNS)

_ITEMS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 24
_GROWTH_FACTOR = 4


class VersionIndex:
    """Item version history, limited to the columns the report needs and partitioned by id range.

    The index is append-only. Each row records the batch that added it and duplicate versions are
    harmless, so a retried batch sees the same state as its first attempt.
    """

    def __init__(self, items: DataFrame, folder: str) -> None:
        """Open the index, initializing it from the items if it is new."""
        self.spark = items.sparkSession
        self.folder = folder
        baseline_df = feed.baseline_versions(items).select(*_VERSION_COLUMNS)
        self.schema = baseline_df.withColumn("batch_id", F.lit(0).cast("bigint")).schema
        metadata_path = f"{folder}/_buckets.json"
        if files.exists(self.spark, metadata_path):
            self.layout = files.read_metadata(self.spark, metadata_path)
            return
        stats_df = items.agg(
            F.count("*"), F.min("order_item_id"), F.max("order_item_id")
        )
        num_items, min_id, max_id = stats_df.first()
        num_buckets = max(_MIN_BUCKETS, num_items // _ITEMS_PER_BUCKET)
        bucket_width = (
            (max_id - min_id) // num_buckets + 1 if num_items else _ITEMS_PER_BUCKET
        )
        self.layout = {"width": bucket_width, "buckets": _GROWTH_FACTOR * num_buckets}
        self.add(baseline_df, batch_id=-1)
        files.write_metadata(self.spark, metadata_path, self.layout)

    def add(self, versions: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        bucketed_df = versions.select(*_VERSION_COLUMNS, batch_id_col, self._bucket())
        append_parquet(bucketed_df.hint("rebalance", "bucket"), self.folder, "bucket")

    def near(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Read versions from earlier batches, scanning only the buckets affected by the changes."""
        buckets = changes.select(self._bucket()).distinct().collect()
        folders = (f"{self.folder}/bucket={bucket}" for (bucket,) in buckets)
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        versions = changes.sparkSession.read.schema(self.schema).parquet(
            *existing_folders
        )
        return versions.filter(F.col("batch_id") < batch_id)

    def _bucket(self) -> Column:
        """Return the bucket column. Id ranges wrap around to bound the number of partitions."""
        range_index = F.expr(f"order_item_id div {self.layout['width']}")
        return F.pmod(range_index, F.lit(self.layout["buckets"])).alias("bucket")


def start_delivery_report(
    changes: DataFrame, items: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep the delivery report current as items are updated or deleted.

    The items are read only to initialize ``<output>/versions`` and, in the first batch, the report.
    Each batch looks up the versions that its changes supersede, logs the old and new versions to
    ``<output>/movements`` and applies the delta to the report.
    """
    index = VersionIndex(items, f"{output}/versions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = feed.changed_versions(batch_df)
        changelog_df = feed.compute_changelog(
            index.near(updates_df, batch_id), updates_df, _REPORT_FIELDS
        )
        logged_df = sinks.append(changelog_df, f"{output}/movements", batch_id)
        index.add(logged_df.filter("sign > 0"), batch_id)
        delta_df = with_partial_features(logged_df.filter("NOT is_deleted"))
        aggregates_df = DELIVERY_BY_MODE.tally(delta_df, weight="sign")
        if batch_id == 0:
            baseline_df = DELIVERY_BY_MODE.tally(with_features(items))
            aggregates_df = DELIVERY_BY_MODE.merge(
                aggregates_df.unionByName(baseline_df)
            )
        sinks.merge_and_publish(DELIVERY_BY_MODE, aggregates_df, output, batch_id)

    return sinks.start(changes, output, process_batch, every=every)
