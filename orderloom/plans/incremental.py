"""Tables maintained by incremental loads instead of full rebuilds.

Write cost is proportional to the size of the load: each load adds new files and rewrites none. See
``SnapshotTable`` for why interrupted or repeated loads are safe.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import from_cents
from orderloom.operators import changes as feed
from orderloom.operators import cleaning
from orderloom.operators.features import with_features, with_partial_features
from orderloom.operators.reports import MONTHLY_SALES
from orderloom.runtime.scaling import BYTES_PER_KEY, fits_broadcast
from orderloom.runtime.workspace import checkpoint_to_parquet
from orderloom.schema import ITEM_FIELDS
from orderloom.sources.parquet import read_parquet, write_parquet
from orderloom.sources.snapshots import SnapshotTable

_BASE_LAYER = 0


def split_into_loads(
    df: DataFrame, ts_col: str, num_loads: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split a backlog into named loads covering equal arrival-time intervals, oldest first."""
    min_ts, max_ts = df.agg(F.min(ts_col), F.max(ts_col)).first()
    if min_ts is None:
        yield "empty", df
        return

    def is_at_or_after(timestamp: datetime) -> Column:
        return F.col(ts_col) >= F.lit(timestamp.isoformat()).cast("timestamp_ntz")

    starts = sorted(
        {min_ts + (max_ts - min_ts) * i / num_loads for i in range(num_loads)}
    )
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        in_interval = (
            is_at_or_after(start) & ~is_at_or_after(end)
            if end
            else is_at_or_after(start)
        )
        yield f"{start.isoformat()} to {(end or max_ts).isoformat()}", df.filter(
            in_interval
        )


class MergeOnReadTable:
    """A base layer with one row per key, plus a delta layer per load since the last compaction.

    ``merge_fn`` reduces its input to one row per key. It is applied at read time to the keys
    present in the delta layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.layers = SnapshotTable(spark, path, "layer")
        self.key = key
        self.combine = merge_fn

    def add(self, load_name: str, df: DataFrame) -> None:
        """Commit rows with unique keys as a new delta layer, or as the base if none exists."""
        layer = max(self.layers.parts(), default=_BASE_LAYER - 1) + 1
        self.layers.commit(
            df.withColumn("layer", F.lit(layer)), load_name, replacing=()
        )

    def read(self) -> DataFrame:
        """Return the merged rows. Unaffected base rows skip the shuffle if the deltas are small."""
        base, deltas = self.layers.read_apart({_BASE_LAYER})
        if not deltas.inputFiles():
            return base.drop("layer")
        delta_keys = deltas.select(F.xxhash64(*self.key).alias("touched"))
        if not fits_broadcast(delta_keys.count() * BYTES_PER_KEY):
            return self.combine(base.union(deltas).drop("layer"))
        join_expr = F.xxhash64(*self.key) == F.col("touched")
        matched, unmatched = (
            base.join(F.broadcast(delta_keys), join_expr, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.drop("layer").unionByName(
            self.combine(matched.union(deltas).drop("layer"))
        )

    def compact(self) -> None:
        """Merge all layers into a new base to speed up reads, without changing the data."""
        if self.layers.parts() - {_BASE_LAYER}:
            self.layers.commit(
                self.read().withColumn("layer", F.lit(_BASE_LAYER)), "compaction"
            )


class CleanTable:
    """Deduplicated, complete items from all export loads, with their occurrence counts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeOnReadTable(
            spark, path, ITEM_FIELDS, cleaning.merge_sightings
        )

    def merge(self, load_name: str, raw_df: DataFrame) -> bool:
        """Upsert the load's items. Return False if the load was already merged."""
        if self.table.layers.has_load(load_name):
            return False
        self.table.add(
            load_name, cleaning.merge_sightings(cleaning.to_observations(raw_df))
        )
        return True

    def read(self) -> DataFrame:
        return self.table.read()


class ItemStore:
    """Item table maintained from a CDC feed. Deletes are kept as tombstones and skipped on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = MergeOnReadTable(
            spark, f"{path}/items", ["order_item_id"], feed.latest
        )
        self.invalid_folder = f"{path}/invalid_changes"

    def start_from(self, items: DataFrame) -> None:
        """Load the initial items, unless the store is already initialized."""
        if not self.table.layers.exists():
            self.table.add("initial items", feed.baseline_versions(items))

    def apply(self, load_name: str, changes: DataFrame) -> bool:
        """Apply a load's valid changes and quarantine the rest. Return False if already applied."""
        if self.table.layers.has_load(load_name):
            return False
        quarantine_path = f"{self.invalid_folder}/load={quote(load_name, safe='')}"
        write_parquet(feed.find_invalid_changes(changes), quarantine_path)
        self.table.add(load_name, feed.latest(feed.changed_versions(changes)))
        return True

    def read(self) -> DataFrame:
        """Return the current items; ``last_change_id`` is null for items that never changed."""
        active_df = self.table.read().filter("NOT is_deleted")
        return active_df.select(*feed.STATE_COLUMNS, "last_change_id")

    def invalid_changes(self) -> DataFrame:
        """Return the quarantined changes, with the load name in the ``load`` column."""
        return self.spark.read.parquet(self.invalid_folder)


class RestatedMonthlySales:
    """The originally published monthly report, plus adjustments from later corrections.

    Each month stores partial aggregates of the original items. Affected months also store a
    restatement delta: the corrected versions minus the versions they supersede.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, "order_year * 100 + order_month")

    def start_from(self, items: DataFrame) -> None:
        """Write the initial report from the items, unless one already exists."""
        if not self.table.exists():
            agg_df = MONTHLY_SALES.tally(with_features(items))
            self.table.commit(
                agg_df.withColumn("is_restatement", F.lit(False)), "initial report"
            )

    def refresh(self, items: DataFrame, changes: DataFrame) -> set[int]:
        """Restate the report from its initial items and all changes to date.

        Aggregates only changed items and overwrites only months whose restatement has changed.
        Returns those months as yyyyMM; repeating a refresh returns an empty set.
        """
        updates = feed.changed_versions(changes)
        columns = ["order_date", "sales_per_customer", "benefit_per_order"]
        changelog = feed.compute_changelog(
            feed.baseline_versions(items), updates, columns
        )
        features_df = with_partial_features(changelog.filter("NOT is_deleted"))
        agg_df = MONTHLY_SALES.tally(features_df, weight="sign")
        new_deltas = checkpoint_to_parquet(
            agg_df.withColumn("is_restatement", F.lit(True))
        )

        existing_df = self.table.read()
        deltas = existing_df.filter("is_restatement").unionByName(new_deltas)
        months = self.table.parts_of(
            deltas.groupBy(*deltas.columns).count().filter("count = 1")
        )
        if months:
            restated_df = existing_df.filter("NOT is_restatement").unionByName(
                new_deltas
            )
            affected_df = restated_df.filter(
                F.expr(self.table.divided_by).isin(sorted(months))
            )
            self.table.commit(affected_df, "restatement", replacing=months)
        return months

    def read(self) -> DataFrame:
        """Return the current report, with order and sales deltas relative to the original."""

        def sum_deltas(col_name: str) -> Column:
            return F.sum(F.when(F.col("is_restatement"), F.col(col_name)).otherwise(0))

        by_month = self.table.read().groupBy(*MONTHLY_SALES.keys)
        agg_df = by_month.agg(
            sum_deltas("item_count").alias("orders_change"),
            from_cents(sum_deltas("sales_per_customer_cents")).alias("sales_change"),
            *MONTHLY_SALES.merging(),
        )
        return agg_df.select(
            *MONTHLY_SALES.keys,
            *MONTHLY_SALES.values(),
            "orders_change",
            "sales_change",
        )


def write_history(items: DataFrame, changes: DataFrame, output: str) -> DataFrame:
    """Overwrite the output with every item version and its validity interval (SCD Type 2)."""
    return write_parquet(feed.history(items, changes), output)


def items_as_of(
    spark: SparkSession, history_path: str, timestamp: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the items from the history table, without a shuffle."""
    versions = read_parquet(spark, history_path, required=["valid_from", "valid_to"])
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return versions.filter(has_started & not_expired).select(*feed.STATE_COLUMNS)
