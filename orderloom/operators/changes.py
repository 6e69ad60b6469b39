"""Apply a change data capture (CDC) feed of inserts, updates and deletes.

A *version* is an item's full state plus ``last_changed_at``, ``last_change_id`` and ``is_deleted``.
The latest version takes precedence, with ties broken by the higher change id, and any change
supersedes a baseline item. Deletes are retained as tombstones so that a late-arriving older change
cannot restore the item. Applying changes is therefore idempotent and independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.cleaning import is_complete
from orderloom.operators.distributions import with_running_totals
from orderloom.runtime.scaling import BYTES_PER_KEY, broadcast_if_small, fits_broadcast
from orderloom.runtime.workspace import checkpoint_to_parquet
from orderloom.schema import ID_SCHEMA, ITEM_FIELDS

STATE_COLUMNS = (*ID_SCHEMA, *ITEM_FIELDS)
CDC_METADATA_COLUMNS = ("last_changed_at", "last_change_id", "is_deleted")


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the inserts and updates that are missing a critical field."""
    return changes.filter(~_is_valid())


def baseline_versions(items: DataFrame) -> DataFrame:
    """Convert items to baseline versions, which any change supersedes."""
    return items.select(
        *STATE_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(False).alias("is_deleted"),
    )


def changed_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to item versions."""
    return changes.filter(_is_valid()).select(
        *STATE_COLUMNS,
        F.col("changed_at").alias("last_changed_at"),
        F.col("change_id").alias("last_change_id"),
        "is_deleted",
    )


def latest(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest version per item and ``extra_keys``, using map-side partial aggregation."""
    keys = ["order_item_id", *extra_keys]
    version = F.struct(*(name for name in versions.columns if name not in keys))
    latest_version = F.max_by(
        version, F.struct("last_changed_at", "last_change_id")
    ).alias("winner")
    return versions.groupBy(*keys).agg(latest_version).select(*keys, "winner.*")


def compute_changelog(
    stored: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the changelog for the incoming versions, with the given columns and a ``sign``.

    If an item's latest incoming version supersedes all its stored versions, it is emitted with
    sign 1. The version it replaces, if any, is retracted with sign -1.
    """
    version_cols = [*columns, *CDC_METADATA_COLUMNS]
    existing = _filter_affected_versions(stored, incoming).select(
        "order_item_id", *version_cols, F.lit(-1).alias("sign")
    )
    candidates = existing.unionByName(
        incoming.select("order_item_id", *version_cols, F.lit(1).alias("sign"))
    )

    # Break ties in favour of the stored version, so a replayed change is a no-op.
    sort_key = F.struct("last_changed_at", "last_change_id", F.negate("sign"))
    version = F.struct(*version_cols, "sign")
    resolved = candidates.groupBy("order_item_id").agg(
        F.max_by(version, sort_key).alias("winner"),
        F.max_by(version, F.when(F.col("sign") < 0, sort_key)).alias("incumbent"),
    )
    changelog_entries = F.array_compact(F.array("winner", "incumbent"))
    return resolved.filter("winner.sign > 0").select(
        "order_item_id", F.inline(changelog_entries)
    )


def history(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with version numbers and validity periods, omitting tombstones.

    A version is valid from its change time (null for the baseline) until the item's next change.
    For changes with the same timestamp, only the highest change id is kept. Versions are numbered
    with range-partitioned running totals and joined to their successors, so a frequently updated
    item does not cause task skew.
    """
    changed = checkpoint_to_parquet(
        latest(changed_versions(changes), "last_changed_at")
    )
    changed_ids = broadcast_if_small(changed.select("order_item_id").distinct())
    initial, unchanged = (
        baseline_versions(items).join(changed_ids, "order_item_id", join_type)
        for join_type in ("left_semi", "left_anti")
    )
    counters = {"states": F.lit(1), "versions": (~F.col("is_deleted")).cast("int")}
    states = initial.unionByName(changed).withColumns(counters)
    numbered = with_running_totals(
        states, ["order_item_id"], "last_changed_at", list(counters)
    )
    prev_index = (F.col("states_so_far") - 1).alias("states_so_far")
    end_times = numbered.select(
        "order_item_id", prev_index, F.col("last_changed_at").alias("valid_to")
    )
    periods = numbered.filter("NOT is_deleted").join(
        end_times, end_times.columns[:2], "left"
    )
    return periods.unionByName(unchanged, allowMissingColumns=True).select(
        "order_item_id",
        F.coalesce("versions_so_far", F.lit(1)).cast("int").alias("version_number"),
        F.col("last_change_id").alias("change_id"),
        F.col("last_changed_at").alias("valid_from"),
        "valid_to",
        *STATE_COLUMNS[1:],
    )


def _is_valid() -> Column:
    return F.col("is_deleted") | is_complete()


def _filter_affected_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored versions of items that have an incoming version.

    Ids increase over time and updates target recent items, so filtering on the id range lets the
    scan skip older files. Broadcasting the ids, when they fit, also avoids shuffling the store.
    """
    ids = incoming.select("order_item_id")
    id_stats = ids.agg(F.count("*"), F.min("order_item_id"), F.max("order_item_id"))
    count, min_id, max_id = id_stats.first()
    can_broadcast = fits_broadcast(count * BYTES_PER_KEY)
    join_keys = F.broadcast(ids) if can_broadcast else ids.distinct().hint("merge")
    in_range = stored.filter(F.col("order_item_id").between(min_id, max_id))
    return in_range.join(join_keys, "order_item_id", "left_semi")
