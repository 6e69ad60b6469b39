"""Exact set-similarity join with prefix filtering, for sets that share a large LSH bucket.

Each set's elements are ordered from rarest to most frequent. The overlap of two sets is bounded by
the shorter of their suffixes starting at the first common element, so similar sets must share a
fairly rare element. Texts that share only boilerplate are never paired, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import components
from orderloom.llm.frames import ROWS_PER_SALT, join_skewed, stored

PARTNER_GROWTH = 16

# Up to this many remaining pairs, verifying them all at once is cheaper than running more rounds.
LAST_ROUND_PAIRS = 1_000_000


def merge_similar_components(
    sets: DataFrame,
    roots: DataFrame,
    percent: int,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge components whose sets are at least ``percent`` similar and return the updated roots.

    ``sets`` has the columns node, component and ``elements``, an array of distinct values.
    ``verify_pairs`` filters candidate node pairs (a, b) down to the matches.

    For each element, the nodes outside its largest component are paired with a few other nodes that
    contain it, then with ``PARTNER_GROWTH`` times as many, until all are covered. A node stops
    probing once it merges into that component, so a large cluster of similar sets costs only a few
    pairs per member. No match is missed: if two nodes stay in different components, at least one
    never merged into the largest and so was checked against the other.
    """
    entries = _prune_entries(stored(_build_prefix_index(sets, percent)), percent)
    start = 0
    while True:
        probes = entries.filter(F.col("component") != F.col("largest"))
        max_members, remaining_pairs = probes.select(
            F.max("members"), F.sum(F.col("members") * 1.0)
        ).first()
        if not max_members:
            return roots
        end = (
            max_members
            if remaining_pairs <= LAST_ROUND_PAIRS
            else max(start, 1) * PARTNER_GROWTH
        )
        partners = entries.filter(F.col("turn").between(start, end - 1))
        edges = stored(
            verify_pairs(
                _find_candidate_pairs(probes, partners, percent, end <= ROWS_PER_SALT)
            )
        )
        start = end
        entries = entries.filter(F.col("members") > end)
        if not edges.isEmpty():
            roots = components.find_component_roots(roots.union(edges))
            entries = _reassign_components(entries, roots)


def _meets_min_overlap(overlap: Column, other_size: Column, percent: int) -> Column:
    """Check whether ``overlap`` with a set of ``other_size`` would meet the Jaccard threshold."""
    return (100 + percent) * overlap >= percent * (F.col("size") + other_size)


def _find_candidate_pairs(
    probes: DataFrame, partners: DataFrame, percent: int, salt_probes: bool
) -> DataFrame:
    """Return distinct candidate pairs, salting the join side that can be large for an element."""
    large, small = (probes, partners) if salt_probes else (partners, probes)
    small = small.select(
        "element", F.struct("node", "component", "size", "rest").alias("other")
    )
    return (
        join_skewed(large, small, ["element"], ["node"])
        .filter(F.col("component") != F.col("other.component"))
        .filter(
            _meets_min_overlap(
                F.least("rest", "other.rest"), F.col("other.size"), percent
            )
        )
        .select(F.least("node", "other.node"), F.greatest("node", "other.node"))
        .toDF("a", "b")
        .distinct()
    )


def _reassign_components(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Remap each entry's ``component`` and its element's ``largest`` component to the new roots."""
    if entries.isEmpty():
        return entries
    remapped = join_skewed(
        entries, roots.toDF("largest", "merged"), ["largest"], ["node"], "left"
    )
    remapped = remapped.withColumn("largest", F.coalesce("merged", "largest")).drop(
        "merged"
    )
    return stored(components.with_component(remapped, roots))


def _prune_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Drop entries that cannot meet the threshold even with their element's best-case partner.

    Adds the element's ``largest`` component, its entry count (``members``), and ``turn``, a
    hash-based position in ``[0, members)`` that sets the pairing order.
    """
    suffix_length, size = F.col("rest"), F.col("size")
    component_stats = entries.groupBy("element", "component").agg(
        F.count("*").alias("members"),
        F.min(size).alias("smallest"),
        F.max((100 + percent) * suffix_length - percent * size).alias("room"),
    )
    element_stats = component_stats.groupBy("element").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"),
        F.min("smallest").alias("smallest"),
        F.max("room").alias("room"),
        F.sum("members").alias("members"),
        (F.count("*") > 1).alias("is_divided"),
    )
    hash_fraction = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40
    position = F.floor(hash_fraction * F.col("members")).alias("turn")
    return stored(
        join_skewed(entries, element_stats.filter("is_divided"), ["element"], ["node"])
        .filter(
            _meets_min_overlap(suffix_length, F.col("smallest"), percent)
            & (F.col("room") >= percent * size)
        )
        .select(*entries.columns, "largest", "members", position)
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set's prefix elements, with ``rest`` as the suffix length from that element on.

    An element found in only one component cannot link two, so it ranks as rarest and is omitted.
    """
    size = F.size("elements").cast("bigint").alias("size")
    entries = sets.select(
        "node", "component", size, F.explode("elements").alias("element")
    )
    spans_components = (F.min("component") < F.max("component")).alias("can_link")
    element_counts = entries.groupBy("element").agg(
        F.count("*").alias("holders"), spans_components
    )
    shared_elements = stored(element_counts.filter("can_link"))
    most_frequent_first = Window.partitionBy("node").orderBy(
        F.desc("holders"), "element"
    )
    return (
        join_skewed(
            entries, shared_elements, ["element"], ["node"], counted_in="holders"
        )
        .withColumn("rest", F.row_number().over(most_frequent_first).cast("bigint"))
        .filter(100 * F.col("rest") >= percent * F.col("size"))
        .select("element", "node", "component", "size", "rest")
    )
