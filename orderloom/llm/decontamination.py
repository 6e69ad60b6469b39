"""Detect benchmark contamination in documents using only DataFrame functions.

Each item is searched for with the largest window guaranteed to fit inside a copy of it. All of the
item's windows of that size are indexed by SimHash, so a verbatim copy always matches at distance 0,
and an edited copy matches if it is within the Hamming radius. A truncated or split copy quickly
exceeds that radius, so half-size windows are also indexed, at half the radius. Each candidate is
then aligned with the full item and verified by shingle overlap. The documents are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import simhash
from orderloom.llm.frames import (
    join_skewed,
    row_key,
    temp_column_name,
    stored,
    text_or_empty,
)
from orderloom.runtime.scaling import broadcast_if_small

PASSAGE_WORDS = simhash.MAX_WINDOW_WORDS

_WORD_PATTERN = r"\p{javaLetterOrDigit}+"
_CELL_WORDS = 4
_SEGMENT_WORDS = 4096
_SLACK_WORDS = 4
_FULL_WEIGHT = 1000


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching benchmark items against documents.

    Words are case-insensitive runs of letters and digits. Items shorter than ``min_words`` are
    skipped because they could match by chance. Items longer than ``PASSAGE_WORDS`` are split into
    equal passages, and a match on any passage counts.

    A shingle's weight is inversely proportional to the number of passages containing it, which
    down-weights benchmark boilerplate. Similarity is the fraction of a passage's weight found in
    the aligned span, and must reach ``percent``.

    ``max_index_rows`` limits the broadcast size. A larger index is searched block by block.
    """

    shingle_words: int = 5
    percent: int = 75
    radius: int = 7
    min_words: int = 8
    max_index_rows: int = 4_000_000

    def __post_init__(self):
        if not max(self.shingle_words, 2) <= self.min_words <= PASSAGE_WORDS // 2:
            raise ValueError("min_words must lie between a shingle and half a passage.")


def find_contamination(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the best item_id and similarity per ``docs`` row.

    ``items`` has the columns item_id and text. Ties go to the smallest item_id. A clean document
    has a null item_id and similarity 0. Null text is treated as empty in both inputs; ids may be
    null. Duplicate rows get the same result, and duplicate items count once. Other columns are
    ignored.
    """
    best_item = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
        "item_id"
    )
    matches = stored(
        find_matches(docs, items, config)
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            best_item,
            F.max("similarity").alias("similarity"),
        )
    )
    result = docs.select(row_key().alias("key")).join(
        broadcast_if_small(matches), "key", "left"
    )
    contaminated = F.isnotnull("n_items").alias("contaminated")
    result = result.select(
        "key.doc_id", contaminated, "n_items", "item_id", "similarity"
    )
    return result.fillna(0, ["n_items", "similarity"])


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, leaving all columns unchanged."""
    key_col = temp_column_name()
    matched_keys = stored(
        find_matches(docs, items, config).select(F.col("key").alias(key_col)).distinct()
    )
    return docs.join(
        broadcast_if_small(matched_keys), row_key() == F.col(key_col), "left_anti"
    )


def find_matches(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return (key, item_id, similarity) per document-item match; ``key.doc_id`` is the doc id."""
    item_passages = stored(_split_passages(items, config))
    passages = stored(
        _with_shingle_weights(
            item_passages.select("passage", "words").distinct(), config
        )
    )
    index_rows = _estimate_index_rows("size", config.radius) + _estimate_index_rows(
        "half_size", config.radius // 2
    )

    segments = _split_segments(docs)
    matches = [
        segments.limit(0).select(
            "key", F.lit(0).alias("passage"), F.lit(0.0).alias("share")
        )
    ]
    (total_rows,) = passages.select(F.sum(index_rows)).first()
    # Blocks are hash-partitioned and half full on average; their actual sizes are checked below.
    block = F.pmod(
        "passage", F.lit(math.ceil(2 * (total_rows or 1) / config.max_index_rows))
    )
    distinct_sizes = F.array_union(F.collect_set("size"), F.collect_set("half_size"))
    blocks = passages.groupBy("cell_words", block).agg(
        distinct_sizes, F.sum(index_rows)
    )
    for cell_words, block_id, sizes, n_rows in blocks.collect():
        if n_rows > config.max_index_rows:
            raise ValueError(
                f"A block of the index has {n_rows} rows; raise max_index_rows."
            )
        block_passages = passages.filter(
            (F.col("cell_words") == cell_words) & (block == block_id)
        )
        candidates = _find_candidates(
            segments, block_passages, sorted(sizes), cell_words, config.radius
        )
        matches.append(stored(_verify_candidates(candidates, block_passages, config)))

    item_lookup = item_passages.select("passage", "item_id")
    item_matches = join_skewed(
        reduce(lambda a, b: a.union(b), matches), item_lookup, ["passage"], ["key"]
    )
    return item_matches.groupBy("key", "item_id").agg(
        F.max("share").alias("similarity")
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.upper(text_or_empty()), F.lit(_WORD_PATTERN), 0)


def _shingles(words: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, length), " ")
    )


def _split_passages(items: DataFrame, config: SearchConfig) -> DataFrame:
    """Split items into (item_id, passage, words) rows, where ``passage`` is a hash of the words."""
    n_words = F.size("words").cast("bigint")
    n_parts = F.ceil(n_words / PASSAGE_WORDS)
    start, end = (
        F.floor((F.col("part") + offset) * n_words / n_parts).cast("int")
        for offset in (0, 1)
    )
    return (
        items.select("item_id", _extract_words().alias("words"))
        .filter(n_words >= config.min_words)
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .select("item_id", F.slice("words", start + 1, end - start).alias("words"))
        .withColumn("passage", F.xxhash64("words"))
    )


def _with_shingle_weights(passages: DataFrame, config: SearchConfig) -> DataFrame:
    """Add each passage's shingle ``weights`` and the dimensions of its full and half windows."""
    shingle = F.explode(
        F.array_distinct(_shingles(F.col("words"), config.shingle_words))
    )
    shingles = passages.select("passage", shingle.alias("shingle"))
    inverse_freq = shingles.groupBy("shingle").agg(
        F.ceil(_FULL_WEIGHT / F.count("*")).alias("weight")
    )
    weights = (
        join_skewed(shingles, inverse_freq, ["shingle"], ["passage"])
        .groupBy("passage")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias(
                "weights"
            ),
            F.sum("weight").alias("total"),
        )
    )
    n_words = F.size("words")
    # Use a one-word stride for passages too short to guarantee two complete cells.
    cell_words = F.when(n_words >= 3 * _CELL_WORDS - 1, _CELL_WORDS).otherwise(1)
    # Wherever a matching copy is split in two, one fragment has at least half the required shingles.
    overlap = config.shingle_words - 1
    fragment_words = F.ceil((n_words - overlap) * config.percent / 200) + overlap
    return (
        passages.join(weights, "passage")
        .withColumn("cell_words", cell_words)
        .withColumns(
            {
                "size": _max_window_cells(n_words),
                "half_size": _max_window_cells(fragment_words),
            }
        )
    )


def _max_window_cells(n_words: Column) -> Column:
    """Return the largest window size, in cells, guaranteed to fit within ``n_words`` words.

    Falls back to the smallest size if none fits.
    """
    whole_cells = F.floor((n_words + 1) / F.col("cell_words")) - 1
    valid_sizes = F.filter(
        F.lit(list(simhash.WINDOW_RUNS)), lambda cells: cells <= whole_cells
    )
    return F.coalesce(F.array_max(valid_sizes), F.lit(min(simhash.WINDOW_RUNS)))


def _estimate_index_rows(size_col: str, radius: int) -> Column:
    n_windows = F.size("words") - F.col(size_col) * F.col("cell_words") + 1
    return n_windows * simhash.BLOCKS * len(simhash.block_flip_masks(radius))


def _split_segments(docs: DataFrame) -> DataFrame:
    """Split documents into overlapping (key, words) segments to bound array sizes for long texts."""
    starts = F.sequence(F.lit(0), F.size("words"), F.lit(_SEGMENT_WORDS))
    length = _SEGMENT_WORDS + PASSAGE_WORDS + 2 * _SLACK_WORDS
    segments = F.transform(starts, lambda start: F.slice("words", start + 1, length))
    tokenized = docs.select(row_key().alias("key"), _extract_words().alias("words"))
    return tokenized.select("key", F.explode(segments).alias("words"))


def _find_candidates(
    segments: DataFrame,
    passages: DataFrame,
    sizes: list[int],
    cell_words: int,
    radius: int,
) -> DataFrame:
    """Return (key, passage, span) candidates, where ``span`` holds the aligned document words."""
    shifted = passages.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(cell_words - 1)))
    )
    shifted = shifted.select(
        "passage",
        "size",
        "half_size",
        "shift",
        F.size("words").alias("length"),
        F.slice("words", F.col("shift") + 1, PASSAGE_WORDS).alias("words"),
    )
    cells = F.col("cells")
    index = (
        simhash.with_windows(shifted, sizes, cell_words)
        .filter(cells.isin(F.col("size"), F.col("half_size")))
        .withColumn(
            "radius", F.when(cells == F.col("size"), radius).otherwise(radius // 2)
        )
        .withColumn("block", F.explode(simhash.block_keys()))
        .withColumn("change", F.explode(F.lit(simhash.block_flip_masks(radius))))
        .filter(F.bit_count("change") * simhash.BLOCKS <= F.col("radius"))
        .select(
            F.col("block").bitwiseXOR(F.col("change")).alias("block"),
            F.col("fingerprint").alias("indexed"),
            "radius",
            "passage",
            "length",
            (F.col("start") + F.col("shift")).alias("offset"),
        )
    )
    span_start = F.greatest(F.col("start") - F.col("offset") - _SLACK_WORDS, F.lit(0))
    span = F.slice("words", span_start + 1, F.col("length") + 2 * _SLACK_WORDS)
    return (
        simhash.with_windows(segments, sizes, cell_words)
        .withColumn("block", F.explode(simhash.block_keys()))
        .join(F.broadcast(index), "block")
        .filter(
            simhash.distance(F.col("fingerprint"), F.col("indexed")) <= F.col("radius")
        )
        .select("key", "passage", span.alias("span"))
    )


def _verify_candidates(
    candidates: DataFrame, passages: DataFrame, config: SearchConfig
) -> DataFrame:
    weights = F.col("weights")
    common = F.array_intersect(
        F.map_keys(weights), _shingles(F.col("span"), config.shingle_words)
    )
    weight = F.aggregate(
        common, F.lit(0).cast("bigint"), lambda acc, shingle: acc + weights[shingle]
    )
    return (
        candidates.join(
            F.broadcast(passages.select("passage", "weights", "total")), "passage"
        )
        .select("key", "passage", "total", weight.alias("weight"))
        .groupBy("key", "passage", "total")
        .agg(F.max("weight").alias("weight"))
        .filter(100 * F.col("weight") >= config.percent * F.col("total"))
        .select("key", "passage", (F.col("weight") / F.col("total")).alias("share"))
    )
