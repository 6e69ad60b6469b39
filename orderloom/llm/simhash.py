"""64-bit SimHash of word windows, and multi-index search by Hamming distance, in pure Spark SQL.

Bit ``i`` of a fingerprint is set if most words in the window have that bit set in their hash. The
64 counters are packed as bytes into eight longs (lanes), so one addition updates eight of them.
Sums are precomputed for every *cell* of consecutive words and for every run of 2, 4, 8 ... cells.
A window combines two such runs, so its cost does not depend on its size.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WINDOW_WORDS = 64
BLOCKS = 4

_BLOCK_BITS = 64 // BLOCKS
_LANES = 8
_BYTE_LSB_MASK = 0x0101010101010101

# Maps each supported window size, in cells, to the base-2 exponents of its two run lengths.
WINDOW_RUNS = {2**a + 2**b: (a, b) for a in range(6) for b in range(a + 1)}


def with_windows(df: DataFrame, sizes: Sequence[int], words_per_cell: int) -> DataFrame:
    """Explode ``words`` into one row per cell-aligned window of each of the given sizes.

    Adds ``start`` (zero-based index of the first word), ``cells`` (size) and ``fingerprint``.
    """
    run_levels = [WINDOW_RUNS[size] for size in sizes]
    level_cols = [f"_runs_of_{2**level}" for level in range(max(run_levels)[0] + 1)]
    n_cells = F.floor(F.size("words") / words_per_cell).cast("int")
    eligible_df = df.filter(n_cells >= min(sizes))
    sums_df = eligible_df.withColumn(
        level_cols[0], _cell_counts(n_cells, words_per_cell)
    )
    for level, (prev_col, next_col) in enumerate(zip(level_cols, level_cols[1:])):
        shifted = F.slice(prev_col, _LANES * 2**level + 1, F.size(prev_col))
        sums_df = sums_df.withColumn(
            next_col, F.zip_with(prev_col, shifted, lambda a, b: a + b)
        )

    specs = (
        F.struct(*map(F.lit, (size, a, b, 2**a)))
        for size, (a, b) in zip(sizes, run_levels)
    )
    windows_df = (
        sums_df.select(
            *df.columns, F.array(*level_cols).alias("_sums"), n_cells.alias("_n_cells")
        )
        .select(
            "*",
            F.explode(F.sequence(F.lit(0), F.col("_n_cells") - min(sizes))).alias(
                "_cell"
            ),
        )
        .select(
            "*", F.inline(F.array(*specs)).alias("cells", "_first", "_second", "_gap")
        )
        .filter(F.col("_cell") + F.col("cells") <= F.col("_n_cells"))
        .select(
            *df.columns,
            (F.col("_cell") * words_per_cell).alias("start"),
            "cells",
            F.get("_sums", "_first").alias("_first"),
            F.get("_sums", "_second").alias("_second"),
            (F.col("_cell") * _LANES).alias("_in_first"),
            ((F.col("_cell") + F.col("_gap")) * _LANES).alias("_in_second"),
            # With this bias, a counter reaches 64 if and only if it exceeds half the window length.
            (
                (63 - F.shiftright(F.col("cells") * words_per_cell, 1)) * _BYTE_LSB_MASK
            ).alias("_raise"),
        )
    )

    def majority_bits(lane: int) -> Column:
        counts = F.get("_first", F.col("_in_first") + lane)
        counts += F.get("_second", F.col("_in_second") + lane)
        return F.shiftleft(
            F.shiftright(counts + F.col("_raise"), 6).bitwiseAND(_BYTE_LSB_MASK), lane
        )

    # Keep the fingerprint non-nullable. Otherwise a join on it makes Spark duplicate the whole
    # expression in a null check, and the generated method gets too large for the JVM to compile.
    bits = reduce(lambda acc, x: acc.bitwiseOR(x), map(majority_bits, range(_LANES)))
    fingerprint = F.coalesce(bits, F.lit(0))
    return windows_df.select(
        *df.columns, "start", "cells", fingerprint.alias("fingerprint")
    )


def block_keys() -> Column:
    """Return a window's index lookup keys, one per fingerprint block."""

    def build_key(block: int) -> Column:
        bits = F.shiftright("fingerprint", block * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        return F.shiftleft(F.col("cells") * BLOCKS + block, _BLOCK_BITS).bitwiseOR(bits)

    return F.array(*map(build_key, range(BLOCKS)))


def block_flip_masks(radius: int) -> list[int]:
    """Return the bit-flip masks used to expand the block keys of an indexed window.

    Two fingerprints within the radius differ by at most ``radius // BLOCKS`` bits in at least one
    block, so looking up the unmodified keys finds every indexed window within the radius.
    """
    flip_counts = range(radius // BLOCKS + 1)
    flipped = (
        bits
        for count in flip_counts
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    return [sum(1 << bit for bit in bits) for bits in flipped]


def distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _cell_counts(n_cells: Column, words_per_cell: int) -> Column:
    """Return the packed bit counters as a flat array with eight longs per cell."""
    offsets = range(words_per_cell)

    def hash_words(start: Column) -> Column:
        return F.struct(
            *(F.xxhash64(F.get("words", start + i)).alias(str(i)) for i in offsets)
        )

    def build_lanes(cell: Column) -> Column:
        def count_bits(lane: int) -> Column:
            bits = (
                F.shiftright(cell[str(i)], lane).bitwiseAND(_BYTE_LSB_MASK)
                for i in offsets
            )
            return reduce(operator.add, bits)

        return F.array(*map(count_bits, range(_LANES)))

    starts = F.sequence(F.lit(0), (n_cells - 1) * words_per_cell, F.lit(words_per_cell))
    return F.flatten(F.transform(F.transform(starts, hash_words), build_lanes))
