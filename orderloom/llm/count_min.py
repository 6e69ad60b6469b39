"""A count-min sketch of all word n-grams in a corpus, sharded to scale with the corpus size.

No machine ever holds the whole sketch. Each block of texts produces a sparse sketch, partitioned by
shard. Each shard merges its partial sketches and returns the positions whose estimated count is
above one. The sketch never underestimates, so no repeated n-gram is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.frames import shuffle_partitions
from orderloom.llm.tasks import ship_library, iter_slices, values

DEPTH = 4
COUNTERS_PER_WINDOW = 4.0
SHARD_TEXT_BYTES = 8 * 2**20

_BLOCK_BYTES = 4 * 2**20
_DTYPES = {
    "codes": np.uint32,
    "counts": np.uint8,
    "keys": np.int64,
    "positions": np.int32,
}


def find_candidate_repeats(
    texts: DataFrame, window: int, counters_per_window: float = COUNTERS_PER_WINDOW
) -> DataFrame:
    """Return key and ``suspects``, a bitmap of n-grams, for (key bigint, text binary) rows.

    A bit is set if the n-gram starting at that word is estimated to occur more than once. At the
    default width, the false positive rate is about 1 in 400. Keys with no candidates are omitted,
    and texts with the same key share a bitmap.
    """
    spark = texts.sparkSession
    ship_library(spark)
    (total_bytes,) = texts.select(F.sum(F.length("text"))).first()
    shards = max(
        math.ceil((total_bytes or 0) / SHARD_TEXT_BYTES), shuffle_partitions(spark)
    )

    def estimate_shard(sketches: pa.Table) -> pa.Table:
        return _merge_and_estimate(sketches, counters_per_window, shards)

    # Sort within partitions so that a retried task produces the same blocks.
    sketches = texts.sortWithinPartitions("key").mapInArrow(
        partial(_sketch_blocks, window=window, shards=shards),
        "shard bigint, codes binary, counts binary, keys binary, positions binary",
    )
    candidates = sketches.groupBy("shard").applyInArrow(
        estimate_shard, "shard bigint, keys binary, positions binary"
    )
    return candidates.groupBy("shard").applyInArrow(
        _build_bitmaps_by_key, "key bigint, suspects binary"
    )


def _sketch_blocks(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one entry per n-gram, with a hash code that selects the counters its shard increments.

    Each distinct n-gram is sent to its shard once per block, with its count capped at two. Its
    other occurrences are known repeats. They get a count of zero and are partitioned by text key,
    so a very common passage does not create a hot shard. Duplicates of an entire row are counted
    but not emitted, since they share the first row's bitmap.
    """
    for batch in batches:
        for block in iter_slices(batch["text"], _BLOCK_BYTES):
            tokenized = words.split(values(batch["text"][block]))
            hashes, row_indices, positions = words.hash_ngrams(
                tokenized.hashes(), tokenized.counts, window
            )
            order = np.argsort(hashes)
            starts = _group_starts(hashes[order])
            counts = np.zeros(len(hashes), np.uint8)
            first_occurrences = np.minimum.reduceat(order, starts)
            counts[first_occurrences] = np.diff(starts, append=len(order)).clip(1, 2)
            keys = batch["key"][block].to_numpy()[row_indices]
            shard_ids = (
                np.where(counts > 0, hashes >> 32, keys.view(np.uint64)) % shards
            )
            entries = {
                "codes": hashes,
                "counts": counts,
                "keys": keys,
                "positions": positions,
            }
            mask = _differs_from_previous(batch[block])[row_indices]
            yield _pack_by_shard(
                shard_ids[mask],
                **{name: array[mask] for name, array in entries.items()},
            )


def _differs_from_previous(batch: pa.RecordBatch) -> np.ndarray:
    key_differs, text_differs = (
        pc.not_equal(batch[name][1:], batch[name][:-1]) for name in ("key", "text")
    )
    return np.append(
        True, pc.or_(key_differs, text_differs).to_numpy(zero_copy_only=False)
    )


def _merge_and_estimate(
    sketches: pa.Table, counters_per_window: float, shards: int
) -> pa.Table:
    codes, counts, keys, positions = (
        _unpack_column(sketches, name) for name in _DTYPES
    )
    codes = codes.astype(np.uint64)
    counts = counts.astype(np.uint32)
    width = math.ceil(counters_per_window * len(codes))
    above_one = np.ones(len(codes), bool)
    for row in range(DEPTH):
        buckets = (words.mix64(codes + (row << 32)) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        above_one &= counters[buckets] > 1
    is_candidate = above_one | (counts == 0)
    keys = keys[is_candidate]
    positions = positions[is_candidate]
    return pa.table(
        _pack_by_shard(keys.view(np.uint64) % shards, keys=keys, positions=positions)
    )


def _build_bitmaps_by_key(candidates: pa.Table) -> pa.Table:
    keys = _unpack_column(candidates, "keys")
    positions = _unpack_column(candidates, "positions")
    order = np.argsort(keys)
    starts = _group_starts(keys[order])
    positions_by_key = np.split(positions[order], starts[1:])
    bitmaps = [
        np.packbits(np.bincount(group) > 0).tobytes() for group in positions_by_key
    ]
    return pa.table(
        {"key": keys[order[starts]], "suspects": pa.array(bitmaps, pa.binary())}
    )


def _group_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def _pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per shard, which shuffles far less data than one row per entry."""
    sorted_keys = np.sort(shards << 32 | np.arange(len(shards), dtype=np.uint64)).view(
        np.int64
    )
    shards = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    starts = _group_starts(shards)
    packed = {"shard": shards[starts]}
    for name, entries in columns.items():
        entries = entries.astype(_DTYPES[name], copy=False)[order]
        offsets = (np.append(starts, len(order)) * entries.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries)]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(packed)


def _unpack_column(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(values(table[name])), _DTYPES[name])
