"""Exact substring deduplication: remove passages that occur more than once in a corpus.

A count-min sketch first filters out nearly all unique windows. Only the remaining candidates are
grouped by a 128-bit BLAKE2 digest of their words and counted exactly, eliminating false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import count_min
from orderloom.llm.frames import (
    temp_column_name,
    stored,
    text_or_empty,
    with_struct_fields,
)
from orderloom.llm.tasks import apply_arrow_udf, iter_slices, struct_of, values

WINDOW = 35

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, kept_text binary,"
    " removed_spans array<struct<start: bigint, end: bigint>>"
)


def remove_repeats(
    docs_df: DataFrame,
    window: int = WINDOW,
    counters_per_window: float = count_min.COUNTERS_PER_WINDOW,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including the first and repeats within one text. Adds ``n_words``, ``n_removed``,
    ``kept_text`` (the remaining words, joined by single spaces) and ``removed_spans`` (zero-based
    word indices, end exclusive), replacing existing columns with the same names.

    All rows are preserved. A null text has no words, and nothing is removed from a text shorter
    than the window. Duplicate rows count as repeats of each other. IDs may be null or duplicated.
    The sketch width, ``counters_per_window``, affects only performance.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    join_key = F.xxhash64("doc_id", text_or_empty())
    text = text_or_empty().cast("binary")
    texts_df = docs_df.select(join_key.alias("key"), text.alias("text"))
    candidates_df = stored(
        count_min.find_candidate_repeats(texts_df, window, counters_per_window)
    )

    windows_df = texts_df.join(candidates_df, "key").mapInArrow(
        partial(_candidate_windows, window=window),
        "key bigint, position int, high bigint, low bigint",
    )
    # Only the few false positives (count of 1) are needed, avoiding a join on very frequent windows.
    false_positives_df = (
        windows_df.groupBy("high", "low")
        .agg(
            F.count("*").alias("n"),
            F.min("key").alias("key"),
            F.min("position").alias("at"),
        )
        .filter(F.col("n") == 1)
        .groupBy("key")
        .agg(F.collect_list(F.array("at", "high")).alias("acquitted"))
    )

    temp_col = temp_column_name()
    lookup_df = candidates_df.join(stored(false_positives_df), "key", "left").select(
        F.struct("*").alias(temp_col)
    )
    lookup_col = F.col(temp_col)
    udf_inputs = text, lookup_col["suspects"], lookup_col["acquitted"]
    dedup_col = apply_arrow_udf(
        docs_df.sparkSession,
        partial(_remove_repeated_spans, window=window),
        _RESULT_SCHEMA,
        *udf_inputs,
    )
    result_df = with_struct_fields(
        docs_df.join(lookup_df, join_key == lookup_col["key"], "left"), dedup_col
    ).drop(temp_col)
    return result_df.withColumn("kept_text", F.col("kept_text").cast("string"))


def _candidate_starts(bitmap: bytes | None, n_words: int, window: int) -> np.ndarray:
    starts = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap or b"", np.uint8)))
    return starts[starts + window <= n_words]


def _hash_windows(words: list[bytes], starts: Sequence[int], window: int) -> np.ndarray:
    """Return each window's 128-bit digest as two 64-bit halves."""
    joined = b" ".join([*words, b""])
    offsets = list(accumulate(map(len, words), initial=0))
    ngrams = (joined[offsets[i] + i : offsets[i + window] + i + window] for i in starts)
    digests = b"".join([blake2b(ngram, digest_size=16).digest() for ngram in ngrams])
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def _candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            rows, starts, digests = batch[row_slice], [], []
            for text, bitmap in zip(values(rows["text"]), values(rows["suspects"])):
                words = text.split()
                starts.append(_candidate_starts(bitmap, len(words), window))
                digests.append(_hash_windows(words, starts[-1].tolist(), window))
            high, low = np.concatenate(digests).T
            keys = np.repeat(
                rows["key"].to_numpy(), [len(doc_starts) for doc_starts in starts]
            )
            positions = np.concatenate(starts).astype(np.int32)
            yield pa.record_batch(
                {"key": keys, "position": positions, "high": high, "low": low}
            )


def _removal_mask(
    words: list[bytes], bitmap: bytes | None, acquitted: list, window: int
) -> np.ndarray:
    """Return a boolean mask of the words covered by a repeated window."""
    starts = _candidate_starts(bitmap, len(words), window)
    start_flags = np.bincount(starts, minlength=len(words))
    # If two texts share a key, the digest identifies which one a false positive belongs to.
    false_positives = [
        (pos, high) for pos, high in acquitted if pos + window <= len(words)
    ]
    if false_positives:
        positions, digest_highs = np.array(false_positives).T
        start_flags[
            positions[
                _hash_windows(words, positions.tolist(), window)[:, 0] == digest_highs
            ]
        ] = 0
    cumulative_starts = np.concatenate([np.zeros(window, int), start_flags.cumsum()])
    return cumulative_starts[window:] > cumulative_starts[:-window]


def _remove_repeated_spans(
    texts: pa.Array, suspects: pa.Array, acquitted: pa.Array, window: int
) -> pa.Array:
    masks, deduped_texts = [], []
    for text, bitmap, false_positives in zip(
        values(texts), values(suspects), acquitted.to_pylist()
    ):
        words = text.split()
        masks.append(_removal_mask(words, bitmap, false_positives or [], window))
        deduped_texts.append(b" ".join(compress(words, (~masks[-1]).tolist())))
    span_bounds = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        for mask in masks
    )
    return struct_of(
        n_words=np.array([len(mask) for mask in masks], np.int64),
        n_removed=np.array([mask.sum() for mask in masks], np.int64),
        kept_text=pa.array(deduped_texts, pa.binary()),
        removed_spans=pa.array(
            [list(zip(bounds[::2], bounds[1::2])) for bounds in span_bounds],
            _SPANS_TYPE,
        ),
    )
