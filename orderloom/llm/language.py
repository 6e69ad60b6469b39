"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so a single lookup yields the
bitmask of all languages that contain an n-gram.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import words
from orderloom.llm.frames import stored, text_or_empty, with_struct_fields
from orderloom.llm.tasks import (
    apply_arrow_udf,
    ship_library,
    iter_slices,
    struct_of,
    values,
)
from orderloom.runtime.workspace import create_small_df

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 3, 4)
PROBES = 3
MAX_FILTER_BYTES = 64 * 2**20

_SEPARATOR = 0
_SLOT_BITS = 21


@dataclass(frozen=True)
class LanguageModel:
    """Fitted Bloom filters. ``masks`` has one row of bytes per slot, with one bit per language."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language.

        The score is corrected for the filter's false positive rate. Ties are broken by the most
        training text, then by language name. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model has no languages. All rows are preserved, including
        duplicates, and existing columns with the output names are overwritten. Needs no shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = apply_arrow_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._decide(texts),
            "lang_pred string, score double",
            text_or_empty().cast("binary"),
        )
        return with_struct_fields(docs, prediction)

    def _decide(self, texts: pa.Array) -> pa.Array:
        tokens = words.split(values(texts))
        ngrams, word_indices, letter_counts = _hash_ngrams(tokens.distinct)
        text_indices = np.repeat(np.arange(len(texts)), tokens.counts)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, word_values[tokens.index], len(texts))

        probe_masks = [
            self.masks[_slot(ngrams, probe, len(self.masks))] for probe in range(PROBES)
        ]
        masks = np.bitwise_and.reduce(probe_masks)
        totals = sum_by_text(
            np.bincount(word_indices, minlength=len(letter_counts))
        ).clip(1)
        best_langs = np.full(len(texts), -1)
        scores = np.full(len(texts), -1.0)
        for lang_index, fp_rate in enumerate(self.false_positive_rates):
            bits = masks[:, lang_index // 8] >> lang_index % 8 & 1
            hits = sum_by_text(np.bincount(word_indices, bits, len(letter_counts)))
            hit_rate = ((hits / totals - fp_rate) / max(1 - fp_rate, 1e-9)).clip(0, 1)
            best_langs[hit_rate > scores] = lang_index
            scores = np.maximum(scores, hit_rate)
        best_langs[sum_by_text(letter_counts) == 0] = -1
        names = pa.array([*self.languages, UNDETERMINED]).take(
            best_langs % (len(self.languages) + 1)
        )
        return struct_of(lang_pred=names, score=np.where(best_langs < 0, 0.0, scores))


def fit(
    docs: DataFrame, min_share: float = 1e-5, min_ratio: float = 0.2, slots: int = 2**20
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    An n-gram is added to a language's filter if its relative frequency is at least ``min_share``,
    which limits a filter to ``1 / min_share`` entries. That frequency must also be at least
    ``min_ratio`` times its maximum across languages; otherwise, in a large corpus, foreign-language
    quotations would add every n-gram to every filter.
    """
    if not 0 < slots <= 2**_SLOT_BITS:
        raise ValueError(f"A filter has between 1 and {2**_SLOT_BITS} slots.")
    spark = docs.sparkSession
    ship_library(spark)
    examples = docs.select(
        F.col("lang").cast("string"), text_or_empty().cast("binary")
    ).dropna()
    partial_counts = examples.toDF("lang", "text").mapInArrow(
        _count_ngrams, "lang string, ngram long, n long"
    )
    counts = stored(partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")))

    max_languages = MAX_FILTER_BYTES // slots * 8
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(F.desc("total"), "lang").take(max_languages + 1)
    if len(totals) > max_languages:
        raise ValueError(
            f"Filters of {slots} slots can be broadcast for {max_languages} languages at most."
        )
    rows = [(*row, lang_index) for lang_index, row in enumerate(totals)]
    languages = create_small_df(spark, rows, "lang string, total bigint, number int")

    share = F.col("n") / F.col("total")
    selected_ngrams = (
        counts.join(F.broadcast(languages), "lang")
        .filter(share >= min_share)
        .withColumn("highest", F.max(share).over(Window.partitionBy("ngram")))
        .filter(share >= min_ratio * F.col("highest"))
    )
    masks = _build_bloom_filters(selected_ngrams, slots, len(totals))
    fill_ratios = [np.mean(masks[:, i // 8] >> i % 8 & 1) for i in range(len(totals))]
    return LanguageModel(
        tuple(row.lang for row in totals), masks, np.array(fill_ratios) ** PROBES
    )


def _slot(ngrams: np.ndarray, probe: int, slots: int) -> np.ndarray:
    """Return each n-gram's slot index. Each probe uses a separate bit range of the hash."""
    return (ngrams >> _SLOT_BITS * probe & 2**_SLOT_BITS - 1).astype(np.uint32) % slots


def _build_bloom_filters(ngrams: DataFrame, slots: int, n_languages: int) -> np.ndarray:
    """Build the filters in Spark and collect the non-zero bytes. Indexing must match ``_slot``."""
    shifted = (
        F.shiftrightunsigned("ngram", _SLOT_BITS * probe) for probe in range(PROBES)
    )
    probe_slots = F.array(
        *(bits.bitwiseAND(2**_SLOT_BITS - 1) % slots for bits in shifted)
    )
    lang_bit = F.call_function("shiftleft", F.lit(1), F.col("number") % 8)
    nonzero = (
        ngrams.select(F.explode(probe_slots).alias("slot"), "number")
        .groupBy("slot", F.floor(F.col("number") / 8).alias("byte"))
        .agg(F.bit_or(lang_bit).alias("mask"))
        .toArrow()
    )
    masks = np.zeros((slots, -(-n_languages // 8)), np.uint8)
    masks[nonzero["slot"].to_numpy(), nonzero["byte"].to_numpy()] = nonzero[
        "mask"
    ].to_numpy()
    return masks


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts):
                tokens = words.split(values(texts[chunk]))
                ngrams, word_indices, _ = _hash_ngrams(tokens.distinct)
                unique_ngrams, inverse = np.unique(
                    ngrams.view(np.int64), return_inverse=True
                )
                counts = np.bincount(
                    inverse, np.bincount(tokens.index)[word_indices]
                ).astype(np.int64)
                lang_column = pa.repeat(language, len(unique_ngrams))
                yield pa.record_batch(
                    {"lang": lang_column, "ngram": unique_ngrams, "n": counts}
                )


def _hash_ngrams(
    unique_words: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the character n-gram hashes, their word indices, and the letter count of each word.

    Any character other than a letter or combining mark is a separator. Separators are allowed only
    at the start or end of an n-gram.
    """
    text = b"".join([b" %b\n" % word for word in unique_words]).decode(errors="replace")
    text = unicodedata.normalize("NFC", text).lower()
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    sizes = np.diff(np.flatnonzero(codes == ord("\n")), prepend=-1)
    categories = _unicode_categories()[codes]
    codes = np.where(
        (categories == b"L") | (categories == b"M"), codes, _SEPARATOR
    ).astype(np.uint64)
    word_starts = words.start_offsets(sizes)
    separator_cumsum = np.append(0, np.cumsum(codes == _SEPARATOR))

    hashes, word_indices = [], []
    for length in NGRAM_LENGTHS:
        ngrams = words.hash_ngrams(codes, sizes, length)
        margin = int(length > 2)
        starts = word_starts[ngrams.owners] + ngrams.positions
        is_valid = (
            separator_cumsum[starts + length - margin]
            == separator_cumsum[starts + margin]
        )
        hashes.append(words.mix64(ngrams.hashes[is_valid]))
        word_indices.append(ngrams.owners[is_valid])
    letter_counts = np.add.reduceat(categories == b"L", word_starts)
    return np.concatenate(hashes), np.concatenate(word_indices), letter_counts


@cache
def _unicode_categories() -> np.ndarray:
    """Return a lookup table from code point to the first letter of its Unicode category."""
    categories = "".join(
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    return np.frombuffer(categories.encode(), "S1")
