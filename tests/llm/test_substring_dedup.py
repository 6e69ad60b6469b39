"""Test substring deduplication against a brute-force Python implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import count_min, substring_dedup
from tests.llm.texts import documents, sorted_rows, edge_case_rows, generate_text


def rows_with_repeats():
    passage = generate_text(60, "passage")
    min_length_text = generate_text(35, "enough")
    short_text = generate_text(34, "short")
    return [
        *edge_case_rows(),
        *(
            (n, f"{generate_text(n, n)} {passage} {generate_text(40, -n)}")
            for n in range(100, 160)
        ),
        (1, min_length_text),
        (2, "lead\n" + min_length_text.replace(" ", " \t\n")),
        (3, min_length_text.upper()),
        (4, f"a {short_text} b"),
        (5, f"c {short_text} d"),
        (6, f"{generate_text(40, 'inner')} between {generate_text(40, 'inner')}"),
        (7, "again " * 36),
        (8, "once " * 35),
        *[(9, generate_text(45, "many times"))] * 40,
    ]


def brute_force_substring_dedup(rows, window):
    doc_words = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text.decode(), sorted(
            removed_positions
        )


@pytest.mark.parametrize(
    ("window", "counters_per_window"), [(35, 4.0), (35, 0.01), (2, 1.0)]
)
def test_dedup_is_exact_regardless_of_sketch_width(spark, window, counters_per_window):
    rows = rows_with_repeats()
    deduped_df = substring_dedup.remove_repeats(
        documents(spark, rows), window, counters_per_window
    )

    def to_result_tuple(row):
        removed_positions = [pos for span in row.removed_spans for pos in range(*span)]
        return row.doc_id, row.n_words, row.n_removed, row.kept_text, removed_positions

    assert sorted_rows(map(to_result_tuple, deduped_df.collect())) == sorted_rows(
        brute_force_substring_dedup(rows, window)
    )


def test_sketch_has_low_false_positive_rate(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(534, doc_id)) for doc_id in range(100)]
    )
    texts_df = docs_df.select(
        F.col("doc_id").alias("key"), F.col("text").cast("binary")
    )
    candidate_bitmap = b"".join(
        row.suspects for row in count_min.find_candidate_repeats(texts_df, 35).collect()
    )
    assert (
        np.bitwise_count(np.frombuffer(candidate_bitmap, np.uint8)).sum()
        < 0.005 * 100 * 500
    )


def test_duplicate_rows_emit_windows_only_once():
    duplicate_text, other_text = (
        generate_text(134, seed).encode() for seed in ("copied", "other")
    )
    batch = pa.record_batch(
        {"key": [1] * 501 + [2], "text": [duplicate_text] * 500 + [other_text] * 2}
    )
    (sketch,) = count_min._sketch_blocks([batch], window=35, shards=8)
    assert Counter(b"".join(sketch["counts"].to_pylist())) == {2: 200, 0: 100}


def test_handles_empty_input_and_null_text(spark):
    assert not substring_dedup.remove_repeats(documents(spark, [])).collect()
    (row,) = substring_dedup.remove_repeats(documents(spark, [(1, None)])).collect()
    assert (row.n_words, row.n_removed, row.kept_text) == (0, 0, "")
