"""Tests for exact deduplication against a Python reference that groups by text."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.llm import exact_dedup
from orderloom.llm.queries import read_corpus
from orderloom.runtime.session import unless_set
from orderloom.runtime.workspace import create_small_df
from tests.llm.texts import documents, sorted_rows, edge_case_rows
from tests.support import get_query_plan

ROWS = [
    *edge_case_rows(),
    *((doc_id, "a very common text") for doc_id in range(1200)),
    *((doc_id, f"text {doc_id % 7}") for doc_id in range(2000, 2030)),
    (3001, "Text 1"),
    (3002, "text 1 "),
    (None, "text 2"),
]


def colliding(text):
    return F.length(text) % 3


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        yield text, ids, max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )


@pytest.mark.parametrize("digest", [exact_dedup.sha256, colliding])
def test_groups_by_text_despite_hash_collisions(spark, digest):
    result_df = exact_dedup.find_duplicates(
        documents(spark, ROWS), salts=2, digest=digest
    )
    assert sorted_rows(result_df.drop("digest").collect()) == sorted_rows(
        (doc_id, canonical_id, len(ids), doc_id == canonical_id)
        for _, ids, canonical_id in brute_force_exact_dedup(ROWS)
        for doc_id in ids
    )


@pytest.mark.parametrize("digest", [exact_dedup.sha256, colliding])
def test_keeps_one_full_row_per_text(spark, digest):
    docs = documents(spark, ROWS)
    deduped_df = exact_dedup.drop_duplicates(docs, salts=2, digest=digest)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(
        (row.doc_id, row.text or "", row.digest) for row in deduped_df.collect()
    ) == sorted_rows(
        (canonical_id, text, "digest")
        for text, _, canonical_id in brute_force_exact_dedup(ROWS)
    )


def test_retained_row_is_unchanged_and_independent_of_input_order(spark):
    rows = [
        (1, None, {"from": "nowhere"}),
        *((2, "same", {"from": str(n)}) for n in range(30)),
    ]
    schema = "doc_id bigint, text string, row map<string, string>"
    forward_result, reversed_result = (
        sorted_rows(
            exact_dedup.drop_duplicates(
                create_small_df(spark, input_rows, schema)
            ).collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert len(forward_result) == 2 and all(row in rows for row in forward_result)


def test_drop_duplicates_shuffles_only_for_aggregation(spark, small_tables):
    with unless_set(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = exact_dedup.drop_duplicates(
            read_corpus(spark, small_tables, "documents")
        )
        assert get_query_plan(deduped_df, "simple").count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert not exact_dedup.find_duplicates(documents(spark, [])).collect()
    assert not exact_dedup.drop_duplicates(documents(spark, [])).collect()
