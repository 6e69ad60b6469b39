"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm.frames import stored
from tests.llm.texts import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCS = [(doc_id, generate_text(120, doc_id)) for doc_id in range(100, 160)]
JUNK_DOCS = [
    (doc_id, generate_text(120, doc_id).replace(" ", "### "))
    for doc_id in range(200, 230)
]
INJECTED_DOCS = [
    (1, CLEAN_DOCS[0][1]),
    (301, replace_random_words(CLEAN_DOCS[1][1], 1, 0)),
    (
        302,
        f"{generate_text(100, 'before')} {BENCHMARK_ITEM} {generate_text(100, 'after')}",
    ),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {"doc_id": n, "text": text}
            for n, text in CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS
        ],
        "labels": [
            {"doc_id": n, "quality": int(n < 200)}
            for n, _ in (CLEAN_DOCS + JUNK_DOCS)[::2]
        ],
        "benchmark": [{"item_id": 0, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_only_clean_documents_are_encoded(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "start_session", lambda job: spark)
    corpus_pipeline.main(["--corpus", corpus, "--output", str(tmp_path)])
    rows = spark.read.parquet(str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == [doc_id for doc_id, _ in CLEAN_DOCS]
    assert all(
        row.is_lossless and len(row.token_ids) == 4 * row.n_tokens > 0 for row in rows
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_filter_stages_preserve_input_columns(spark, corpus, rows):
    docs = documents(spark, rows)
    input_rows = set(docs.collect())
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = stored(stage(spark, docs, corpus))
        assert set(docs.collect()) <= input_rows
    doc_ids = [row.doc_id for row in encode(spark, docs, corpus).collect()]
    assert [doc_ids.count(doc_id) for doc_id in (9005, 9007, 9008)] == (
        [1, 1, 2] if rows else [0] * 3
    )
