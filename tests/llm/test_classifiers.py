"""Tests for the quality classifier and language identifier on held-out documents and edge cases."""

import numpy as np
import pytest

from orderloom.llm import language, quality, queries
from orderloom.runtime.workspace import create_small_df
from tests.llm.texts import documents, sorted_rows, edge_case_rows, generate_text
from tests.support import area_under_roc, read_table_rows


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, label int")


def generate_quality_samples(doc_ids):
    """Generate clean text for odd IDs and deliberately corrupted text for even IDs."""
    corruptions = (
        lambda text: text.replace(" ", "$$$ "),
        lambda text: f"{text.split()[0]} " * 80,
    )
    return [
        (
            n,
            (
                generate_text(80, n)
                if n % 2
                else corruptions[n // 2 % 2](generate_text(80, n))
            ),
        )
        for n in doc_ids
    ]


def test_quality_accuracy_and_auc_on_held_out_documents(spark, sample_tables):
    label_by_id = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_tables, "labels")
    }
    rows = queries.quality_scores(spark, sample_tables).collect()
    assert len(rows) == len(read_table_rows(sample_tables, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    test_rows = [row for row in rows if row.held_out and row.doc_id in label_by_id]
    true_labels = [label_by_id[row.doc_id] for row in test_rows]
    assert (
        np.mean([row.predicted == label for row, label in zip(test_rows, true_labels)])
        >= 0.95
    )
    assert area_under_roc(true_labels, [row.score for row in test_rows]) >= 0.97


def test_sampled_sharded_training_is_independent_of_partitioning(spark):
    docs = documents(spark, generate_quality_samples(range(300)))
    labels_df = labels(spark, [(n, n % 2) for n in range(300)])
    config = quality.TrainingConfig(max_examples=120, shard_bytes=20_000)
    model = quality.fit(docs, labels_df, config)
    assert np.allclose(
        model.weights, quality.fit(docs.repartition(7), labels_df, config).weights
    )

    test_docs = documents(spark, generate_quality_samples(range(300, 400)))
    filtered_df = model.keep_good(test_docs)
    assert filtered_df.columns == test_docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(301, 400, 2)
    )


def test_duplicate_training_rows_do_not_change_weights(spark):
    rows = generate_quality_samples(range(40))
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    baseline_model = quality.fit(documents(spark, rows), labels_df)
    model_with_duplicates = quality.fit(
        documents(spark, rows + rows[:1] * 500), labels_df
    )
    assert baseline_model.weights.any()
    assert np.allclose(model_with_duplicates.weights, baseline_model.weights)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, edge_case_rows())
    label_rows = [(9001, 0), (9002, 0), (9005, 1), (9007, 1), (9007, 0)]
    label_rows += [(9008, None), (None, 1), (-5, 7)]
    rows = quality.fit(docs, labels(spark, label_rows)).score(docs).collect()
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1


def test_quality_score_is_one_half_without_training_data(spark):
    model = quality.fit(documents(spark, []), labels(spark, []))
    assert not model.score(documents(spark, [])).collect()
    assert model.score(documents(spark, [(1, "some text")])).first().score == 0.5


def labelled(spark, rows):
    return create_small_df(spark, rows, "lang string, text string")


def generate_synthetic_language(lang_index):
    """Return syllables from an alphabet that shares half its letters with the next language."""
    letters = [chr(ord("a") + (2 * lang_index + offset) % 26) for offset in range(4)]
    return [a + b for a in letters for b in letters]


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    lang_by_id = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_tables, "documents")
    }
    rows = queries.document_languages(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id)
    assert (
        np.mean(
            [row.lang_pred == lang_by_id[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_supports_more_than_eight_languages(spark):
    examples = [
        (f"l{n}", generate_text(400, n, generate_synthetic_language(n)))
        for n in range(11)
    ]
    model = language.fit(
        labelled(spark, [*examples, (None, "no label"), ("l0", None), ("x", "1")])
    )
    test_docs = documents(
        spark,
        [
            (n, generate_text(12, -n, generate_synthetic_language(n)).upper())
            for n in range(11)
        ],
    )
    assert len(model.languages) == 11
    assert all(
        row.lang_pred == f"l{row.doc_id}" for row in model.predict(test_docs).collect()
    )


def test_language_score_corrects_for_bloom_filter_false_positives(spark):
    large_vocab = list("abcdefghijkl")
    small_vocab = ["xy", "zy", "yx"]
    unseen_vocab = list("αβγδεζηθικλμ")
    examples = [
        ("rich", generate_text(900, 1, large_vocab)),
        ("poor", generate_text(300, 2, small_vocab)),
    ]
    model = language.fit(labelled(spark, examples), slots=4096)
    assert model.false_positive_rates[model.languages.index("rich")] > 0.35
    text = (
        f"{generate_text(300, 3, small_vocab)} {generate_text(2000, 4, unseen_vocab)}"
    )
    row = model.predict(documents(spark, [(1, text)])).first()
    assert (row.lang_pred, row.score) == ("poor", pytest.approx(0.25, abs=0.05))


def test_texts_without_letters_are_undetermined(spark):
    input_rows = [
        *edge_case_rows(),
        (1, "12 345 !?"),
        (2, "\N{COMBINING ACUTE ACCENT} 🙂"),
        (3, "語"),
    ]
    model = language.fit(
        labelled(spark, [("b", generate_text(90, 1)), ("a", generate_text(90, 1))])
    )
    rows = model.predict(documents(spark, input_rows)).collect()
    assert sorted_rows(row[:2] for row in rows) == sorted_rows(input_rows)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred == ("a" if has_letter else "und")
        assert 0 <= row.score <= has_letter


def test_language_is_undetermined_without_training_data(spark):
    model = language.fit(labelled(spark, []))
    assert not model.predict(documents(spark, [])).collect()
    assert (
        model.predict(documents(spark, [(1, "some text")])).first().lang_pred == "und"
    )
