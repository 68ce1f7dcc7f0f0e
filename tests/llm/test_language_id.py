"""Test language identification accuracy on held-out data and backoff on hand-crafted words."""

import pytest

from knockwatch.llm import queries
from knockwatch.llm.language_id import identify_languages, train_language_profiles
from tests.llm.support import SYLLABLES, make_documents, edge_case_texts, generate_text
from tests.support import to_multiset, read_rows


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang) for lang in SYLLABLES for i in range(8)
    ]
    # Add a word that looks like "aa" but only occurs in "bb", plus null-text and unlabelled rows with no training signal.
    rows += [(90, "katakatakatakata", "bb"), (91, None, "bb"), (92, "qqq www", None)]
    return train_language_profiles(make_documents(spark, rows, clashing=True))


def test_held_out_accuracy(spark, larger_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(larger_dir, "documents")}
    rows = queries.document_languages(spark, larger_dir).collect()
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(correct) > 200 and sum(correct) / len(correct) > 0.98


def test_known_words_take_precedence_and_unseen_words_back_off(spark, profiles):
    cases = {
        "KATAKATAKATAKATA!": "bb",
        "katakatakatakatati": "aa",
        "qqschqq": "bb",
        "qqдаqq": "cc",
        "qqßqq": "bb",
        "qqq www": "bb",
        "12 + 3 = 15 \u0301": "und",
    }
    predictions = (
        identify_languages(make_documents(spark, list(enumerate(cases))), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == list(cases.values())
    assert [row.score for row in predictions[-2:]] == pytest.approx([1 / 3, 0])


def test_edge_case_predictions_are_unchanged_with_low_broadcast_limit(spark, profiles):
    docs = make_documents(spark, edge_case_texts(), clashing=True)
    predictions = identify_languages(docs, profiles).toArrow()
    assert to_multiset(predictions) == to_multiset(
        identify_languages(docs, profiles, broadcast_cells=100)
    )
    assert len(predictions) == len(edge_case_texts())
    assert to_multiset(predictions.select(["doc_id", "lang_pred"])) >= to_multiset(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "und"),
            (None, "aa"),
            (6, "aa"),
            *[(8, "aa")] * 3,
        ]
    )


def test_empty_tables(spark, profiles):
    assert identify_languages(make_documents(spark, []), profiles).collect() == []
    empty_profiles = train_language_profiles(make_documents(spark, []))
    assert to_multiset(
        identify_languages(make_documents(spark, [(1, "word")]), empty_profiles)
    ) == to_multiset([(1, "und", 0.0)])
