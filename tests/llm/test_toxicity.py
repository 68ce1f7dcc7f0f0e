"""Tests for weak supervision with simulated labelling functions and held-out labels. The toxic text is synthetic."""

import numpy as np
import pytest

from knockwatch.llm import queries, toxicity
from knockwatch.llm.label_model import UNKNOWN, fit_label_model
from tests.llm.support import (
    make_documents,
    edge_case_texts,
    generate_text,
    strings,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_rows


def create_labels_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "doc_id bigint, toxic int"))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(60_000) < 0.15
    vote_probs = np.array([[0.01, 0.02, 0.01, 0.03, 0.1], [0.7, 0.6, 0.5, 0.6, 0.5]])
    votes = (
        rng.random((len(true_labels), 5)) < vote_probs[true_labels.astype(int)]
    ).astype(int)
    votes = np.column_stack(
        [votes, np.where(rng.random(len(true_labels)) < 0.8, votes[:, 4], 0)]
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(vote_patterns, counts, np.full(len(counts), UNKNOWN))
    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[4, 5] > 0.7 and abs(model.correlations[0, 1]) < 0.1
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        (votes.sum(axis=1) >= 2) == true_labels
    ).mean() + 0.03


def test_held_out_accuracy(spark, larger_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(larger_dir, "labels")}
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert len(rows) == 1_000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = to_multiset(
        [
            (labels[row.doc_id], row.predicted)
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    )
    assert (
        confusion[0, 1] <= 0.02 * confusion[0, 0]
        and confusion[1, 1] > 1.5 * confusion[1, 0]
    )


def test_classifier_learns_foreign_language_stem_from_labels(spark):
    suffixes = [f"{a}{b}" for a in "abcdefghij" for b in "klmnop"]
    rows = [
        (
            n,
            f"{generate_text(n, 60, 'cc')} "
            + (f"zorgl{suffixes[n // 5]}" if n % 5 == 0 else ""),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (None, 1),
        (151, None),
        (5, 0),
        (5, 1),
    ]
    docs_df = make_documents(
        spark,
        rows + [(1_000 + n, text) for n, (_, text) in enumerate(edge_case_texts())],
        clashing=True,
    )
    model = toxicity.train_toxicity(
        docs_df, create_labels_df(spark, labels), max_labelled=140, max_unlabelled=50
    )
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert to_multiset(non_toxic_df) == to_multiset(
        docs_df.where("doc_id % 5 != 0 OR doc_id >= 1000")
    )

    scores = toxicity.with_toxicity(
        make_documents(spark, edge_case_texts(), clashing=True), model
    ).collect()
    assert len(scores) == len(edge_case_texts())
    assert {row.score for row in scores if not row.text} == {
        min(row.score for row in scores)
    }


def test_classifier_generalises_beyond_labelling_functions_without_labels(spark):
    insults = [
        "You idiot, pathetic blorf",
        "Stupid scum blorf",
        "Worthless trash blorf, shut up",
    ]
    rows = [
        (n, f"{generate_text(n, 40)} {insults[n % 3] if n % 7 == 0 else ''}")
        for n in range(350)
    ]
    model = toxicity.train_toxicity(
        make_documents(spark, rows), create_labels_df(spark, [])
    )
    toxic_score, out_of_lexicon_score, clean_score = model.scores(
        strings([insults[1], "blorf blorf", generate_text("new", 40)])
    ).to_pylist()
    assert (
        toxic_score > 0.8
        and out_of_lexicon_score > 5 * clean_score
        and clean_score < 0.05
    )


def test_training_uses_all_labels_and_documents_in_large_corpus(spark):
    words = [f"{a}{b}zorg" for a in "bcdfg" for b in "aeiouy"]
    labelled = [f"{word} {n}" for word in words[:20] for n in range(3)]
    unlabelled = [
        f"You idiot, pathetic scum {word} {n}" for word in words[20:] for n in range(3)
    ]
    toxic_df = create_df(
        spark, list(enumerate(labelled + unlabelled)), "doc_id bigint, text string"
    )
    docs_df = toxic_df.union(
        spark.range(100, 60_000).selectExpr("id", "concat('kata tiko ', id)")
    )
    labels_df = (
        spark.range(40_000)
        .where("id < 60 OR id >= 100")
        .selectExpr("id AS doc_id", "int(id < 60) AS toxic")
    )
    model = toxicity.train_toxicity(docs_df, labels_df)
    assert model.counter.read(strings(words))[1].sizes().all()
    assert min(model.scores(strings(labelled)).to_pylist()) >= toxicity.THRESHOLD


def test_distributed_training_matches_in_memory_training(spark, monkeypatch):
    texts = [
        f"{generate_text(n % 50, 20)} {('zorgl', 'you idiot', '', '', '')[n % 5]}"
        for n in range(60)
    ]
    docs_df = make_documents(spark, list(enumerate(texts)))
    labels_df = create_labels_df(spark, [(n, int(n % 5 < 2)) for n in range(30)])
    monkeypatch.setattr(toxicity, "_DESCENT_STEPS", 3)
    monkeypatch.setattr(toxicity, "_MINED_LEXICONS", 1)
    in_memory = toxicity.train_toxicity(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "HELD_CELLS", 0)
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_HASHES", 0)
    distributed = toxicity.train_toxicity(docs_df, labels_df)
    assert (
        distributed.counter.voters.lexicons["mined_1"].tolist()
        == in_memory.counter.voters.lexicons["mined_1"].tolist()
    )
    assert [*distributed.weights, distributed.bias] == pytest.approx(
        [*in_memory.weights, in_memory.bias]
    ) and in_memory.weights.any()


def test_empty_tables(spark):
    model = toxicity.train_toxicity(
        make_documents(spark, []), create_labels_df(spark, [])
    )
    assert toxicity.with_toxicity(make_documents(spark, []), model).collect() == []
    assert model.scores(strings(["anything"]))[0].as_py() < toxicity.THRESHOLD
