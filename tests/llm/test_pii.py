"""Test PII rules against reference regexes, and the tagger against numerical gradients and unseen values.

All addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import pickle
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from knockwatch.llm import pii, pii_rules, queries, tagger
from tests.llm.support import make_documents, edge_case_texts, generate_text, strings
from tests.support import to_multiset

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- ()é٣0",
    "255",
    "256",
    "0007",
    "b.org",
    "1.2.3.",
    "4111 1111-1111",
    "1111",
    "+4930123",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(digits[::-2]) + sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[digit] for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        [(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])],
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def trained(spark):
    docs = make_documents(
        spark, [(i, generate_text(i, 300, ("aa", "bb")[i % 2])) for i in range(30)]
    )
    return pii.train_pii_tagger(
        pii.build_labelled_excerpts(
            docs.union(make_documents(spark, edge_case_texts()))
        )
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1_500)
def test_base_spans_match_reference_patterns(text):
    assert pii_rules.find_base_spans(text) == find_reference_spans(text)


def test_long_runs_are_searched_in_linear_time():
    text = "a" * 10**6 + " @ " + "7" * 10**6 + " " + "0" * 9_000 + "1.2.3.4"
    assert pii_rules.find_base_spans(text) == [("ip", 2 * 10**6 + 4, len(text))]


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(1)
    model = tagger.init_tagger(3, rng)
    windows = rng.integers(40, 70, (9, 4))
    tags = rng.integers(0, 3, (9, 4))
    for name, gradient in (
        tagger.loss_and_gradients(model, windows, tags)[1]._asdict().items()
    ):
        step = (
            0.01 * gradient / np.linalg.norm(gradient)
            + rng.normal(0, 1e-4, gradient.shape)
        ).astype(np.float32)
        loss_plus, loss_minus = (
            tagger.loss_and_gradients(
                model._replace(**{name: getattr(model, name) + sign * step}),
                windows,
                tags,
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        ), name


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([0, 5, 6, 12])
    decoded = tagger.viterbi_decode(scores, bounds, transitions)
    for start, end in zip(bounds, bounds[1:]):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            scores[range(start, end), path].sum()
            + transitions[(0, *path), (*path, 0)].sum()
            for path in paths
        ]
        assert tuple(decoded[start:end]) == paths[np.argmax(path_scores)]


def test_tagger_recall_and_precision_on_unseen_values(trained):
    rng = Random("unseen")
    texts, labels = zip(
        *[
            pii_rules.insert_synthetic_value(generate_text(f"new {n}", 30), rng)
            for n in range(400)
        ]
    )
    expected = {(row, *span) for row, spans in enumerate(labels) for span in spans}
    predicted = {
        (row, pii_rules.KINDS[tag - 1], start, end)
        for row, tag, start, end in trained.spans(strings(texts))
    }
    assert len(predicted & expected) >= 0.9 * len(expected) and len(
        predicted & expected
    ) >= 0.85 * len(predicted)


def test_spans_are_not_split_at_window_boundaries(trained):
    value = "3f9a0c7be1d24856a90b17c3e5f6d8a2b4c01e97"
    starts = range(tagger.CORE_CHARS - 45, tagger.CORE_CHARS + 12)
    texts = [
        f'{generate_text(1, 200, "bb")[: start - 10]} token = "{value}" {generate_text(2, 100)}'
        for start in starts
    ]
    secret_tag = 1 + pii_rules.KINDS.index("secret")
    assert list(trained.spans(strings(texts))) == [
        (row, secret_tag, start, start + 40) for row, start in enumerate(starts)
    ]


def test_masking_edge_case_rows_changes_only_pii(spark, trained):
    cases = {
        "Kata é😀 ann@example.org, tiko 192.0.2.7 nika.": "Kata é😀 [EMAIL], tiko [IP] nika.",
        "Kata (202) 555-0143 tiko anna [at] example [dot] com nika": "Kata [PHONE] tiko [EMAIL] nika",
        "Kata +4222222222222 tiko": "Kata [PHONE] tiko",
        "Kata 4111111111111112 tiko 999.1.1.1 v2.10.3 nika 2021-03-17": None,
    }
    rows = edge_case_texts() + [(50, text) for text in cases]
    docs = make_documents(spark, rows, clashing=True)
    masked = pii.mask_personal_data(docs, trained).toArrow()
    assert to_multiset(masked.select(["doc_id", "text"])) == to_multiset(
        [(doc_id, cases.get(text) or text) for doc_id, text in rows]
    )
    assert to_multiset(masked.drop_columns("text")) == to_multiset(docs.drop("text"))
    detections = (
        pii.with_personal_data(docs, trained).select("personal_data.*").collect()
    )
    assert len(detections) == len(rows) and all(
        set(row.base) <= set(row.spans) for row in detections
    )


def test_query_includes_base_spans_and_does_not_flag_clean_documents(
    spark, larger_dir, sample_texts
):
    rows = queries.personal_data_spans(spark, larger_dir).collect()
    assert len(rows) == len(sample_texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        text = sample_texts[row.doc_id]
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", text) or not row.spans
        )


def test_labelled_excerpts_cover_every_document_and_rule_span(spark):
    addresses = [[f"user{i}.{j}@example.org" for j in range(5)] for i in range(40)]
    docs = make_documents(
        spark,
        [
            (i, f" {generate_text(i, 40)} ".join(doc_addresses))
            for i, doc_addresses in enumerate(addresses)
        ],
    )
    rows = pii.build_labelled_excerpts(docs, count=10).collect()
    assert {
        row.text[span.start : span.end] for row in rows for span in row.spans
    } >= set().union(*addresses)


def test_training_uses_examples_beyond_first_shard(spark):
    rng = Random("shares")
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    rows = [
        pii_rules.insert_synthetic_value(generate_text(i, 8), rng) for i in range(60)
    ]
    examples = spark.createDataFrame(
        [(text, list(map(tuple, spans))) for text, spans in rows], schema
    )
    last_text = examples.selectExpr("max_by(text, xxhash64(text))").first()[0]
    baseline, repartitioned, without_last = (
        np.concatenate(
            pii.train_pii_tagger(train_df, max_examples=20, steps=3), axis=None
        )
        for train_df in (
            examples,
            examples.repartition(3),
            examples.where(examples.text != last_text),
        )
    )
    assert np.allclose(baseline, repartitioned) and not np.allclose(
        baseline, without_last
    )


def test_empty_table(spark):
    untrained = pii.train_pii_tagger(
        pii.build_labelled_excerpts(make_documents(spark, []))
    )
    assert pii.with_personal_data(make_documents(spark, []), untrained).collect() == []
    assert (
        list(untrained.spans(strings(["", "call (202) 555-0143"])))
        == list(untrained.spans(strings([""])))
        == []
    )


def test_training_tolerates_malformed_spans_and_rejects_unknown_kinds(spark):
    def train_and_pickle(spans):
        schema = (
            "text string, spans array<struct<kind: string, start: long, end: long>>"
        )
        examples = spark.createDataFrame(
            [("ann@example.org wrote", spans), (None, None)], schema
        )
        return pickle.dumps(pii.train_pii_tagger(examples, steps=3))

    malformed_spans = [
        None,
        (None, 0, 3),
        ("ip", None, 3),
        ("ip", 16, None),
        ("ip", -5, -1),
        ("email", -2, 15),
    ]
    assert (
        train_and_pickle(malformed_spans)
        == train_and_pickle([("email", 0, 15)])
        != train_and_pickle([])
    )
    with pytest.raises(ValueError, match="shoe size"):
        train_and_pickle([("shoe size", 0, 3)])
