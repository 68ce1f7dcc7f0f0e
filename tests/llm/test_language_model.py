"""Test PPM scores against a byte-by-byte reference model with escapes and exclusion."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from knockwatch.llm import language_model, queries
from tests.llm.support import (
    make_documents,
    ascii_lower,
    edge_case_texts,
    generate_text,
    words_of,
)
from tests.support import read_rows


def get_ngrams(text, order):
    data = b"\xfe" * order + (text or "").encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def build_reference_model(texts, order):
    context_counts = defaultdict(Counter)
    for (context, symbol), count in Counter(
        ngram for text in texts for ngram in get_ngrams(text, order)
    ).items():
        for backoff in range(order + 1):
            context_counts[context[backoff:]][symbol] += count

    @cache
    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None,
            (context_counts.get(context[backoff:]) for backoff in range(order + 1)),
        ):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return probability


def compute_expected_rows(rows, train_texts, order=4):
    def tokenize(text):
        return [*words_of(ascii_lower(text)), None]

    probability = build_reference_model(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    return [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(math.log10(counts[token] + 1) for token in tokenize(text))
            - len(tokenize(text)) * math.log10(counts.total() + len(counts) + 1),
            sum(math.log10(probability(*ngram)) for ngram in get_ngrams(text, order)),
        )
        for doc_id, text in rows
    ]


def assert_scores(scores, expected):
    actual = scores.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    for actual_row, expected_row in zip(
        *(sorted(rows, key=lambda row: str(row[:3])) for rows in (actual, expected)),
        strict=True,
    ):
        assert actual_row[:4] == expected_row[:4] and actual_row[4:] == pytest.approx(
            expected_row[4:], rel=1e-9
        )


def train_and_score(spark, rows, train_data, order=4, **options):
    train_data = make_documents(spark, list(enumerate(train_data)), clashing=True)
    models = language_model.train_trie(train_data, order), language_model.count_words(
        train_data
    )
    return language_model.score_texts(
        make_documents(spark, rows, clashing=True), *models, **options
    )


def test_reference_model_probabilities_sum_to_one():
    probability = build_reference_model(["abracadabra", "cadabra bar"], 3)
    for context in (b"abr", b"zza", b"zzz", b"\xfe\xfe\xfe"):
        assert sum(
            probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    scores = queries.language_model_scores(spark, sample_dir)
    assert_scores(
        scores,
        compute_expected_rows(
            rows, [text for doc_id, text in rows if doc_id not in held_out_ids]
        ),
    )
    assert {row.doc_id for row in scores.where("held_out").collect()} == held_out_ids


def test_edge_case_scores_match_reference_with_low_broadcast_limit(spark):
    train_texts = [
        None,
        "",
        generate_text(1, 400),
        generate_text(1, 400),
        generate_text(2, 200, "bb"),
    ]
    assert_scores(
        train_and_score(spark, edge_case_texts(), train_texts, 6, broadcast_cells=60),
        compute_expected_rows(edge_case_texts(), train_texts, 6),
    )


def test_unseen_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    text = generate_text("new", 80)
    rows = [(1, text), (2, "".join(random.Random(0).sample(text, len(text))))]
    bits_per_byte = dict(
        train_and_score(spark, rows, [generate_text(0, 3_000)], 2)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits_per_byte[1] < 3 < 5 < bits_per_byte[2]


def test_empty_tables(spark):
    assert [
        row.bits_per_byte
        for row in train_and_score(spark, [(1, "é"), (2, None)], []).collect()
    ] == pytest.approx([8, 8])
    assert train_and_score(spark, [], ["abc"], 0).collect() == []
