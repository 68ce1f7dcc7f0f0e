"""Benchmark decontamination detects injected items without flagging clean documents."""

import random
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from knockwatch.llm import decontamination, latent, queries
from knockwatch.llm.decontamination import (
    SearchSettings,
    lcs_length,
    find_contamination,
)
from tests.llm.support import (
    make_documents,
    edge_case_texts,
    generate_text,
    strings,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, read_rows

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def replace_words(text: str, count: int, period: int) -> str:
    return " ".join(
        f"other{i}" if i % period < count else word
        for i, word in enumerate(text.split())
    )


@given(*[st.lists(st.integers(0, 3), max_size=70)] * 2)
@settings(deadline=None)
def test_lcs_length_matches_recursive_reference(a, b):
    @cache
    def lcs(i, j):
        if not (i and j):
            return 0
        return (
            lcs(i - 1, j - 1) + 1
            if a[i - 1] == b[j - 1]
            else max(lcs(i - 1, j), lcs(i, j - 1))
        )

    assert lcs_length(a, b) == lcs(len(a), len(b))


def test_distributed_svd_captures_same_energy_as_exact_svd(spark):
    texts = [generate_text(i % 6, 30) + " " + generate_text(i, 2) for i in range(90)]
    docs = make_documents(spark, list(enumerate(texts)))
    idf, count = latent.compute_idf(docs)
    terms = latent.split_passages(strings(texts)).terms()
    vocabulary = np.unique(terms)
    space = latent.fit_latent_space(
        latent.build_passage_table(docs).withColumn("weight", F.lit(1.0)),
        idf,
        vocabulary,
        rank=5,
    )

    frequencies = (terms[:, :, None] == vocabulary).sum(axis=1)
    assert count == 90 and idf[vocabulary] == pytest.approx(
        np.log(92 / ((frequencies > 0).sum(axis=0) + 1))
    )
    matrix = frequencies * idf[vocabulary]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    captured_energy = np.square(
        matrix @ np.linalg.qr(space.vectors[:-1] / idf[vocabulary, None]).Q
    ).sum()
    assert captured_energy == pytest.approx(
        np.square(np.linalg.svd(matrix).S[:5]).sum(), rel=1e-3
    )


@pytest.mark.parametrize(
    "search", [find_contamination, decontamination.drop_contaminated]
)
def test_latent_space_uses_all_passages_when_fit_passages_is_small(
    spark, monkeypatch, search
):
    indexes = []
    original_matches = decontamination._matches

    def spy_matches(session, shard_indexes):
        indexes.extend(shard_indexes)
        return original_matches(session, shard_indexes)

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    items = [generate_text(f"item {i}", 20) for i in range(4)]
    texts = [f"{generate_text(i, i % 90)} {items[i % 4] * (i % 3)}" for i in range(200)]
    benchmark = create_df(
        spark, [(i, item, None) for i, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    search(
        make_documents(spark, list(enumerate(texts))),
        benchmark,
        SearchSettings(fit_passages=7),
    )
    (index,) = indexes

    item_terms, corpus_terms = (
        latent.split_passages(strings(dataset)).terms() for dataset in (items, texts)
    )
    vocabulary = np.unique(np.vstack([item_terms, corpus_terms]))
    idf = index.space.idf
    in_benchmark = np.isin(vocabulary, item_terms[item_terms > 0])

    def gram_matrix(terms):
        matrix = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary].astype(
            float
        )
        matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[
            :, in_benchmark
        ]
        return matrix.T @ matrix

    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrix(item_terms)
        + gram_matrix(corpus_terms) * len(item_terms) / len(corpus_terms)
    )
    fitted = index.space.vectors[:-1] / idf[vocabulary[in_benchmark], None]
    assert (
        np.abs(
            fitted @ fitted.T
            - eigenvectors / np.maximum(eigenvalues, 1) @ eigenvectors.T
        ).max()
        < 1e-5
    )


def test_query_flags_exactly_the_verbatim_matches(spark, larger_dir, sample_texts):
    def normalise(text):
        return " " + " ".join(re.findall(r"\w+", text.lower())) + " "

    items = [normalise(row["text"]) for row in read_rows(larger_dir, "benchmark")]
    expected = [
        (doc_id, any(map(normalise(text).__contains__, items)))
        for doc_id, text in sample_texts.items()
    ]
    assert to_multiset(
        queries.benchmark_leaks(spark, larger_dir), "doc_id", "contaminated"
    ) == to_multiset(expected)
    assert any(contaminated for _, contaminated in expected)


def test_recall_with_far_more_items_than_dimensions_and_several_shards(spark):
    items = [(i, generate_text(f"item {i}", 10 + i % 60), None) for i in range(1_500)]
    rows = [
        (
            n,
            f"{generate_text(n, n % 37)} {items[n * 5][1] if n < 300 else ''} {generate_text(-n, 40)}",
        )
        for n in range(500)
    ]
    search_settings = SearchSettings(shard_bytes=200_000, fit_passages=500)
    contaminated_df = find_contamination(
        make_documents(spark, rows),
        create_df(spark, items, BENCHMARK_SCHEMA),
        search_settings,
    ).where("contaminated")
    pairs = contaminated_df.select("doc_id", "item_id").collect()
    assert len(pairs) >= 297 and all(
        doc_id < 300 and item_id == doc_id * 5 for doc_id, item_id in pairs
    )


def test_shards_are_batched_into_passes_and_split_duplicate_texts(spark, monkeypatch):
    shard_sizes_by_pass = []
    original_matches = decontamination._matches

    def spy_matches(session, indexes):
        shard_sizes_by_pass.append([len(index.item_ids) for index in indexes])
        return original_matches(session, indexes)

    monkeypatch.setattr(decontamination, "_matches", spy_matches)
    common = generate_text("common", 30)
    rare = generate_text("rare", 30)
    items = [(i, common, None) for i in range(90)] + [(90, rare, None)]
    rows = [
        (1, f"{generate_text(1, 20)} {common}"),
        (2, f"{rare} {generate_text(2, 20)}"),
        (3, generate_text(3, 50)),
    ]
    search_settings = SearchSettings(
        shard_bytes=36 * len(common), shards_per_pass=2, fit_passages=100
    )
    result = find_contamination(
        make_documents(spark, rows),
        create_df(spark, items, BENCHMARK_SCHEMA),
        search_settings,
    )
    assert to_multiset(result, "doc_id", "n_items") == to_multiset(
        [(1, 90), (2, 1), (3, 0)]
    )
    assert (
        list(map(len, shard_sizes_by_pass)) == [2, 1]
        and max(map(max, shard_sizes_by_pass)) < 45
    )


def test_paraphrase_recall_against_full_text_lcs(spark):
    rng = random.Random(1)
    items = [
        generate_text(f"item {i}", 15 + i % 40, "bb").lower().replace(".", "").split()
        for i in range(300)
    ]
    texts = []
    for i in range(200):
        doc_words = generate_text(i, 60, "bb").lower().replace(".", "").split()
        item, substitution_rate = items[i], (0.1, 0.2, 0.3, 0.4, 1)[i % 5]
        paraphrase = [
            rng.choice(doc_words) if rng.random() < substitution_rate else word
            for word in item[:-3]
        ]
        texts.append(doc_words[: i % 60] + paraphrase + item[-3:] + doc_words[i % 60 :])

    def is_leaked(item, words):
        has_answer = f" {' '.join(item[-3:])} " in f" {' '.join(words)} "
        return lcs_length(item, words) >= (0.5 if has_answer else 0.7) * len(item)

    expected = {
        doc_id
        for doc_id, words in enumerate(texts)
        if any(is_leaked(item, words) for item in items)
    }
    benchmark = create_df(
        spark,
        [(i, " ".join(item), None) for i, item in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    result = find_contamination(
        make_documents(spark, list(enumerate(map(" ".join, texts)))), benchmark
    )
    flagged_ids = {row.doc_id for row in result.where("contaminated").collect()}
    assert len(expected) > 140 and len(flagged_ids & expected) >= 0.95 * len(expected)
    assert not any(doc_id % 5 == 4 for doc_id in flagged_ids)


def test_loose_paraphrases_require_answer_and_edge_case_rows_are_evaluated_independently(
    spark,
):
    question = generate_text("question", 40, "bb")
    answer = "42 lichkeit"
    items = [(1, question, answer)] * 2 + [
        (None, generate_text("shared", 40), None),
        (3, None, None),
        (4, "One", None),
    ]
    rows = edge_case_texts() + [
        (
            20,
            f"{generate_text(20, 50)} {question.upper().replace('SS', 'ß').replace(' ', ' | ')}",
        ),
        (
            21,
            f"{generate_text(21, 33)} {replace_words(question, 1, 5)} {generate_text(22, 20)}",
        ),
        (
            22,
            f"{generate_text(23, 70)} {replace_words(question, 2, 5)} So it is {answer}.",
        ),
        (
            23,
            f"{generate_text(23, 70)} {replace_words(question, 2, 5)} So it is unknown.",
        ),
        (24, " ".join(reversed(question.split())) + f" {answer}"),
        (25, f"{generate_text(25, 60, 'bb')} {answer}"),
    ]
    benchmark = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    result = find_contamination(
        make_documents(spark, rows, clashing=True), benchmark
    ).collect()
    assert len(result) == len(rows)
    assert to_multiset(
        [(row.doc_id, row.item_id, row.n_items) for row in result if row.contaminated]
    ) == to_multiset(
        [
            (6, None, 1),
            (8, None, 1),
            (8, None, 1),
            (None, None, 1),
            (20, 1, 1),
            (21, 1, 1),
            (22, 1, 1),
        ]
    )


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, generate_text(1, 30))])
    benchmark = create_df(spark, [(1, generate_text(1, 30), None)], BENCHMARK_SCHEMA)
    assert to_multiset(
        find_contamination(docs, benchmark.limit(0)), "contaminated", "item_id"
    ) == to_multiset([(False, None)])
    assert find_contamination(make_documents(spark, []), benchmark).collect() == []
