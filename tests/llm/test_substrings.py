"""Test repeated passage removal against a brute-force index of all word n-grams."""

import random
from itertools import groupby

import duckdb
import pytest

from knockwatch.llm import queries
from knockwatch.llm.substrings import remove_repeated_passages
from tests.llm.support import make_documents, edge_case_texts, generate_text, words_of
from tests.support import to_multiset


def compute_expected_rows(rows, width=13) -> list[tuple]:
    def enumerate_windows(text):
        words = words_of(text)
        return enumerate(zip(*[words[offset:] for offset in range(width)]))

    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for _, window in enumerate_windows(text):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        starts = [
            start
            for start, window in enumerate_windows(text)
            if doc_id is not None and first_doc_by_window[window] < doc_id
        ]
        removed_positions, words = {
            start + offset for start in starts for offset in range(width)
        }, words_of(text)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                tuple((run[0], run[-1] + 1) for run in runs),
                deduplicated_text,
            )
        )
    return results


def collect_actual_rows(docs, width=13) -> list[tuple]:
    rows = remove_repeated_passages(docs, width).collect()
    return [(*row[:3], tuple(map(tuple, row.repeats)), row.text) for row in rows]


def test_query_matches_reference_sql(spark, larger_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{larger_dir}/documents.parquet'"
    )
    result = queries.repeated_passages(spark, larger_dir).toArrow()
    assert to_multiset(result) == to_multiset(
        connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in result.to_pylist())


def test_removes_13_word_but_not_12_word_repeats_at_every_alignment(spark):
    rows = []
    for length in (12, 13):
        for first_offset, second_offset in [(a, b) for a in range(8) for b in range(8)]:
            passage = [
                f"w{length}.{first_offset}.{second_offset}.{i}" for i in range(length)
            ]
            for padding in (first_offset, second_offset):
                rows.append(
                    (len(rows), " ".join([f"pad{len(rows)}"] * padding + passage))
                )
    actual = collect_actual_rows(make_documents(spark, rows))
    assert (
        to_multiset(actual) == to_multiset(compute_expected_rows(rows))
        and sum(row[2] for row in actual) == 64 * 13
    )


@pytest.mark.parametrize("width", [1, 6, 13])
def test_small_vocabulary_with_many_false_positive_block_matches(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(120), " ".join(rng.choices("ab", k=rng.randrange(50))))
        for _ in range(150)
    ]
    assert to_multiset(
        collect_actual_rows(make_documents(spark, rows), width)
    ) == to_multiset(compute_expected_rows(rows, width))


def test_edge_case_rows_and_passage_shared_by_most_documents(spark):
    rows = edge_case_texts() + [
        (20 + n, f"{generate_text(n, n % 9)} {generate_text('footer', 15)}")
        for n in range(300)
    ]
    assert to_multiset(
        collect_actual_rows(make_documents(spark, rows, clashing=True))
    ) == to_multiset(compute_expected_rows(rows))


def test_empty_table(spark):
    assert collect_actual_rows(make_documents(spark, [])) == []
