"""Test text statistics against pure Python counts, and robust estimates against known distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from knockwatch.llm import quality, queries, robust
from tests.llm.support import make_documents, edge_case_texts, generate_text, words_of
from tests.support import to_multiset, read_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(doc_id, text) -> tuple:
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = list(zip(*[words[offset:] for offset in range(5)]))
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_mcd_is_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 60.0], [60.0, 81.0]])
    inliers = rng.multivariate_normal([5, -3], covariance, 4_000)
    outliers = rng.normal([60, -60], 5, (1_300, 2))
    rows = [(1, point.tolist()) for point in inliers] + [
        (2, point.tolist()) for point in [*inliers, *outliers]
    ]
    rows += [(3, [7.0, 7.0])] * 60 + [(4, [0.0, 0.0])]
    estimates = robust.fit_mcd(
        spark.createDataFrame(rows, "group long, point array<double>"), 2, 50
    ).orderBy("group")
    centres, covariances = [], []
    for row in estimates.collect():
        factor = np.array([[*row.factor[0], 0], row.factor[1]])
        centres.append(row.centre)
        covariances.append(factor @ factor.T)
    assert np.array(centres) == pytest.approx(
        np.array([[5, -3], [5, -3], [7, 7]]), abs=0.8
    )
    assert covariances[0] == pytest.approx(covariance, rel=0.2) and covariances[
        2
    ] == pytest.approx(np.eye(2), abs=1e-6)
    assert covariances[1] / covariances[1][0, 0] == pytest.approx(
        covariance / 100, abs=0.1
    )


def test_mcd_warns_when_not_converged(spark):
    points = spark.range(100).selectExpr(
        "1L AS group", "array(double(id * id)) AS point"
    )
    with pytest.warns(RuntimeWarning, match="not settled"):
        assert robust.fit_mcd(points, 1, 50, max_steps=1).count() == 1


@pytest.mark.filterwarnings("error:Some robust estimates")
def test_query_matches_reference_metrics_and_labels(spark, larger_dir, sample_texts):
    result = queries.quality_verdicts(spark, larger_dir).toArrow()
    assert to_multiset(result.select(BASE_COLUMNS)) == to_multiset(
        [compute_base_metrics(*row) for row in sample_texts.items()]
    )
    kept_by_id = {
        row["doc_id"]: row["kept"]
        for row in result.to_pylist()
        if not row["base_failed"]
    }
    confusion = to_multiset(
        [
            (row["quality"], kept_by_id.get(row["doc_id"]))
            for row in read_rows(larger_dir, "labels")
        ]
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


def test_edge_case_rows_and_per_source_outlier_detection(spark):
    def make_table_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    rng = random.Random(2)
    rows = [(100 + n, generate_text(n, 90), "aa", "news") for n in range(150)] + [
        (99, make_table_text(99), "aa", "news")
    ] * 400
    rows += [(300 + n, make_table_text(n), "aa", None) for n in range(55)]
    rows += [
        (400, make_table_text(400), "aa", "rare"),
        (401, generate_text(401, 90), "aa", "rare"),
        (402, generate_text(402, 90), "zz", "rare"),
    ]
    noise = [
        (1_000 + n, "".join(rng.choices(["a ", "b ", "\n", "#\t"], k=n)), "xx")
        for n in range(45)
    ]
    rows += noise + edge_case_texts()
    result = quality.evaluate_quality(
        make_documents(spark, rows, clashing=True)
    ).toArrow()
    assert to_multiset(result.select(BASE_COLUMNS)) == to_multiset(
        [compute_base_metrics(*row[:2]) for row in rows]
    )
    rejected_ids = {row["doc_id"] for row in result.to_pylist() if not row["kept"]}
    assert rejected_ids & set(range(99, 1_000)) == {99, 400}


def test_statistics_plan_splits_text_once_without_shuffle_or_udf(
    spark, sample_dir, capsys
):
    quality.compute_text_statistics(
        queries.read_table(spark, sample_dir, "documents"), ["doc_id"]
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove(split") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 30)), (2, "too short")]])
def test_small_table_falls_back_to_base_rules(spark, rows):
    result = quality.evaluate_quality(make_documents(spark, rows))
    assert to_multiset(result, "doc_id", "distance", "kept") == to_multiset(
        [(1, None, True), (2, None, False)][: len(rows)]
    )
