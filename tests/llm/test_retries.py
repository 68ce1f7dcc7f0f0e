"""Results are unchanged when a task fails after emitting partial output and is retried."""

import pytest
from pyspark import TaskContext

from knockwatch.llm import queries, simhash, substrings
from tests.llm.support import make_documents, edge_case_texts, generate_text


@pytest.fixture
def survives(spark, monkeypatch):
    docs = make_documents(
        spark,
        edge_case_texts()
        + [
            (20 + n, f"{generate_text(n % 9, 30)} {generate_text('footer', 15)}")
            for n in range(40)
        ],
    )
    retries = spark.sparkContext.accumulator(0)
    map_in_arrow = type(docs).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            attempt = TaskContext.get().attemptNumber()
            retries.add(attempt)
            for batch in func(batches):
                yield batch
                if not attempt:
                    raise RuntimeError("This failure is made up for the test")

        return map_in_arrow(df, fail_first_attempt, schema)

    def assert_retry_safe(transform):
        baseline = sorted(map(repr, transform(docs).collect()))
        monkeypatch.setattr(type(docs), "mapInArrow", flaky_map_in_arrow)
        assert sorted(map(repr, transform(docs).collect())) == baseline
        assert retries.value > 0

    return assert_retry_safe


def test_near_duplicate_groups(survives):
    survives(simhash.near_duplicate_groups)


def test_repeated_passages(survives):
    survives(substrings.remove_repeated_passages)


def test_token_ids(survives, tokenizer_dir):
    survives(lambda docs: queries.tokenize_documents(docs, tokenizer_dir))
