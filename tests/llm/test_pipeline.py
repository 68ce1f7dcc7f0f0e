"""Per-stage and end-to-end tests for the corpus pipeline. All texts and PII are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from knockwatch.llm.batches import materialise_to_storage
from knockwatch.llm.queries import VOCABULARY_FILE
from tests.llm.support import (
    make_documents,
    edge_case_texts,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset

BENCHMARK_TEXT = generate_text("item", 30)
SAMPLE_DOCS = [
    *[(100 + i, generate_text(100 + i, 80)) for i in range(60)],
    *[(200 + i, f"{generate_text(200 + i, 60)} you pathetic idiot") for i in range(10)],
    # The first of these near-duplicates is dropped as toxic, so deduplication keeps the second.
    (300, f"{generate_text(300, 3_000)} you pathetic idiot"),
    (301, generate_text(300, 3_000)),
    (302, generate_text(300, 3_000).upper() + " kata"),
    (400, f"{generate_text(400, 45)} {BENCHMARK_TEXT} {generate_text(401, 20)}"),
    (500, f"{generate_text(500, 40)} ann@example.org kata"),
]
LABELS = [(doc_id, 1, int("idiot" in text)) for doc_id, text in SAMPLE_DOCS]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    data_dir = write_corpus(tmp_path, labels=LABELS, benchmark=[(1, BENCHMARK_TEXT)])
    docs = make_documents(spark, SAMPLE_DOCS + edge_case_texts(), clashing=True)
    columns, dropped, input_rows = docs.columns, {}, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and to_multiset(docs, "score").keys() == {
            ("my score",)
        }
        input_rows, input_ids = docs.select(
            "doc_id", "text", "n_chars"
        ).collect(), to_multiset(docs, "doc_id")
        docs = materialise_to_storage(stage(spark, docs, data_dir))
        dropped[name] = input_ids - to_multiset(docs, "doc_id")

    assert dropped == {
        "toxicity": to_multiset([(doc_id,) for doc_id in (*range(200, 210), 300)]),
        "near_duplicates": to_multiset(
            [(doc_id,) for doc_id in (2, 3, 8, None, None, 302)]
        ),
        "decontamination": to_multiset([(400,)]),
        "personal_data": {},
        "tokens": {},
    }
    masked = f"{generate_text(500, 40)} [EMAIL] kata"
    assert (500, masked, len(masked)) in input_rows and (1, None, None) in input_rows
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{VOCABULARY_FILE}")
    expected = [
        (
            row.doc_id,
            tuple(tokenizer.encode(row.text or "", add_special_tokens=False).ids),
        )
        for row in input_rows
    ]
    assert to_multiset(
        [(row.doc_id, tuple(row.token_ids)) for row in docs.collect()]
    ) == to_multiset(expected)


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and result.collect() == []
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages = []

    def make_stage(name, condition):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return materialise_to_storage(docs).where(condition)

        return name, apply

    argv = [
        "--data",
        write_corpus(tmp_path, documents=SAMPLE_DOCS),
        "--output",
        f"{tmp_path}/stages",
    ]
    first_stage = make_stage("first", "doc_id < 200")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "assert_true(doc_id < 150) IS NULL")],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.main(argv)
    assert not (tmp_path / "stages" / "second").exists()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id < 150")]
    )
    corpus_pipeline.main(argv)
    assert (
        started_stages == ["first", "second", "second"]
        and capsys.readouterr().out == "first 60\nsecond 50\n"
    )
