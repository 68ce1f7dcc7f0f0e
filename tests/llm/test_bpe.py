"""Test that tree concatenation exactly matches encoding the full text with the tokenizers library."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from knockwatch.llm import bpe, queries
from tests.llm.support import make_documents, edge_case_texts, generate_text, strings
from tests.support import to_multiset

FRAGMENTS = ["a", "ab", "the", " ", "\n", "'s", "'", "!", "7", "Σ", "İ"]
FRAGMENTS += ["e\u0301", "\u0323", "\u00a0", "한", "\u1100", "\u1161"]
RUNS = st.tuples(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "😀", "."]),
    st.sampled_from([1, 1, 1, 2, 3, 70, 301]),
)
TEXTS = st.lists(RUNS, max_size=25).map(
    lambda runs: "".join(fragment * count for fragment, count in runs)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request, tokenizer_dir):
    path = f"{tokenizer_dir}/{request.param}"
    return (
        path,
        Tokenizer.from_file(path),
        bpe.Codec(Path(path).read_text(encoding="utf-8")),
    )


def reference_round_trip(tokenizer, text) -> tuple[tuple, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)


@given(TEXTS, st.sampled_from([7, 90, 400]))
@settings(deadline=None, max_examples=150)
def test_join_leaves_matches_full_text_encoding(vocabulary, text, leaf_chars):
    _, tokenizer, codec = vocabulary
    leaves = [
        bpe.EncodedText(leaf, codec.encode(leaf))
        for leaf in bpe.split_leaves(text, leaf_chars)
    ]
    joined = bpe.join_leaves(leaves, codec)
    assert (joined.text, tuple(joined.ids)) == (
        text,
        reference_round_trip(tokenizer, text)[0],
    )


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None)
def test_deduplicated_word_encoding_matches_reference(vocabulary, texts):
    _, tokenizer, codec = vocabulary
    actual = pa.Table.from_batches(
        codec.with_ids(pa.record_batch({"text": strings(texts)}))
    )["token_ids"].to_pylist()
    assert list(map(tuple, actual)) == [
        reference_round_trip(tokenizer, text)[0] for text in texts
    ]


def test_join_leaves_reencodes_only_a_small_window_for_prose(vocabulary, monkeypatch):
    codec, input_lengths = vocabulary[2], []
    encode = codec.encode
    leaves = [
        bpe.EncodedText(leaf, encode(leaf))
        for leaf in bpe.split_leaves(generate_text(0, 900), 4_000)
    ]
    monkeypatch.setattr(
        codec, "encode", lambda text: input_lengths.append(len(text)) or encode(text)
    )
    bpe.join_leaves(leaves, codec)
    assert 0 < max(input_lengths) <= 128


def test_token_digests_match_reference(spark, larger_dir, sample_texts, tokenizer_dir):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.VOCABULARY_FILE}")
    encoded = {
        doc_id: reference_round_trip(tokenizer, text)
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (key, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for key, (ids, text) in encoded.items()
    ]
    assert to_multiset(queries.token_digests(spark, larger_dir)) == to_multiset(
        expected
    )


def test_edge_case_documents_match_reference_with_small_leaves(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    rows = [*edge_case_texts(), (30, generate_text(30, 2_000).replace(" ", ""))]
    encoded = bpe.encode_documents(
        make_documents(spark, rows, clashing=True),
        path,
        round_trip=True,
        leaf_chars=200,
    )
    actual = [
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in encoded.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows]
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    ids, text = reference_round_trip(tokenizer, "Hello, wörld<|endoftext|>")
    df = spark.createDataFrame(
        [(1, [None, -1, *ids, 10**6]), (None, None)],
        "doc_id long, token_ids array<int>",
    )
    assert to_multiset(bpe.decode_documents(df, path)) == to_multiset(
        [(1, text), (None, "")]
    )


def test_empty_input_returns_no_rows(spark, tokenizer_dir):
    assert (
        queries.tokenize_documents(make_documents(spark, []), tokenizer_dir).collect()
        == []
    )
