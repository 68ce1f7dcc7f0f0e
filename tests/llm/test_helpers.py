"""The vectorised helpers match their pure Python equivalents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from knockwatch.llm.arrays import KeyIndex
from knockwatch.llm.batches import split_batches, rebatch_by_key
from knockwatch.llm.words import split_lowercase_words, split_on_whitespace
from tests.llm.support import strings, words_of

TEXTS = st.lists(
    st.text("aZ9 \t\n\x0b\x00é\u0301—漢\u00a0\U0001f600.", max_size=90), max_size=6
)
KEYS = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40))


def split_words_by_text(words) -> list[list[str]]:
    flat = words.strings().to_pylist()
    return [flat[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_matches_regex_on_sliced_array(texts):
    column = strings(["skipped", *texts])[1:]
    assert split_words_by_text(split_on_whitespace(column)) == [
        words_of(text) for text in texts
    ]
    lowered = pc.utf8_lower(column).to_pylist()
    assert split_words_by_text(split_lowercase_words(column)) == [
        regex.findall(r"[\p{L}\p{M}]+", text) for text in lowered
    ]
    assert split_words_by_text(split_lowercase_words(column, True)) == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in lowered
    ]


def test_word_hashes_use_every_byte_and_ignore_context():
    words = {
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in (0, 9)
        for middle in "ab\x00"
    }
    separate_hashes, joined_hashes = (
        split_on_whitespace(strings(texts)).hashes().values
        for texts in (words, ["\n ".join(words)])
    )
    assert len(set(separate_hashes)) == len(words) and list(separate_hashes) == list(
        joined_hashes
    )


@given(KEYS, KEYS)
@settings(deadline=None)
def test_key_index_lookup_matches_list_index(keys, probe_keys):
    keys = list(dict.fromkeys(keys))
    positions = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert list(positions) == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@given(st.lists(st.integers(-2, 5)).map(sorted), st.integers(1, 4))
@settings(deadline=None)
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    tables = [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key")
    ]
    assert sum(tables, []) == keys and sum(len(set(table)) for table in tables) == len(
        set(keys)
    )


def test_split_batches_bounds_size_and_preserves_rows():
    texts = ["x" * size for size in (0, 5_000, 10, 0, 400, 400, 400, 0)] * 5
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(batches, []) == texts and all(
        sum(map(len, batch[1:])) <= 1_000 for batch in batches
    )
