"""Byte-pair encoding and decoding with a fixed vocabulary, using a tree merge for long texts.

A long text is split recursively at its midpoint, regardless of word boundaries, and the leaves are encoded
in parallel. When merging, a window around each boundary is re-encoded and expanded until its tokens match
those on both sides. The result is identical to encoding the whole text, whether or not it contains spaces.
"""

import os
import string
import unicodedata
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from knockwatch.llm.arrays import Ragged, sizes_to_bounds, ranges, run_bounds
from knockwatch.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    split_batches,
    materialise_to_storage,
    rebatch_by_key,
)
from knockwatch.llm.expressions import sanitise_text
from knockwatch.llm.words import slice_strings, text_bytes

LEAF_CHARS = 32_768
_INITIAL_WINDOW_CHARS = 64
_MIN_MATCHING_TOKENS = 4
_SHARED_WORDS_BYTES = 32 << 20
_WORD_BATCH_SIZE = 5_000
_DECODE_BATCH_SIZE = 256
# Leading bytes of Unicode whitespace characters in UTF-8.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
_PROBE_TEXT = "It's one  of the\n\n U.S. (tests) , 12 345 e\u0301 \u0301 ok ? "


class EncodedText(NamedTuple):
    """A text with its token ids."""

    text: str
    ids: np.ndarray


class Codec:
    """Encodes and decodes Arrow columns using a JSON tokenizer definition from the ``tokenizers`` library."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        per_word_ids = self._encode_each(_pretokenize(pa.array([probe])).values).values
        self._words_are_independent = np.array_equal(per_word_ids, self.encode(probe))

    def encode(self, text: str) -> np.ndarray:
        """Encode one text as token ids, without adding special tokens."""
        return self._encode_each(pa.array([text])).values

    def with_ids(self, batch: pa.RecordBatch) -> Batches:
        """Yield chunks of the batch with ``token_ids`` for ``text``, encoding each distinct word once if possible."""
        chunks = list(split_batches([batch]))
        if not self._words_are_independent:
            yield from (
                chunk.append_column(
                    "token_ids", self._encode_each(chunk["text"]).to_arrow()
                )
                for chunk in chunks
            )
            return
        words, word_bounds = zip(*(_pretokenize(chunk["text"]) for chunk in chunks))
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded_words = self._encode_each(words.dictionary)
        lengths = encoded_words.sizes()
        indices_by_chunk = np.split(
            words.indices.to_numpy(), np.cumsum([bounds[-1] for bounds in word_bounds])
        )
        for chunk, word_indices, bounds in zip(chunks, indices_by_chunk, word_bounds):
            positions = ranges(
                encoded_words.bounds[word_indices], lengths[word_indices]
            )
            yield chunk.append_column(
                "token_ids",
                Ragged(
                    encoded_words.values[positions.values], positions.bounds[bounds]
                ).to_arrow(),
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, including special tokens."""
        if self._tokenizer.decoder is not None:
            return pa.array(
                self._tokenizer.decode_batch(
                    ids.to_pylist(), skip_special_tokens=False
                ),
                pa.string(),
            )
        # Without a decoder, the library joins the tokens with spaces and skips unknown ids.
        rows = Ragged(
            ids.flatten().to_numpy(), sizes_to_bounds(ids.value_lengths().to_numpy())
        )
        values, bounds = rows.where(rows.values < len(self._tokens))
        return pc.binary_join(Ragged(self._tokens.take(values), bounds).to_arrow(), " ")

    def _encode_each(self, texts: pa.Array) -> Ragged:
        sizes, values = [], [np.zeros(0, np.int32)]
        for start in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = texts[start : start + _WORD_BATCH_SIZE].to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            sizes.extend(map(len, ids))
            values.append(np.fromiter(chain.from_iterable(ids), np.int32))
        return Ragged(
            np.concatenate(values), sizes_to_bounds(np.array(sizes, np.int64))
        )


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    round_trip: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, plus the ``decoded`` text if ``round_trip`` is set.

    No truncation, padding or special tokens are applied. A null or empty text has no tokens.
    Rows are encoded independently, even if ``doc_id`` is null or duplicated. Extra columns are
    ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def build_output(batch: pa.RecordBatch, codec: Codec) -> pa.RecordBatch:
        batch = batch.select(["doc_id", "token_ids"])
        return (
            batch.append_column("decoded", codec.decode(batch["token_ids"]))
            if round_trip
            else batch
        )

    def encode_short_texts(batches: Batches) -> Batches:
        for batch, codec in _with_codec(
            split_batches(batches, _SHARED_WORDS_BYTES), tokenizer_broadcast.value
        ):
            yield from (build_output(chunk, codec) for chunk in codec.with_ids(batch))

    def encode_leaves(batches: Batches) -> Batches:
        for batch, codec in _with_codec(
            split_batches(batches, _SHARED_WORDS_BYTES), tokenizer_broadcast.value
        ):
            yield from codec.with_ids(batch)

    def merge_leaves(batches: Batches) -> Batches:
        for table, codec in _with_codec(
            rebatch_by_key(batches, "row_id"), tokenizer_broadcast.value
        ):
            for start, end in pairwise(run_bounds(table["row_id"].to_numpy())):
                doc_leaves = zip(
                    table["text"][start:end], table["token_ids"][start:end]
                )
                ids = join_leaves(
                    [
                        EncodedText(text.as_py(), ids.values.to_numpy())
                        for text, ids in doc_leaves
                    ],
                    codec,
                ).ids
                token_ids = Ragged(ids, np.array([0, len(ids)])).to_arrow()
                doc_id = table["doc_id"][start : start + 1].combine_chunks()
                yield build_output(
                    pa.record_batch({"doc_id": doc_id, "token_ids": token_ids}), codec
                )

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_leaves(text, leaf_chars) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text())
    is_long = F.octet_length("text") > leaf_chars
    long_texts = materialise_to_storage(
        texts.where(is_long).withColumn("row_id", F.monotonically_increasing_id())
    )
    exploded_leaves = F.posexplode(
        apply_text_udf(spark, split_texts, "array<string>")
    ).alias("leaf", "text")
    leaves = long_texts.select("row_id", "doc_id", exploded_leaves).repartition(
        "row_id", "leaf"
    )
    leaves = map_batches(
        leaves,
        encode_leaves,
        "row_id long, doc_id long, leaf int, text string, token_ids array<int>",
    )

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    merged = map_batches(
        leaves.repartition("row_id").sortWithinPartitions("row_id", "leaf"),
        merge_leaves,
        schema,
    )
    return map_batches(texts.where(~is_long), encode_short_texts, schema).union(merged)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the text ``decoded`` from each row's ``token_ids``, skipping null and unknown ids."""
    tokenizer_broadcast = encoded.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch, codec in _with_codec(batches, tokenizer_broadcast.value):
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch[start : start + _DECODE_BATCH_SIZE]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "decoded": codec.decode(chunk["token_ids"]),
                    }
                )

    ids = F.filter(
        F.coalesce(F.col("token_ids").cast("array<int>"), F.array()),
        lambda token_id: token_id >= 0,
    )
    df = encoded.select(F.col("doc_id").cast("long"), ids.alias("token_ids"))
    return map_batches(df, decode_batches, "doc_id long, decoded string")


def split_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively bisect a text into short leaves.

    Combining marks stay with their base character because Unicode normalisation can reorder them.
    """
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle])[0] == "M":
        middle += 1
    if len(text) <= max(leaf_chars, 1) or middle == len(text):
        return [text]
    return split_leaves(text[:middle], leaf_chars) + split_leaves(
        text[middle:], leaf_chars
    )


def join_leaves(leaves: list[EncodedText], codec: Codec) -> EncodedText:
    """Merge separately encoded leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    left = join_leaves(leaves[: len(leaves) // 2], codec)
    right = join_leaves(leaves[len(leaves) // 2 :], codec)
    context_chars = _INITIAL_WINDOW_CHARS
    while (ids := _splice_at_boundary(left, right, context_chars, codec)) is None:
        context_chars *= 4
    return EncodedText(left.text + right.text, ids)


def _splice_at_boundary(
    left: EncodedText, right: EncodedText, context_chars: int, codec: Codec
) -> np.ndarray | None:
    """Re-encode ``context_chars`` characters on each side of the boundary and splice in the result.

    Return None if the window's tokens do not align with both sides.

    Each half of the window, encoded alone, shares one edge with the window and the other with its source text.
    Where it matches both, they have the same tokens at the same character offsets. Byte-pair encoding is
    determined by neighbouring tokens, so the existing tokens beyond that point remain valid.
    """
    before = left.text[-context_chars:]
    after = right.text[:context_chars]
    first_half, second_half, window = map(codec.encode, (before, after, before + after))
    prefix_len = _common_prefix_length(first_half, window)
    suffix_len = min(
        _common_prefix_length(second_half[::-1], window[::-1]), len(window) - prefix_len
    )
    stale_left = len(first_half) - prefix_len
    stale_right = len(second_half) - suffix_len
    if (
        context_chars < len(left.text)
        and _common_prefix_length(first_half[::-1], left.ids[::-1])
        < stale_left + _MIN_MATCHING_TOKENS
    ):
        return None
    if (
        context_chars < len(right.text)
        and _common_prefix_length(second_half, right.ids)
        < stale_right + _MIN_MATCHING_TOKENS
    ):
        return None
    return np.concatenate(
        [
            left.ids[: len(left.ids) - stale_left],
            window[prefix_len : len(window) - suffix_len],
            right.ids[stale_right:],
        ]
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    return int(np.append(a[:size] != b[:size], True).argmax())


def _pretokenize(texts: pa.Array) -> Ragged:
    """Split each text before every space not followed by whitespace, and between a letter and punctuation."""
    data, bounds = text_bytes(texts)
    is_boundary = data[: bounds[-1] + 1] == ord(" ")
    spaces = np.flatnonzero(is_boundary)
    is_boundary[spaces[_MAY_BEGIN_SPACE[data[spaces + 1]]]] = False
    punctuation = np.flatnonzero(_ENDS_WORD[data])
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Ragged(
        slice_strings(data, split_offsets), np.searchsorted(split_offsets, bounds)
    )


def _with_codec(items: Iterator, tokenizer_json: str) -> Iterator[tuple]:
    """Yield each item with a shared codec, initialised lazily so that empty tasks never load it."""
    codec = None
    for item in items:
        codec = codec or Codec(tokenizer_json)
        yield item, codec
