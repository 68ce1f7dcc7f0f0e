"""Tokenisation of Arrow text columns into byte ranges, which avoids allocating a Python object per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from knockwatch.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, ranges, find_true_runs

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 64


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, grouped by text."""
        return Ragged(hash_spans(self.data, self.starts, self.ends), self.bounds)

    def first_bytes(self) -> np.ndarray:
        """Return up to the first eight bytes of each word as a little-endian integer."""
        return _load_uint64(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return all words as one flat Arrow string array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return slice_strings(self.data, offsets).take(np.arange(1, len(offsets) - 1, 2))

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean ``mask``, preserving their grouping by text."""
        starts, bounds = Ragged(self.starts, self.bounds).where(mask)
        return Words(self.data, starts, self.ends[mask], bounds)

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(Ragged(self.strings(), self.bounds).to_arrow(), " ")


def text_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Ragged:
    """Return each text's UTF-8 bytes wrapped in ``before`` and ``after``. Eight spaces pad the end of the buffer."""
    wrapped = pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    bounds = np.frombuffer(wrapped.buffers()[1], np.int32, len(wrapped) + 1).astype(
        np.int64
    )
    data = np.full(bounds[-1] + 8, ord(" "), np.uint8)
    data[: bounds[-1]] = np.frombuffer(
        wrapped.buffers()[2] or b"", np.uint8, bounds[-1]
    )
    return Ragged(data, bounds)


def slice_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice UTF-8 bytes into strings at consecutive ``offsets``, without copying the bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, leaving the words unchanged."""
    data, bounds = text_bytes(texts, after=b" ")
    return _words_from_mask(
        data, bounds, (data != ord(" ")) & ~_between(data, "\t", "\r")
    )


def split_lowercase_words(texts: pa.Array, digits: bool = False) -> Words:
    """Split texts into lower-cased runs of Unicode letters and marks, including digits if ``digits`` is set."""
    data, bounds = text_bytes(pc.utf8_lower(texts), after=b" ")
    is_word_byte = _between(data, "a", "z") | (data >= 0x80)
    if digits:
        is_word_byte |= _between(data, "0", "9")

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    characters = _load_uint64(data, lead_offsets, widths)
    categories = "LMN" if digits else "LM"
    separators = [
        code
        for code in np.unique(characters).tolist()
        if _unicode_category(code) not in categories
    ]
    is_separator = np.isin(characters, np.array(separators, np.uint64))
    is_word_byte[ranges(lead_offsets[is_separator], widths[is_separator]).values] = (
        False
    )
    return _words_from_mask(data, bounds, is_word_byte)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in a buffer returned by :func:`text_bytes`."""
    lengths = ends - starts
    hashes = mix64(
        _load_uint64(data, starts, lengths)
        ^ (lengths.view(np.uint64) * GOLDEN_RATIO_64)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ _load_uint64(data, starts[pending] + offset, remaining_bytes)
        )
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh64_intdigest(data[starts[span] : ends[span]])
    return hashes


def _words_from_mask(
    data: np.ndarray, bounds: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    starts, ends = find_true_runs(is_word_byte)
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _load_uint64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Load up to eight bytes from each start offset as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        starts
    ] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def _unicode_category(utf8: int) -> str:
    return unicodedata.category(utf8.to_bytes(4, "little").decode()[0])[0]
