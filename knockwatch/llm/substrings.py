"""Cross-document substring deduplication using fixed-block anchors.

Every window of ``2b - 1`` words contains one of its document's non-overlapping blocks of ``b`` words.

1. *Probe.* These blocks form the index. Every n-gram of ``b`` words is looked up in it by a short hash.
2. *Extend.* Both sides of each hit are extended to the full windows that contain them, which are compared by
   a long hash. Overlapping matches are merged into maximal repeated spans.

Hits are marked on each side rather than joined pairwise, so cost is linear in the number of documents
that share a passage. Hashes are shuffled as packed binary payloads, one row per task and bucket, and hot
keys are combined map-side.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    run_bounds,
    window_starts,
)
from knockwatch.llm.batches import (
    Batches,
    map_batches,
    split_batches,
    materialise_to_storage,
    rebatch_by_key,
)
from knockwatch.llm.expressions import sanitise_text
from knockwatch.llm.words import split_on_whitespace
from knockwatch.session import shuffle_partitions

WINDOW_WORDS = 13
_BUCKET_TEXT_BYTES = 4 << 20
_BATCH_ENTRIES = 500_000
_HOT_KEY_THRESHOLD = 8

# ``variant`` distinguishes texts that share a ``doc_id``. Probes omit it because a false positive only costs time.
_PROBE_DTYPE = np.dtype(
    [("key", "u4"), ("doc_id", "i8"), ("word", "i4"), ("anchor", "?")]
)
_WINDOW_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("word", "i4"), ("variant", "i4")]
)

Entries = tuple[np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and the deduplicated ``text`` for each row.

    A word is removed if it is part of ``window_words`` consecutive words that also occur in a document with
    a smaller ``doc_id``. ``repeats`` holds the maximal removed ranges of word indices, end exclusive.
    The remaining words are joined by single spaces. Windows are compared by hash, with a false positive
    rate below one in 10^12 at any corpus size.

    Null text is treated as empty, and text is never truncated. Rows with the same ``doc_id`` are not
    deduplicated against each other, and each gets its own result. Rows with a null ``doc_id`` cannot be
    ordered, so they neither lose words nor cause removals. Extra columns are ignored, and empty
    input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitise_text()).withColumn(
        "variant", F.hash("text")
    )
    texts_with_id = texts.where(F.col("doc_id").isNotNull())
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        text_bytes // _BUCKET_TEXT_BYTES, shuffle_partitions(docs.sparkSession)
    )
    block_words = (window_words + 1) // 2

    build_probes = partial(_build_probes, block_words=block_words)
    hits = _shuffle_and_mark(
        texts_with_id.drop("variant"),
        build_probes,
        _combine_hot_keys,
        _find_anchor_matches,
        _PROBE_DTYPE,
        n_buckets,
    )
    build_windows = partial(
        _windows_around_hits, block_words=block_words, window_words=window_words
    )
    with_hits = texts_with_id.join(hits.hint("shuffle_hash"), "doc_id")
    repeats = _shuffle_and_mark(
        with_hits,
        build_windows,
        _combine_local_repeats,
        _is_repeat,
        _WINDOW_DTYPE,
        n_buckets,
    )

    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"
    marked = texts.join(repeats.hint("shuffle_hash"), ["doc_id", "variant"], "left")
    return map_batches(
        marked,
        lambda batches: (
            _remove_repeated_spans(piece, window_words)
            for piece in split_batches(batches)
        ),
        schema,
    )


def _build_probes(piece: pa.RecordBatch, block_words: int) -> Entries:
    """Build a probe for every n-gram of ``block_words`` words, flagging block-aligned ones as anchors."""
    word_hashes = split_on_whitespace(piece["text"]).hashes()
    partition_hashes, entries = _entries(
        piece,
        word_hashes,
        window_starts(word_hashes.bounds, block_words),
        block_words,
        _PROBE_DTYPE,
    )
    entries["anchor"] = entries["word"] % block_words == 0
    return partition_hashes, entries


def _combine_hot_keys(
    entries: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark a task's hot keys as hits map-side, and select one representative entry per hot key to shuffle."""
    group_sizes = np.diff(bounds)
    group_starts = bounds[:-1]
    is_hot = group_sizes > _HOT_KEY_THRESHOLD
    entries["anchor"][group_starts[is_hot]] = np.logical_or.reduceat(
        entries["anchor"], group_starts
    )[is_hot]
    is_marked = np.repeat(is_hot, group_sizes)
    needs_shuffle = ~is_marked
    needs_shuffle[group_starts] = True
    return is_marked, needs_shuffle


def _find_anchor_matches(entries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose key group contains an anchor and at least one other entry."""
    group_sizes = np.diff(bounds)
    return np.repeat(
        np.logical_or.reduceat(entries["anchor"], bounds[:-1]) & (group_sizes > 1),
        group_sizes,
    )


def _windows_around_hits(
    piece: pa.RecordBatch, block_words: int, window_words: int
) -> Entries:
    """Build an entry for every full window that contains a hit, skipping duplicate rows in the batch."""
    doc_keys = np.column_stack(
        [piece["doc_id"].to_numpy(), piece["variant"].to_numpy()]
    )
    piece = piece.take(np.unique(doc_keys, axis=0, return_index=True)[1])
    word_hashes = split_on_whitespace(piece["text"]).hashes()
    hits = _marked_word_indices(piece, word_hashes.bounds)
    contains_hit = _coverage_mask(
        np.maximum(hits - (window_words - block_words), 0),
        hits + 1,
        len(word_hashes.values),
    )
    starts = window_starts(word_hashes.bounds, window_words)
    return _entries(
        piece,
        word_hashes,
        starts.where(contains_hit[starts.values]),
        window_words,
        _WINDOW_DTYPE,
    )


def _combine_local_repeats(
    entries: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark repeats map-side, so only a task's earliest document for each window needs a global comparison."""
    is_marked = _is_repeat(entries, bounds)
    return is_marked, ~is_marked


def _is_repeat(entries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return entries["doc_id"] > np.repeat(
        np.minimum.reduceat(entries["doc_id"], bounds[:-1]), np.diff(bounds)
    )


def _remove_repeated_spans(piece: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    words = split_on_whitespace(piece["text"])
    starts = _marked_word_indices(piece, words.bounds)
    is_removed = _coverage_mask(starts, starts + window_words, len(words.starts))
    removed = Ragged(np.arange(len(is_removed)), words.bounds).where(is_removed)
    row_indices = removed.owners()
    span_bounds = run_bounds(row_indices, removed.values - np.arange(len(row_indices)))
    word_indices = removed.values - words.bounds[row_indices]
    spans = pa.record_batch(
        {
            "start": word_indices[span_bounds[:-1]],
            "end": word_indices[span_bounds[1:] - 1] + 1,
        }
    ).to_struct_array()
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "n_words": np.diff(words.bounds),
            "n_removed": removed.sizes(),
            "repeats": Ragged(
                spans, np.searchsorted(span_bounds, removed.bounds)
            ).to_arrow(),
            "text": words.where(~is_removed).joined(),
        }
    )


def _entries(
    piece: pa.RecordBatch,
    word_hashes: Ragged,
    starts: Ragged,
    width: int,
    dtype: np.dtype,
) -> Entries:
    """Build n-gram entries with two independent hashes: one selects the bucket, the other is the key within it."""
    n_windows = max(len(word_hashes.values) - width + 1, 0)
    hashes = []
    for values in (word_hashes.values, mix64(word_hashes.values)):
        rolling_hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += values[offset : offset + n_windows]
        hashes.append(mix64(rolling_hashes[starts.values]))

    row_indices = starts.owners()
    entries = np.empty(len(row_indices), dtype)
    entries["key"], entries["word"] = (
        hashes[1],
        starts.values - word_hashes.bounds[row_indices],
    )
    for name in _owner_fields(dtype):
        entries[name] = piece[name].to_numpy()[row_indices]
    return hashes[0], entries


def _owner_fields(dtype: np.dtype) -> list[str]:
    return [name for name in ("doc_id", "variant") if name in dtype.names]


def _marked_word_indices(piece: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Convert each row's ``marks`` to indices into the batch's flattened word array."""
    row_indices = np.repeat(
        np.arange(len(piece)),
        pc.list_value_length(piece["marks"]).fill_null(0).to_numpy(),
    )
    word_indices = piece["marks"].flatten().to_numpy() + bounds[row_indices]
    return word_indices[word_indices < bounds[row_indices + 1]]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _shuffle_and_mark(
    texts: DataFrame,
    build_entries: Callable[[pa.RecordBatch], Entries],
    combiner: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    reducer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    dtype: np.dtype,
    n_buckets: int,
) -> DataFrame:
    """Shuffle entries by key and return each document's marked word indices as ``marks``.

    ``combiner`` and ``reducer`` receive entries and the bounds of each key group. ``combiner`` runs map-side
    and returns two masks: entries already marked, and entries to shuffle by key. ``reducer`` runs after
    the shuffle and returns a mask of the shuffled entries to mark.
    """

    def map_partition(batches: Batches) -> Batches:
        for partition_hashes, entries in _sorted_batches(
            map(build_entries, split_batches(batches))
        ):
            is_marked, needs_shuffle = combiner(
                entries, run_bounds(partition_hashes, entries["key"])
            )
            yield _pack_entries(
                _bucket_ids(partition_hashes[needs_shuffle], n_buckets),
                entries.compress(needs_shuffle),
            )
            # Entries marked map-side bypass the reducer in negative buckets, partitioned by document.
            for doc_hashes, marked_entries in _sorted_batches(
                [_route_by_document(entries.compress(is_marked))]
            ):
                yield _pack_entries(
                    -1 - _bucket_ids(doc_hashes, n_buckets), marked_entries
                )

    def reduce_bucket(bucket_id: int, entries: np.ndarray) -> Entries:
        if bucket_id >= 0:
            entries = entries.take(np.argsort(entries["key"].astype(np.uint64)))
            entries = entries.compress(reducer(entries, run_bounds(entries["key"])))
        return _route_by_document(entries)

    def reduce_partition(batches: Batches) -> Batches:
        for doc_hashes, entries in _sorted_batches(
            starmap(reduce_bucket, _unpack_entries(batches, dtype))
        ):
            yield _pack_entries(_bucket_ids(doc_hashes, n_buckets), entries)

    def aggregate_marks(batches: Batches) -> Batches:
        return (
            _marks_by_document(entries)
            for _, entries in _unpack_entries(batches, dtype)
        )

    df = texts
    for stage in (map_partition, reduce_partition):
        df = (
            map_batches(df, stage, "bucket long, pack binary")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
    doc_key_schema = texts.select(*_owner_fields(dtype)).schema.toNullable().toDDL()
    return materialise_to_storage(
        map_batches(df, aggregate_marks, f"{doc_key_schema}, marks array<int>")
    )


def _route_by_document(entries: np.ndarray) -> Entries:
    """Key marked entries by document hash, dropping duplicate marks produced by duplicate rows."""
    doc_hashes = np.zeros(len(entries), np.uint64)
    for name in _owner_fields(entries.dtype):
        doc_hashes = mix64(
            doc_hashes + GOLDEN_RATIO_64 + entries[name].astype(np.uint64)
        )
    position_keys = doc_hashes + entries["word"].astype(np.uint64)
    order = np.argsort(position_keys)
    unique_indices = order[
        run_bounds(position_keys[order], entries["word"][order])[:-1]
    ]
    return doc_hashes[unique_indices], entries.take(unique_indices)


def _sorted_batches(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Merge chunks into bounded-size batches, each sorted by partition hash."""

    def concat_and_sort(buffer: list[Entries]) -> Entries:
        partition_hashes, entries = map(np.concatenate, zip(*buffer))
        order = np.argsort(partition_hashes)
        return partition_hashes[order], entries.take(order)

    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= _BATCH_ENTRIES:
            yield concat_and_sort(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield concat_and_sort(buffer)


def _bucket_ids(partition_hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map partition hashes to bucket ids, preserving sort order."""
    return ((partition_hashes >> 32) * n_buckets >> 32).view(np.int64)


def _pack_entries(bucket_ids: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
    """Serialise entries into one row per bucket, transposing their bytes so that the many zeros compress well."""
    entry_bytes = entries.view(np.uint8).reshape(-1, entries.itemsize)
    bounds = run_bounds(bucket_ids)
    payloads = [entry_bytes[start:end].T.tobytes() for start, end in pairwise(bounds)]
    return pa.record_batch(
        {"bucket": bucket_ids[bounds[:-1]], "pack": pa.array(payloads, pa.binary())}
    )


def _unpack_entries(
    batches: Batches, dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket id with the entries deserialised from all of its payloads."""
    for table in rebatch_by_key(batches, "bucket"):
        bucket_ids = table["bucket"].to_numpy()
        for start, end in pairwise(run_bounds(bucket_ids)):
            payloads = [
                np.frombuffer(payload.as_buffer(), np.uint8)
                for payload in table["pack"][start:end]
            ]
            byte_columns = np.hstack(
                [payload.reshape(dtype.itemsize, -1) for payload in payloads]
            )
            yield bucket_ids[start], np.ascontiguousarray(byte_columns.T).view(
                dtype
            ).ravel()


def _marks_by_document(entries: np.ndarray) -> pa.RecordBatch:
    """Group the entries' word indices into one row per document."""
    doc_key_fields = _owner_fields(entries.dtype)
    entries = _route_by_document(entries)[1]
    entries = entries.take(np.lexsort([entries[name] for name in doc_key_fields]))
    bounds = run_bounds(*[entries[name] for name in doc_key_fields])
    columns = {name: entries[name][bounds[:-1]] for name in doc_key_fields}
    return pa.record_batch(
        columns | {"marks": Ragged(entries["word"].copy(), bounds).to_arrow()}
    )
