"""SimHash near-duplicate detection using an exact, bit-sliced Hamming distance search.

Fingerprints are deduplicated first, so identical copies are processed only once. Any two fingerprints within
the Hamming radius match on some combination of bit ranges, so those combinations serve as shuffle keys.
Hot keys are split into tiles, and each tile emits a spanning forest instead of all matching pairs.
"""

from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import Ragged, sizes_to_bounds, ranges
from knockwatch.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    materialise_to_storage,
    rebatch_by_key,
)
from knockwatch.llm.bit_slices import find_component_roots
from knockwatch.llm.words import split_on_whitespace, text_bytes
from knockwatch.operators.components import connected_components, with_component
from knockwatch.operators.joins import skew_join
from knockwatch.session import shuffle_partitions

SHINGLE_WORDS = 4
RADIUS = 4
TILE_ROWS = 4_096
_SEED = 42
_MAX_KEY_RANGES = 4
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``radius`` bits, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Text is never truncated. Null or blank text has fingerprint
    zero. Duplicate rows are preserved. Rows with a null ``doc_id`` are connected like any other, and
    ``component_id`` is null only if every id in the group is null. Extra columns are ignored,
    and empty input produces an empty result.
    """
    fingerprinted = materialise_to_storage(
        docs.select("doc_id", _fingerprint(docs, shingle_words))
    )
    groups = _group_fingerprints(fingerprinted, radius, tile_rows)
    component_ids = groups.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = skew_join(groups, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprinted, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by text hash,
    then arbitrarily. Null and blank texts form a single group.
    """
    text_key = F.xxhash64(docs["text"])
    fingerprinted = materialise_to_storage(
        docs.select(
            "doc_id", text_key.alias("text_key"), _fingerprint(docs, shingle_words)
        )
    )
    row_counts = fingerprinted.groupBy("fingerprint", "doc_id", "text_key").agg(
        F.count("*").alias("repeats")
    )
    grouped = skew_join(
        row_counts,
        _group_fingerprints(fingerprinted, radius, tile_rows),
        ["fingerprint"],
    ).groupBy("component")
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key", "repeats"))
    canonical_keys = materialise_to_storage(
        grouped.agg(first_row.alias("first")).select(
            "first.doc_id", "first.text_key", "first.repeats"
        )
    )

    def select_docs(keys: DataFrame) -> DataFrame:
        join_condition = docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
            text_key == keys["text_key"]
        )
        return docs.join(keys.hint("shuffle_hash"), join_condition, "left_semi")

    unique_docs = select_docs(canonical_keys.where("repeats = 1"))
    duplicate_keys = canonical_keys.where("repeats > 1")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(
            select_docs(duplicate_keys).dropDuplicates(["doc_id", "text"])
        )
    )


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash, setting the bits that are set in more than half of its XXH64 shingle hashes.

    Shingles are ASCII-lowercased words joined by spaces. A text shorter than ``shingle_words`` is one shingle.
    """
    hashes = _shingle_hashes(texts, shingle_words)
    bin_offsets = hashes.owners() * 256
    byte_columns = hashes.values.view(np.uint8).reshape(-1, 8).T
    histograms = [
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        for column in byte_columns
    ]
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > hashes.sizes()[:, None], bitorder="little").view(
            np.int64
        )
    )


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    words = split_on_whitespace(pc.ascii_lower(texts))
    text_buffer = text_bytes(words.strings(), after=b" ").values.tobytes()
    word_offsets = sizes_to_bounds(words.ends - words.starts + 1)
    word_counts = np.diff(words.bounds)
    shingle_starts = ranges(
        words.bounds[:-1],
        np.where(word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0),
    )
    shingle_ends = np.minimum(
        shingle_starts.values + shingle_words,
        np.repeat(words.bounds[1:], shingle_starts.sizes()),
    )
    spans = zip(
        word_offsets[shingle_starts.values].tolist(),
        (word_offsets[shingle_ends] - 1).tolist(),
    )
    digest = xxhash.xxh64_intdigest
    return Ragged(
        np.array(
            [digest(text_buffer[start:end], _SEED) for start, end in spans], np.uint64
        ),
        shingle_starts.bounds,
    )


def _fingerprint(docs: DataFrame, shingle_words: int):
    return apply_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    ).alias("fingerprint")


def _group_fingerprints(
    fingerprinted: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest document id (``first_id``) and ``component`` label."""
    distinct_fingerprints = materialise_to_storage(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    def build_spanning_forest(batches: Batches) -> Batches:
        for tiles in rebatch_by_key(batches, "tile"):
            nodes = tiles["fingerprint"].to_numpy()
            roots = nodes[
                find_component_roots(
                    nodes.view(np.uint64), tiles["tile"].to_numpy(), radius
                )
            ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    edges = map_batches(
        _assign_tiles(distinct_fingerprints, radius, tile_rows),
        build_spanning_forest,
        "a long, b long",
    )
    return materialise_to_storage(
        with_component(
            distinct_fingerprints, "fingerprint", connected_components(edges)
        )
    )


def _assign_tiles(
    distinct_fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Partition and sort fingerprints into bounded-size tiles so that any two within ``radius`` share a tile."""
    masks = _key_masks(distinct_fingerprints.count(), radius, tile_rows)
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    keyed = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*keys)).alias("tile")
    )
    slice_counts = keyed.groupBy("tile").agg(
        F.ceil(F.count("*") / tile_rows).alias("slices")
    )
    hot_keys = materialise_to_storage(slice_counts.where("slices > 1"))
    if not hot_keys.isEmpty():
        with_slice_counts = skew_join(keyed, hot_keys, ["tile"], "left").fillna(
            1, ["slices"]
        )
        salt = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
        replicated = with_slice_counts.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        salted_key = F.xxhash64(
            "tile", F.least(salt, "other"), F.greatest(salt, "other")
        )
        keyed = replicated.select("fingerprint", salted_key.alias("tile"))
    return keyed.repartition(
        shuffle_partitions(distinct_fingerprints.sparkSession), "tile"
    ).sortWithinPartitions("tile")


def _key_masks(n_fingerprints: int, radius: int, tile_rows: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one.

    When split into ``radius + k`` bit ranges, such fingerprints match on at least ``k`` of them. ``k`` is
    increased, up to ``_MAX_KEY_RANGES``, until the average key fills at most a quarter of a tile.
    This affects only performance, not the result.
    """
    n_key_ranges = 1
    while (
        n_key_ranges < _MAX_KEY_RANGES
        and n_fingerprints / 2 ** (64 * n_key_ranges // (radius + n_key_ranges))
        > tile_rows / 4
    ):
        n_key_ranges += 1
    bit_bounds = [
        64 * i // (radius + n_key_ranges) for i in range(radius + n_key_ranges + 1)
    ]
    range_masks = [(1 << high) - (1 << low) for low, high in pairwise(bit_bounds)]
    return (
        np.array(
            [sum(subset) for subset in combinations(range_masks, n_key_ranges)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )
