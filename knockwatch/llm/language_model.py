"""Score texts with byte-level prediction by partial matching (PPM) and a word-frequency baseline.

The model is pretrained and then frozen. Each byte is coded in the longest context in which it was seen
during training. Each longer context costs an escape, estimated by method C, and excludes its own symbols from
the shorter ones. The context trie stays in Spark tables and is never pruned.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knockwatch.llm.arrays import Ragged
from knockwatch.llm.batches import materialise_to_storage
from knockwatch.llm.features import (
    BROADCAST_CELLS,
    FeatureWeights,
    count_keys,
    sum_feature_weights,
)
from knockwatch.llm.words import split_on_whitespace, text_bytes
from knockwatch.operators.joins import skew_join

ORDER = 4
MAX_ORDER = 6
# These bytes never occur in UTF-8, so they are safe as start-of-text and end-of-text markers.
START, END = b"\xfe", b"\xff"
_SYMBOLS = 256
_END_TOKEN = 0
_NODE_KEYS = ["depth", "context"]


class ByteTrie(NamedTuple):
    """A PPM context trie stored as DataFrames.

    A node packs the ``depth`` bytes before a symbol into the integer ``context``; its parent drops the oldest byte.
    ``symbols`` holds the ``log_p`` of each ``symbol`` seen at a node. ``escapes`` holds each node's
    ``log_escape``: its log escape probability plus the gain from excluding its symbols in the parent.
    """

    order: int
    symbols: DataFrame
    escapes: DataFrame


class WordCounts(NamedTuple):
    """The ``count`` per 64-bit token ``key``, along with the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int


def train_trie(training_df: DataFrame, order: int = ORDER) -> ByteTrie:
    """Train a PPM trie on ``text`` with contexts of up to ``order`` bytes. Rows are not deduplicated."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
    ngrams = _sum_partial_counts(
        count_keys(training_df, partial(_byte_grams, order=order))
    )
    counts = (
        _explode_contexts(ngrams, order)
        .groupBy(*_NODE_KEYS, "symbol")
        .agg(F.sum("count").alias("count"))
    )
    # Method C adds one escape count per distinct symbol. Each window partition has at most 256 rows.
    counts = materialise_to_storage(
        counts.withColumn(
            "mass", F.sum(F.col("count") + 1).over(Window.partitionBy(*_NODE_KEYS))
        )
    )

    child = counts.alias("child")
    parent = counts.alias("parent")
    parent_depth = F.col("child.depth") - 1
    join_condition = [
        F.col("parent.depth") == parent_depth,
        F.col("parent.context")
        == _last_bytes(F.col("child.context"), F.greatest(parent_depth, F.lit(0))),
        F.col("parent.symbol") == F.col("child.symbol"),
    ]
    # The root backs off to a uniform distribution in which every symbol has a count of 1.
    parent_mass = F.coalesce(F.max("parent.mass"), F.lit(_SYMBOLS))
    excluded_mass = F.sum(F.coalesce("parent.count", F.lit(1)))
    log_escape = F.log10(F.count("*") / F.max("child.mass")) + F.log10(
        parent_mass / (parent_mass - excluded_mass)
    )
    nodes = child.join(parent, join_condition, "left").groupBy(
        "child.depth", "child.context"
    )
    symbols = counts.select(
        *_NODE_KEYS, "symbol", F.log10(F.col("count") / F.col("mass")).alias("log_p")
    )
    return ByteTrie(
        order,
        symbols,
        materialise_to_storage(nodes.agg(log_escape.alias("log_escape"))),
    )


def count_words(training_df: DataFrame) -> WordCounts:
    """Count the tokens in every ``text``: its ASCII-lowercased words plus one end-of-text token."""
    counts = materialise_to_storage(
        _sum_partial_counts(count_keys(training_df, _tokens))
    )
    n_tokens, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
    return WordCounts(counts, n_tokens or 0, n_distinct)


def score_texts(
    docs: DataFrame,
    trie: ByteTrie,
    words: WordCounts,
    broadcast_cells: int = BROADCAST_CELLS,
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``bits_per_byte`` and the baseline metrics for each row.

    ``score`` is the log10 probability of the text, including its end marker. The baseline is
    ``base_score``, the log10 probability of its ``n_tokens`` tokens under add-one smoothing;
    ``n_known`` of them occur among the ``train_tokens``.

    Null texts are treated as empty, and long texts are not truncated. Rows are scored independently,
    even if ``doc_id`` is null or duplicated. Other columns are ignored. Empty input gives an
    empty result, and a model trained on empty input assigns eight bits to every byte.
    """
    extract_ngrams = partial(_byte_grams, order=trie.order)
    log_probs = _compute_log_probabilities(
        _sum_partial_counts(count_keys(docs, extract_ngrams)), trie
    )
    log_counts = _weight_table(words.counts, F.log10(F.col("count") + 1))
    lookups = {
        "bytes": FeatureWeights(extract_ngrams, log_probs),
        "tokens": FeatureWeights(_tokens, log_counts),
    }
    totals = sum_feature_weights(docs, ["doc_id"], lookups, broadcast_cells)

    n_tokens = F.col("tokens.n_keys")
    score = F.get("bytes.sums", 0)
    return totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        F.col("tokens.n_found").alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (
            F.get("tokens.sums", 0)
            - n_tokens * math.log10(words.tokens + words.distinct + 1)
        ).alias("base_score"),
        score.alias("score"),
        (-score / math.log10(2) / F.col("bytes.n_keys")).alias("bits_per_byte"),
    )


def _compute_log_probabilities(ngrams: DataFrame, trie: ByteTrie) -> DataFrame:
    """Compute the last byte's log10 probability once per distinct n-gram, since it depends only on the n-gram."""
    full_context_df = _with_context_at_depth(ngrams, F.lit(trie.order))
    joined_df = materialise_to_storage(
        full_context_df.join(trie.symbols, [*_NODE_KEYS, "symbol"], "left").select(
            "key", "count", "log_p"
        )
    )

    unmatched_df = _explode_contexts(
        joined_df.where("log_p IS NULL").drop("log_p"), trie.order
    )
    backoff_df = skew_join(
        skew_join(unmatched_df, trie.symbols, [*_NODE_KEYS, "symbol"], "left"),
        trie.escapes,
        _NODE_KEYS,
        "left",
    )
    is_matched = F.col("log_p").isNotNull()
    escape_log_p = F.coalesce(
        F.sum(F.when(~is_matched, F.col("log_escape"))), F.lit(0.0)
    )
    symbol_log_p = F.coalesce(
        F.max_by("log_p", F.when(is_matched, F.col("depth"))),
        F.lit(-math.log10(_SYMBOLS)),
    )
    escaped_df = backoff_df.groupBy("key", "count").agg(
        (escape_log_p + symbol_log_p).alias("log_p")
    )
    return _weight_table(
        joined_df.where(is_matched).union(materialise_to_storage(escaped_df)),
        F.col("log_p"),
    )


def _weight_table(counts: DataFrame, weight: Column) -> DataFrame:
    return counts.select(
        "key", F.col("count").alias("uses"), F.array(weight).alias("weights")
    )


def _sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context depth, from 0 to ``order``."""
    return _with_context_at_depth(ngrams, F.explode(F.sequence(F.lit(0), F.lit(order))))


def _with_context_at_depth(ngrams: DataFrame, depth: Column) -> DataFrame:
    context = _last_bytes(F.shiftright("key", 8), F.col("depth"))
    return ngrams.withColumn("depth", depth).withColumns(
        {"context": context, "symbol": F.col("key") % _SYMBOLS}
    )


def _last_bytes(value: Column, n_bytes: Column) -> Column:
    return value % F.call_function("shiftleft", F.lit(1).cast("long"), n_bytes * 8)


def _byte_grams(texts: pa.Array, order: int) -> Ragged:
    """Pack each byte or end marker and its ``order`` preceding bytes into a big-endian integer."""
    data, bounds = text_bytes(texts, before=START * order, after=END)
    ngrams = np.ndarray(bounds[-1], ">u8", data, strides=(1,)).astype(np.uint64)
    ngrams >>= 8 * (7 - order)
    is_within_text = np.ones(len(ngrams), bool)
    is_within_text[bounds[1:, None] - np.arange(1, order + 1)] = False
    return Ragged(ngrams[is_within_text], bounds - order * np.arange(len(bounds)))


def _tokens(texts: pa.Array) -> Ragged:
    hashes, bounds = split_on_whitespace(pc.ascii_lower(texts)).hashes()
    return Ragged(
        np.insert(hashes, bounds[1:], _END_TOKEN), bounds + np.arange(len(bounds))
    )
