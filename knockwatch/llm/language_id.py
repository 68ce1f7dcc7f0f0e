"""Language identification by word frequencies, backing off to character n-grams for unseen words.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word gets the
mean score of its longest known character n-grams (Jauhiainen, Lindén and Jauhiainen, 2016).
Every distinct word is scored once, and the vocabulary stays in Spark tables without being pruned.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import Ragged, window_starts
from knockwatch.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    split_batches,
    materialise_to_storage,
)
from knockwatch.llm.expressions import sanitise_text
from knockwatch.llm.features import (
    BROADCAST_CELLS,
    FeatureWeights,
    split_by_label,
    count_keys,
    select_labelled_texts,
    sum_feature_weights,
)
from knockwatch.llm.words import split_lowercase_words, hash_spans, text_bytes

UNDETERMINED = "und"
LONGEST_NGRAM = 4
MAX_LANGUAGES = 1_000
# Pseudo-count for features unseen in a language, normalised by the largest language's total count.
_SMOOTHING_COUNT = 0.1
_COUNTED_BYTES = 16 << 20


class LanguageProfiles(NamedTuple):
    """Log10 frequencies of words and of n-grams by length, stored as ``weights`` in ``languages`` order."""

    languages: list[str]
    words: DataFrame | None
    ngrams: dict[int, DataFrame]


def train_language_profiles(
    training_df: DataFrame, max_ngram_length: int = LONGEST_NGRAM
) -> LanguageProfiles:
    """Train profiles on every ``text`` with a non-null ``lang``.

    N-grams are counted once per distinct word, since unseen words resemble rare ones.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    training_df = training_df.where(F.col("lang").isNotNull())
    doc_counts = (
        training_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = [row["lang"] for row in doc_counts.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageProfiles([], None, {})

    label = F.array_position(F.lit(languages), F.col("lang")) - 1
    counts = [
        F.sum(F.when(F.col("label") == i, F.col("count")).otherwise(0))
        for i in range(len(languages))
    ]
    counts_by_language = F.array(*counts).alias("counts")
    words = materialise_to_storage(
        _count_words(training_df, label).groupBy("text").agg(counts_by_language)
    )

    vocabulary = words.select(
        "text", F.posexplode("counts").alias("label", "count")
    ).where("count > 0")
    lengths = range(1, max_ngram_length + 1)
    ngrams = count_keys(
        vocabulary, partial(_all_ngrams, lengths=lengths), F.col("label")
    )
    ngrams = materialise_to_storage(
        ngrams.groupBy("key").agg(counts_by_language).hint("rebalance")
    )
    ngrams_by_length = {
        n: _log_frequencies(
            ngrams.where(F.pmod("key", F.lit(256)) == n), len(languages)
        )
        for n in lengths
    }
    return LanguageProfiles(
        languages, _log_frequencies(words, len(languages)), ngrams_by_length
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, broadcast_cells: int = BROADCAST_CELLS
) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and a confidence ``score`` in [0, 1] for each row.

    The prediction uses the full ``text`` and no other column. Null texts and texts without letters get
    ``und`` with score 0, as do all texts if the profiles are empty. Ties are broken by highest training
    document count, then by language name. Rows are scored independently, even if ``doc_id`` is null
    or duplicated. Empty input gives an empty result.
    """
    if not profiles.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    lookup = FeatureWeights(
        _word_keys,
        _score_words(docs, profiles, broadcast_cells),
        len(profiles.languages),
    )
    texts_df = docs.select(
        "doc_id", "text", sanitise_text().rlike(r"\p{L}").alias("has_letter")
    )
    totals = sum_feature_weights(
        texts_df, ["doc_id", "has_letter"], {"words": lookup}, broadcast_cells
    )

    scores = F.col("words.sums")
    has_letter = F.col("has_letter")
    best_language = F.get(
        F.lit(profiles.languages),
        F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )
    # Words are not independent, so use the square root of the word count as the softmax temperature.
    temperature = F.sqrt(F.greatest("words.n_keys", F.lit(1)))
    normaliser = F.aggregate(
        scores,
        F.lit(0.0),
        lambda acc, score: acc + F.pow(10, (score - F.array_max(scores)) / temperature),
    )
    return totals.select(
        "doc_id",
        F.when(has_letter, best_language).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(has_letter, 1 / normaliser).otherwise(0.0).alias("score"),
    )


def _score_words(
    docs: DataFrame, profiles: LanguageProfiles, broadcast_cells: int
) -> DataFrame:
    """Compute weights for each distinct word in ``docs``, omitting words with no known characters."""
    words_df = _count_words(docs).groupBy("text").agg(F.sum("count").alias("uses"))
    words_df = words_df.join(profiles.words.select("text", "weights"), "text", "left")
    key = apply_text_udf(docs.sparkSession, _hash_words, "long")
    unseen_text = F.when(F.isnull("weights"), F.col("text"))
    words_df = materialise_to_storage(
        words_df.select(key.alias("key"), "uses", "weights", unseen_text.alias("text"))
    )

    scored_dfs = [words_df.where("text IS NULL").drop("text")]
    unseen_df = words_df.where("text IS NOT NULL")
    for length in sorted(profiles.ngrams, reverse=True):
        if unseen_df.isEmpty():
            break
        lookup = FeatureWeights(
            partial(_ngrams, length=length),
            profiles.ngrams[length],
            len(profiles.languages),
        )
        totals = sum_feature_weights(
            unseen_df, ["key", "uses", "text"], {"grams": lookup}, broadcast_cells
        )
        mean_weights = F.transform(
            "grams.sums", lambda total: total / F.col("grams.n_found")
        )
        scored_dfs.append(
            totals.where("grams.n_found > 0").select(
                "key", "uses", mean_weights.alias("weights")
            )
        )
        unseen_df = totals.where("grams.n_found = 0")
    return reduce(DataFrame.union, scored_dfs)


def _log_frequencies(counts_df: DataFrame, n_languages: int) -> DataFrame:
    """Replace the ``counts`` column with its sum, ``uses``, and smoothed log10 frequencies, ``weights``."""
    count_cols = [F.get("counts", i) for i in range(n_languages)]
    totals = [total or 1 for total in counts_df.agg(*map(F.sum, count_cols)).first()]
    unseen_weight = F.lit(math.log10(_SMOOTHING_COUNT / max(totals)))
    weights = [
        F.when(count > 0, F.log10(count / total)).otherwise(unseen_weight)
        for count, total in zip(count_cols, totals)
    ]
    total_count = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    return counts_df.withColumns(
        {"uses": total_count, "weights": F.array(*weights)}
    ).drop("counts")


def _count_words(docs: DataFrame, label: Column | None = None) -> DataFrame:
    """Return partial word counts per label, with the word in the ``text`` column."""

    def count_partition(batches: Batches) -> Batches:
        for label_id, batch in split_by_label(batches):
            for chunk in split_batches([batch], _COUNTED_BYTES):
                words = pa.chunked_array(
                    [
                        split_lowercase_words(sub_batch["text"]).strings()
                        for sub_batch in split_batches([chunk])
                    ]
                )
                distinct_words, counts = words.value_counts().flatten()
                yield pa.record_batch(
                    {
                        "label": np.full(len(distinct_words), label_id, np.int32),
                        "text": distinct_words,
                        "count": counts,
                    }
                )

    return map_batches(
        select_labelled_texts(docs, label),
        count_partition,
        "label int, text string, count long",
    )


def _word_keys(texts: pa.Array) -> Ragged:
    return split_lowercase_words(texts).hashes()


def _hash_words(words: pa.Array) -> pa.Array:
    data, bounds = text_bytes(words)
    return pa.array(hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64))


def _ngrams(words: pa.Array, length: int) -> Ragged:
    """Hash each word's character n-grams, padding with spaces for n > 1. A key's lowest byte stores n."""
    padding = b" " if length > 1 else b""
    data, bounds = text_bytes(words, padding, padding)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    starts = window_starts(np.searchsorted(char_offsets, bounds), length)
    hashes = hash_spans(
        data, char_offsets[starts.values], char_offsets[starts.values + length]
    )
    return Ragged(hashes << 8 | length, starts.bounds)


def _all_ngrams(words: pa.Array, lengths: range) -> Ragged:
    keys = np.concatenate([_ngrams(words, length).values for length in lengths])
    return Ragged(keys, np.array([0, len(keys)]))
