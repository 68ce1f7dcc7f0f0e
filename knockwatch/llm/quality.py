"""Reject documents that fail either of two fixed rules, or are statistical outliers for their language and source.

Everything here is a Spark SQL expression; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.batches import materialise_to_storage
from knockwatch.llm.expressions import let, sanitise_text
from knockwatch.llm.robust import SUPPORT, chi_square_quantile, fit_mcd, with_distance
from knockwatch.operators.joins import skew_join, broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
MIN_GROUP_DOCS = 50
INLIER_QUANTILE = 0.99999
_STEADY_WORDS = 50

# The feature vector. Proportions are square-root transformed to stabilise their variance. Each divisor is
# the spread that is tolerated even in a group with zero variance.
_FEATURE_EXPRESSIONS = (
    "ln(word_chars / n_words) / 0.05",
    "sqrt(n_symbols / word_chars) / 0.04",
    "sqrt(n_capitals / word_chars) / 0.05",
    "sqrt(n_non_letters / word_chars) / 0.05",
    "sqrt(n_dup_lines / n_lines) / 0.2",
    "ln(n_distinct_words) / ln(n_words) / 0.03",
)


def compute_text_statistics(docs: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Return ``passthrough_cols`` plus word, line and character counts for ``text``, split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by a repeated word window, including its first occurrence.
    """
    text, normalised_text, words, lines = map(
        F.col, ("text", "spaced", "words", "lines")
    )

    def count_characters(character_class: str) -> Column:
        return F.length(normalised_text) - F.length(
            F.regexp_replace(normalised_text, f"{character_class}+", "")
        )

    df = docs.select(*passthrough_cols, sanitise_text()).withColumn(
        "spaced", F.regexp_replace(text, r"[\x09-\x0D]", " ")
    )
    df = df.withColumns(
        {
            "words": F.transform(
                F.array_remove(F.split(normalised_text, " "), ""),
                lambda word: F.xxhash64(word),
            ),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.replace(normalised_text, F.lit(" "))),
        "n_symbols": count_characters("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": count_characters(r"\p{Lu}"),
        "n_non_letters": count_characters(r"[^\p{L} \p{M}]"),
    }
    return df.select(
        *passthrough_cols,
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def evaluate_quality(
    docs: DataFrame,
    support: float = SUPPORT,
    inlier_quantile: float = INLIER_QUANTILE,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return ``doc_id``, the :func:`compute_text_statistics` columns, ``base_failed``, ``distance`` and ``kept`` per row.

    The base rules reject texts with too few words or too many repeated words. The rest get a robust
    distance from the minimum covariance determinant (MCD) estimate for their ``lang`` and ``source``, and
    are rejected if it exceeds the ``inlier_quantile`` for normally distributed data. Short texts
    have noisy statistics, so their distance is discounted. Feature vectors are deduplicated before fitting.
    A group with fewer than ``min_group_docs`` falls back to its language's estimate, then to the global one.
    If the whole table is too small, ``distance`` is null and only the base rules apply.

    Null texts have no words, and long texts are not truncated. A null ``lang`` or ``source`` forms
    its own group. Every row is evaluated, even if ``doc_id`` is null or duplicated.
    Other columns are ignored, and empty input gives an empty result.
    """
    stats_df = compute_text_statistics(docs, ["doc_id", "lang", "source"])
    fails_base_rules = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    # Group keys in fallback order, from most specific to global.
    group_keys = [
        F.xxhash64(F.to_json(F.array(F.lit(""), *cols)))
        for cols in (["lang", "source"], ["lang"], [])
    ]
    df = materialise_to_storage(
        stats_df.withColumn("groups", F.array(*group_keys))
    ).withColumn("base_failed", fails_base_rules)
    df = df.withColumn(
        "point",
        F.when(~F.col("base_failed"), F.array(*map(F.expr, _FEATURE_EXPRESSIONS))),
    )

    features_df = df.where(~F.col("base_failed")).select(
        F.explode("groups").alias("group"), "point"
    )
    estimates_df = fit_mcd(
        materialise_to_storage(features_df.distinct()),
        len(_FEATURE_EXPRESSIONS),
        min_group_docs,
        support,
    )
    estimates_df = broadcast_if_small(
        estimates_df.select("group", F.struct("centre", "factor").alias("offered"))
    )

    df = df.withColumn("estimate", F.lit(None))
    for level in range(len(group_keys)):
        df = skew_join(
            df.withColumn("group", F.get("groups", level)),
            estimates_df,
            ["group"],
            "left",
        )
        df = df.withColumn("estimate", F.coalesce("estimate", "offered")).drop(
            "offered"
        )
    df = with_distance(df.select("*", "estimate.*"), len(_FEATURE_EXPRESSIONS))

    distance = F.sqrt(
        F.col("squared_distance")
        * F.least(F.col("n_words") / _STEADY_WORDS, F.lit(1.0))
    )
    is_outlier = F.coalesce(
        distance
        > chi_square_quantile(inlier_quantile, len(_FEATURE_EXPRESSIONS)) ** 0.5,
        F.lit(False),
    )
    return df.select(
        *stats_df.drop("lang", "source").columns,
        "base_failed",
        distance.alias("distance"),
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
    )


def _count_repeated_words(word_hashes: Column) -> Column:
    """Count the words covered by any sliding window that occurs more than once in the text."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(
            *[word_hashes[start + offset] for offset in range(REPEAT_WINDOW_WORDS)]
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.key == F.get(sorted_windows, i - 1).key) | (
                window.key == F.get(sorted_windows, i + 1).key
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).getField("start"))

    def count_repeats(window_hashes: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                window_hashes,
                lambda key, start: F.struct(key.alias("key"), start.alias("start")),
            )
        )
        return F.when(
            F.size(F.array_distinct(window_hashes)) < F.size(window_hashes),
            let(let(sorted_windows, find_repeated_starts), count_covered_words),
        )

    window_hashes = F.transform(
        F.sequence(F.lit(0), F.size(word_hashes) - REPEAT_WINDOW_WORDS), hash_window
    )
    return F.coalesce(
        F.when(
            F.size(word_hashes) > REPEAT_WINDOW_WORDS, let(window_hashes, count_repeats)
        ),
        F.lit(0),
    )
