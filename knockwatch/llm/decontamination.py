"""Find documents that contain benchmark items, either verbatim or paraphrased.

Each corpus passage is projected into a latent space to estimate its cosine similarity to each benchmark
passage. Similar pairs are only candidates. A match is confirmed if most of the item's words appear in order
in the document, or if fewer do and the item's answer is also present.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from knockwatch.llm.arrays import Ragged
from knockwatch.llm.batches import apply_text_udf, materialise_to_storage
from knockwatch.llm.expressions import sanitise_text
from knockwatch.llm.latent import (
    PASSAGE_WORDS,
    STRIDE_WORDS,
    Corpus,
    LatentSpace,
    Passages,
    split_passages,
    fit_latent_space,
    compute_idf,
    build_passage_table,
)
from knockwatch.llm.words import split_lowercase_words

_STAND_IN_ANSWER_WORDS = 3
_ID_BYTES = 8
_PASSAGES_AT_ONCE = 2_048
_MATCH = (
    "struct<lcs_share: double, cosine: double, answer_found: boolean, item_id: long>"
)
_MATCH_TYPE = pa.struct(
    {
        "lcs_share": pa.float64(),
        "cosine": pa.float64(),
        "answer_found": pa.bool_(),
        "item_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchSettings:
    """Leak detection thresholds and index size limits.

    The latent space has ``rank`` dimensions and is fitted on all benchmark and corpus passages. Each task
    multiplies at most ``fit_passages`` corpus passages at a time. The benchmark is indexed in shards
    of about ``shard_bytes``. Each pass over the corpus searches up to ``shards_per_pass`` shards, which
    limits the broadcast size.

    A candidate needs a cosine similarity of at least ``min_cosine``, scaled down for items shorter than a
    passage. It is a leak if the longest common subsequence covers ``copy_share`` of the item's words
    around that passage, or ``paraphrase_share`` when the answer is also present. Items with fewer than
    ``min_item_words`` words are skipped because they would match by chance.
    """

    rank: int = 128
    fit_passages: int = 20_000
    shard_bytes: int = 400_000
    shards_per_pass: int = 8
    min_cosine: float = 0.3
    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    min_item_words: int = 8


class BenchmarkIndex(NamedTuple):
    """Search index for one benchmark shard.

    Multiplying a projected passage by ``queries`` estimates its cosine similarity to each benchmark passage.
    """

    settings: SearchSettings
    space: LatentSpace
    item_ids: list[int | None]
    items: Passages
    answers: Ragged
    queries: np.ndarray
    thresholds: np.ndarray

    def matches(self, passages: Passages) -> list[list[tuple]]:
        """Return the best match per leaked benchmark item for each text."""
        text_indices = passages.firsts.owners()
        item_indices = self.items.firsts.owners()
        best_matches = [{} for _ in passages.words.sizes()]
        for start in range(0, len(text_indices), _PASSAGES_AT_ONCE):
            first_blocks = passages.firsts.values[start : start + _PASSAGES_AT_ONCE]
            cosines = self.space.fold_in(passages.blocks, first_blocks) @ self.queries
            for row, query in zip(
                *np.divmod(
                    np.flatnonzero(cosines >= self.thresholds), len(item_indices)
                )
            ):
                text_idx = text_indices[start + row]
                item_idx = item_indices[query]
                text_offset = (
                    start + row - passages.firsts.bounds[text_idx]
                ) * STRIDE_WORDS
                item_offset = (
                    query - self.items.firsts.bounds[item_idx]
                ) * STRIDE_WORDS
                lcs_share, answer_found = self._compare(
                    _get_row(passages.words, text_idx),
                    text_offset,
                    item_idx,
                    item_offset,
                )
                if lcs_share >= (
                    self.settings.paraphrase_share
                    if answer_found
                    else self.settings.copy_share
                ):
                    match = (
                        lcs_share,
                        min(round(float(cosines[row, query]), 3), 1.0),
                        answer_found,
                        self.item_ids[item_idx],
                    )
                    best_matches[text_idx][item_idx] = max(
                        match, best_matches[text_idx].get(item_idx, match)
                    )
        return [list(matches.values()) for matches in best_matches]

    def _compare(
        self, words: np.ndarray, text_offset: int, item_idx: int, item_offset: int
    ) -> tuple[float, bool]:
        """Return the LCS coverage of the item's words around a passage, and whether its answer appears nearby."""
        item_words = _get_row(self.items.words, item_idx)
        excerpt = _get_passage_with_context(item_words, item_offset, STRIDE_WORDS)
        lcs_share = lcs_length(
            excerpt.tolist(),
            _get_passage_with_context(words, text_offset, PASSAGE_WORDS).tolist(),
        ) / len(excerpt)
        answer = _get_row(self.answers, item_idx)
        answer = answer if len(answer) else item_words[-_STAND_IN_ANSWER_WORDS:]
        context = _get_passage_with_context(
            words, text_offset, len(item_words) + len(answer) + PASSAGE_WORDS
        )
        return lcs_share, answer.tobytes() in context.tobytes()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count (``n_items``) and best match.

    The best match is described by ``item_id``, ``lcs_share``, ``cosine`` and ``answer_found``, which are
    null for a clean document. Matches are ranked by highest ``lcs_share``, with ties broken by ``cosine``,
    ``answer_found`` and ``item_id``. ``benchmark`` must have ``item_id`` and ``text``. If an item has no
    ``answer``, its last words are used as a fallback.

    Matching ignores case and punctuation. A null or empty text is clean, and texts are never
    truncated. Rows are evaluated independently, even if ``doc_id`` is null or duplicated. Benchmark
    items are deduplicated. Extra columns are ignored. An empty benchmark leaves all documents clean,
    and an empty corpus produces an empty result.
    """
    doc_keys, leaks = _search_leaks(docs, benchmark, settings)
    best_matches = leaks.groupBy(
        F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")
    ).agg(F.count("*").alias("n_items"), F.max("match").alias("best"))
    join_condition = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (
        F.col("text_key") == F.col("leak_key")
    )
    return doc_keys.join(best_matches, join_condition, "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *[
            f"best.{name}"
            for name in ("item_id", "lcs_share", "cosine", "answer_found")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all columns unchanged."""
    leaks = materialise_to_storage(
        _search_leaks(docs, benchmark, settings)[1].select("doc_id", "text_key")
    )
    join_condition = docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        F.xxhash64(docs["text"]) == leaks["text_key"]
    )
    return docs.join(leaks, join_condition, "left_anti")


def lcs_length(a: list, b: list) -> int:
    """Return the longest common subsequence length, using one bit per element of ``a`` (Hyyrö, 2004)."""
    position_masks = {}
    for position, value in enumerate(a):
        position_masks[value] = position_masks.get(value, 0) | 1 << position
    full_mask = row = (1 << len(a)) - 1
    for value in b:
        matched = row & position_masks.get(value, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(a) - row.bit_count()


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the keys (``doc_id``, ``text_key``) of all rows, and the distinct leaks with their keys and ``match``."""
    answer = (
        sanitise_text("answer")
        if "answer" in benchmark.columns
        else F.lit("").alias("answer")
    )
    items = materialise_to_storage(
        benchmark.select(
            F.col("item_id").cast("long"), sanitise_text(), answer
        ).distinct()
    )
    total_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + _ID_BYTES)
        ).first()[0]
        or 0
    )
    shard_count = max(math.ceil(total_bytes / settings.shard_bytes), 1)
    # Include the id in the hash to avoid shard skew when many ids share the same text.
    shard = F.pmod(F.xxhash64(*items.columns), F.lit(shard_count))

    idf, passage_count = compute_idf(docs)
    corpus = Corpus(docs, passage_count, 1.0, settings.fit_passages)

    pass_results = []
    for shard_ids in batched(range(shard_count), settings.shards_per_pass):
        indexes = [
            _index(items.where(shard == shard_id), corpus, idf, settings)
            for shard_id in shard_ids
        ]
        matches = _matches(docs.sparkSession, list(filter(None, indexes)))
        pass_results.append(
            materialise_to_storage(
                docs.select(
                    "doc_id",
                    F.xxhash64("text").alias("text_key"),
                    matches.alias("matches"),
                )
            )
        )
    leaks = reduce(DataFrame.union, pass_results).select(
        "doc_id", "text_key", F.explode("matches").alias("match")
    )
    return pass_results[0].drop("matches"), leaks.distinct()


def _matches(spark: SparkSession, indexes: list[BenchmarkIndex]) -> Column:
    """Build a column of each text's matches across all ``indexes``, splitting it into passages only once."""
    if not indexes:
        return F.array().cast(f"array<{_MATCH}>")
    indexes_broadcast = spark.sparkContext.broadcast(indexes)

    def search(texts: pa.Array) -> pa.Array:
        passages = split_passages(texts)
        matches_by_text = zip(
            *[index.matches(passages) for index in indexes_broadcast.value]
        )
        return pa.array(
            [list(chain(*matches)) for matches in matches_by_text],
            pa.list_(_MATCH_TYPE),
        )

    return apply_text_udf(spark, search, f"array<{_MATCH}>")


def _index(
    shard: DataFrame, corpus: Corpus, idf: np.ndarray, settings: SearchSettings
) -> BenchmarkIndex | None:
    """Index one benchmark shard, or return None if no item is long enough to search for."""
    table = shard.toArrow().sort_by("text")
    table = table.filter(
        split_passages(table["text"].combine_chunks()).words.sizes()
        >= settings.min_item_words
    )
    if not len(table):
        return None
    items = split_passages(table["text"].combine_chunks())
    terms = items.terms()

    # The corpus provides term co-occurrence statistics. Cap its total weight at that of the benchmark.
    corpus = corpus._replace(
        weight=min(math.sqrt(len(terms) / max(corpus.passage_count, 1)), corpus.weight)
    )
    shard_passages = materialise_to_storage(
        build_passage_table(shard).withColumn("weight", F.lit(1.0))
    )
    space = fit_latent_space(
        shard_passages, idf, np.unique(terms), settings.rank, corpus
    )

    embeddings = space.fold_in(items.blocks, items.firsts.values)
    # The projection is lossy, so rescale to restore each passage's self-similarity to 1.
    queries = np.ascontiguousarray(
        embeddings.T / np.maximum(np.square(embeddings).sum(axis=1), 1e-6)
    )
    thresholds = (
        settings.min_cosine * np.sqrt(np.count_nonzero(terms, axis=1) / PASSAGE_WORDS)
    ).astype(np.float32)
    answers = split_lowercase_words(
        table["answer"].combine_chunks(), digits=True
    ).hashes()
    return BenchmarkIndex(
        settings,
        space,
        table["item_id"].to_pylist(),
        items,
        answers,
        queries,
        thresholds,
    )


def _get_row(rows: Ragged, index: int) -> np.ndarray:
    return rows.values[rows.bounds[index] : rows.bounds[index + 1]]


def _get_passage_with_context(
    words: np.ndarray, passage_start: int, margin: int
) -> np.ndarray:
    return words[
        max(passage_start - margin, 0) : passage_start + PASSAGE_WORDS + margin
    ]
