"""Latent semantic analysis on Spark, using a randomised SVD of the passage TF-IDF matrix."""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from knockwatch.llm.arrays import (
    Ragged,
    sizes_to_bounds,
    ranges,
    run_bounds,
    window_starts,
)
from knockwatch.llm.batches import Batches, map_batches, split_batches, sum_arrays
from knockwatch.llm.expressions import sanitise_text
from knockwatch.llm.words import split_lowercase_words

STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS
TERM_BITS = 20
_PADDING = 0
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_VECTOR_BATCH_SIZE = 1_024
_FIT_PASSAGES_PER_TASK = 400_000


class Passages(NamedTuple):
    """Texts split into passages with 50% overlap, each made of two consecutive ``blocks`` of hashed terms.

    ``firsts`` holds each passage's first block index, grouped by text. ``words`` holds the full word hashes.
    """

    words: Ragged
    blocks: np.ndarray
    firsts: Ragged

    def terms(self) -> np.ndarray:
        """Return one row of terms per passage. The last passage of each text is zero-padded."""
        return np.hstack(
            [self.blocks[self.firsts.values], self.blocks[self.firsts.values + 1]]
        )


class LatentSpace(NamedTuple):
    """An LSA model: each term's ``idf``, and ``rows`` mapping terms to their IDF-weighted embeddings in ``vectors``."""

    idf: np.ndarray
    rows: np.ndarray
    vectors: np.ndarray

    def fold_in(self, blocks: np.ndarray, passage_starts: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the space. ``passage_starts`` must be ascending."""
        blocks = blocks[passage_starts[0] : passage_starts[-1] + 2]
        passage_starts = passage_starts - passage_starts[0]
        projections, norms = self._unscaled(blocks, passage_starts, self._known(blocks))
        return projections / norms[:, None]

    def add_to_terms(
        self,
        totals: np.ndarray,
        blocks: np.ndarray,
        passage_starts: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each passage's projection, scaled by ``(weight / norm) ** 2``, to its terms' rows in ``totals``."""
        blocks = blocks[passage_starts[0] : passage_starts[-1] + 2]
        passage_starts = passage_starts - passage_starts[0]
        term_indices = self._known(blocks)
        projections, norms = self._unscaled(blocks, passage_starts, term_indices)
        projections *= np.square(weights / norms, dtype=np.float32)[:, None]
        block_totals = np.zeros((len(blocks), projections.shape[1]), np.float32)
        block_totals[passage_starts] = projections
        block_totals[passage_starts + 1] += projections
        totals += _sum_selected_vectors(
            block_totals, _transpose(term_indices, len(totals))
        )

    def _known(self, blocks: np.ndarray) -> Ragged:
        """Return the ``vectors`` row indices of each block's in-vocabulary terms."""
        term_indices = self.rows.take(blocks.ravel())
        return Ragged(term_indices, np.arange(len(blocks) + 1) * STRIDE_WORDS).where(
            term_indices < len(self.vectors) - 1
        )

    def _unscaled(
        self, blocks: np.ndarray, passage_starts: np.ndarray, term_indices: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections and the L2 norms of the passages' unnormalised TF-IDF vectors."""
        block_sums = _sum_selected_vectors(self.vectors, term_indices)
        return block_sums[passage_starts] + block_sums[passage_starts + 1], _norms(
            np.hstack([blocks[passage_starts], blocks[passage_starts + 1]]), self.idf
        )


class Corpus(NamedTuple):
    """All ``passage_count`` passages of ``docs``, as TF-IDF rows scaled to the L2 norm ``weight``.

    ``at_once`` is the number of passages that a task processes per batch.
    """

    docs: DataFrame
    passage_count: int
    weight: float
    at_once: int


def split_passages(texts: pa.Array) -> Passages:
    """Split texts into passages of lowercased alphanumeric words. A text without words yields no passages."""
    words = split_lowercase_words(texts, digits=True).hashes()
    word_counts = words.sizes()
    block_bounds = sizes_to_bounds(
        np.where(word_counts > 0, np.maximum(-(-word_counts // STRIDE_WORDS), 2), 0)
    )
    terms = np.full(block_bounds[-1] * STRIDE_WORDS, _PADDING, np.int32)
    terms[ranges(block_bounds[:-1] * STRIDE_WORDS, word_counts).values] = np.maximum(
        words.values >> (64 - TERM_BITS), 1
    )
    return Passages(
        words, terms.reshape(-1, STRIDE_WORDS), window_starts(block_bounds, 2)
    )


def build_passage_table(docs: DataFrame) -> DataFrame:
    """Return one row of ``terms`` for each passage of each ``text``."""

    def extract_passages(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            terms = split_passages(batch["text"]).terms()
            passage_terms = Ragged(
                terms.ravel(), np.arange(len(terms) + 1) * PASSAGE_WORDS
            )
            yield pa.record_batch({"terms": passage_terms.to_arrow()})

    return map_batches(
        docs.select(sanitise_text()), extract_passages, "terms array<int>"
    )


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF, treating passages as documents, and the total passage count."""

    def accumulate_counts(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for sub_batch in split_batches([batch]):
            terms = split_passages(sub_batch["text"]).terms()
            distinct_terms = _term_counts(terms)[0].values
            np.add.at(counts, distinct_terms[distinct_terms != _PADDING], 1.0)
            counts[_PADDING] += len(terms)

    counts = sum_arrays(
        docs.select(sanitise_text()), accumulate_counts, (1 << TERM_BITS,)
    )
    idf = np.log((counts[_PADDING] + 2) / (counts + 1)).astype(np.float32)
    idf[_PADDING] = 0
    return idf, int(counts[_PADDING])


def fit_latent_space(
    passages_df: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    corpus: Corpus | None = None,
) -> LatentSpace:
    """Fit the top right singular vectors of a TF-IDF matrix by randomised SVD (Halko, Martinsson and Tropp, 2011).

    The matrix rows are the ``terms`` of ``passages_df``, scaled to the L2 norm ``weight``, plus every passage
    in ``corpus``. Its columns are the ``vocabulary``. The matrix stays distributed; each iteration multiplies
    a tall-and-skinny basis by its Gram matrix.
    """
    vocabulary = vocabulary[vocabulary != _PADDING]
    term_to_row = np.full(len(idf), len(vocabulary), np.int32)
    term_to_row[vocabulary] = np.arange(len(vocabulary))

    def build_space(components: np.ndarray) -> LatentSpace:
        vectors = np.vstack(
            [components * idf[vocabulary, None], np.zeros(components.shape[1])]
        )
        return LatentSpace(idf, term_to_row, np.ascontiguousarray(vectors, np.float32))

    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary)))
    )
    for _ in range(_POWER_ITERATIONS + 1):
        basis = np.linalg.qr(product).Q
        product = (
            _term_totals(passages_df, corpus, build_space(basis))
            * idf[vocabulary, None]
        )

    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    # Downweight components shared by many passages, such as stop words, as they are the least discriminative.
    return build_space(
        (basis @ eigenvectors / np.sqrt(np.maximum(eigenvalues, 1)))[:, -rank:]
    )


def _term_totals(
    passages_df: DataFrame, corpus: Corpus | None, space: LatentSpace
) -> np.ndarray:
    """Aggregate :meth:`LatentSpace.add_to_terms` over every passage in ``passages_df`` and ``corpus``."""
    sc = passages_df.sparkSession.sparkContext
    broadcast_space = sc.broadcast(space)
    shape = space.vectors[:-1].shape

    def accumulate_passages(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        blocks = batch["terms"].flatten().to_numpy().reshape(-1, STRIDE_WORDS)
        if len(blocks):
            broadcast_space.value.add_to_terms(
                totals, blocks, np.arange(0, len(blocks), 2), batch["weight"].to_numpy()
            )

    def accumulate_texts(
        weight: float, batch_size: int, batch: pa.RecordBatch, totals: np.ndarray
    ) -> None:
        for sub_batch in split_batches([batch]):
            passages = split_passages(sub_batch["text"])
            for offset in range(0, len(passages.firsts.values), batch_size):
                passage_starts = passages.firsts.values[offset : offset + batch_size]
                broadcast_space.value.add_to_terms(
                    totals,
                    passages.blocks,
                    passage_starts,
                    np.full(len(passage_starts), weight),
                )

    totals = sum_arrays(passages_df, accumulate_passages, shape)
    if corpus:
        # Coalesce small partitions, because every task sends a full array of totals.
        n_partitions = max(
            corpus.passage_count // _FIT_PASSAGES_PER_TASK, sc.defaultParallelism
        )
        texts_df = corpus.docs.select(sanitise_text()).coalesce(n_partitions)
        totals += sum_arrays(
            texts_df, partial(accumulate_texts, corpus.weight, corpus.at_once), shape
        )
    broadcast_space.destroy()
    return totals


def _sum_selected_vectors(vectors: np.ndarray, indices: Ragged) -> np.ndarray:
    """Sum the ``vectors`` selected by each row of ``indices``. Rows of equal length are batched together."""
    sizes = indices.sizes()
    sums = np.zeros((len(sizes), vectors.shape[1]), vectors.dtype)
    order = np.argsort(sizes)
    for start, end in pairwise(run_bounds(sizes[order]).tolist()):
        offsets = np.arange(sizes[order[start]])[:, None]
        batch_size = _VECTOR_BATCH_SIZE // (len(offsets) + 1) + 1
        for batch_start in range(start, end, batch_size):
            batch_rows = order[batch_start : min(batch_start + batch_size, end)]
            sums[batch_rows] = vectors.take(
                indices.values[indices.bounds[batch_rows] + offsets], axis=0
            ).sum(axis=0)
    return sums


def _transpose(indices: Ragged, n_values: int) -> Ragged:
    """Build an inverted index from each value below ``n_values`` to its rows in ``indices``, keeping duplicates."""
    packed_pairs = np.sort(indices.values.astype(np.int64) << 32 | indices.owners())
    return Ragged(
        packed_pairs & 0xFFFFFFFF,
        sizes_to_bounds(np.bincount(indices.values, minlength=n_values)),
    )


def _term_counts(terms: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each passage's distinct terms and their term frequencies."""
    sorted_terms = np.sort(terms, axis=1)
    is_run_start = np.ones(sorted_terms.shape, bool)
    is_run_start[:, 1:] = sorted_terms[:, 1:] != sorted_terms[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    return Ragged(
        sorted_terms.ravel()[run_starts], sizes_to_bounds(is_run_start.sum(axis=1))
    ), np.diff(run_starts, append=sorted_terms.size)


def _norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    distinct_terms, counts = _term_counts(terms)
    return np.sqrt(
        Ragged(
            np.square(idf.take(distinct_terms.values) * counts.astype(np.float32)),
            distinct_terms.bounds,
        ).sums()
    )
