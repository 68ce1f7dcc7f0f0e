"""Toxicity classification by weak supervision (Ratner et al., 2016).

Lexicons and patterns act as labelling functions (voters) on every document. A generative label model
estimates their accuracies and correlations from the votes, and assigns each document a posterior label.
A linear classifier is then trained on those posteriors, so it also learns terms that no voter covers.
Manual labels are optional: they supply additional lexicons and anchor the label model.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.llm.arrays import Ragged, sizes_to_bounds
from knockwatch.llm.batches import apply_text_udf, materialise_to_storage, sum_arrays
from knockwatch.llm.expressions import hash_sample_condition, sanitise_text
from knockwatch.llm.features import count_keys
from knockwatch.llm.label_model import UNKNOWN, LabelModel, fit_label_model
from knockwatch.llm.voters import (
    TermCounter,
    Voters,
    built_in_voters,
    greedy_cover_lexicons,
    terms_of,
)
from knockwatch.operators.joins import MAX_BROADCAST_HASHES, skew_join

THRESHOLD = 0.3
MAX_TERMS = 4_000
# Distinct feature rows with at most this many terms and votes in total are collected once, saving a job per step.
HELD_CELLS = 5_000_000
_MINED_LEXICONS = 6
_LEAST_TOXIC_DOCS = 3
_LEAST_PRECISION = 0.6
_RIDGE = 0.3
_DESCENT_STEPS = 300


class ToxicityModel(NamedTuple):
    """A logistic model over the terms and votes from ``counter``, and the label model that supplied its targets."""

    counter: TermCounter
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, columns = _sparse_features(self.counter, *self.counter.read(texts))
        return pa.array(
            _sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))
        )


class _SparseExamples(NamedTuple):
    """A binary feature matrix in coordinate (COO) format, with a target and a text count for each row."""

    rows: np.ndarray
    columns: np.ndarray
    targets: np.ndarray
    counts: np.ndarray

    def per_column(self, values: np.ndarray, width: int) -> np.ndarray:
        """Sum the per-row ``values`` over each column's non-zero rows, weighted by text count."""
        return np.bincount(self.columns, (values * self.counts)[self.rows], width)


# Applies a function to each batch of examples and sums the resulting vectors of the given length.
_SumOverExamples = Callable[[Callable[[_SparseExamples], np.ndarray], int], np.ndarray]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    max_labelled: int | None = None,
    max_unlabelled: int | None = None,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on the ``text`` of ``docs`` and on ``labels`` (``doc_id``, ``toxic``), which may be empty.

    The label model is fitted to the votes on all documents. The lexicons and classifier are fitted to all
    labels and all distinct texts, and select from the ``max_terms`` most predictive terms. For a quick trial,
    ``max_labelled`` and ``max_unlabelled`` sample that many rows by hash instead. Labels containing a null
    are ignored, and conflicting labels for a document resolve to toxic. A model trained on an empty table
    classifies nothing as toxic.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    if max_labelled is not None:
        doc_labels = doc_labels.where(
            hash_sample_condition("doc_id", max_labelled, doc_labels.count())
        )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    doc_labels = materialise_to_storage(
        doc_labels
        if max_labelled is None
        else doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    )
    examples = _deduplicate_texts(docs, doc_labels)
    is_labelled = F.col("toxic") != UNKNOWN
    if max_unlabelled is not None:
        examples = examples.where(
            is_labelled | hash_sample_condition("text", max_unlabelled, docs.count())
        )

    counts = (
        count_keys(examples, terms_of, F.col("toxic"))
        .groupBy("key", "label")
        .agg(F.sum("count").alias("total"))
    )
    counts = materialise_to_storage(counts).withColumn(
        "toxic", F.when(F.col("label") == 1, F.col("total")).otherwise(0)
    )
    candidates = _select_toxic_terms(counts.where(F.col("label") != UNKNOWN), max_terms)
    mined_lexicons = _mine_lexicons(examples.where(is_labelled), candidates)
    voters = voters or built_in_voters()
    vote_counter = TermCounter(
        voters._replace(lexicons=voters.lexicons | mined_lexicons)
    )
    votes = apply_text_udf(
        docs.sparkSession, lambda texts: pa.array(vote_counter.read(texts)[0]), "long"
    )
    # There is one row per combination of votes, regardless of the number of documents.
    vote_counts = (
        _summarize_with_labels(docs, votes.alias("votes"), doc_labels)
        .groupBy("votes", "toxic")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    vote_matrix = _vote_matrix(vote_counter, vote_counts["votes"].to_numpy())
    label_model = fit_label_model(
        vote_matrix, vote_counts["count"].to_numpy(), vote_counts["toxic"].to_numpy()
    )

    def infer_labels(votes: np.ndarray) -> np.ndarray:
        unique_votes, inverse = np.unique(votes, return_inverse=True)
        return label_model.posterior(_vote_matrix(vote_counter, unique_votes))[inverse]

    def extract_likely_toxic_terms(texts: pa.Array) -> Ragged:
        return terms_of(
            pc.if_else(infer_labels(vote_counter.read(texts)[0]) >= 0.5, texts, "")
        )

    likely_toxic_counts = count_keys(
        examples.where(~is_labelled), extract_likely_toxic_terms
    ).withColumnRenamed("count", "toxic")
    counts = counts.unionByName(likely_toxic_counts, allowMissingColumns=True)
    counter = TermCounter(vote_counter.voters, _select_toxic_terms(counts, max_terms))
    width = len(counter.terms) + len(counter.voters.names())
    return ToxicityModel(
        counter,
        *_fit_logistic(
            _build_example_aggregator(examples, counter, infer_labels), width
        ),
        label_model,
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    The score depends only on the full ``text``, so duplicate rows score the same and other columns may
    be null. A null or empty text gets the lowest possible score. An empty table gives an empty result.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`with_toxicity` scores below ``threshold``, leaving all columns unchanged."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(docs.sparkSession, model.scores, "double")


def _summarize_with_labels(
    docs: DataFrame, summary: Column, doc_labels: DataFrame
) -> DataFrame:
    """Select a ``summary`` of each document's text and join its label as ``toxic``. Text is dropped before the join."""
    return (
        docs.select("doc_id", summary)
        .join(doc_labels, "doc_id", "left")
        .fillna(UNKNOWN, ["toxic"])
    )


def _deduplicate_texts(docs: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, keeping the highest label as ``toxic``. Only duplicates are grouped by full text."""
    text_key = F.xxhash64(sanitise_text()).alias("text_key")
    metadata = (
        _summarize_with_labels(docs, text_key, doc_labels)
        .groupBy("text_key")
        .agg(F.max("toxic").alias("toxic"), (F.count("*") > 1).alias("repeated"))
    )
    metadata = materialise_to_storage(
        metadata.where(F.col("repeated") | (F.col("toxic") != UNKNOWN))
    )
    metadata = (
        F.broadcast(metadata) if metadata.count() <= MAX_BROADCAST_HASHES else metadata
    )
    texts = skew_join(
        docs.select(text_key, sanitise_text()), metadata, ["text_key"], "left"
    )
    texts = texts.fillna({"toxic": UNKNOWN, "repeated": False})
    unique, duplicates = (
        texts.where(condition).select("text", "toxic")
        for condition in (~F.col("repeated"), F.col("repeated"))
    )
    return unique.union(materialise_to_storage(duplicates.distinct()))


def _mine_lexicons(
    labelled: DataFrame, candidates: np.ndarray
) -> dict[str, np.ndarray]:
    counter = TermCounter(Voters({}, {}), candidates)
    aggregate = _build_example_aggregator(labelled, counter)
    width = len(counter.terms)

    def count_uncovered(selected: list[int], batch: _SparseExamples) -> np.ndarray:
        is_uncovered = batch.targets > 0
        is_uncovered[batch.rows[np.isin(batch.columns, selected)]] = False
        return batch.per_column(is_uncovered, width)

    clean_counts = aggregate(
        lambda batch: batch.per_column(batch.targets == 0, width), width
    )
    covers = greedy_cover_lexicons(
        lambda selected: aggregate(partial(count_uncovered, selected), width),
        clean_counts,
        _MINED_LEXICONS,
    )
    return {
        f"mined_{number}": counter.terms[cover]
        for number, cover in enumerate(covers, 1)
        if len(cover)
    }


def _select_toxic_terms(counts: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms that occur mostly in toxic texts, ranked by toxic count times precision.

    ``counts`` holds partial document counts, which are summed per term.
    """
    toxic_count = F.sum("toxic")
    total_count = F.sum("total")
    terms = counts.groupBy("key").agg(
        toxic_count.alias("toxic"), (toxic_count / total_count).alias("precision")
    )
    terms = terms.where(
        (F.col("toxic") >= _LEAST_TOXIC_DOCS) & (F.col("precision") >= _LEAST_PRECISION)
    )
    top_terms = terms.orderBy(F.desc(F.col("toxic") * F.col("precision")), "key").limit(
        max_terms
    )
    return np.array([row["key"] for row in top_terms.collect()], np.int64).view(
        np.uint64
    )


def _build_example_aggregator(
    examples: DataFrame,
    counter: TermCounter,
    infer_labels: Callable[[np.ndarray], np.ndarray] = np.zeros_like,
) -> _SumOverExamples:
    """Build a function that sums over the features ``counter`` extracts from all ``examples``.

    ``infer_labels`` fills in missing labels from the votes. Texts with identical features and labels share
    a row. The sums are the same whether they are computed in Spark or on rows collected to the driver.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        votes, terms = counter.read(texts)
        return pa.record_batch(
            {"votes": votes, "terms": terms.to_arrow()}
        ).to_struct_array()

    def to_sparse_examples(rows: pa.Table | pa.RecordBatch) -> _SparseExamples:
        toxic, votes, counts = (
            rows[name].to_numpy() for name in ("toxic", "votes", "count")
        )
        bounds = sizes_to_bounds(pc.list_value_length(rows["terms"]).to_numpy())
        terms = Ragged(pc.list_flatten(rows["terms"]).to_numpy(), bounds)
        return _SparseExamples(
            *_sparse_features(counter, votes, terms),
            np.where(toxic == UNKNOWN, infer_labels(votes), toxic),
            counts,
        )

    features = apply_text_udf(
        examples.sparkSession, extract_features, "votes long, terms array<long>"
    ).alias("reading")
    group_columns = (
        "toxic",
        F.col("reading.votes").alias("votes"),
        F.sort_array("reading.terms").alias("terms"),
    )
    feature_rows = materialise_to_storage(
        examples.select("toxic", features)
        .select(*group_columns)
        .groupBy("toxic", "votes", "terms")
        .count()
    )
    cell_count = (
        feature_rows.agg(
            F.sum(F.size("terms") + len(counter.voters.names()) + 1)
        ).first()[0]
        or 0
    )
    if cell_count <= HELD_CELLS:
        collected = to_sparse_examples(
            feature_rows.withColumn("order", F.xxhash64(*feature_rows.columns))
            .toArrow()
            .sort_by("order")
        )
        return lambda batch_fn, length: batch_fn(collected)

    def aggregate(
        batch_fn: Callable[[_SparseExamples], np.ndarray], length: int
    ) -> np.ndarray:
        return sum_arrays(
            feature_rows,
            lambda batch, acc: np.add(
                acc, batch_fn(to_sparse_examples(batch)), out=acc
            ),
            (length,),
        )

    return aggregate


def _vote_matrix(counter: TermCounter, votes: np.ndarray) -> np.ndarray:
    return votes[:, None] >> np.arange(len(counter.voters.names())) & 1


def _sparse_features(
    counter: TermCounter, votes: np.ndarray, terms: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the COO row and column indices of the binary feature matrix. Term columns precede vote columns."""
    rows, voter_indices = np.nonzero(_vote_matrix(counter, votes))
    return np.concatenate([terms.owners(), rows]), np.concatenate(
        [terms.values, len(counter.terms) + voter_indices]
    )


def _fit_logistic(total: _SumOverExamples, width: int) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression to soft targets with RMSProp.

    Weights are constrained to be non-negative, so padding a text cannot hide abuse.
    """
    parameters, squared_grad_sum = np.zeros(width + 1), np.ones(width + 1)

    def compute_gradient(batch: _SparseExamples) -> np.ndarray:
        logits = parameters[-1] + np.bincount(
            batch.rows, parameters[batch.columns], len(batch.targets)
        )
        errors = _sigmoid(logits) - batch.targets
        return np.append(batch.per_column(errors, width), (errors * batch.counts).sum())

    for _ in range(_DESCENT_STEPS):
        # One non-toxic pseudo-example without features keeps the bias low even if there is no other example.
        grad = total(compute_gradient, width + 1) + np.append(
            _RIDGE * parameters[:-1], _sigmoid(parameters[-1])
        )
        squared_grad_sum = 0.95 * squared_grad_sum + grad**2
        parameters -= 0.3 * grad / np.sqrt(squared_grad_sum + 1)
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
