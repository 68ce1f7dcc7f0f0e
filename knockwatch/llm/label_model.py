"""A generative model that estimates the probability of a latent label from noisy labelling functions (voters).

Given the label, each voter fires with its own probability, which may depend on one other voter. These
dependencies are the strong edges in a maximum spanning tree of voter correlations (Chow and Liu, 1968),
which avoids double-counting correlated voters. The model is fitted by expectation maximisation.
"""

from typing import NamedTuple

import numpy as np

UNKNOWN = -1
# Prior firing rates on negative and positive rows, and the prior's strength as a pseudo-count.
_PRIOR_FIRING_RATES = np.array([0.01, 0.3])
_PRIOR_ROWS = 0.1
# Minimum correlation for a dependency at each EM iteration. Start high so that only near-duplicate voters
# qualify; otherwise dependencies would explain away the agreement that identifies the label.
_CORRELATION_THRESHOLDS = np.linspace(0.7, 0.1, 25)


class LabelModel(NamedTuple):
    """Fitted parameters and voter statistics. ``log_tables`` is indexed by ``[label, voter, parent vote, vote]``.

    A voter that is its own parent depends only on the label. ``accuracies`` holds each voter's precision
    (the fraction of positives among the rows it fires on), and ``correlations`` are conditional on the label.
    """

    log_prior: np.ndarray
    parents: np.ndarray
    log_tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of binary votes."""
        voters = np.arange(len(self.parents))
        log_joint = (
            self.log_tables[:, voters, votes[:, self.parents], votes].sum(axis=2)
            + self.log_prior[:, None]
        )
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, weighted by ``counts``, with ``labels`` of 0, 1 or ``UNKNOWN``.

    Labels are optional. Labelled rows are upweighted to at least the total weight of the unlabelled rows,
    so they anchor the meaning of the latent label regardless of corpus size.
    """
    is_labelled = labels != UNKNOWN
    labelled_weight = max(
        counts[~is_labelled].sum() / max(counts[is_labelled].sum(), 1), 1
    )
    weights = counts * np.where(is_labelled, labelled_weight, 1.0)
    # Initial estimate, which persists if the votes are inconclusive: one vote is weak evidence, two are strong.
    positive_prob = 1 - 0.4 ** np.square(votes.sum(axis=1))
    for min_correlation in _CORRELATION_THRESHOLDS:
        positive_prob = np.where(is_labelled, labels, positive_prob)
        model = _maximisation_step(
            votes,
            weights * np.stack([1 - positive_prob, positive_prob]),
            min_correlation,
        )
        positive_prob = model.posterior(votes)
    return model


def _maximisation_step(
    votes: np.ndarray, weights: np.ndarray, min_correlation: float
) -> LabelModel:
    voters = np.arange(votes.shape[1])
    one_hot_votes = np.stack([1 - votes, votes], axis=2).astype(float)
    prior = np.stack([1 - _PRIOR_FIRING_RATES, _PRIOR_FIRING_RATES], axis=1)
    # pair_counts[label, i, j, a, b] is the weighted count of rows where voter i votes a and voter j votes b.
    pair_counts = np.einsum(
        "yr,ria,rjb->yijab", weights, one_hot_votes, one_hot_votes, optimize=True
    )
    pair_counts += _PRIOR_ROWS * np.einsum("ya,yb->yab", prior, prior)[:, None, None]
    class_weights = weights.sum(axis=1) + _PRIOR_ROWS
    class_priors = class_weights / class_weights.sum()
    joint = pair_counts / class_weights[:, None, None, None, None]
    marginals = joint[:, voters, voters].sum(axis=3)
    independent = np.einsum("yia,yjb->yijab", marginals, marginals)

    std_devs = np.sqrt(class_priors @ marginals.prod(axis=2))
    correlations = np.einsum(
        "y,yij->ij", class_priors, (joint - independent)[..., 1, 1]
    ) / np.outer(std_devs, std_devs)
    parents = _maximum_spanning_tree(correlations)
    has_parent = (parents != voters) & (
        correlations[parents, voters] >= min_correlation
    )
    parents = np.where(has_parent, parents, voters)
    tables = np.where(
        has_parent[:, None, None],
        joint[:, parents, voters],
        independent[:, parents, voters],
    )
    log_tables = np.log(tables / tables.sum(axis=3, keepdims=True))
    firing_probs = class_priors[:, None] * marginals[:, :, 1]
    return LabelModel(
        np.log(class_priors),
        parents,
        log_tables,
        firing_probs[1] / firing_probs.sum(axis=0),
        correlations,
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree (Prim's algorithm). The root, 0, is its own parent."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        crossing_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(
            crossing_weights.argmax(), crossing_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
