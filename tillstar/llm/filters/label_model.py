"""Generative label model that combines the votes of noisy voters into label probabilities.

The true label is latent, and each voter (labelling function) fires with a probability conditional
on it (Ratner et al., 2016). Correlated voters would double-count evidence, so each voter may also
depend on one parent; these edges form the forest that maximises conditional mutual information
(Chow and Liu, 1968). Expectation-maximisation fits the probabilities and edges jointly. It needs
only the count of each vote pattern, which Spark aggregates over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstar.llm.filters.labels import sigmoid

UNLABELLED = -1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7
# Pseudo-documents per class, which smooth probabilities away from 0 and 1, and the firing rates on
# them. A vote from a voter that never fired in training is therefore weak evidence for label 1.
_PSEUDO_DOCUMENTS = 1.0
_PSEUDO_RATES = np.array([0.01, 0.2])
# Minimum log-likelihood gain for an edge; about one pair in 20,000 reaches it by chance.
_MIN_EDGE_GAIN = 10.0


@dataclass(frozen=True)
class LabelModel:
    """The prior of label 1 and the class-conditional vote distributions.

    ``pairs[y, i, a, j, b]`` is P(voter i = a, voter j = b | label = y).
    ``parents`` holds the index of each voter's parent; a root is its own parent.
    """

    prior: float
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """The probability that each voter fires, given label 0 and given label 1."""
        return self.pairs[:, :, 1].sum(axis=-1).mean(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of label 1 given that it fires."""
        joint_probs = self.rates * [[1 - self.prior], [self.prior]]
        return joint_probs[1] / joint_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The within-class correlation matrix of the voters."""
        covariance = _covariance_within_classes(self.prior, self.pairs)
        std_devs = np.sqrt(covariance.diagonal())
        return covariance / np.outer(std_devs, std_devs)

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote bitmask."""
        voter_ids = np.arange(len(self.parents))
        votes = _unpack_votes(vote_masks, len(voter_ids))
        parent_votes = votes[:, self.parents]
        joint_probs = self.pairs[:, voter_ids, votes, self.parents, parent_votes]
        parent_probs = self.pairs[
            :, self.parents, parent_votes, self.parents, parent_votes
        ]
        conditional_probs = joint_probs / np.where(
            self.parents == voter_ids, 1, parent_probs
        )
        clean_loglik, toxic_loglik = np.log(conditional_probs).sum(axis=-1)
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )


def fit_label_model(
    vote_masks: np.ndarray, counts: np.ndarray, labels: np.ndarray, voters: int
) -> LabelModel:
    """Fit the model by EM to the ``counts`` of vote bitmasks; most labels are ``UNLABELLED``."""
    votes = _unpack_votes(vote_masks, voters)
    one_hot = np.stack([1 - votes, votes], axis=-1).reshape(len(vote_masks), 2 * voters)
    posteriors = sigmoid(3.0 * votes.sum(axis=1) - 4.0)
    for _ in range(_MAX_ITERATIONS):
        model = _maximisation_step(
            one_hot, counts, np.where(labels == UNLABELLED, posteriors, labels)
        )
        previous = posteriors
        posteriors = model.posterior(vote_masks)
        if np.abs(posteriors - previous) @ counts <= _TOLERANCE * counts.sum():
            break
    return model


def _unpack_votes(vote_masks: np.ndarray, voters: int) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(voters)) & 1


def _maximisation_step(
    one_hot: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    num_voters = one_hot.shape[1] // 2
    joint_tables = []
    class_sizes = []
    same_voter = np.kron(np.eye(num_voters, dtype=bool), np.ones((2, 2), dtype=bool))
    for weights, rate in zip(
        counts * [1 - posteriors, posteriors], _PSEUDO_RATES, strict=True
    ):
        pseudo_probs = np.tile([1 - rate, rate], num_voters)
        pseudo_joint = np.where(
            same_voter, np.diag(pseudo_probs), np.outer(pseudo_probs, pseudo_probs)
        )
        class_sizes.append(weights.sum() + _PSEUDO_DOCUMENTS)
        joint_tables.append(
            ((one_hot.T * weights) @ one_hot + _PSEUDO_DOCUMENTS * pseudo_joint)
            / class_sizes[-1]
        )
    prior = class_sizes[1] / sum(class_sizes)
    pairs = np.reshape(joint_tables, (2, num_voters, 2, num_voters, 2))

    marginals = np.einsum("yiaia->yia", pairs)
    ratios = pairs / (marginals[:, :, :, None, None] * marginals[:, None, None])
    gains = np.einsum(
        "y,yiajb->ij", class_sizes, pairs * np.log(np.where(pairs > 0, ratios, 1))
    )
    # Only positively correlated voters get an edge. Edges between mutually exclusive voters would
    # let any voter that fires on unrelated texts be treated as evidence of another kind of toxicity.
    positively_correlated = _covariance_within_classes(prior, pairs) > 0
    return LabelModel(
        prior, pairs, _maximum_spanning_forest(gains * positively_correlated)
    )


def _covariance_within_classes(prior: float, pairs: np.ndarray) -> np.ndarray:
    joint_rates = pairs[:, :, 1, :, 1]
    rates = np.einsum("yii->yi", joint_rates)
    return np.average(
        joint_rates - rates[:, :, None] * rates[:, None],
        axis=0,
        weights=[1 - prior, prior],
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent, using Prim's algorithm on the edges above ``_MIN_EDGE_GAIN``."""
    parents = np.arange(len(gains))
    best_gains = np.full(len(gains), _MIN_EDGE_GAIN)
    unvisited = np.ones(len(gains), dtype=bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
