"""A second-order factorization machine (Rendle, 2010) for binary classification of hashed terms.

Each term has a linear weight and a small latent factor vector. Each pair of terms in a text adds
the dot product of their vectors, so an interaction can be predictive even if neither term is alone.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from jobtide.llm.arrays import lengths_to_offsets, get_parent_indices, concat_ranges

# A term is significant if its absolute log odds ratio exceeds this many standard errors.
_STANDARD_ERRORS = 2.5
_DECAY = 1e-3


class TermSets(NamedTuple):
    """A flat array of each text's distinct hashed terms, with the term count per text."""

    terms: np.ndarray
    sizes: np.ndarray


class _SparseFeatures(NamedTuple):
    """In-vocabulary terms in COO format: text index (`owners`), feature index (`slots`), value."""

    owners: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    n_texts: int


@dataclass
class FactorizationMachine:
    """A binary classifier over the terms that occur in at least two training texts."""

    terms: np.ndarray
    salience: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, term_sets: TermSets) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        return _sigmoid(self._logits(self._inputs(term_sets))[0])

    @cached_property
    def _slots(self) -> pd.Index:
        return pd.Index(self.terms)

    def _inputs(self, term_sets: TermSets) -> _SparseFeatures:
        """Build L2-normalized features, adding salience so long texts don't dilute strong terms."""
        term_indices = self._slots.get_indexer(term_sets.terms)
        row_indices = get_parent_indices(term_sets.sizes)[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
        values = self.salience[term_indices] + 1 / np.sqrt(term_sets.sizes[row_indices])
        return _SparseFeatures(row_indices, term_indices, values, len(term_sets.sizes))

    def _logits(self, features: _SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and, per feature, the weighted factor sum of its text's other terms."""
        row_indices, term_indices, values, n_texts = features
        weighted_factors = self.factors.take(term_indices, 1) * values
        factor_sums = np.array(
            [np.bincount(row_indices, row, n_texts) for row in weighted_factors]
        ).reshape(-1, n_texts)
        other_sums = factor_sums.take(row_indices, 1) - weighted_factors
        contributions = (
            self.weights[term_indices] * values
            + (weighted_factors * other_sums).sum(0) / 2
        )
        return self.bias + np.bincount(row_indices, contributions, n_texts), other_sums


def fit_factorization_machine(
    term_sets: TermSets,
    labels: np.ndarray,
    n_factors: int = 4,
    steps: int = 800,
    batch_size: int = 32,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize logistic loss with AdaGrad. With fewer than two classes, fit a bias-only model."""
    rng = np.random.default_rng(seed)
    terms, log_odds = _compute_shrunk_log_odds(term_sets, labels)
    model = FactorizationMachine(
        terms,
        salience=np.abs(log_odds).astype(np.float32),
        bias=float(np.log((labels.sum() + 0.1) / ((1 - labels).sum() + 0.9))),
        weights=log_odds.astype(np.float32),
        factors=rng.normal(0, 0.02, (n_factors, len(terms))).astype(np.float32),
    )
    offsets = lengths_to_offsets(term_sets.sizes)
    squared_grad_sums = np.ones((1 + n_factors, len(terms)), np.float32)
    for step in range(steps if len(terms) else 0):
        batch = rng.integers(len(labels), size=batch_size)
        sizes = term_sets.sizes[batch]
        features = model._inputs(
            TermSets(term_sets.terms[concat_ranges(offsets[batch], sizes)], sizes)
        )
        logits, other_sums = model._logits(features)
        errors = _sigmoid(logits) - labels[batch]

        weight_grads = errors[features.owners] * features.values
        inverse_indices, term_indices = pd.factorize(features.slots)
        params = np.vstack(
            (model.weights[term_indices], model.factors[:, term_indices])
        )
        gradients = np.array(
            [
                np.bincount(inverse_indices, row)
                for row in (weight_grads, *(other_sums * weight_grads))
            ]
        )
        gradients = gradients + _DECAY * params
        squared_grad_sums[:, term_indices] += np.square(gradients)
        step_size = learning_rate * (1 - step / steps)
        params -= step_size * gradients / np.sqrt(squared_grad_sums[:, term_indices])
        model.weights[term_indices], model.factors[:, term_indices] = (
            params[0],
            params[1:],
        )
        model.bias -= step_size * errors.mean()
    return model


def _compute_shrunk_log_odds(
    term_sets: TermSets, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms found in at least two texts and their soft-thresholded log odds ratios."""
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    if not n_pos or not n_neg:
        return term_sets.terms[:0], np.zeros(0)
    terms, doc_freq = np.unique(term_sets.terms, return_counts=True)
    terms = terms[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    pos_terms = np.sort(term_sets.terms[np.repeat(labels == 1, term_sets.sizes)])
    pos_freq = np.searchsorted(pos_terms, terms, "right") - np.searchsorted(
        pos_terms, terms
    )
    neg_freq = doc_freq - pos_freq
    contingency = (
        np.array([pos_freq, neg_freq, n_pos - pos_freq, n_neg - neg_freq]) + 0.5
    )
    log_odds = np.log(
        contingency[0] * contingency[3] / (contingency[1] * contingency[2])
    )
    std_error = np.sqrt((1 / contingency).sum(0))
    return terms, np.sign(log_odds) * (
        np.abs(log_odds) - _STANDARD_ERRORS * std_error
    ).clip(0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
