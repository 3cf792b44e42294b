"""A generalized additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of table lookups: one table per binned feature and one per selected feature pair. The tables
are learned by cyclic gradient boosting: each in turn gets a small update from a shallow tree fitted on its features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_BINS = 64
_PAIR_BINS = 16
_MAX_LEAVES = 3
# L2 regularization shrinks the values of leaves with few samples.
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges, strict=True)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return the log-odds contributions for the feature matrix ``values``, with shape ``(n_terms, n_rows)``."""
        return np.stack([term.table.take(term.cells(values)) for term in self.terms])

    def probabilities(self, contributions: np.ndarray) -> np.ndarray:
        return _logistic(self.intercept + contributions.sum(0))


def fit_additive(
    values: np.ndarray, labels: np.ndarray, cycles: int, pairs: int, rate: float
) -> AdditiveModel:
    """Fit a main effect per feature by boosting, then the top ``pairs`` interactions by gain on the residuals."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_quantile_bin_edges(column, n_bins) for column in values.T]
        for n_bins in (_BINS, _PAIR_BINS)
    )

    def init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        return Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )

    main_effects = [init_term((i,), main_edges) for i in range(len(main_edges))]
    _boost(main_effects, values, labels, log_odds, cycles, rate)

    bin_indices = [
        init_term((i,), pair_edges).cells(values) for i in range(len(pair_edges))
    ]
    grad_hess = _gradients_and_hessians(labels, log_odds)

    def score_interaction(term: Term) -> float:
        i, j = term.features
        return _fit_pair_tree(
            _histogram(
                bin_indices[i] * term.table.shape[1] + bin_indices[j],
                grad_hess,
                term.table.shape,
            )
        )[0]

    candidates = [
        init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[:pairs]
    _boost(interactions, values, labels, log_odds, cycles // 2, rate)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-40, 40)))


def _quantile_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next larger distinct value."""
    distinct = np.unique(column)
    if len(distinct) < 2:
        return np.empty(0)
    lower_idx = np.unique(
        np.searchsorted(
            distinct, np.quantile(column, np.arange(n_bins) / n_bins, method="lower")
        )
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    predicted = _logistic(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in grad_hess
        ]
    )


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    rate: float,
) -> None:
    """Run cyclic gradient boosting, updating each term's lookup table and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            hist = _histogram(
                cells, _gradients_and_hessians(labels, log_odds), term.table.shape
            )
            step = rate * (
                _fit_tree(hist, _MAX_LEAVES)
                if len(term.features) == 1
                else _fit_pair_tree(hist)[1]
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[0] ** 2 / (grad_hess_sums[1] + _L2_PENALTY)


def _fit_tree(hist: np.ndarray, max_leaves: int) -> np.ndarray:
    """Fit a tree on one feature using greedy splits and return the Newton step for each bin."""
    n_bins = hist.shape[1]
    prefix_sums = np.pad(hist.cumsum(1), ((0, 0), (1, 0)))
    splits = np.array([0, n_bins])
    candidate_splits = np.arange(n_bins)
    for _ in range(max_leaves - 1):
        leaf = np.searchsorted(splits, candidate_splits, "right")
        cum_start = prefix_sums[:, splits[leaf - 1]]
        cum_split = prefix_sums[:, :-1]
        cum_end = prefix_sums[:, splits[leaf]]
        splits = np.union1d(
            splits,
            (
                _gain(cum_split - cum_start)
                + _gain(cum_end - cum_split)
                - _gain(cum_end - cum_start)
            ).argmax(),
        )
    step = np.empty(n_bins)
    for start, end in pairwise(splits):
        grad_sum, hess_sum = prefix_sums[:, end] - prefix_sums[:, start]
        step[start:end] = grad_sum / (hess_sum + _L2_PENALTY)
    return step


def _fit_pair_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and Newton step of the best tree that splits on one feature, then on the other in each child."""
    candidates = []
    for oriented_hist in (hist, hist.mT):
        prefix_sums = oriented_hist.cumsum(1).cumsum(2)
        gains = sum(
            (_gain(child) + _gain(child[..., -1:] - child)).max(1)
            for child in (prefix_sums, prefix_sums[:, -1:] - prefix_sums)
        )
        split = gains.argmax() + 1
        step = np.empty(oriented_hist.shape[1:])
        step[:split], step[split:] = _fit_tree(
            oriented_hist[:, :split].sum(1), 2
        ), _fit_tree(oriented_hist[:, split:].sum(1), 2)
        candidates.append(
            (float(gains.max()), step if oriented_hist is hist else step.T)
        )
    return max(candidates, key=lambda tree: tree[0])
