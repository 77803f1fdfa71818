"""A generalised additive model with pairwise interactions for binary (0/1) classification.

A row's log-odds are a sum of lookup table entries, with one table per feature and one per selected
feature pair (Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Bins per feature for main effects (1) and pairwise interactions (2).
_BINS = {1: 256, 2: 16}
_LEARNING_RATE = 0.1
# L2 regularisation that shrinks the values of leaves with few rows towards 0.
_RIDGE_PENALTY = 2.0
_MAX_CYCLES = 200
# Stop early after _PATIENCE cycles that fail to reduce the mean validation loss by _LEAST_GAIN.
_PATIENCE, _LEAST_GAIN = 5, 1e-4

# The feature indices of a lookup table.
Term = tuple[int, ...]
# Each feature's bin edges, keyed by the number of features in the term (1 or 2).
BinEdges = dict[int, list[np.ndarray]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, each midway between two observed values."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    last_indices = np.flatnonzero(
        np.diff((counts.cumsum() - counts / 2) * num_bins // max(len(values), 1))
    )
    return (distinct[last_indices] + distinct[last_indices + 1]) / 2


class _BinnedRows:
    """A binned feature matrix that maps each row to its cell in any term's lookup table."""

    def __init__(self, features: np.ndarray, bin_edges: BinEdges) -> None:
        self._cuts = bin_edges
        self._bins = {
            size: list(map(np.searchsorted, bin_edges[size], features.T))
            for size in bin_edges
        }

    def shape(self, term: Term) -> tuple[int, ...]:
        return tuple(len(self._cuts[len(term)][column]) + 1 for column in term)

    def cells(self, term: Term) -> np.ndarray:
        bins = [self._bins[len(term)][column] for column in term]
        return bins[0] if len(term) == 1 else bins[0] * self.shape(term)[1] + bins[1]

    def histogram(self, term: Term, weights: np.ndarray) -> np.ndarray:
        shape = self.shape(term)
        return np.bincount(self.cells(term), weights, np.prod(shape)).reshape(
            shape[0], -1
        )

    def total(self, tables: dict[Term, np.ndarray]) -> np.ndarray | int:
        return sum(table.ravel()[self.cells(term)] for term, table in tables.items())


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and a lookup table of log-odds per term."""

    intercept: float
    cuts: BinEdges
    tables: dict[Term, np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        effects = _BinnedRows(features, self.cuts).total(self.tables)
        return _sigmoid(np.full(len(features), self.intercept) + effects)


def _find_best_tree(
    residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and cell values of the best depth-2 tree over a histogram.

    The tree splits on rows, then splits each side on columns. All candidates are scored at once,
    so an interaction is found even if the first split alone has no gain.
    """
    prefix_sums = np.zeros((2, residuals.shape[0] + 1, residuals.shape[1] + 1))
    prefix_sums[:, 1:, 1:] = (
        np.stack([residuals, hessians]).cumsum(axis=1).cumsum(axis=2)
    )
    side_sums = np.stack([prefix_sums, prefix_sums[:, -1:] - prefix_sums], axis=1)
    # Indexed by side, row split, column split and leaf.
    leaf_residuals, leaf_hessians = np.stack(
        [side_sums, side_sums[..., -1:] - side_sums], axis=-1
    )
    leaf_values = leaf_residuals / (leaf_hessians + _RIDGE_PENALTY)
    gains = (leaf_values * leaf_residuals).sum(axis=-1)
    gain_by_row_split = gains.max(axis=-1).sum(axis=0)
    row_split = gain_by_row_split.argmax()

    tree = np.empty(residuals.shape)
    for side, cells in enumerate((tree[:row_split], tree[row_split:])):
        column_split = gains[side, row_split].argmax()
        cells[:, :column_split], cells[:, column_split:] = leaf_values[
            side, row_split, column_split
        ]
    return gain_by_row_split[row_split], tree


@dataclass(frozen=True)
class _Booster:
    """Gradient booster with early stopping. ``held_back`` masks the rows reserved for validation."""

    rows: _BinnedRows
    labels: np.ndarray
    held_back: np.ndarray

    def _slopes(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(log_odds)
        train_mask = ~self.held_back
        return (self.labels - probs) * train_mask, probs * (1 - probs) * train_mask

    def _tree(
        self, term: Term, derivatives: Sequence[np.ndarray]
    ) -> tuple[float, np.ndarray]:
        return _find_best_tree(
            *(self.rows.histogram(term, weights) for weights in derivatives)
        )

    def _loss(self, log_odds: np.ndarray) -> float:
        val_log_odds = log_odds[self.held_back]
        val_labels = self.labels[self.held_back]
        return (np.logaddexp(0, val_log_odds) - val_labels * val_log_odds).sum() / max(
            len(val_labels), 1
        )

    def strongest(
        self, terms: Sequence[Term], log_odds: np.ndarray, top_k: int
    ) -> list[Term]:
        """Return the ``top_k`` terms by the gain of one tree fit to the residuals of ``log_odds``."""
        derivatives = self._slopes(log_odds)
        return sorted(terms, key=lambda term: -self._tree(term, derivatives)[0])[:top_k]

    def boost(
        self, terms: Sequence[Term], log_odds: np.ndarray
    ) -> dict[Term, np.ndarray]:
        """Fit lookup tables starting from ``log_odds``, adding one shallow tree per term each cycle."""
        tables: dict[Term, np.ndarray] = {}
        best_tables = {}
        best_loss = self._loss(log_odds)
        best_cycle = 0
        for cycle in range(1, _MAX_CYCLES + 1):
            for term in terms:
                step = _LEARNING_RATE * self._tree(term, self._slopes(log_odds))[1]
                tables[term] = tables.get(term, 0) + step
                log_odds = log_odds + self.rows.total({term: step})
            if (loss := self._loss(log_odds)) < best_loss - _LEAST_GAIN:
                best_tables = dict(tables)
                best_loss = loss
                best_cycle = cycle
            elif cycle - best_cycle >= _PATIENCE:
                break
        return best_tables


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, *, pairs: int = 6, bags: int = 4
) -> AdditiveModel:
    """Fit main effects by boosting, then fit the top ``pairs`` interactions on the residuals.

    Training runs ``bags`` times, each with a different validation fold for early stopping, and
    the lookup tables are averaged. With no training rows, the model always predicts 0.5.
    """
    bin_edges = {
        size: [_compute_bin_edges(values, num_bins) for values in features.T]
        for size, num_bins in _BINS.items()
    }
    binned_rows = _BinnedRows(features, bin_edges)
    feature_indices = range(features.shape[1])
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    base_log_odds = np.full(len(labels), intercept)

    tables: dict[Term, np.ndarray] = {}
    for bag in range(bags):
        booster = _Booster(
            binned_rows, labels, held_back=np.arange(len(labels)) % bags == bag
        )
        main_effects = booster.boost(
            list(combinations(feature_indices, 1)), base_log_odds
        )
        log_odds = base_log_odds + binned_rows.total(main_effects)
        top_pairs = booster.strongest(
            list(combinations(feature_indices, 2)), log_odds, pairs
        )
        for term, table in (main_effects | booster.boost(top_pairs, log_odds)).items():
            tables[term] = tables.get(term, 0) + table / bags
    return AdditiveModel(intercept, bin_edges, tables)
