"""A factorisation machine for binary labels of sparse 0/1 features.

The score of a row with the features S is the logistic function of

    bias + sum(w_i) + sum over pairs (v_i . v_j),

and the sum over pairs equals ``(|sum v_i|^2 - sum |v_i|^2) / 2``, so a row is
scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Features whose pairs are counted at once.
PAIR_BLOCK = 1024


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; row i has ``features[bounds[i]:bounds[i + 1]]``."""
        linear, sums, squares = _sums(self.weights, self.factors, features, bounds)
        margin = self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values of each row; an empty row gives zero."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out


def _sums(
    weights: np.ndarray, factors: np.ndarray, features: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = factors[features]
    return (
        row_sums(weights[features], bounds),
        row_sums(rows, bounds),
        row_sums((rows**2).sum(axis=1), bounds),
    )


def _signal(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Likelihood ratio of each feature's counts by label against the overall share of labels."""
    rows = np.bincount(features, minlength=size).astype(np.float64)
    ones = np.bincount(features[np.repeat(labels == 1, np.diff(bounds))], minlength=size)
    share = labels.mean()
    ratio = np.zeros(size)
    for seen, expected in ((ones, rows * share), (rows - ones, rows * (1 - share))):
        ratio += 2 * seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))
    return ratio


def _in_pairs(
    features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, size: int, min_rows: float, min_deviations: float
) -> np.ndarray:
    """Which features say more about the label together with another one than both do alone.

    For each two features in at least ``min_rows`` rows, the log-odds of label
    1 are taken among rows with both, either and neither of them. What is left
    of the first after adding up the others is what a pair of factors can
    express; it has to exceed its standard error ``min_deviations`` times.
    """
    frequent = np.flatnonzero(np.bincount(features, minlength=size) >= max(min_rows, 2))
    numbers = np.full(size, -1)
    numbers[frequent] = np.arange(len(frequent))
    # Rows of label 1 come first, so that each label's rows are one slice.
    places = np.empty(len(labels), dtype=np.int64)
    places[np.argsort(labels != 1, kind="stable")] = np.arange(len(labels))
    table = np.zeros((len(labels), len(frequent)), dtype=bool)
    for place, first, last in zip(places, bounds[:-1], bounds[1:], strict=True):
        own = numbers[features[first:last]]
        table[place, own[own >= 0]] = True
    ones = int((labels == 1).sum())
    by_label = table[:ones], table[ones:]
    totals = [part.sum(axis=0, dtype=np.float32) for part in by_label]

    found = np.zeros(len(frequent), dtype=bool)
    starts = range(0, len(frequent), PAIR_BLOCK)
    for first in starts:
        rows = slice(first, first + PAIR_BLOCK)
        left = [part[:, rows].T.astype(np.float32) for part in by_label]
        for second in starts[first // PAIR_BLOCK :]:
            columns = slice(second, second + PAIR_BLOCK)
            odds, variance = 1.0, 0.0
            for label, (part, total) in enumerate(zip(by_label, totals, strict=True)):
                both = left[label] @ part[:, columns].astype(np.float32)
                only_row, only_column = total[rows, None] - both, total[None, columns] - both
                neither = len(part) - both - only_row - only_column
                ratio = (both + 0.5) * (neither + 0.5) / ((only_row + 0.5) * (only_column + 0.5))
                odds = odds * ratio if label == 0 else odds / ratio
                for cell in (both, only_row, only_column, neither):
                    variance = variance + 1 / (cell + 0.5)
            telling = np.abs(np.log(odds)) >= min_deviations * np.sqrt(variance)
            if first == second:
                np.fill_diagonal(telling, False)
            found[rows] |= telling.any(axis=1)
            found[columns] |= telling.any(axis=0)
    known = np.zeros(size, dtype=bool)
    known[frequent[found]] = True
    return known


def fit(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    size: int,
    rank: int = 4,
    epochs: int = 12,
    rate: float = 0.1,
    decay: float = 1e-4,
    min_signal: float = 15.0,
    pair_share: float = 0.02,
    pair_deviations: float = 7.0,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit by stochastic gradient steps with per-weight step sizes.

    A feature takes part if its link to the labels has a likelihood ratio of at
    least ``min_signal`` (15 is met by chance once in 10,000 features), or if it
    is in a share ``pair_share`` of the rows and tells something together with
    another such feature, by ``pair_deviations`` standard errors. So features
    that say nothing alone are learned as pairs. All others keep zero weights and factors, so that the many neutral terms of
    a long text do not sway its score. With labels of a single kind (or none)
    the machine returns the smoothed share of label 1.
    """
    rng = np.random.default_rng(seed)
    positive = float(labels.sum())
    bias = np.log((positive + 0.5) / (len(labels) - positive + 0.5))
    weights = np.zeros(size)
    factors = np.zeros((size, rank))
    if positive in (0.0, float(len(labels))):
        return FactorizationMachine(bias, weights.astype(np.float32), factors.astype(np.float32))
    known = _signal(features, bounds, labels, size) >= min_signal
    known |= _in_pairs(features, bounds, labels, size, pair_share * len(labels), pair_deviations)
    factors[known] = rng.normal(0, 0.01, (int(known.sum()), rank))
    kept = known[features]
    features = features[kept]
    bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    # Both labels weigh the same in total.
    balance = np.where(labels == 1, len(labels) / (2 * positive), len(labels) / (2 * (len(labels) - positive)))
    bias = 0.0
    weight_steps, factor_steps, bias_steps = np.full(size, 1e-6), np.full((size, rank), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            lengths = bounds[batch + 1] - bounds[batch]
            inner = np.concatenate([[0], np.cumsum(lengths)])
            own = np.repeat(np.arange(len(batch)), lengths)
            chosen = features[np.arange(inner[-1]) - inner[own] + bounds[batch][own]]
            linear, sums, squares = _sums(weights, factors, chosen, inner)
            margin = bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) * balance[batch] / len(batch)
            touched, places = np.unique(chosen, return_inverse=True)
            slope = np.bincount(places, error[own], len(touched)) + decay * weights[touched]
            pair_slopes = error[own, None] * (sums[own] - factors[chosen])
            for column in range(rank):
                step = np.bincount(places, pair_slopes[:, column], len(touched)) + decay * factors[touched, column]
                factor_steps[touched, column] += step**2
                factors[touched, column] -= 0.3 * rate * step / np.sqrt(factor_steps[touched, column])
            weight_steps[touched] += slope**2
            weights[touched] -= rate * slope / np.sqrt(weight_steps[touched])
            bias_steps += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_steps)
    return FactorizationMachine(float(bias), weights.astype(np.float32), factors.astype(np.float32))
