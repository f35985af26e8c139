"""Gradient-boosted trees for a yes/no label, as flat numpy arrays.

Trees are fitted on a bounded sample in the driver and applied to millions of
rows in the tasks: every tree is complete to the same depth, so one step moves
all rows down a level by indexing three arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray       # trees x leaves

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the label for each row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              step: float = 0.2, bins: int = 64, least_rows: int = 10, ridge: float = 1.0) -> Trees:
    """Fit trees to the 0/1 labels ``y``.

    ``directions`` has 1 for a feature that may only raise the score, -1 for
    one that may only lower it, and 0 for a free one. A split against its
    direction is refused, and both halves of an allowed one are kept on their
    sides of the middle further down.
    """
    n, width = x.shape
    inner = 2**depth - 1
    prior = (y.sum() + 1) / (n + 2)
    base = float(np.log(prior / (1 - prior)))
    out = Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if not n or y.min() == y.max():
        return out
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    cells = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    sides = np.array(directions)
    margin = np.full(n, base)
    grown = []
    for _ in range(trees):
        p = sigmoid(margin)
        slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            best = np.zeros(many)
            for f in range(width):
                if not len(cuts[f]):
                    continue
                size = len(cuts[f]) + 1
                cell = (node - first) * size + cells[:, f]
                g, h, c = (np.bincount(cell, w, many * size).reshape(many, size).cumsum(1) for w in (slope, curve, None))
                gl, hl, cl = g[:, :-1], h[:, :-1], c[:, :-1]
                gr, hr, cr = g[:, -1:] - gl, h[:, -1:] - hl, c[:, -1:] - cl
                lo, hi = low[first:first + many, None], high[first:first + many, None]
                left, right = np.clip(gl / (hl + ridge), lo, hi), np.clip(gr / (hr + ridge), lo, hi)
                whole = np.clip(g[:, -1:] / (h[:, -1:] + ridge), lo, hi)
                worth = lambda w, g, h: w * g - w * w * (h + ridge) / 2
                gain = worth(left, gl, hl) + worth(right, gr, hr) - worth(whole, g[:, -1:], h[:, -1:])
                gain[(cl < least_rows) | (cr < least_rows) | ((right - left) * sides[f] < 0)] = 0
                cut = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(many), cut] > best + 1e-9):
                    best[k] = gain[k, cut[k]]
                    at = first + k
                    feature[at], threshold[at] = f, cuts[f][cut[k]]
                    middle = (left[k, cut[k]] + right[k, cut[k]]) / 2
                    for child, up in ((2 * at + 1, -sides[f]), (2 * at + 2, sides[f])):
                        low[child] = max(low[at], middle) if up > 0 else low[at]
                        high[child] = min(high[at], middle) if up < 0 else high[at]
            for at in range(first, first + many):
                if threshold[at] == np.inf:
                    low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        at = node - inner
        leaf = np.bincount(at, slope, inner + 1) / (np.bincount(at, curve, inner + 1) + ridge)
        leaf = step * np.clip(leaf, low[inner:], high[inner:])
        margin += leaf[at]
        grown.append((feature, threshold, leaf))
    return Trees(base, *(np.stack(part) for part in zip(*grown)))


@dataclass
class Steps:
    """A rising curve from scores to probabilities."""

    scores: np.ndarray
    values: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.interp(x, self.scores, self.values)


def fit_isotonic(scores: np.ndarray, y: np.ndarray) -> Steps:
    """The best rising fit: neighbours that fall are pooled until none does.

    One label of each kind is added at the ends, so that no score is certain.
    """
    order = np.argsort(scores, kind="stable")
    s = np.concatenate([scores[order][:1], scores[order], scores[order][-1:]]) if len(scores) else np.zeros(2)
    labels = np.concatenate([[0.0], y[order], [1.0]])
    pools: list[list[float]] = []
    for score, label in zip(s, labels):
        pools.append([label, 1.0, score, score])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, count, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2], last]
    knots = [(x, total / count) for total, count, a, b in pools for x in (a, b)]
    return Steps(np.array([k[0] for k in knots]), np.array([k[1] for k in knots]))
