"""Small regression trees on binned features, grown inside one group's task.

Used per station by the feature-ranking and regression jobs: Spark groups the
rows of a station, and these helpers fit boosted trees (for importances) or a
random forest (for predictions) on that station's training rows. Splits are
searched over at most ``bins`` quantile bins per feature with cumulative sums.
"""

from __future__ import annotations

import numpy as np


def bin_edges(X: np.ndarray, bins: int = 32) -> list[np.ndarray]:
    edges = []
    for j in range(X.shape[1]):
        qs = np.unique(np.quantile(X[:, j], np.linspace(0, 1, bins + 1)[1:-1]))
        edges.append(qs)
    return edges


def binned(X: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, X[:, j], side="right") for j, e in enumerate(edges)]).astype(np.int32)


class Tree:
    """A regression tree: arrays of (feature, threshold bin, left, right, value)."""

    def __init__(self):
        self.feature, self.cut, self.left, self.right, self.value = [], [], [], [], []

    def _leaf(self, v: float) -> int:
        self.feature.append(-1), self.cut.append(0), self.left.append(-1), self.right.append(-1), self.value.append(v)
        return len(self.value) - 1

    def predict(self, B: np.ndarray) -> np.ndarray:
        out = np.empty(B.shape[0])
        f, c, lft, rgt, val = (np.asarray(a) for a in (self.feature, self.cut, self.left, self.right, self.value))
        node = np.zeros(B.shape[0], dtype=np.int64)
        active = f[node] >= 0
        while active.any():
            idx = np.nonzero(active)[0]
            go_left = B[idx, f[node[idx]]] <= c[node[idx]]
            node[idx] = np.where(go_left, lft[node[idx]], rgt[node[idx]])
            active = f[node] >= 0
        out[:] = val[node]
        return out


def grow(B: np.ndarray, y: np.ndarray, n_bins: int, max_depth: int, min_leaf: int, gains: np.ndarray) -> Tree:
    """Grow one tree by greedy variance reduction; adds each split's gain to ``gains[feature]``."""
    tree = Tree()

    def build(rows: np.ndarray, depth: int) -> int:
        yr = y[rows]
        node = tree._leaf(float(yr.mean()))
        if depth >= max_depth or rows.size < 2 * min_leaf:
            return node
        total, n = yr.sum(), rows.size
        base = total * total / n
        best = (0.0, -1, -1)
        for j in range(B.shape[1]):
            b = B[rows, j]
            cnt = np.bincount(b, minlength=n_bins + 1)
            sm = np.bincount(b, weights=yr, minlength=n_bins + 1)
            cl, sl = np.cumsum(cnt)[:-1], np.cumsum(sm)[:-1]
            cr, sr = n - cl, total - sl
            ok = (cl >= min_leaf) & (cr >= min_leaf)
            if not ok.any():
                continue
            score = np.where(ok, sl * sl / np.maximum(cl, 1) + sr * sr / np.maximum(cr, 1) - base, -np.inf)
            k = int(np.argmax(score))
            if score[k] > best[0]:
                best = (float(score[k]), j, k)
        gain, j, k = best
        if j < 0 or gain <= 1e-12:
            return node
        gains[j] += gain
        mask = B[rows, j] <= k
        left = build(rows[mask], depth + 1)
        right = build(rows[~mask], depth + 1)
        tree.feature[node], tree.cut[node], tree.left[node], tree.right[node] = j, k, left, right
        return node

    build(np.arange(B.shape[0]), 0)
    return tree


def boosted_importance(X: np.ndarray, y: np.ndarray, n_trees: int = 50, depth: int = 3, rate: float = 0.1,
                       bins: int = 32) -> np.ndarray:
    """Total split gain per feature of a gradient-boosted (squared loss) ensemble, normalised to sum 1."""
    edges = bin_edges(X, bins)
    B = binned(X, edges)
    gains = np.zeros(X.shape[1])
    pred = np.full(y.shape[0], y.mean())
    for _ in range(n_trees):
        t = grow(B, y - pred, bins, depth, 5, gains)
        pred = pred + rate * t.predict(B)
    total = gains.sum()
    return gains / total if total > 0 else np.full(X.shape[1], 1.0 / X.shape[1])


def forest_predict(X: np.ndarray, y: np.ndarray, X_new: np.ndarray, n_trees: int = 100, depth: int = 8,
                   bins: int = 64, seed: int = 42) -> np.ndarray:
    """Random forest (bootstrap rows, every feature at each split) trained on X, y; mean prediction for X_new."""
    rng = np.random.default_rng(seed)
    edges = bin_edges(X, bins)
    B, B_new = binned(X, edges), binned(X_new, edges)
    gains = np.zeros(X.shape[1])
    out = np.zeros(X_new.shape[0])
    for _ in range(n_trees):
        rows = rng.integers(0, X.shape[0], X.shape[0])
        t = grow(B[rows], y[rows], bins, depth, 2, gains)
        out += t.predict(B_new)
    return out / n_trees
