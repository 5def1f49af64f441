"""The production model for many series of equal months at once.

The steps and settings are those of ``boosted_trend``. Series that cover the
same months share their design matrices, so a step is one matrix operation for
all of them, and the months to forecast are carried along as further rows
instead of storing each series' trees.
"""

from __future__ import annotations

import numpy as np

from tambo.models import boosted_trend as BT


def _penalised_ls(gram: np.ndarray, right: np.ndarray, l1: np.ndarray, l2: np.ndarray, start: np.ndarray, iters: int = 5000, tol: float = 1e-10) -> np.ndarray:
    """ADMM for every row of ``right``; a series leaves the work once it has converged."""
    p = gram.shape[0]
    rho = max(0.01 * np.trace(gram) / p, 1e-12)
    inverse = np.linalg.inv(gram + rho * np.eye(p) + l2[:, None, :] * np.eye(p))
    out, open_ = start.copy(), np.arange(len(right))
    z, u, c, cut = start, np.zeros_like(start), right, l1 / rho
    for _ in range(iters):
        b = (inverse @ (c + rho * (z - u))[:, :, None])[:, :, 0]
        v = b + u
        new = np.sign(v) * np.maximum(np.abs(v) - cut, 0.0)
        u = v - new
        done = (np.abs(b - new).max(1) < tol) & (rho * np.abs(new - z).max(1) < tol)
        z = new
        if done.any():
            out[open_[done]] = z[done]
            left = ~done
            open_, z, u, c, cut, inverse = open_[left], z[left], u[left], c[left], cut[left], inverse[left]
            if not len(open_):
                return out
    out[open_] = z
    return out


def _trend(days: np.ndarray, ahead: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Trend and yearly terms of every series over ``days`` and the days ``ahead``."""
    n, span = len(days), float(days[-1] - days[0]) or 1.0
    history = int(n * BT.CHANGEPOINT_RANGE)
    count = min(BT.N_CHANGEPOINTS, max(history - 1, 0))
    every = np.append(days, ahead)
    t = (every - days[0]) / span
    places = np.linspace(0, history - 1, count + 1).round().astype(int)[1:]
    design = np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - t[places], 0.0), BT.yearly_terms(every)])
    known = design[:n]
    scale = np.abs(y).max(1, keepdims=True)
    scale[scale == 0] = 1.0
    scaled = y / scale
    slope = (np.arange(design.shape[1]) >= 2) & (np.arange(design.shape[1]) < 2 + count)
    ridge = np.where(np.arange(design.shape[1]) < 2, 1 / 25.0, np.where(slope, 0.0, 1 / BT.SEASONALITY_PRIOR**2))
    beta, sigma = np.zeros((len(y), design.shape[1])), np.full(len(y), 0.5)
    for _ in range(4):
        variance = (sigma**2)[:, None]
        beta = _penalised_ls(known.T @ known, scaled @ known, variance * slope / BT.CHANGEPOINT_PRIOR, variance * ridge, beta)
        sigma = np.maximum(np.sqrt(((scaled - beta @ known.T) ** 2).mean(1)), 1e-6)
    return beta @ design.T * scale


def _grow(x: np.ndarray, order: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Leaf of every row of ``x`` in one tree for each series, grown level by level on the first rows' gradients ``g``.

    Children of node k are 2k + 1 and 2k + 2. The best split of all nodes comes
    from running sums over rows in order of node and feature value.
    """
    series, n = g.shape
    node, width = np.zeros((series, len(x)), np.int64), 2 ** (BT.MAX_DEPTH + 1)
    row, score = np.arange(series)[:, None], lambda s, h: s * s / (h + BT.L2_PENALTY)
    for _ in range(BT.MAX_DEPTH):
        best = np.zeros(series * width)
        feature, threshold = np.full(series * width, -1), np.zeros(series * width)
        for f in range(x.shape[1]):
            label = node[:, order[:, f]]
            by_node = order[np.argsort(label, axis=1, kind="stable"), f]
            label = np.take_along_axis(node, by_node, 1) + row * width
            value, sums = x[by_node, f].ravel(), np.cumsum(np.take_along_axis(g, by_node, 1), axis=1).ravel()
            label = label.ravel()
            first = np.flatnonzero(np.append(True, label[1:] != label[:-1]))
            size = np.diff(np.append(first, len(label)))
            before = np.where(first % n == 0, 0.0, sums[first - 1])
            left = sums - np.repeat(before, size)
            total, count = np.repeat(left[first + size - 1], size), np.repeat(size, size)
            number = np.arange(len(label)) - np.repeat(first, size) + 1
            gain = 0.5 * (score(left, number) + score(total - left, count - number) - score(total, count))
            following = np.append(value[1:], 0.0)
            gain[(number == count) | (following <= value)] = -np.inf
            highest = np.maximum.reduceat(gain, first)
            better = highest > best[label[first]] + 1e-12
            at = np.flatnonzero(gain == np.repeat(np.where(better, highest, np.nan), size))
            at = at[np.unique(label[at], return_index=True)[1]]
            best[label[at]], feature[label[at]] = gain[at], f
            threshold[label[at]] = 0.5 * (value[at] + following[at])
        mine = node + row * width
        split = feature[mine]
        if (split < 0).all():
            break
        right = x[np.arange(len(x)), split] >= threshold[mine]
        node = np.where(split >= 0, 2 * node + 1 + right, node)
    return node


def forecast(days: np.ndarray, ahead: np.ndarray, y: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Forecasts of every series (a row of ``y``) for the days ``ahead``; ``features`` covers ``days``, then ``ahead``."""
    n = len(days)
    trend = _trend(days, ahead, y)
    target = y - trend[:, :n]
    order = np.argsort(features[:n], axis=0, kind="stable")
    fitted = np.repeat(target.mean(1, keepdims=True), len(features), axis=1)
    width = 2 ** (BT.MAX_DEPTH + 1)
    for _ in range(BT.ROUNDS):
        g = fitted[:, :n] - target
        leaf = _grow(features, order, g) + np.arange(len(y))[:, None] * width
        known = leaf[:, :n].ravel()
        sums, counts = np.bincount(known, g.ravel(), len(y) * width), np.bincount(known, minlength=len(y) * width)
        fitted -= (BT.LEARNING_RATE * sums / (counts + BT.L2_PENALTY))[leaf]
    return trend[:, n:] + fitted[:, n:]
