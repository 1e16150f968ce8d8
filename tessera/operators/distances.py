"""Distances between rows of NumPy matrices."""

from __future__ import annotations

import numpy as np

METRICS = ("euclidean", "manhattan")
F32_UNIT = 2.0 ** -24  # unit roundoff of float32


def exact_distance(diff: np.ndarray, metric: str) -> np.ndarray:
    """Distances from per-feature differences, summed feature by feature in float64."""
    if metric == "euclidean":
        out = diff[:, 0] * diff[:, 0]
        for j in range(1, diff.shape[1]):
            out += diff[:, j] * diff[:, j]
        return np.sqrt(out)
    out = np.abs(diff[:, 0])
    for j in range(1, diff.shape[1]):
        out += np.abs(diff[:, j])
    return out


def distance_matrix(a: np.ndarray, b: np.ndarray, metric: str, root: bool = True) -> np.ndarray:
    """Distances of all rows of ``a`` to all rows of ``b``; Euclidean ones stay squared without ``root``."""
    turn = np.square if metric == "euclidean" else np.abs
    columns = np.ascontiguousarray(b.T)
    out = turn(a[:, 0:1] - columns[0])
    part = np.empty_like(out)
    for j in range(1, a.shape[1]):
        np.subtract(a[:, j:j + 1], columns[j], out=part)
        out += turn(part, out=part)
    return np.sqrt(out, out=out) if metric == "euclidean" and root else out


def screen_margin(q_x: np.ndarray, c_x: np.ndarray, metric: str) -> np.ndarray:
    """Per query row, a bound on |float32 screening distance - exact distance|.

    Rounding the inputs, each difference, square and running sum to float32 moves
    the Manhattan distance by at most (d + 2) u (|q|_1 + |c|_1) and the squared
    Euclidean distance by at most 2 (d + 6) u (|q|_2^2 + |c|_2^2), u = 2^-24 (first
    order); the margin doubles that.
    """
    d = q_x.shape[1]
    if metric == "euclidean":
        return 4 * (d + 6) * F32_UNIT * ((q_x * q_x).sum(axis=1) + (c_x * c_x).sum(axis=1).max())
    return 2 * (d + 2) * F32_UNIT * (np.abs(q_x).sum(axis=1) + np.abs(c_x).sum(axis=1).max())
