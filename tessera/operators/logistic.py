"""Logistic regression by full-batch gradient descent, many models at once.

Per epoch and model (rows of the model's context only):

    p    = sigmoid(x . w + b)
    loss = -mean(y ln(p + 1e-15) + (1 - y) ln(1 - p + 1e-15)) + lambda ||w||^2 / 2
    stop, without updating, when |loss - previous loss| < tol; otherwise
    w   -= rate (mean((p - y) x) + lambda w);   b -= rate mean(p - y)

A descent takes up to thousands of epochs, but its weights move along a smooth path.  So the
rows aren't read once per epoch.  One pass sums loss, gradient and second derivatives over all
rows at a few epochs of a predicted stretch of the path.  Between those epochs the sums are
interpolated, and the second derivatives carry them from the predicted weights to the true
ones.  That gives a better prediction, until the stretch is exact to ``ACCURACY``; then every
epoch's loss and the stopping rule follow without the rows.  Further epochs, summed only to be
compared, show how far interpolation is off, and so how long the next stretch may be.  A stretch
of one epoch is the plain descent step, which is what remains where a path isn't smooth.

The rows are packed once into small NumPy blocks, cached on the executors.  All models - every
configuration of a grid and every cross-validation fold, each with its own rows through a
context column - advance in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tessera.session import ship_package

EPS = 1e-15
#: Largest error of a gradient, relative to the first one where that is above 1.
ACCURACY = 1e-11
#: Epochs of a stretch at which the rows are summed; shorter stretches are summed at every epoch.
NODES = 12
#: Rows of a block that are worked on at once, so that what is computed for them stays in cache.
SLICE = 2048


@dataclass(frozen=True)
class GDConfig:
    learning_rate: float = 0.01
    n_epochs: int = 1000
    tol: float = 1e-6
    reg: float = 0.0

    def check(self) -> None:
        if self.learning_rate <= 0:
            raise ValueError("learning_rate must be > 0")
        if self.n_epochs < 1:
            raise ValueError("n_epochs must be >= 1")
        if self.tol < 0:
            raise ValueError("tol must be >= 0")
        if self.reg < 0:
            raise ValueError("regularization must be >= 0")


@dataclass
class FitResult:
    coef: np.ndarray
    intercept: float
    losses: list[float]

    @property
    def epochs(self) -> int:
        return len(self.losses)


def sums_at(x: np.ndarray, y: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Per point (weights, then the intercept): row count, and sums over the rows of the loss,
    its gradient and the upper triangle of its second derivatives."""
    d = points.shape[1]
    starts = np.append(0, np.cumsum(np.arange(d, 0, -1)))  # of each row of the triangle
    out = np.zeros((len(points), 2 + d + starts[-1]))
    for at in range(0, len(y), SLICE):
        # One feature to a row: products of features and sums then run along memory.
        of_one = y[at:at + SLICE] == 1
        u, pairs = np.ones((d, len(of_one))), np.empty((starts[-1], len(of_one)))
        u[:-1] = x[at:at + SLICE].T
        for i in range(d):
            np.multiply(u[i], u[i:], out=pairs[starts[i]:starts[i + 1]])
        z = points @ u
        e = np.exp(-np.abs(z))
        large = 1 / (1 + e)
        small, positive = e * large, z >= 0
        # The probability of the true class, without losing the digits of a small one.
        likely = np.where(positive == of_one, large, small)
        out[:, 0] += len(of_one)
        out[:, 1] -= np.log(likely + EPS).sum(axis=1)
        out[:, 2:2 + d] += (np.where(positive, large, small) - of_one) @ u.T
        out[:, 2 + d:] += (small * large) @ pairs.T
    return out


def interpolation(nodes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Weights (at x nodes) with which values at ``nodes`` give those of their polynomial at ``at``."""
    out = np.ones((len(at), len(nodes)))
    for j, node in enumerate(nodes):
        for other in np.delete(nodes, j):
            out[:, j] *= (at - other) / (node - other)
    return out


class Descent:
    """One model's way down: the epochs done, and a predicted stretch of those to come."""

    def __init__(self, config: GDConfig, start: np.ndarray):
        self.config = config
        self.losses: list[float] = []
        self.done = False
        self.scale = 0.0
        self.shift = np.inf
        self.penalty = np.append(np.full(len(start) - 1, config.reg), 0.0)
        self._predict(start[None])

    def _predict(self, path: np.ndarray) -> None:
        """Chooses the epochs of ``path`` to sum the rows at: nodes, denser at both ends, and checks."""
        self.path, last = path, len(path) - 1
        self.nodes = np.unique(np.rint((1 - np.cos(np.linspace(0, np.pi, NODES))) / 2 * last).astype(int)) if last >= NODES else np.arange(last + 1)
        wide = np.flatnonzero(np.diff(self.nodes) > 1)
        self.checks = np.unique([(self.nodes[g] + self.nodes[g + 1]) // 2 for g in (wide[0], wide[len(wide) // 2])]) if len(wide) else wide

    def points(self) -> np.ndarray:
        return self.path[np.append(self.nodes, self.checks)]

    def _follow(self, start: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights before and after each epoch, and losses, if ``terms`` are each epoch's loss as a
        quadratic function: constant, linear and quadratic terms."""
        d, rate = len(start), self.config.learning_rate
        path, losses = np.empty((len(terms) + 1, d)), np.empty(len(terms))
        path[0] = start
        with np.errstate(over="ignore", invalid="ignore"):
            for t, term in enumerate(terms):
                w = path[t]
                slope, bend = term[1:1 + d], term[1 + d:].reshape(d, d) @ w
                losses[t] = term[0] + slope @ w + bend @ w / 2 + self.penalty @ (w * w) / 2
                path[t + 1] = w - rate * (slope + bend + self.penalty * w)
        return path, losses

    def learn(self, sums: np.ndarray) -> None:
        """Takes the sums at ``points()``; finishes the stretch if it is accurate, else betters it."""
        at, (d, n) = self.points(), (self.path.shape[1], sums[:, :1])
        if not n.all():
            raise ValueError("a model has no training rows")
        loss, slope = sums[:, 1] / n[:, 0], sums[:, 2:2 + d] / n
        bend = np.zeros((len(at), d, d))
        upper = np.triu_indices(d)
        bend[:, upper[0], upper[1]] = bend[:, upper[1], upper[0]] = sums[:, 2 + d:] / n
        self.scale = self.scale or max(1.0, float(np.abs(slope[0]).max()))
        moved = np.einsum("pij,pj->pi", bend, at)
        terms = np.column_stack([loss - (slope * at).sum(1) + (moved * at).sum(1) / 2, slope - moved, bend.reshape(len(at), -1)])
        m, epochs = len(self.nodes), np.arange(len(self.path))
        error = 0.0
        if len(self.checks):
            between = interpolation(self.nodes, self.checks) @ terms[:m]
            expected = between[:, 1:1 + d] + np.einsum("pij,pj->pi", between[:, 1 + d:].reshape(-1, d, d), at[m:])
            error = float(np.abs(expected - slope[m:]).max()) / self.scale
        path, losses = self._follow(self.path[0], interpolation(self.nodes, epochs) @ terms[:m] if len(self.checks) else terms)
        moves = path[self.nodes] - self.path[self.nodes]
        with np.errstate(over="ignore", invalid="ignore"):
            shift = float(np.einsum("pi,pij,pj->p", moves, bend[:m], moves).max())
        # As many times longer or shorter as the polynomial's degree allows.
        change = min(3.0, 0.8 * (ACCURACY / max(error, 1e-300)) ** (1 / NODES))
        if len(path) > 2 and not (error <= ACCURACY and shift <= ACCURACY * self.scale):
            better = shift < self.shift / 4 and np.isfinite(path).all()
            self.shift = shift if better else np.inf
            keep = len(epochs) * (1.0 if error <= ACCURACY else max(change, 0.2)) * (1.0 if better else 0.5)
            self._predict((path if better else self.path)[:max(1, min(int(keep), len(epochs)))])
            return
        self.shift = np.inf
        for epoch, value in enumerate(losses.tolist()):
            if not math.isfinite(value):
                raise ValueError("loss is not finite; lower the learning rate")
            self.losses.append(value)
            self.done = len(self.losses) > 1 and abs(value - self.losses[-2]) < self.config.tol
            self.weights = path[epoch if self.done else epoch + 1]
            self.done = self.done or len(self.losses) >= self.config.n_epochs
            if self.done:
                return
        ahead = min(max(int(len(epochs) * change), 2), self.config.n_epochs - len(self.losses))
        path, _ = self._follow(self.weights, np.repeat(terms[m - 1:m], ahead, axis=0))
        good = np.isfinite(path).all(axis=1)
        self._predict(path[:max(1, min(ahead, int(good.argmin()) if not good.all() else ahead))])


def _packed(rows: DataFrame, ctx_col: str, label_col: str, features: list[str]) -> DataFrame:
    """Blocks (ctx, y, x) of at most one Arrow batch of rows, each of one context."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ctx, y, *x = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            x = np.column_stack(x).astype(float)
            found = np.unique(ctx)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64)), pa.array([y[ctx == c].astype(float).tobytes() for c in found], pa.binary()),
                 pa.array([x[ctx == c].tobytes() for c in found], pa.binary())], names=["ctx", "y", "x"])

    return rows.select(ctx_col, label_col, *features).mapInArrow(pack, "ctx long, y binary, x binary")


def fit_many(rows: DataFrame, ctx_col: str, label_col: str, features: list[str],
             models: list[tuple[int, GDConfig]], initial: np.ndarray | None = None) -> list[FitResult]:
    """Fit one model per (context, config) entry of ``models``.

    ``rows`` holds the training rows of every context, tagged by ``ctx_col``
    (an int), with a 0/1 ``label_col`` and double ``features``.  Weights start
    at ``initial`` (models x features) or zero, intercepts at zero.
    """
    for _, cfg in models:
        cfg.check()
    spark = rows.sparkSession
    ship_package(spark)
    d = len(features)
    start = np.zeros((len(models), d + 1))
    if initial is not None:
        start[:, :d] = initial
    descents = [Descent(cfg, start[i]) for i, (_, cfg) in enumerate(models)]
    blocks = _packed(rows, ctx_col, label_col, features).rdd
    cores = spark.sparkContext.defaultParallelism
    if blocks.getNumPartitions() < cores:
        blocks = blocks.repartition(cores)  # every pass should keep all cores busy
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while active := [i for i, descent in enumerate(descents) if not descent.done]:
            points = [descents[i].points() for i in active]
            ends = np.cumsum([len(p) for p in points])
            asked, contexts = np.concatenate(points), np.repeat([models[i][0] for i in active], [len(p) for p in points])

            def add_up(part, asked=asked, contexts=contexts):
                total = np.zeros((len(asked), 2 + (d + 1) * (d + 4) // 2))
                for ctx, y, x in part:
                    own = contexts == ctx
                    if own.any():
                        total[own] += sums_at(np.frombuffer(x).reshape(-1, d), np.frombuffer(y), asked[own])
                yield total

            sums = blocks.mapPartitions(add_up).reduce(np.add)
            for i, own in zip(active, np.split(sums, ends[:-1])):
                descents[i].learn(own)
        return [FitResult(r.weights[:d].copy(), float(r.weights[d]), r.losses) for r in descents]
    finally:
        blocks.unpersist()
