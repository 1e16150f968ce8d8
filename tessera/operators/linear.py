"""Moment-based models: least squares, linear and quadratic discriminant analysis.

Fitting is one or two grouped aggregations over the rows - sums of products of
features - that return O(K d^2) numbers per model; the small linear algebra
(solve, inverse, log-determinant) runs on the driver with NumPy.  Scoring is a
projection: coefficients travel as literals, or, when every fold or configuration
has its own model, as a broadcast table of one row per model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def attach_params(df: DataFrame, params: dict, group_cols: list[str]) -> DataFrame:
    """Add model parameters as columns ``_p_<name>``.

    ``params`` maps a group key tuple (``()`` without groups) to ``{name: float}``.
    Without groups they become literals; with groups a broadcast table of one row
    per model (a handful of folds or configurations) is joined on the group key.
    """
    if not group_cols:
        (only,) = params.values()
        return df.select("*", *[F.lit(float(v)).alias(f"_p_{k}") for k, v in only.items()])
    names = sorted(next(iter(params.values())).keys())
    schema = T.StructType([df.schema[g] for g in group_cols]
                          + [T.StructField(f"_p_{n}", T.DoubleType()) for n in names])
    rows = [(*key, *[float(vals[n]) for n in names]) for key, vals in params.items()]
    table = df.sparkSession.createDataFrame(rows, schema)
    return df.join(F.broadcast(table), group_cols)


def p(name: str) -> Column:
    return F.col(f"_p_{name}")


def _key(row, group_cols):
    return tuple(row[g] for g in group_cols)


# ---------------------------------------------------------------- least squares

def gram_sums(df: DataFrame, features: list[str], target: Column, group_cols: list[str]) -> dict:
    """Per group: A'A and A't with A = [X, 1] as NumPy arrays (one aggregation)."""
    d = len(features)
    xs = [F.col(f).cast("double") for f in features] + [F.lit(1.0)]
    aggs = []
    for i in range(d + 1):
        for j in range(i, d + 1):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g_{i}_{j}"))
        aggs.append(F.sum(xs[i] * target).alias(f"t_{i}"))
    rows = (df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)).collect()
    out = {}
    for r in rows:
        g = np.zeros((d + 1, d + 1))
        t = np.zeros(d + 1)
        for i in range(d + 1):
            t[i] = r[f"t_{i}"]
            for j in range(i, d + 1):
                g[i, j] = g[j, i] = r[f"g_{i}_{j}"]
        out[_key(r, group_cols)] = (g, t)
    return out


def solve_least_squares(gram: np.ndarray, rhs: np.ndarray, lam: float) -> np.ndarray:
    """w solving (A'A + lam * I_features) w = A't; the intercept is not penalised."""
    if lam < 0:
        raise ValueError("regularization must be >= 0")
    m = gram.copy()
    n = m.shape[0]
    m[np.arange(n - 1), np.arange(n - 1)] += lam
    if np.linalg.matrix_rank(m) < n:
        raise np.linalg.LinAlgError("singular normal equations; add a ridge penalty")
    return np.linalg.solve(m, rhs)


def linear_score(features: list[str]) -> Column:
    """x . coef + intercept with coefficients attached by ``attach_params``."""
    s = p("intercept")
    for f in features:
        s = s + F.col(f).cast("double") * p(f"w_{f}")
    return s


# ---------------------------------------------------------------- discriminants

@dataclass
class ClassMoments:
    classes: dict            # group -> sorted class list
    counts: dict             # (group, class) -> n
    means: dict              # (group, class) -> mean vector
    scatter: dict            # (group, class) -> centred scatter matrix
    features: list[str] = field(default_factory=list)


def class_moments(df: DataFrame, features: list[str], label: str, group_cols: list[str]) -> ClassMoments:
    """Counts, means (first pass) and centred scatter matrices (second pass) per class."""
    d = len(features)
    xs = [F.col(f).cast("double") for f in features]
    keys = [*group_cols, label]
    first = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(xs)]).collect()
    counts, means, classes = {}, {}, {}
    for r in first:
        g = _key(r, group_cols)
        c = r[label]
        counts[(g, c)] = r["_n"]
        means[(g, c)] = np.array([r[f"m_{i}"] for i in range(d)])
        classes.setdefault(g, []).append(c)
    for g in classes:
        classes[g].sort()
    # Means travel as a broadcast table of one row per (group, class).
    schema = T.StructType([df.schema[k] for k in keys]
                          + [T.StructField(f"_mu_{i}", T.DoubleType()) for i in range(d)])
    mu = df.sparkSession.createDataFrame(
        [(*g, c, *[float(v) for v in m]) for (g, c), m in means.items()], schema)
    centred = df.join(F.broadcast(mu), keys)
    cs = [xs[i] - F.col(f"_mu_{i}") for i in range(d)]
    aggs = [F.sum(cs[i] * cs[j]).alias(f"s_{i}_{j}") for i in range(d) for j in range(i, d)]
    scatter = {}
    for r in centred.groupBy(*keys).agg(*aggs).collect():
        s = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                s[i, j] = s[j, i] = r[f"s_{i}_{j}"]
        scatter[(_key(r, group_cols), r[label])] = s
    return ClassMoments(classes, counts, means, scatter, list(features))


def lda_params(m: ClassMoments, reg_param: float = 1e-6) -> tuple[dict, dict]:
    """Per group: the pooled covariance and linear score parameters of every class."""
    if reg_param < 0:
        raise ValueError("reg_param must be >= 0")
    d = len(m.features)
    covs, params = {}, {}
    for g, classes in m.classes.items():
        n = sum(m.counts[(g, c)] for c in classes)
        k = len(classes)
        pooled = sum(m.scatter[(g, c)] for c in classes) / (n - k) + reg_param * np.eye(d)
        inv = np.linalg.inv(pooled)
        covs[g] = pooled
        vals = {}
        for c in classes:
            mu = m.means[(g, c)]
            w = inv @ mu
            vals[f"b_{c}"] = float(-0.5 * mu @ inv @ mu + np.log(m.counts[(g, c)] / n))
            for i in range(d):
                vals[f"w_{c}_{i}"] = float(w[i])
        params[g] = vals
    return covs, params


def lda_scores(features: list[str], classes: list) -> list[tuple[object, Column]]:
    out = []
    for c in classes:
        s = p(f"b_{c}")
        for i, f in enumerate(features):
            s = s + F.col(f).cast("double") * p(f"w_{c}_{i}")
        out.append((c, s))
    return out


def qda_params(m: ClassMoments, reg_param: float = 1e-6) -> tuple[dict, dict]:
    """Per (group, class): covariance and log-determinant; per group: score parameters."""
    if reg_param < 0:
        raise ValueError("reg_param must be >= 0")
    d = len(m.features)
    covs, params = {}, {}
    for g, classes in m.classes.items():
        n = sum(m.counts[(g, c)] for c in classes)
        vals = {}
        for c in classes:
            nc = m.counts[(g, c)]
            if nc < d + 1:
                raise ValueError(f"class {c} has {nc} rows; QDA needs at least {d + 1}")
            cov = m.scatter[(g, c)] / (nc - 1) + reg_param * np.eye(d)
            sign, logdet = np.linalg.slogdet(cov)
            if sign <= 0:
                raise ValueError(f"covariance of class {c} is not positive definite")
            covs[(g, c)] = (cov, logdet)
            inv = np.linalg.inv(cov)
            vals[f"b_{c}"] = float(-0.5 * logdet + np.log(nc / n))
            for i in range(d):
                vals[f"m_{c}_{i}"] = float(m.means[(g, c)][i])
                for j in range(d):
                    vals[f"q_{c}_{i}_{j}"] = float(inv[i, j])
        params[g] = vals
    return covs, params


def qda_scores(features: list[str], classes: list) -> list[tuple[object, Column]]:
    out = []
    d = len(features)
    for c in classes:
        z = [F.col(f).cast("double") - p(f"m_{c}_{i}") for i, f in enumerate(features)]
        quad = None
        for i in range(d):
            inner = None
            for j in range(d):
                term = p(f"q_{c}_{i}_{j}") * z[j]
                inner = term if inner is None else inner + term
            term = z[i] * inner
            quad = term if quad is None else quad + term
        out.append((c, p(f"b_{c}") - 0.5 * quad))
    return out


def score_table(df: DataFrame, keep: list[str], class_scores: list[tuple[object, Column]]) -> DataFrame:
    """Long (keep..., class, score) rows from per-class score expressions."""
    items = [F.struct(F.lit(c).alias("class"), s.alias("score")) for c, s in class_scores]
    return df.select(*keep, F.explode(F.array(*items)).alias("_s")).select(*keep, "_s.*")
