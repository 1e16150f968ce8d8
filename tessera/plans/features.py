"""Feature preparation per model family, fitted on training rows only.

Families: 'knn' standardises continuous features; 'naive_bayes' replaces them by
quantile bins; 'linear' (least squares, logistic, LDA, QDA) standardises all
features; 'tree' uses them as they are.  Categorical codes pass through unless the
family standardises everything.

Cross-validation refits the preparation inside every fold.  Models that follow from
sums get them from ``operators.held_out``.  For those that need the rows themselves,
``held_out_contexts`` repeats each row once per fold under a ``ctx`` column, so the
statistics of all folds are fitted in one grouped job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import scaling
from tessera.sources import FeatureSpec

HOLDOUT = -1  # the part of rows that never train; folds are 0..n_splits-1
FAMILIES = ("knn", "naive_bayes", "linear", "tree")


def as_parts(design: DataFrame, outside: int = HOLDOUT) -> DataFrame:
    """Rows with the ``part`` that they are predicted in: their fold, or ``outside`` without one."""
    return design.withColumn("part", F.coalesce("fold", F.lit(outside)).cast("int"))


def held_out_contexts(parts: DataFrame, held: list[int]) -> DataFrame:
    """Rows once per ``held`` part (``ctx``): to 'validate' in their own, to 'train' for the others.

    Only rows of a part from 0 train.
    """
    ctx, part = F.col("ctx"), F.col("part")
    return (parts.select("*", F.explode(F.array(*[F.lit(h).cast("int") for h in held])).alias("ctx"))
            .where((part == ctx) | (part >= 0)).withColumn("role", F.when(part == ctx, "validate").otherwise("train")))


def prepare_family(rows: DataFrame, spec: FeatureSpec, family: str, group_cols: list[str] | None = None,
                   fit_filter=None, n_bins: int = 5) -> DataFrame:
    """Transform ``rows`` for ``family`` with state fitted on ``fit_filter`` rows.

    ``group_cols`` (for example ``["ctx"]``) fits one state per group; by default the
    state is fitted on rows whose ``split`` is 'train'.
    """
    group_cols = group_cols or []
    fit_rows = rows.where(fit_filter if fit_filter is not None else F.col("split") == "train")
    if family == "tree":
        return rows
    if family == "naive_bayes":
        cont = list(spec.continuous)
        edges = scaling.quantile_edges(fit_rows, cont, n_bins, group_cols)
        return scaling.assign_bins(rows, edges, cont, group_cols)
    if family == "knn":
        cols = list(spec.continuous)
    elif family == "linear":
        cols = list(spec.features)
    else:
        raise ValueError(f"unknown family {family}")
    stats = scaling.scaler_stats(fit_rows, cols, group_cols)
    return scaling.standardize(rows, stats, cols, group_cols)


def as_doubles(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) if c in spec.features else F.col(c)
                       for c in df.columns])


def feature_array(spec: FeatureSpec) -> F.Column:
    return F.array(*[F.col(f).cast("double") for f in spec.features])
