"""Standardisation and binning, fitted on training rows and applied to any rows.

Every fit takes optional ``group_cols`` (for example a fold or a configuration),
so one job fits the statistics of every fold at once.  Fitted state is tiny - a
few numbers per (group, feature) - and is applied either as literals (one group)
or through a broadcast join of one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles, long_form


def _attach(df: DataFrame, state: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add the state row of each row's group as columns.

    ``state`` has one row per group (a fold or configuration count, never a row
    count), so the broadcast is bounded.
    """
    if group_cols:
        return df.join(F.broadcast(state), group_cols)
    rows = state.collect()
    if len(rows) != 1:
        raise ValueError("expected exactly one state row without grouping")
    row = rows[0].asDict()
    return df.select("*", *[F.lit(v).cast(state.schema[k].dataType).alias(k) for k, v in row.items()])


def scaler_stats(df: DataFrame, features: list[str], group_cols: list[str] | None = None) -> DataFrame:
    """(group..., feature, mean, std, min, max) with population std; std 1 when min = max."""
    group_cols = group_cols or []
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__sd"),
                 F.min(x).alias(f"{f}__min"), F.max(x).alias(f"{f}__max")]
    wide = df.groupBy(*group_cols).agg(*aggs)
    items = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
                      F.when(F.col(f"{f}__min") == F.col(f"{f}__max"), F.lit(1.0))
                      .otherwise(F.col(f"{f}__sd")).alias("std"),
                      F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max"))
             for f in features]
    return wide.select(*group_cols, F.explode(F.array(*items)).alias("_s")).select(*group_cols, "_s.*")


def _wide_stats(stats: DataFrame, features: list[str], group_cols: list[str]) -> DataFrame:
    aggs = []
    for f in features:
        aggs += [F.max(F.when(F.col("feature") == f, F.col("mean"))).alias(f"{f}__mean"),
                 F.max(F.when(F.col("feature") == f, F.col("std"))).alias(f"{f}__std")]
    return stats.groupBy(*group_cols).agg(*aggs) if group_cols else stats.agg(*aggs)


def standardize(df: DataFrame, stats: DataFrame, features: list[str],
                group_cols: list[str] | None = None) -> DataFrame:
    """(x - mean) / std for ``features``; other columns pass through."""
    group_cols = group_cols or []
    joined = _attach(df, _wide_stats(stats, features, group_cols), group_cols)
    out = []
    for c in df.columns:
        if c in features:
            out.append(((F.col(c).cast("double") - F.col(f"{c}__mean")) / F.col(f"{c}__std")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def uniform_edges(df: DataFrame, features: list[str], n_bins: int,
                  group_cols: list[str] | None = None) -> DataFrame:
    """(group..., feature, edge_index, edge): min + i * (max - min) / n_bins, i = 0..n_bins.

    Repeated edges are kept, so a constant feature has n_bins + 1 equal edges.
    """
    if n_bins < 1:
        raise ValueError("n_bins must be >= 1")
    group_cols = group_cols or []
    return edges_between(scaler_stats(df, features, group_cols), n_bins, group_cols)


def edges_between(stats: DataFrame, n_bins: int, group_cols: list[str]) -> DataFrame:
    """``uniform_edges`` from known limits (group..., feature, min, max)."""
    step = (F.col("max") - F.col("min")) / F.lit(float(n_bins))
    return stats.select(*group_cols, "feature", "min", "max", step.alias("_step"),
                        F.explode(F.sequence(F.lit(0), F.lit(n_bins))).alias("edge_index")).select(
        *group_cols, "feature", F.col("edge_index").cast("int").alias("edge_index"),
        F.when(F.col("edge_index") == n_bins, F.col("max"))
        .otherwise(F.col("min") + F.col("edge_index") * F.col("_step")).alias("edge"))


def quantile_edges(df: DataFrame, features: list[str], n_bins, group_cols: list[str] | None = None,
                   bins_col: str | None = None) -> DataFrame:
    """(group..., feature, edge_index, edge): exact percentiles at i / n_bins, repeats removed.

    ``n_bins`` is an int, or a list of bin counts fitted in the same pass; then
    ``bins_col`` (default ``n_bins``) is part of the output key.
    """
    group_cols = list(group_cols or [])
    return quantile_edges_of_values(long_form(df, features, keep=group_cols), n_bins, group_cols, bins_col)


def quantile_edges_of_values(long: DataFrame, n_bins, group_cols: list[str], bins_col: str | None = None,
                             count_col: str | None = None) -> DataFrame:
    """``quantile_edges`` of (group..., feature, value) rows, each standing for ``count_col`` values."""
    if isinstance(n_bins, int):
        n_bins = [n_bins]
        keys = []
    else:
        n_bins = sorted({int(b) for b in n_bins})
        keys = [bins_col or "n_bins"]
    if any(b < 1 for b in n_bins):
        raise ValueError("n_bins must be >= 1")
    targets = [{**({keys[0]: b} if keys else {}), "_i": i, "prob": i / b}
               for b in n_bins for i in range(b + 1)]
    q = exact_quantiles(long, group_cols + ["feature"], targets, count_col=count_col)
    distinct = q.select(*group_cols, *keys, "feature", "quantile").distinct()
    from pyspark.sql import Window
    w = Window.partitionBy(*group_cols, *keys, "feature").orderBy("quantile")
    return distinct.select(*group_cols, *keys, "feature",
                           (F.row_number().over(w) - 1).cast("int").alias("edge_index"),
                           F.col("quantile").alias("edge"))


def edge_arrays(edges: DataFrame, features: list[str], group_cols: list[str]) -> DataFrame:
    """One row per group with an ascending edge array per feature."""
    sorted_edges = F.array_sort(F.collect_list(F.struct("edge_index", "edge")))
    per = edges.groupBy(*group_cols, "feature").agg(
        F.transform(sorted_edges, lambda s: s["edge"]).alias("_edges"))
    aggs = [F.max(F.when(F.col("feature") == f, F.col("_edges"))).alias(f"{f}__edges") for f in features]
    return per.groupBy(*group_cols).agg(*aggs) if group_cols else per.agg(*aggs)


def bin_of(x, edges):
    """Left-closed bin of x for ascending edges e0..em: the count of interior edges
    e1..e(m-1) that are <= x; out-of-range values clip to the end bins."""
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(
        F.size(F.filter(interior, lambda e: e <= x)).cast("int"))


def assign_bins(df: DataFrame, edges: DataFrame, features: list[str],
                group_cols: list[str] | None = None) -> DataFrame:
    """Replace each feature by its bin number (int); other columns pass through."""
    group_cols = group_cols or []
    joined = _attach(df, edge_arrays(edges, features, group_cols), group_cols)
    out = []
    for c in df.columns:
        if c in features:
            out.append(bin_of(F.col(c).cast("double"), F.col(f"{c}__edges")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
