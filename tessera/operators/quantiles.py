"""Exact and approximate percentiles of many columns and groups at once.

Spark's ``percentile`` keeps every distinct value of a group in one buffer, which
for a global statistic over a huge table lands in a single task.  The exact
operator here never does that:

1. count rows per (group, value) - a partially aggregated shuffle - and keep the
   counts;
2. cut each group's distinct values into at most ``n_buckets`` ranges with an
   approximate percentile over the *distinct* values, so every range holds a
   similar number of them;
3. total each range: a table of groups x buckets numbers, small enough for the
   driver, which turns it into the starting rank of every range and finds the
   ranges holding the wanted order statistics;
4. only those ranges are ranked exactly with a running sum, and the two order
   statistics around each target position ``prob * (n - 1)`` are interpolated
   linearly, as ``numpy.percentile`` does.

Work per task is bounded by a range, not by a group.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 256
APPROX_ACCURACY = 10000


def long_form(df: DataFrame, columns: list[str], keep: list[str] | None = None,
              name_col: str = "feature", value_col: str = "value", keep_missing: bool = False) -> DataFrame:
    """Unpivot ``columns`` into (keep..., feature, value) rows; NULL values are dropped by default."""
    keep = keep or []
    stacked = df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col))
                      for c in columns])
        ).alias("_kv"),
    ).select(*keep, "_kv.*")
    return stacked if keep_missing else stacked.where(F.col(value_col).isNotNull())


def _key(row, cols):
    return tuple(row[c] for c in cols)


def exact_quantiles(long_df: DataFrame, group_cols: list[str], targets: list[dict],
                    value_col: str = "value", n_buckets: int = DEFAULT_BUCKETS,
                    count_col: str | None = None) -> DataFrame:
    """Linearly interpolated percentiles at position ``prob * (n - 1)``.

    ``long_df`` holds (group_cols..., value) rows without NULLs.  ``targets`` is a
    list of dicts, each with ``prob`` and label entries; an entry named like a
    group column restricts the target to that group (to ask different groups for
    different probabilities).  The result has one row per group and matching
    target: the group columns, the target's labels and ``quantile``.  Groups
    without values are absent.  With ``count_col`` each row stands for that many.
    """
    spark = long_df.sparkSession
    n_rows = F.sum(count_col) if count_col else F.count(F.lit(1))
    counts = (long_df.groupBy(*group_cols, value_col).agg(n_rows.alias("_c"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        fracs = [i / n_buckets for i in range(1, n_buckets)]
        bound_rows = counts.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("_distinct"),
            F.percentile_approx(value_col, fracs, APPROX_ACCURACY).alias("_bounds")).collect()
        bounds_schema = T.StructType(
            [counts.schema[g] for g in group_cols]
            + [T.StructField("_bounds", T.ArrayType(T.DoubleType()))])
        bounds = spark.createDataFrame(
            [(*_key(r, group_cols), sorted(set(r["_bounds"])) if r["_distinct"] > n_buckets else [])
             for r in bound_rows], bounds_schema)
        # One row of at most n_buckets - 1 doubles per group: a bounded broadcast.
        bucketed = counts.join(F.broadcast(bounds), group_cols).select(
            *group_cols, value_col, "_c",
            F.size(F.filter("_bounds", lambda b: b < F.col(value_col))).alias("_bucket"))
        totals = bucketed.groupBy(*group_cols, "_bucket").agg(F.sum("_c").alias("_bc")).collect()

        per_group: dict[tuple, list[tuple[int, int]]] = {}
        for r in totals:
            per_group.setdefault(_key(r, group_cols), []).append((r["_bucket"], r["_bc"]))
        label_names = sorted({k for t in targets for k in t if k != "prob" and k not in group_cols})
        wanted, needed, ranks = [], [], []
        for g, buckets in per_group.items():
            buckets.sort()
            starts, n = [], 0
            for b, c in buckets:
                starts.append((b, n, n + c))
                n += c
            for t in targets:
                if any(t.get(c, g[i]) != g[i] for i, c in enumerate(group_cols)):
                    continue
                pos = t["prob"] * (n - 1)
                r0, r1 = math.floor(pos), math.ceil(pos)
                wanted.append((*g, *[t.get(k) for k in label_names], r0, r1, pos - r0))
                for rank in (r0, r1):
                    ranks.append((*g, rank))
                    for b, lo, hi in starts:
                        if lo <= rank < hi:
                            needed.append((*g, b, lo))
        if not wanted:
            return spark.createDataFrame([], T.StructType(
                [counts.schema[g] for g in group_cols]
                + [T.StructField(k, T.StringType()) for k in label_names]
                + [T.StructField("quantile", T.DoubleType())]))
        group_fields = [counts.schema[g] for g in group_cols]
        needed_df = spark.createDataFrame(
            sorted(set(needed)),
            T.StructType(group_fields + [T.StructField("_bucket", T.IntegerType()),
                                         T.StructField("_off", T.LongType())]))
        ranks_df = spark.createDataFrame(
            sorted(set(ranks)), T.StructType(group_fields + [T.StructField("_rank", T.LongType())]))
        running = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        ranked = (bucketed.join(F.broadcast(needed_df), [*group_cols, "_bucket"])
                  .withColumn("_hi", F.col("_off") + F.sum("_c").over(running))
                  .withColumn("_lo", F.col("_hi") - F.col("_c")))
        # Only the (at most two per target) values sitting at wanted ranks come back.
        hits = (ranked.join(F.broadcast(ranks_df), group_cols)
                .where((F.col("_rank") >= F.col("_lo")) & (F.col("_rank") < F.col("_hi")))
                .select(*group_cols, "_rank", value_col).collect())
        value_at = {(*_key(r, group_cols), r["_rank"]): r[value_col] for r in hits}

        def at(g, rank):
            return value_at[(*g, rank)]

        out = []
        for row in wanted:
            g = tuple(row[: len(group_cols)])
            labels = row[len(group_cols): len(group_cols) + len(label_names)]
            r0, r1, frac = row[-3:]
            v0, v1 = at(g, r0), at(g, r1)
            out.append((*g, *labels, v0 if frac == 0 else v0 + (v1 - v0) * frac))
        label_fields = []
        for k in label_names:
            sample = next(t[k] for t in targets if k in t)
            label_fields.append(T.StructField(
                k, T.IntegerType() if isinstance(sample, int) else
                T.DoubleType() if isinstance(sample, float) else T.StringType()))
        schema = T.StructType([counts.schema[g] for g in group_cols] + label_fields
                              + [T.StructField("quantile", T.DoubleType())])
        return spark.createDataFrame(out, schema)
    finally:
        counts.unpersist()


def approx_quantiles(long_df: DataFrame, group_cols: list[str], probs: list[float],
                     value_col: str = "value", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One pass, mergeable-sketch percentiles: rank error at most about n / accuracy."""
    return long_df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, accuracy).alias("quantiles"))
