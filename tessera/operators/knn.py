"""Exact k-nearest-neighbour join.

Few candidates are compared with every query, in blocks of queries.
With more candidates, an index of boxes (``metric_index``) decides which groups of
them a query needs to meet at all.  Both ways give the same rows.

Inside a block, NumPy screens distances in float32, keeps every candidate that the rounding
bound cannot rule out and recomputes those exactly in float64; ties at the k-th distance go
to the lower candidate key.  Distances are computed from differences, so an exact duplicate
has distance 0.  Each row carries a context column (a fold, for cross-validation), so all
folds are searched in the same job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.distances import METRICS, exact_distance, screen_margin
from tessera.operators.metric_index import indexed_neighbours
from tessera.session import ship_package

QUERY_BLOCK = 4000
CANDIDATE_BLOCK = 128_000  # up to an eighth of it is compared without an index
SLICE = 16  # query rows per distance slice: small slices stay in cache


def _block_topk(q_ids, q_x, c_ids, c_lab, c_x, k, metric):
    """For each query row, its k nearest candidates: (query ids, candidate ids,
    distances, candidate labels), ties at the k-th distance to the lower key.

    A float32 pass screens candidates: the exact k nearest all lie within the k-th
    screened distance plus twice the rounding margin, so only those survivors get
    the exact float64 distance and the final choice.
    """
    order = np.argsort(c_ids, kind="stable")
    c_ids, c_lab, c_x = c_ids[order], c_lab[order], c_x[order]
    kk = min(k, len(c_ids))
    margin = screen_margin(q_x, c_x, metric)
    ct = np.ascontiguousarray(c_x.T, dtype=np.float32)
    q32 = q_x.astype(np.float32)
    dist_buf = np.empty((SLICE, len(c_ids)), dtype=np.float32)
    tmp_buf = np.empty((SLICE, len(c_ids)), dtype=np.float32)
    out_q, out_c, out_d = [], [], []
    for s in range(0, len(q_ids), SLICE):
        qs = q32[s:s + SLICE]
        dist, tmp = dist_buf[:len(qs)], tmp_buf[:len(qs)]
        np.subtract(qs[:, 0:1], ct[0], out=dist)
        if metric == "euclidean":
            np.multiply(dist, dist, out=dist)
        else:
            np.abs(dist, out=dist)
        for j in range(1, qs.shape[1]):
            np.subtract(qs[:, j:j + 1], ct[j], out=tmp)
            if metric == "euclidean":
                np.multiply(tmp, tmp, out=tmp)
            else:
                np.abs(tmp, out=tmp)
            dist += tmp
        kth = np.partition(dist, kk - 1, axis=1)[:, kk - 1].astype(np.float64)
        rows, cols = np.nonzero(dist <= (kth + 2 * margin[s:s + SLICE])[:, None])
        exact = exact_distance(q_x[s + rows] - c_x[cols], metric)
        # Rows come out grouped; within a row order by distance, then candidate key
        # (candidate positions follow key order), and keep the first kk.
        o = np.lexsort((cols, exact, rows))
        rows, cols, exact = rows[o], cols[o], exact[o]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left")
        keep = rank < kk
        out_q.append(q_ids[s:s + SLICE][rows[keep]])
        out_c.append(cols[keep])
        out_d.append(exact[keep])
    if not out_q:
        return None
    cols = np.concatenate(out_c)
    return np.concatenate(out_q), c_ids[cols], np.concatenate(out_d), c_lab[cols]


def knn_join(queries: DataFrame, candidates: DataFrame, features: list[str], k: int, metric: str,
             query_key: str, cand_key: str, cand_label: str, ctx_col: str = "ctx") -> DataFrame:
    """(ctx, query_id, rank, train_id, distance, train_label) for the k nearest candidates.

    ``queries`` and ``candidates`` both carry ``ctx_col``; a query only meets
    candidates of its own context.  Every query gets exactly k rows; a context with
    fewer candidates, or a missing feature value, is an error.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    if metric not in METRICS:
        raise ValueError(f"unknown distance {metric}")
    n_q = queries.groupBy(ctx_col).count().collect()
    ship_package(queries.sparkSession)
    n_c = {r[ctx_col]: r["count"] for r in candidates.groupBy(ctx_col).count().collect()}
    for r in n_q:
        if n_c.get(r[ctx_col], 0) < k:
            raise ValueError(f"k is {k}, but there are only {n_c.get(r[ctx_col], 0)} training rows")
    fx = [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)]
    x_cols = [f"_x{i}" for i in range(len(features))]
    q = queries.select(F.col(ctx_col).alias("ctx"), F.col(query_key).cast("long").alias("id"), *fx)
    c = candidates.select(F.col(ctx_col).alias("ctx"), F.col(cand_key).cast("long").alias("id"), F.col(cand_label).cast("int").alias("lab"), *fx)
    if n_c and max(n_c.values()) > CANDIDATE_BLOCK // 8:
        partial = indexed_neighbours(q, c, x_cols, k, metric, n_c, 4 * QUERY_BLOCK, CANDIDATE_BLOCK)
    else:
        partial = _all_pairs(q, c, x_cols, features, k, metric, max((math.ceil(r["count"] / QUERY_BLOCK) for r in n_q), default=1), len(n_q))
    w = Window.partitionBy("ctx", "query_id").orderBy("distance", "train_id")
    return (partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("ctx").alias(ctx_col), "query_id", F.col("rank").cast("int").alias("rank"),
                    "train_id", "distance", "train_label"))


def _all_pairs(q: DataFrame, c: DataFrame, x_cols: list[str], features: list[str], k: int, metric: str, blocks: int, n_ctx: int) -> DataFrame:
    """Each query's k nearest candidates; every block of queries gets a copy of all candidates of its context."""
    q = q.select("*", F.lit(None).cast("int").alias("lab"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("qb"), F.lit(0).alias("side"))
    c = c.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("qb"), F.lit(1).alias("side"))
    schema = T.StructType([T.StructField("ctx", q.schema["ctx"].dataType),
                           T.StructField("query_id", T.LongType()), T.StructField("train_id", T.LongType()),
                           T.StructField("distance", T.DoubleType()), T.StructField("train_label", T.IntegerType())])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        qs = pdf[pdf["side"] == 0]
        cs = pdf[pdf["side"] == 1]
        if qs.empty or cs.empty:
            return pd.DataFrame({n: [] for n in schema.fieldNames()})
        q_x = qs[x_cols].to_numpy(dtype=np.float64)
        c_x = cs[x_cols].to_numpy(dtype=np.float64)
        gaps = np.isnan(q_x).any(axis=0) | np.isnan(c_x).any(axis=0)
        if gaps.any():
            raise ValueError(f"missing values in {', '.join(f for f, gap in zip(features, gaps) if gap)}")
        res = _block_topk(qs["id"].to_numpy(), q_x, cs["id"].to_numpy(), cs["lab"].to_numpy(), c_x, k, metric)
        qi, ci, dist, lab = res
        return pd.DataFrame({"ctx": pdf["ctx"].iloc[0], "query_id": qi, "train_id": ci,
                             "distance": dist, "train_label": lab.astype("int32")})

    # The block groups are few but compute-heavy: an explicit partition count keeps
    # adaptive execution from packing several of them into one task.
    met = q.unionByName(c).repartition(max(1, n_ctx) * blocks, "ctx", "qb")
    return met.groupBy("ctx", "qb").applyInPandas(per_group, schema)


def vote(neighbours: DataFrame, group_cols: list[str], k_col: str | None = None, k: int | None = None,
         weights: str = "uniform") -> DataFrame:
    """(group..., query_id, class, votes) from the neighbours with rank <= k.

    Uniform: one vote each.  Distance: 1 / distance, except that when any of the
    k neighbours is at distance 0 only those vote, with weight 1.
    """
    limit = F.col(k_col) if k_col else F.lit(k)
    nb = neighbours.where(F.col("rank") <= limit)
    keys = [*group_cols, "query_id"]
    if weights == "uniform":
        wt = F.lit(1.0)
        src = nb
    elif weights == "distance":
        src = nb.withColumn("_zero", F.max((F.col("distance") == 0).cast("int")).over(Window.partitionBy(*keys)))
        wt = F.when(F.col("_zero") == 1, F.when(F.col("distance") == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
            .otherwise(1.0 / F.col("distance"))
    else:
        raise ValueError(f"unknown weighting {weights}")
    return src.groupBy(*keys, F.col("train_label").alias("class")).agg(F.sum(wt).alias("votes"))
