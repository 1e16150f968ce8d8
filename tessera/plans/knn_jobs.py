"""Nearest-neighbour jobs: neighbour joins, votes, sweeps and cross-validation.

Features are the 'knn' family (continuous standardised on training rows).  A
sweep computes the neighbours once per distance at the largest k of the grid and
derives every smaller k by rank, so 16 configurations cost two joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import argmax_label, round_doubles
from tessera.operators import knn, metrics
from tessera.plans.context import HOLDOUT, Study, grid, study


def _split_rows(s: Study, rows: DataFrame):
    q = rows.where(F.col("split") == "test").withColumn("ctx", F.lit(HOLDOUT))
    c = rows.where(F.col("split") == "train").withColumn("ctx", F.lit(HOLDOUT))
    return q, c


def neighbours(s: Study, k: int, metric: str, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else s.family("knn")
    q, c = _split_rows(s, rows)
    return knn.knn_join(q, c, list(s.spec.features), k, metric, s.key, s.key, s.label)


def _join_job(spark, tables_dir, metric, job, k=5):
    s = study(spark, tables_dir, job)
    nb = neighbours(s, k, metric)
    return round_doubles(nb.select("query_id", "rank", "train_id", "distance", "train_label"))


def knn_join_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest training rows of every test row by Euclidean distance."""
    return _join_job(spark, tables_dir, "euclidean", "knn_join_euclidean")


def knn_join_manhattan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest training rows of every test row by Manhattan distance."""
    return _join_job(spark, tables_dir, "manhattan", "knn_join_manhattan")


def predictions(nb: DataFrame, group_cols: list[str], k_col=None, k=None, weights="uniform") -> DataFrame:
    votes = knn.vote(nb, group_cols, k_col=k_col, k=k, weights=weights)
    return argmax_label(votes, [*group_cols, "query_id"], "class", "votes").withColumnRenamed(
        "class", "prediction")


def _with_truth(s: Study, pred: DataFrame) -> DataFrame:
    truth = s.design.select(F.col(s.key).alias("query_id"), F.col(s.label).alias("target"))
    return pred.join(truth, "query_id")


def knn_predict_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of the 31 nearest (Manhattan) training rows for every test row."""
    s = study(spark, tables_dir, "knn_predict_uniform")
    pred = _with_truth(s, predictions(neighbours(s, 31, "manhattan"), [], k=31))
    return pred.select(F.col("query_id").alias(s.key), "target", "prediction")


def knn_predict_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-distance vote of the 5 nearest (Manhattan) training rows for every test row."""
    s = study(spark, tables_dir, "knn_predict_weighted")
    pred = _with_truth(s, predictions(neighbours(s, 5, "manhattan"), [], k=5, weights="distance"))
    return pred.select(F.col("query_id").alias(s.key), "target", "prediction")


def knn_proba(spark: SparkSession, tables_dir: str, k: int = 31) -> DataFrame:
    """Uniform-vote class shares of the 31 nearest training rows, every training class."""
    s = study(spark, tables_dir, "knn_proba")
    votes = knn.vote(neighbours(s, k, "manhattan"), [], k=k)
    classes = sorted(r[0] for r in s.design.where(F.col("split") == "train").select(s.label).distinct().collect())
    grid_ = s.design.where(F.col("split") == "test").select(
        F.col(s.key).alias("query_id"), F.explode(F.array(*[F.lit(c) for c in classes])).alias("class"))
    out = grid_.join(votes, ["query_id", "class"], "left").select(
        F.col("query_id").alias(s.key), F.col("class").cast("int"),
        (F.coalesce("votes", F.lit(0.0)) / F.lit(float(k))).alias("proba"))
    return round_doubles(out)


def sweep_predictions(s: Study, configs: list[dict]) -> DataFrame:
    """(config_id, query_id, prediction) for every grid configuration on the test rows."""
    rows = s.family("knn")
    return grid_votes(configs, lambda k, metric: neighbours(s, k, metric, rows), [])


def grid_votes(configs: list[dict], nearest: Callable[[int, str], DataFrame], group_cols: list[str]) -> DataFrame:
    """(group..., config_id, query_id, prediction), where ``nearest`` finds k neighbours by a distance."""
    parts = []
    for metric in sorted({c["distance"] for c in configs}):
        cfgs = [c for c in configs if c["distance"] == metric]
        kmax = max(c["k"] for c in cfgs)
        nb = nearest(kmax, metric)
        for weights in sorted({c["weights"] for c in cfgs}):
            sel = F.array(*[F.struct(F.lit(c["config_id"]).cast("long").alias("config_id"),
                                     F.lit(c["k"]).alias("_k")) for c in cfgs if c["weights"] == weights])
            # Each neighbour is tagged with every configuration whose k reaches its rank.
            tagged = nb.select("*", F.explode(F.filter(sel, lambda c: c["_k"] >= F.col("rank"))).alias("_c")) \
                .select("*", "_c.config_id", "_c._k").drop("_c")
            parts.append(predictions(tagged, [*group_cols, "config_id"], k_col="_k", weights=weights))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sweep_knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of every kNN configuration of the search grid."""
    s = study(spark, tables_dir, "sweep_knn")
    configs = grid(spark, tables_dir, "knn")
    acc = metrics.accuracy(_with_truth(s, sweep_predictions(s, configs)), ["config_id"], "target")
    cfg = spark.createDataFrame([(c["config_id"], c["k"], c["distance"], c["weights"]) for c in configs],
                                "config_id long, k int, distance string, weights string")
    return round_doubles(cfg.join(acc, "config_id", "left").select("config_id", "k", "distance", "weights",
                                                                   "accuracy"))


def cv_accuracy(s: Study, k: int, metric: str, weights: str = "uniform") -> DataFrame:
    """(fold, n, accuracy) with the scaler refitted inside every fold."""
    ctx = s.contexts(with_holdout=False)
    rows = s.family_in_contexts("knn", ctx)
    q = rows.where(F.col("role") == "validate")
    c = rows.where(F.col("role") == "train")
    nb = knn.knn_join(q, c, list(s.spec.features), k, metric, s.key, s.key, s.label)
    pred = predictions(nb, ["ctx"], k=k, weights=weights)
    truth = q.select("ctx", F.col(s.key).alias("query_id"), F.col(s.label).alias("target"))
    return metrics.accuracy(pred.join(truth, ["ctx", "query_id"]), ["ctx"], "target").withColumnRenamed(
        "ctx", "fold")


def cv_summary(per_fold: DataFrame) -> DataFrame:
    """Fold rows plus a row with fold NULL holding the mean (accuracy) and population std."""
    summ = per_fold.agg(F.avg("accuracy").alias("accuracy"), F.stddev_pop("accuracy").alias("std"))
    folds = per_fold.select(F.col("fold").cast("int"), F.col("n").cast("long"), "accuracy",
                            F.lit(None).cast("double").alias("std"))
    total = summ.select(F.lit(None).cast("int").alias("fold"), F.lit(None).cast("long").alias("n"),
                        "accuracy", "std")
    return folds.unionByName(total)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold CV accuracy of kNN (k 31, Manhattan, uniform), scaling refitted per fold."""
    s = study(spark, tables_dir, "cross_validate")
    return round_doubles(cv_summary(cv_accuracy(s, 31, "manhattan")))


def knn_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform kNN sweep on the holdout split; the best configuration is cross-validated."""
    s = study(spark, tables_dir, "knn_study")
    configs = [c for c in grid(spark, tables_dir, "knn") if c["weights"] == "uniform"]
    preds = _with_truth(s, sweep_predictions(s, configs)).cache()
    acc = {r["config_id"]: r["accuracy"] for r in
           metrics.accuracy(preds, ["config_id"], "target").collect()}
    ordered = sorted(configs, key=lambda c: (-(acc.get(c["config_id"]) or -1.0), c["grid_index"]))
    best = ordered[0]
    cv = cv_accuracy(s, best["k"], best["distance"]).collect()
    import statistics
    cv_vals = [r["accuracy"] for r in cv]
    cv_mean, cv_std = statistics.fmean(cv_vals), statistics.pstdev(cv_vals)
    rows = [(c["config_id"], c["k"], c["distance"], acc.get(c["config_id"]), c is best,
             cv_mean if c is best else None, cv_std if c is best else None) for c in configs]
    out = spark.createDataFrame(rows, "config_id long, k int, distance string, test_accuracy double, "
                                      "is_best boolean, cv_mean double, cv_std double")
    out.write.parquet(f"{s.run_dir}/knn_sweep")
    best_pred = preds.where(F.col("config_id") == best["config_id"])
    best_pred.write.parquet(f"{s.run_dir}/best_test_predictions")
    metrics.classification_report(best_pred, [], "target").drop("_order", "class").write.parquet(
        f"{s.run_dir}/best_classification_report")
    preds.unpersist()
    return round_doubles(out)
