"""Categorical naive Bayes jobs on the 'naive_bayes' family (continuous features
replaced by training-row quantile bins, categorical codes as they are)."""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import round_doubles
from tessera.operators import held_out, metrics, naive_bayes, scaling
from tessera.plans.context import HOLDOUT, Study, grid, study
from tessera.plans.prepare import N_SPLITS
from tessera.session import cut_lineage


def _train_test(s: Study, n_bins: int = 5):
    rows = s.family("naive_bayes", n_bins)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _model(s: Study, alpha: float, n_bins: int = 5):
    train, test = _train_test(s, n_bins)
    return naive_bayes.fit(train, list(s.spec.features), s.label, alpha), test


def nb_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts and unsmoothed priors of the training rows."""
    s = study(spark, tables_dir, "nb_priors")
    m, _ = _model(s, 1.0)
    return round_doubles(m.priors.select(F.col("class").cast("int"), "n", "prior"))


def nb_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed log-likelihood of every (feature, training value, class), plus unseen rows."""
    s = study(spark, tables_dir, "nb_likelihoods")
    m, _ = _model(s, 1.0)
    return round_doubles(m.likelihoods.select("feature", "value", F.col("class").cast("int"), "count",
                                              "log_prob"))


def _with_target(s: Study, pred: DataFrame, rows: DataFrame) -> DataFrame:
    return pred.join(rows.select(s.key, s.label), s.key).select(
        s.key, F.col(s.label).alias("target"), "prediction")


def nb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-posterior class of every test row (alpha 1, 5 bins)."""
    s = study(spark, tables_dir, "nb_predict")
    m, test = _model(s, 1.0)
    pred = naive_bayes.predict(m, test, s.key, list(s.spec.features))
    return _with_target(s, pred, test)


def nb_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior class probabilities of every test row."""
    s = study(spark, tables_dir, "nb_proba")
    m, test = _model(s, 1.0)
    pr = naive_bayes.proba(m, test, s.key, list(s.spec.features))
    return round_doubles(pr.select(s.key, F.col("class").cast("int"), "proba"))


def nb_zero_probability_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, test rows whose value has zero count in some class (alpha 0)."""
    s = study(spark, tables_dir, "nb_zero_probability_audit")
    m, test = _model(s, 0.0)
    audit = naive_bayes.zero_probability_audit(m, test, s.key, list(s.spec.features))
    feats = spark.createDataFrame([(f,) for f in s.spec.features], "feature string")
    return feats.join(audit.select("feature", "n_zero"), "feature", "left").select(
        "feature", F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"))


def conditional_table(m) -> DataFrame:
    lik = m.likelihoods.where(F.col("value").isNotNull())
    wide = lik.groupBy(*m.group_cols, "feature", "value").agg(
        F.max(F.when(F.col("class") == 0, F.exp("log_prob"))).alias("p_0"),
        F.max(F.when(F.col("class") == 1, F.exp("log_prob"))).alias("p_1"))
    ratio = F.when(F.col("p_0") == 0, F.lit(None).cast("double")).otherwise(F.col("p_1") / F.col("p_0"))
    return wide.select("feature", "value", "p_0", "p_1", ratio.alias("ratio"))


def conditional_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P(value | class) for classes 0 and 1 side by side, with their ratio."""
    s = study(spark, tables_dir, "conditional_probabilities")
    m, _ = _model(s, 1.0)
    return round_doubles(conditional_table(m))


def _edges(values: DataFrame, binnings: list[tuple[int, str]]) -> DataFrame:
    """(part, binning, feature, edge_index, edge) from counted values; a binning is its place in the list."""
    out = []
    for strategy in sorted({b[1] for b in binnings}):
        sizes = {n: i for i, (n, kind) in enumerate(binnings) if kind == strategy}
        if strategy == "quantile":
            found = scaling.quantile_edges_of_values(values, list(sizes), ["part"], "n_bins", "n")
            places = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
            out.append(found.withColumn("binning", F.element_at(places, F.col("n_bins"))).drop("n_bins"))
        elif strategy == "uniform":
            limits = values.groupBy("part", "feature").agg(F.min("value").alias("min"), F.max("value").alias("max"))
            out += [scaling.edges_between(limits, n, ["part"]).withColumn("binning", F.lit(i)) for n, i in sizes.items()]
        else:
            raise ValueError(f"unknown bin strategy {strategy}")
    edges = out[0]
    for more in out[1:]:
        edges = edges.unionByName(more)
    return cut_lineage(edges)


def sweep_models(s: Study, configs: list[dict], parts: DataFrame, held: list[int], binned: list[str] | None = None):
    """(part, config_id, key, prediction) for the rows of the ``held`` parts, and the models.

    Each part is predicted by models, bins included, of the rows of all other parts.  Rows
    are counted once per value; bins, folds and smoothing only regroup those counts.
    ``binned`` names the features to bin, by default the continuous ones.
    """
    feats, binned = list(s.spec.features), list(binned or s.spec.continuous)
    binnings = sorted({(int(c["n_bins"]), c.get("bin_strategy") or "quantile") for c in configs})
    counts = cut_lineage(held_out.training_counts(parts, feats, s.label, "part", held))
    edges = _edges(counts.where(F.col("feature").isin(binned)), binnings)
    every = F.explode(F.array(*[F.lit(i) for i in range(len(binnings))])).alias("binning")
    # One row per part, binning and feature: a bounded broadcast.
    per_feature = edges.groupBy("part", "binning", "feature").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("edge_index", "edge"))), lambda e: e["edge"]).alias("edges"))
    place = F.when(F.col("edges").isNotNull(), scaling.bin_of(F.col("value"), F.col("edges"))).otherwise(F.col("value").cast("long").cast("int"))
    cells = cut_lineage(counts.select("*", every).join(F.broadcast(per_feature), ["part", "binning", "feature"], "left")
                        .groupBy("part", "binning", "feature", place.alias("value"), "class").agg(F.sum("n").alias("count")))
    cfg = s.design.sparkSession.createDataFrame(
        [(int(c["config_id"]), binnings.index((int(c["n_bins"]), c.get("bin_strategy") or "quantile")), float(c["alpha"])) for c in configs],
        "config_id long, binning int, alpha double")
    everyone = F.col("feature") == held_out.ALL_ROWS
    model = naive_bayes.fit_grid(cells.where(everyone).select("part", "binning", "class", F.col("count").alias("n")),
                                 cells.where(~everyone), cfg, ["binning"], ["part", "config_id"])
    model.edges = edges
    scored = scaling.assign_bins(parts.where(F.col("part").isin(held)).select("*", every), edges, binned, ["part", "binning"])
    scored = scored.join(F.broadcast(cfg.drop("alpha")), "binning")
    return naive_bayes.predict(model, scored, s.key, feats), model


def sweep_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of every naive Bayes configuration (smoothing x bin count) of the grid."""
    s = study(spark, tables_dir, "sweep_nb")
    configs = grid(spark, tables_dir, "naive_bayes")
    pred, _ = sweep_models(s, configs, s.parts(), [HOLDOUT])
    truth = s.design.select(s.key, F.col(s.label).alias("target"))
    acc = metrics.accuracy(pred.join(truth, s.key), ["config_id"], "target")
    cfg = spark.createDataFrame([(c["config_id"], float(c["alpha"]), c["n_bins"]) for c in configs],
                                "config_id long, alpha double, n_bins int")
    return round_doubles(cfg.join(acc, "config_id", "left").select("config_id", "alpha", "n_bins", "accuracy"))


def nb_cv(s: Study, alpha: float, n_bins: int) -> list[float]:
    """Per-fold accuracies with binning refitted inside every fold."""
    parts, held = s.parts(), list(range(N_SPLITS))
    pred, _ = sweep_models(s, [{"config_id": 0, "n_bins": n_bins, "alpha": alpha}], parts, held)
    acc = metrics.accuracy(pred.join(parts.select(s.key, F.col(s.label).alias("target")), s.key), ["part"], "target").collect()
    return [r["accuracy"] for r in sorted(acc, key=lambda r: r["part"])]


def naive_bayes_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes sweep on the holdout split; the best configuration is cross-validated."""
    s = study(spark, tables_dir, "naive_bayes_study")
    configs = grid(spark, tables_dir, "naive_bayes")
    pred, model = sweep_models(s, configs, s.parts(), [HOLDOUT])
    truth = s.design.select(s.key, F.col(s.label).alias("target"))
    preds = pred.drop("part").join(truth, s.key).cache()
    acc = {r["config_id"]: r["accuracy"] for r in metrics.accuracy(preds, ["config_id"], "target").collect()}
    best = sorted(configs, key=lambda c: (-(acc.get(c["config_id"]) or -1.0), c["grid_index"]))[0]
    folds = nb_cv(s, float(best["alpha"]), best["n_bins"])
    cv_mean, cv_std = statistics.fmean(folds), statistics.pstdev(folds)
    rows = [(c["config_id"], float(c["alpha"]), c["n_bins"], acc.get(c["config_id"]), c is best,
             cv_mean if c is best else None, cv_std if c is best else None) for c in configs]
    out = spark.createDataFrame(rows, "config_id long, alpha double, n_bins int, test_accuracy double, "
                                      "is_best boolean, cv_mean double, cv_std double")
    out.write.parquet(f"{s.run_dir}/nb_sweep")
    preds.where(F.col("config_id") == best["config_id"]).write.parquet(f"{s.run_dir}/best_test_predictions")
    best_lik = model.likelihoods.where(F.col("config_id") == best["config_id"])
    from tessera.operators.naive_bayes import NaiveBayesModel
    conditional_table(NaiveBayesModel(["config_id"], model.priors, best_lik, model.vocabulary)).write.parquet(
        f"{s.run_dir}/best_conditional_probabilities")
    preds.unpersist()
    return round_doubles(out)
