"""Least squares, logistic regression, LDA and QDA on the 'linear' family
(all features standardised with training-row statistics)."""

from __future__ import annotations

import statistics

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import argmax_label, round_doubles, safe_sigmoid, softmax_shares
from tessera.operators import held_out, linear, logistic, metrics
from tessera.plans.context import HOLDOUT, Study, grid, study
from tessera.plans.features import as_parts
from tessera.plans.prepare import N_SPLITS
from tessera.session import write_table

DEFAULT_LOGISTIC = logistic.GDConfig(learning_rate=0.1, n_epochs=2000, tol=1e-8, reg=0.1)
REG_PARAM = 1e-6


def _rows(s: Study):
    rows = s.family("linear")
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def two_classes(m: linear.ClassMoments) -> list:
    """The two classes that every group has."""
    found = {tuple(classes) for classes in m.classes.values()}
    if len(found) != 1 or len(min(found)) != 2:
        raise ValueError(f"this model needs the same two classes everywhere, found {sorted(found)}")
    return list(min(found))


def _two_classes(s: Study, train: DataFrame) -> list:
    classes = sorted(r[0] for r in train.select(s.label).distinct().collect())
    if len(classes) != 2:
        raise ValueError(f"this model needs exactly two classes, found {len(classes)}")
    return classes


# ---------------------------------------------------------------- least squares

def ls_models(s: Study, train: DataFrame, lambdas: dict, group_cols: list[str] | None = None) -> dict:
    """{key: weights (features..., intercept)}; with ``group_cols`` each key is a group tuple."""
    group_cols = group_cols or []
    lo, hi = _two_classes(s, train)
    t = F.when(F.col(s.label) == hi, F.lit(1.0)).otherwise(F.lit(-1.0))
    sums = linear.gram_sums(train, list(s.spec.features), t, group_cols)
    out = {}
    for key, lam in lambdas.items():
        gram, rhs = sums[key if group_cols else ()]
        out[key] = linear.solve_least_squares(gram, rhs, lam)
    return out


def _coef_params(features: list[str], w: np.ndarray) -> dict:
    vals = {f"w_{f}": float(w[i]) for i, f in enumerate(features)}
    vals["intercept"] = float(w[-1])
    return vals


def _coef_rows(features: list[str], w: np.ndarray) -> list[tuple[str, float]]:
    return [(f, float(w[i])) for i, f in enumerate(features)] + [("intercept", float(w[-1]))]


def ls_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares classifier weights (targets -1/+1, no ridge) per term."""
    s = study(spark, tables_dir, "ls_fit")
    train, _ = _rows(s)
    w = ls_models(s, train, {0.0: 0.0})[0.0]
    return round_doubles(spark.createDataFrame(_coef_rows(list(s.spec.features), w), "term string, coef double"))


def ls_fit_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge least-squares weights for every lambda of the grid (one shared aggregation)."""
    s = study(spark, tables_dir, "ls_fit_ridge")
    train, _ = _rows(s)
    configs = grid(spark, tables_dir, "least_squares")
    ws = ls_models(s, train, {c["config_id"]: float(c["reg"]) for c in configs})
    rows = [(cid, term, coef) for cid, w in ws.items() for term, coef in _coef_rows(list(s.spec.features), w)]
    return round_doubles(spark.createDataFrame(rows, "config_id long, term string, coef double"))


def _scored(s: Study, rows: DataFrame, params: dict, group_col: str | None = None) -> DataFrame:
    if group_col is None:
        with_p = linear.attach_params(rows, {(): params[()]}, [])
    else:
        with_p = linear.attach_params(rows, {(k,): v for k, v in params.items()}, [group_col])
    return with_p.withColumn("score", linear.linear_score(list(s.spec.features)))


def ls_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """x . coef + intercept of the least-squares classifier for every test row."""
    s = study(spark, tables_dir, "ls_scores")
    train, test = _rows(s)
    w = ls_models(s, train, {0.0: 0.0})[0.0]
    out = _scored(s, test, {(): _coef_params(list(s.spec.features), w)})
    return round_doubles(out.select(s.key, "score"))


def ls_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares class of every test row: the higher class when the score is >= 0."""
    s = study(spark, tables_dir, "ls_predict")
    train, test = _rows(s)
    lo, hi = _two_classes(s, train)
    w = ls_models(s, train, {0.0: 0.0})[0.0]
    out = _scored(s, test, {(): _coef_params(list(s.spec.features), w)})
    return out.select(s.key, F.col(s.label).alias("target"),
                      F.when(F.col("score") >= 0, F.lit(hi)).otherwise(F.lit(lo)).alias("prediction"))


def _explode_configs(rows: DataFrame, ids: list) -> DataFrame:
    return rows.select("*", F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("config_id"))


def ls_sweep_predictions(s: Study, train, test, configs) -> tuple[DataFrame, dict]:
    lo, hi = _two_classes(s, train)
    ws = ls_models(s, train, {c["config_id"]: float(c["reg"]) for c in configs})
    params = {cid: _coef_params(list(s.spec.features), w) for cid, w in ws.items()}
    scored = _scored(s, _explode_configs(test, list(ws)), params, "config_id")
    pred = scored.select("config_id", s.key, F.col(s.label).alias("target"), "score",
                         F.when(F.col("score") >= 0, F.lit(hi)).otherwise(F.lit(lo)).alias("prediction"))
    return pred, ws


def sweep_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of the least-squares classifier for every ridge penalty of the grid."""
    s = study(spark, tables_dir, "sweep_ridge")
    train, test = _rows(s)
    configs = grid(spark, tables_dir, "least_squares")
    pred, _ = ls_sweep_predictions(s, train, test, configs)
    acc = metrics.accuracy(pred, ["config_id"], "target")
    cfg = spark.createDataFrame([(c["config_id"], float(c["reg"])) for c in configs], "config_id long, reg double")
    return round_doubles(cfg.join(acc, "config_id", "left").select("config_id", "reg", "accuracy"))


# ---------------------------------------------------------------- logistic

def _gd_config(c: dict) -> logistic.GDConfig:
    return logistic.GDConfig(float(c["learning_rate"]), int(c["n_epochs"]), float(c["tol"]), float(c["reg"]))


def logistic_models(s: Study, rows: DataFrame, models: list[tuple[int, logistic.GDConfig]],
                    ctx_col: str | None = None) -> list[logistic.FitResult]:
    """Fit (context, config) models; without ``ctx_col`` every model uses all ``rows``."""
    _, hi = _two_classes(s, rows)
    data = rows.withColumn("_y", (F.col(s.label) == hi).cast("double"))
    if ctx_col is None:
        data = data.withColumn("_ctx", F.lit(HOLDOUT))
        ctx_col = "_ctx"
    return logistic.fit_many(data, ctx_col, "_y", list(s.spec.features), models)


def _logistic_default(s: Study, train):
    return logistic_models(s, train, [(HOLDOUT, DEFAULT_LOGISTIC)])[0]


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic weights by full-batch gradient descent (rate 0.1, lambda 0.1, tol 1e-8)."""
    s = study(spark, tables_dir, "logistic_fit")
    train, _ = _rows(s)
    r = _logistic_default(s, train)
    w = np.append(r.coef, r.intercept)
    return round_doubles(spark.createDataFrame(_coef_rows(list(s.spec.features), w), "term string, coef double"))


def _logistic_grid(s: Study, spark, tables_dir):
    train, test = _rows(s)
    configs = grid(spark, tables_dir, "logistic")
    fits = logistic_models(s, train, [(HOLDOUT, _gd_config(c)) for c in configs])
    return train, test, configs, fits


def logistic_loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss at every recorded epoch of every logistic configuration of the grid."""
    s = study(spark, tables_dir, "logistic_loss_history")
    _, _, configs, fits = _logistic_grid(s, spark, tables_dir)
    rows = [(c["config_id"], e + 1, float(loss)) for c, f in zip(configs, fits) for e, loss in enumerate(f.losses)]
    return round_doubles(spark.createDataFrame(rows, "config_id long, epoch int, loss double"))


def _logit_rows(s: Study, test: DataFrame, fits: dict, group_col: str | None = None) -> DataFrame:
    params = {k: _coef_params(list(s.spec.features), np.append(f.coef, f.intercept)) for k, f in fits.items()}
    scored = _scored(s, test, params, group_col)
    return scored.withColumn("proba", safe_sigmoid(F.col("score")))


def logistic_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit and class-1 probability of every test row."""
    s = study(spark, tables_dir, "logistic_proba")
    train, test = _rows(s)
    out = _logit_rows(s, test, {(): _logistic_default(s, train)})
    return round_doubles(out.select(s.key, F.col("score").alias("z"), "proba"))


def logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit x . coef + intercept of the logistic model for every test row."""
    s = study(spark, tables_dir, "logistic_scores")
    train, test = _rows(s)
    out = _logit_rows(s, test, {(): _logistic_default(s, train)})
    return round_doubles(out.select(s.key, "score"))


def logistic_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic class of every test row at threshold 0.5."""
    s = study(spark, tables_dir, "logistic_predict")
    train, test = _rows(s)
    lo, hi = _two_classes(s, train)
    out = _logit_rows(s, test, {(): _logistic_default(s, train)})
    return out.select(s.key, F.col(s.label).alias("target"),
                      F.when(F.col("proba") >= 0.5, F.lit(hi)).otherwise(F.lit(lo)).alias("prediction"))


def logistic_sweep_predictions(s, train, test, configs, fits):
    lo, hi = _two_classes(s, train)
    by_id = {c["config_id"]: f for c, f in zip(configs, fits)}
    scored = _logit_rows(s, _explode_configs(test, list(by_id)), by_id, "config_id")
    return scored.select("config_id", s.key, F.col(s.label).alias("target"), "score", "proba",
                         F.when(F.col("proba") >= 0.5, F.lit(hi)).otherwise(F.lit(lo)).alias("prediction"))


def sweep_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy, epochs and final loss of every logistic configuration of the grid."""
    s = study(spark, tables_dir, "sweep_logistic")
    train, test, configs, fits = _logistic_grid(s, spark, tables_dir)
    acc = metrics.accuracy(logistic_sweep_predictions(s, train, test, configs, fits), ["config_id"], "target")
    cfg = spark.createDataFrame([(c["config_id"], float(c["learning_rate"]), float(c["reg"]), f.epochs,
                                  float(f.losses[-1])) for c, f in zip(configs, fits)],
                                "config_id long, learning_rate double, reg double, epochs int, final_loss double")
    return round_doubles(cfg.join(acc, "config_id", "left").select(
        "config_id", "learning_rate", "reg", "accuracy", "epochs", "final_loss"))


def coefficient_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic coefficients ranked by magnitude; ties to the lower position, intercept last."""
    s = study(spark, tables_dir, "coefficient_ranking")
    train, _ = _rows(s)
    r = _logistic_default(s, train)
    terms = list(s.spec.features) + ["intercept"]
    coefs = list(r.coef) + [r.intercept]
    order = sorted(range(len(terms)), key=lambda i: (-abs(round(coefs[i], 12)), i))
    rows = [(terms[i], float(coefs[i]), rank + 1) for rank, i in enumerate(order)]
    return round_doubles(spark.createDataFrame(rows, "term string, coef double, rank int"))


def linear_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares and logistic over their grids: test accuracy, macro F1, epochs, best per model."""
    s = study(spark, tables_dir, "linear_study")
    train, test = _rows(s)
    ls_cfg = grid(spark, tables_dir, "least_squares")
    lg_cfg = grid(spark, tables_dir, "logistic")
    ls_pred, ls_w = ls_sweep_predictions(s, train, test, ls_cfg)
    fits = logistic_models(s, train, [(HOLDOUT, _gd_config(c)) for c in lg_cfg])
    lg_pred = logistic_sweep_predictions(s, train, test, lg_cfg, fits)
    cols = ["config_id", s.key, "target", "prediction"]
    scores = metrics.summary_scores(ls_pred.select(*cols).unionByName(lg_pred.select(*cols)), ["config_id"],
                                    "target")
    score = {r["config_id"]: (r["accuracy"], r["macro_f1"]) for r in scores.collect()}
    rows = []
    for model, cfgs in (("least_squares", ls_cfg), ("logistic", lg_cfg)):
        best = sorted(cfgs, key=lambda c: (-score[c["config_id"]][0], c["grid_index"]))[0]
        for c in cfgs:
            fit = fits[lg_cfg.index(c)] if model == "logistic" else None
            rows.append((c["config_id"], model, float(c["reg"]),
                         None if c["learning_rate"] is None else float(c["learning_rate"]),
                         score[c["config_id"]][0], score[c["config_id"]][1],
                         fit.epochs if fit else None, c is best))
    out = spark.createDataFrame(rows, "config_id long, model string, reg double, learning_rate double, "
                                      "test_accuracy double, macro_f1 double, epochs int, is_best boolean")
    out.write.parquet(f"{s.run_dir}/linear_sweep")
    best = {r["model"]: r["config_id"] for r in rows_to_dicts(rows) if r["is_best"]}
    feats = list(s.spec.features)
    coef_rows = [("least_squares", best["least_squares"], t, c)
                 for t, c in _coef_rows(feats, ls_w[best["least_squares"]])]
    bfit = fits[[c["config_id"] for c in lg_cfg].index(best["logistic"])]
    coef_rows += [("logistic", best["logistic"], t, c) for t, c in _coef_rows(feats, np.append(bfit.coef,
                                                                                            bfit.intercept))]
    spark.createDataFrame(coef_rows, "model string, config_id long, term string, coef double").write.parquet(
        f"{s.run_dir}/best_coefficients")
    spark.createDataFrame([(best["logistic"], e + 1, float(v)) for e, v in enumerate(bfit.losses)],
                          "config_id long, epoch int, loss double").write.parquet(f"{s.run_dir}/best_loss_history")
    return round_doubles(out)


def rows_to_dicts(rows):
    names = ["config_id", "model", "reg", "learning_rate", "test_accuracy", "macro_f1", "epochs", "is_best"]
    return [dict(zip(names, r)) for r in rows]


# ---------------------------------------------------------------- discriminants

def moments(s: Study, train: DataFrame, group_cols: list[str] | None = None) -> linear.ClassMoments:
    return linear.class_moments(train, list(s.spec.features), s.label, group_cols or [])


def class_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior and mean vector (position order) of every class on standardised training rows."""
    s = study(spark, tables_dir, "class_moments")
    train, _ = _rows(s)
    m = moments(s, train)
    n = sum(m.counts[((), c)] for c in m.classes[()])
    rows = [(int(c), int(m.counts[((), c)]), m.counts[((), c)] / n, [float(v) for v in m.means[((), c)]])
            for c in m.classes[()]]
    return round_doubles(spark.createDataFrame(rows, "class int, n long, prior double, mean array<double>"))


def lda_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled within-class covariance plus 1e-6 I, one row per feature pair."""
    s = study(spark, tables_dir, "lda_covariance")
    train, _ = _rows(s)
    covs, _ = linear.lda_params(moments(s, train), REG_PARAM)
    cov = covs[()]
    d = cov.shape[0]
    return round_doubles(spark.createDataFrame([(i, j, float(cov[i, j])) for i in range(d) for j in range(d)],
                                               "i int, j int, cov double"))


def qda_covariances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class covariance plus 1e-6 I and its log-determinant, one row per class and pair."""
    s = study(spark, tables_dir, "qda_covariances")
    train, _ = _rows(s)
    covs, _ = linear.qda_params(moments(s, train), REG_PARAM)
    rows = []
    for ((_, c), (cov, logdet)) in sorted(covs.items(), key=lambda kv: kv[0][1]):
        d = cov.shape[0]
        rows += [(int(c), i, j, float(cov[i, j]), float(logdet)) for i in range(d) for j in range(d)]
    return round_doubles(spark.createDataFrame(rows, "class int, i int, j int, cov double, log_det double"))


def discriminant_scores(s: Study, rows: DataFrame, kind: str, m: linear.ClassMoments,
                        group_cols: list[str] | None = None, reg_param: float = REG_PARAM) -> DataFrame:
    """(group..., key, class, score) of LDA or QDA fitted per group."""
    group_cols = group_cols or []
    feats = list(s.spec.features)
    classes = sorted({c for cl in m.classes.values() for c in cl})
    for g, cl in m.classes.items():
        if cl != classes:
            raise ValueError("every group needs every class")
    _, params = (linear.lda_params if kind == "lda" else linear.qda_params)(m, reg_param)
    with_p = linear.attach_params(rows, params, group_cols)
    exprs = (linear.lda_scores if kind == "lda" else linear.qda_scores)(feats, classes)
    return linear.score_table(with_p, [*group_cols, s.key], exprs)


def discriminant_predictions(s, rows, kind, m, group_cols=None, reg_param=REG_PARAM):
    group_cols = group_cols or []
    sc = discriminant_scores(s, rows, kind, m, group_cols, reg_param)
    return argmax_label(sc, [*group_cols, s.key], "class", "score").withColumnRenamed("class", "prediction")


def _disc_predict(spark, tables_dir, kind):
    s = study(spark, tables_dir, f"{kind}_predict")
    train, test = _rows(s)
    pred = discriminant_predictions(s, test, kind, moments(s, train))
    return pred.join(test.select(s.key, F.col(s.label).alias("target")), s.key).select(
        s.key, "target", F.col("prediction").cast("int"))


def lda_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear discriminant class of every test row."""
    return _disc_predict(spark, tables_dir, "lda")


def qda_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quadratic discriminant class of every test row."""
    return _disc_predict(spark, tables_dir, "qda")


def discriminant_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax class probabilities of LDA and QDA for every test row."""
    s = study(spark, tables_dir, "discriminant_proba")
    train, test = _rows(s)
    m = moments(s, train)
    parts = []
    for kind in ("lda", "qda"):
        sc = discriminant_scores(s, test, kind, m)
        pr = softmax_shares(sc, [s.key], "score", "proba")
        parts.append(pr.select(F.lit(kind).alias("model"), s.key, F.col("class").cast("int"), "proba"))
    return round_doubles(parts[0].unionByName(parts[1]))


def class_mean_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class means, their distance and the pooled variance per standardised feature."""
    s = study(spark, tables_dir, "class_mean_separation")
    train, _ = _rows(s)
    m = moments(s, train)
    covs, _ = linear.lda_params(m, REG_PARAM)
    c0, c1 = m.classes[()][0], m.classes[()][1]
    feats = list(s.spec.features)
    vals = []
    for i, f in enumerate(feats):
        a, b = float(m.means[((), c0)][i]), float(m.means[((), c1)][i])
        vals.append((f, a, b, abs(b - a), float(covs[()][i, i]), i))
    order = sorted(vals, key=lambda v: (-round(v[3], 12), v[5]))
    rows = [(*v[:5], r + 1) for r, v in enumerate(order)]
    return round_doubles(spark.createDataFrame(rows, "feature string, mean_0 double, mean_1 double, "
                                                     "separation double, pooled_var double, rank int"))


def class_variance_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per standardised feature, the classes' variances (plus ridge) and their ratio."""
    s = study(spark, tables_dir, "class_variance_ratio")
    train, _ = _rows(s)
    m = moments(s, train)
    covs, _ = linear.qda_params(m, REG_PARAM)
    c0, c1 = m.classes[()][0], m.classes[()][1]
    vals = []
    for i, f in enumerate(s.spec.features):
        v0, v1 = float(covs[((), c0)][0][i, i]), float(covs[((), c1)][0][i, i])
        vals.append((f, v0, v1, v1 / v0, i))
    order = sorted(vals, key=lambda v: (-round(abs(np.log(v[3])), 12), v[4]))
    rows = [(*v[:4], r + 1) for r, v in enumerate(order)]
    return round_doubles(spark.createDataFrame(rows, "feature string, var_0 double, var_1 double, ratio double, "
                                                     "rank int"))


def fold_accuracies(s: Study, prepared: DataFrame, kinds: list[str]) -> dict[str, DataFrame]:
    """(fold, n, accuracy) of LDA or QDA on rows standardised once, before they are cut into folds."""
    parts = as_parts(prepared.where(F.col("split") == "train"))
    m = held_out.training_moments(parts, list(s.spec.features), s.label, "part", list(range(N_SPLITS)), refit_scaling=False).moments
    truth = parts.select(s.key, F.col(s.label).alias("target"))
    return {kind: metrics.accuracy(discriminant_predictions(s, parts, kind, m, ["part"]).join(truth, s.key), ["part"], "target")
            .withColumnRenamed("part", "fold") for kind in kinds}


def cross_validate_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold CV accuracy of QDA on features standardised once before folding."""
    from tessera.plans.knn_jobs import cv_summary
    s = study(spark, tables_dir, "cross_validate_prepared")
    return round_doubles(cv_summary(fold_accuracies(s, s.family("linear"), ["qda"])["qda"]))


def discriminant_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LDA and QDA: holdout quality, CV on pre-standardised training rows, parameter counts."""
    s = study(spark, tables_dir, "discriminant_study")
    rows = s.family("linear")
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    m = moments(s, train)
    k = len(m.classes[()])
    d = len(s.spec.features)
    cross_validated = fold_accuracies(s, rows, ["lda", "qda"])
    truth = test.select(s.key, F.col(s.label).alias("target"))
    out = []
    for kind, n_params in (("lda", k * d + d * d), ("qda", k * d + k * d * d)):
        # The summary reads the written predictions instead of scoring again.
        pred = write_table(discriminant_predictions(s, test, kind, m).join(truth, s.key),
                           f"{s.run_dir}/{kind}_test_predictions")
        sc = metrics.summary_scores(pred.withColumn("_g", F.lit(0)), ["_g"], "target").collect()[0]
        folds = [r["accuracy"] for r in cross_validated[kind].collect()]
        out.append((kind, sc["accuracy"], sc["macro_precision"], sc["macro_recall"], sc["macro_f1"],
                    statistics.fmean(folds), statistics.pstdev(folds), n_params))
    covs, _ = linear.lda_params(m, REG_PARAM)
    qcovs, _ = linear.qda_params(m, REG_PARAM)
    state = [("lda", None, i, j, float(covs[()][i, j])) for i in range(d) for j in range(d)]
    state += [("qda", int(c), i, j, float(cv[0][i, j])) for (_, c), cv in qcovs.items() for i in range(d)
              for j in range(d)]
    spark.createDataFrame(state, "model string, class int, i int, j int, cov double").write.parquet(
        f"{s.run_dir}/covariances")
    spark.createDataFrame([(int(c), [float(v) for v in m.means[((), c)]]) for c in m.classes[()]],
                          "class int, mean array<double>").write.parquet(f"{s.run_dir}/class_means")
    return round_doubles(spark.createDataFrame(out, "model string, test_accuracy double, macro_precision double, "
                                                    "macro_recall double, macro_f1 double, cv_mean double, "
                                                    "cv_std double, n_params long"))


