"""Operators against direct NumPy computations on small random inputs (made up for the test)."""

from pathlib import Path

import numpy as np
import pytest

from tessera.operators import knn, logistic
from tessera.operators.quantiles import exact_quantiles, long_form


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(v)) for g in range(3) for v in rng.integers(0, 400, size=300 + 50 * g)]
    df = spark.createDataFrame(rows, "g int, x double").repartition(5)
    probs = [0.0, 0.2, 0.5, 0.77, 1.0]
    got = exact_quantiles(long_form(df, ["x"], keep=["g"]), ["g", "feature"],
                          [{"prob": p, "i": i} for i, p in enumerate(probs)], n_buckets=8).collect()
    for r in got:
        vals = np.array([v for g, v in rows if g == r.g])
        assert r.quantile == pytest.approx(np.percentile(vals, probs[r.i] * 100), abs=1e-9)


def test_knn_join_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    train = rng.integers(0, 4, size=(300, 3)).astype(float)
    query = rng.integers(0, 4, size=(40, 3)).astype(float)
    labels = rng.integers(0, 2, size=300)
    t_df = spark.createDataFrame([(0, i, int(labels[i]), *map(float, train[i])) for i in range(300)],
                                 "ctx int, tid long, y int, a double, b double, c double")
    q_df = spark.createDataFrame([(0, 1000 + i, *map(float, query[i])) for i in range(40)],
                                 "ctx int, qid long, a double, b double, c double")
    old = knn.CANDIDATE_BLOCK, knn.QUERY_BLOCK
    knn.CANDIDATE_BLOCK, knn.QUERY_BLOCK = 70, 15  # force several blocks each way
    try:
        for metric in ("euclidean", "manhattan"):
            got = knn.knn_join(q_df, t_df, ["a", "b", "c"], 7, metric, "qid", "tid", "y").collect()
            for qi in range(40):
                diff = train - query[qi]
                d = np.sqrt((diff ** 2).sum(1)) if metric == "euclidean" else np.abs(diff).sum(1)
                want = sorted(range(300), key=lambda j: (d[j], j))[:7]
                have = [r.train_id for r in sorted((r for r in got if r.query_id == 1000 + qi),
                                                   key=lambda r: r.rank)]
                assert have == want
    finally:
        knn.CANDIDATE_BLOCK, knn.QUERY_BLOCK = old


def _numpy_gd(x, y, rate, lam, epochs, tol):
    w, b, losses = np.zeros(x.shape[1]), 0.0, []
    for _ in range(epochs):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        loss = -np.mean(y * np.log(p + 1e-15) + (1 - y) * np.log(1 - p + 1e-15)) + lam * (w @ w) / 2
        if losses and abs(loss - losses[-1]) < tol:
            losses.append(loss)
            break
        losses.append(loss)
        w, b = w - rate * ((p - y) @ x / len(y) + lam * w), b - rate * np.mean(p - y)
    return w, b, losses


def test_logistic_matches_numpy_loop_for_many_models(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=200) > 0).astype(float)
    rows = [(c, float(y[i]), *map(float, x[i])) for c in (0, 1) for i in range(200) if c == 0 or i % 2]
    df = spark.createDataFrame(rows, "ctx int, y double, a double, b double, c double")
    cfgs = [(0, logistic.GDConfig(0.5, 40, 1e-4, 0.1)), (1, logistic.GDConfig(0.1, 25, 0.0, 0.0))]
    got = logistic.fit_many(df, "ctx", "y", ["a", "b", "c"], cfgs)
    for (ctx, cfg), r in zip(cfgs, got):
        sel = np.array([True] * 200) if ctx == 0 else np.arange(200) % 2 == 1
        w, b, losses = _numpy_gd(x[sel], y[sel], cfg.learning_rate, cfg.reg, cfg.n_epochs, cfg.tol)
        assert np.allclose(r.coef, w, atol=1e-10) and r.intercept == pytest.approx(b, abs=1e-10)
        assert np.allclose(r.losses, losses, atol=1e-12)


def test_logistic_scores_are_the_logit_of_logistic_proba(spark, data_dir):
    import os

    from tessera.plans import linear_jobs

    tables = os.path.join(data_dir, "sf0.001")
    scores = {r.record_id: r.score for r in linear_jobs.logistic_scores(spark, tables).collect()}
    proba = linear_jobs.logistic_proba(spark, tables).collect()
    assert scores and set(scores) == {r.record_id for r in proba}
    for r in proba:
        assert scores[r.record_id] == pytest.approx(r.z, abs=1e-12)
        assert r.proba == pytest.approx(1 / (1 + np.exp(-r.z)), abs=1e-9)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_knn_screening_separates_distances_float32_cannot(metric):
    # Distances 1e4 + i * 1e-9 collapse to a few float32 values; the exact pass must
    # still rank them, and keys are shuffled so key order cannot stand in for it.
    rng = np.random.default_rng(11)
    n = 400
    offsets = rng.permutation(n) * 1e-9
    cand = np.zeros((n, 3))
    cand[:, 0] = 1e4 + offsets
    cand[:, 1] = rng.integers(0, 2, n) * 0.0
    ids = rng.permutation(n) + 5000
    got = knn._block_topk(np.array([1]), np.zeros((1, 3)), ids, np.zeros(n, dtype=int), cand, 9, metric)
    order = sorted(range(n), key=lambda j: (offsets[j], ids[j]))[:9]
    assert list(got[1]) == [ids[j] for j in order]


def test_long_descents_take_few_passes_over_the_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)) @ np.array([[1.0, 0.4, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 1.0]])
    y = (x @ np.array([1.0, -1.0, 0.5]) + rng.logistic(size=300) > 0).astype(float)
    df = spark.createDataFrame([(0, float(y[i]), *map(float, x[i])) for i in range(300)], "ctx int, y double, a double, b double, c double")
    cfgs = [logistic.GDConfig(0.1, 1500, 0.0, 0.1), logistic.GDConfig(1.0, 1500, 1e-10, 0.0), logistic.GDConfig(0.1, 1500, 1e-8, 10.0)]
    spark.sparkContext.setJobGroup("long descents", "")
    got = logistic.fit_many(df, "ctx", "y", ["a", "b", "c"], [(0, cfg) for cfg in cfgs])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("long descents")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 100
    for cfg, r in zip(cfgs, got):
        w, b, losses = _numpy_gd(x, y, cfg.learning_rate, cfg.reg, cfg.n_epochs, cfg.tol)
        assert r.epochs == len(losses) and np.allclose(r.losses, losses, atol=1e-11)
        assert np.allclose(r.coef, w, atol=1e-10) and r.intercept == pytest.approx(b, abs=1e-10)
