"""Hand-worked cases; every input row here is made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions import argmax_label
from tessera.operators import cleaning, knn, metrics, naive_bayes, scaling, split
from tessera.operators import linear, logistic


def test_sentinel_zero_then_exact_median(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 1.0, 2.0, 3.0, 10.0, None])], "k long, x double")
    cleaned = cleaning.zero_to_null(df, ["x"])
    med = cleaning.exact_medians(cleaned, ["x"])
    assert med == {"x": 2.5}
    filled = cleaning.fill_missing(cleaned, med).orderBy("k").collect()
    assert [r.x for r in filled] == [2.5, 1.0, 2.0, 3.0, 10.0, 2.5]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 4.0)], "k long, x double")
    assert cleaning.exact_medians(cleaning.nan_to_null_all(df), ["x"]) == {"x": 4.0}
    t = spark.createDataFrame([(float("nan"),), (None,), (2.0,)], "num double")
    assert [r[0] for r in t.select(cleaning.binarize(cleaning.nan_to_null(F.col("num")))).collect()] == [0, 0, 1]


def test_mode_smallest_on_tie_and_numeric_dictionary(spark):
    df = spark.createDataFrame([("b", 10), ("a", 2), (None, None)], "s string, n int")
    levels = cleaning.category_levels(df, ["s", "n"])
    modes = {r.column_name: r.value for r in cleaning.modes_from_levels(levels).collect()}
    assert modes["s"] == "a"
    codes = {(r.column_name, r.value): r.code for r in cleaning.dictionary_from_levels(levels).collect()}
    assert codes[("n", "2")] == 0 and codes[("n", "10")] == 1


def test_constant_column_scaling(spark):
    df = spark.createDataFrame([(0.1,)] * 100, "x double")
    stats = scaling.scaler_stats(df, ["x"]).collect()[0]
    assert stats.std == 1.0
    scaled = scaling.standardize(df, scaling.scaler_stats(df, ["x"]), ["x"]).collect()
    assert all(abs(r.x) < 1e-12 for r in scaled)


def test_bins_left_closed_and_clipped(spark):
    edges = spark.createDataFrame([("x", i, float(e)) for i, e in enumerate([0, 2, 4, 6, 8, 10])],
                                  "feature string, edge_index int, edge double")
    df = spark.createDataFrame([(v,) for v in [-1.0, 2.0, 10.0, 11.0]], "x double")
    assert [r.x for r in scaling.assign_bins(df, edges, ["x"]).collect()] == [0, 1, 4, 4]


def test_constant_and_binary_columns_binning(spark):
    const = spark.createDataFrame([(5.0,)] * 20, "x double")
    q = scaling.quantile_edges(const, ["x"], 5)
    assert [r.x for r in scaling.assign_bins(const, q, ["x"]).collect()] == [0] * 20
    u = scaling.uniform_edges(const, ["x"], 5)
    assert [r.x for r in scaling.assign_bins(const, u, ["x"]).collect()] == [4] * 20
    binary = spark.createDataFrame([(0.0,)] * 50 + [(1.0,)] * 50, "x double")
    e = sorted(r.edge for r in scaling.quantile_edges(binary, ["x"], 5).collect())
    assert e == [0.0, 1.0]
    assert set(r.x for r in scaling.assign_bins(binary, scaling.quantile_edges(binary, ["x"], 5), ["x"]).collect()) == {0}


def test_fold_sizes_and_single_row_class(spark):
    df = spark.createDataFrame([(i, 0) for i in range(13)] + [(100, 1)], "k long, y int")
    folds = split.kfold(df.where("y = 0"), "k", "y", seed=42, n_splits=5)
    sizes = sorted((r.fold, r["count"]) for r in folds.groupBy("fold").count().collect())
    assert [s for _, s in sizes] == [3, 3, 3, 2, 2]
    s = split.train_test_split(df, "k", "y", 42, 0.2)
    assert s.where("k = 100").collect()[0].split == "test"
    with pytest.raises(ValueError):
        split.train_test_split(df, "k", "y", 42, 1.5)


def test_weighted_vote_with_exact_zero(spark):
    nb = spark.createDataFrame([(1, 1, 0.0, 1), (1, 2, 0.1, 0), (1, 3, 0.1, 0)],
                               "query_id long, rank int, distance double, train_label int")
    w = argmax_label(knn.vote(nb, [], k=3, weights="distance"), ["query_id"], "class", "votes").collect()
    u = argmax_label(knn.vote(nb, [], k=3), ["query_id"], "class", "votes").collect()
    assert w[0]["class"] == 1 and u[0]["class"] == 0


def test_tied_votes_pick_lowest_label(spark):
    v = spark.createDataFrame([(1, 3, 1.0), (1, 7, 1.0)], "query_id long, class int, votes double")
    assert argmax_label(v, ["query_id"], "class", "votes").collect()[0]["class"] == 3


def test_naive_bayes_unseen_value_and_no_smoothing(spark):
    train = spark.createDataFrame([(1, 0, 0), (2, 0, 0), (3, 1, 1)], "k long, x int, y int")
    test = spark.createDataFrame([(9, 9, 0)], "k long, x int, y int")
    m = naive_bayes.fit(train, ["x"], "y", 1.0)
    pr = {r["class"]: r.proba for r in naive_bayes.proba(m, test, "k", ["x"]).collect()}
    assert pr[0] == pytest.approx(0.6) and pr[1] == pytest.approx(0.4)
    m0 = naive_bayes.fit(train, ["x"], "y", 0.0)
    assert naive_bayes.predict(m0, test, "k", ["x"]).collect()[0].prediction == 0
    assert all(r.proba is None for r in naive_bayes.proba(m0, test, "k", ["x"]).collect())
    audit = naive_bayes.zero_probability_audit(m0, test, "k", ["x"]).collect()
    assert audit[0].n_zero == 1


def test_ridge_least_squares_by_hand(spark):
    df = spark.createDataFrame([(-1.0, -1.0), (1.0, 1.0)], "x double, t double")
    gram, rhs = linear.gram_sums(df, ["x"], F.col("t"), [])[()]
    w = linear.solve_least_squares(gram, rhs, 2.0)
    assert w[0] == pytest.approx(0.5) and w[1] == pytest.approx(0.0)


def test_logistic_first_epoch_by_hand(spark):
    df = spark.createDataFrame([(0, 0.0, -1.0), (0, 1.0, 1.0)], "ctx int, y double, x double")
    r = logistic.fit_many(df, "ctx", "y", ["x"], [(0, logistic.GDConfig(1.0, 1, 0.0, 0.0))])[0]
    assert r.losses == [pytest.approx(math.log(2))]
    assert r.coef[0] == pytest.approx(0.5) and r.intercept == pytest.approx(0.0)
    with pytest.raises(ValueError):
        logistic.GDConfig(0.0).check()


def test_metrics_label_union_and_zero_denominators(spark):
    p = spark.createDataFrame([(1, 0, 0), (1, 0, 2)], "run long, label int, prediction int")
    f1 = {r.average: r.f1 for r in metrics.averaged(p, ["run"], "f1").collect()}
    assert f1["macro"] == pytest.approx(1 / 3) and f1["binary"] == 0.0
    cm = metrics.confusion_matrix(p, ["run"]).collect()
    assert len(cm) == 4


def test_naive_bayes_lookup_and_join_scoring_agree(spark):
    # Made-up rows: group 1 has no class 2, the scored rows hold a value never seen
    # in training, and alpha 0 gives zero probabilities (-inf scores).
    train = spark.createDataFrame(
        [(g, k, v, w, y) for g, k, v, w, y in [
            (0, 1, 0, 1, 0), (0, 2, 1, 1, 1), (0, 3, 1, 0, 2), (0, 4, 2, 0, 1), (0, 5, 0, 1, 0),
            (1, 6, 0, 0, 0), (1, 7, 1, 1, 1), (1, 8, 1, 0, 1), (1, 9, 0, 0, 0)]],
        "g int, k long, a int, b int, y int")
    test = spark.createDataFrame([(0, 10, 0, 1), (0, 11, 5, 0), (1, 12, 1, 1), (1, 13, 7, 0)],
                                 "g int, k long, a int, b int")
    for alpha in (0.0, 1.0):
        m = naive_bayes.fit(train, ["a", "b"], "y", alpha, ["g"])
        by_lookup = sorted(map(tuple, naive_bayes.scores(m, test, "k", ["a", "b"]).collect()))
        old = naive_bayes.MAX_LOOKUP_CELLS
        naive_bayes.MAX_LOOKUP_CELLS = -1
        try:
            by_join = sorted(map(tuple, naive_bayes.scores(m, test, "k", ["a", "b"]).collect()))
        finally:
            naive_bayes.MAX_LOOKUP_CELLS = old
        assert len(by_lookup) == len(by_join) == 2 * 3 + 2 * 2
        for x, y in zip(by_lookup, by_join):
            assert x[:3] == y[:3]
            assert x[3] == pytest.approx(y[3], abs=1e-12) or (math.isinf(x[3]) and x[3] == y[3])


def test_missing_features_have_one_rule(spark):
    # Made-up rows: feature b has no training value, and one scored row lacks a.
    train = spark.createDataFrame([(1, 0, None, 0), (2, 1, None, 1), (3, 1, None, 1)], "k long, a int, b int, y int")
    test = spark.createDataFrame([(9, 0, 1), (10, None, None)], "k long, a int, b int")
    m = naive_bayes.fit(train, ["a", "b"], "y", 1.0)
    rows = test.withColumn("_g", F.lit(0))
    by_lookup, by_join = (sorted((r.k, r["class"], round(r.score, 9)) for r in f(m, rows, "k", ["a", "b"]).collect())
                          for f in (naive_bayes._scores_by_lookup, naive_bayes._scores_by_join))
    assert by_lookup == by_join and len(by_join) == 4
    ctx = train.withColumn("ctx", F.lit(0))
    with pytest.raises(ValueError, match="only 3 training rows"):
        knn.knn_join(ctx, ctx, ["a"], 4, "euclidean", "k", "k", "y")
    with pytest.raises(Exception, match="missing values in b"):
        knn.knn_join(ctx, ctx, ["a", "b"], 1, "euclidean", "k", "k", "y").collect()


def test_discriminants_by_hand(spark):
    # Made-up rows: class 0 around 0 and class 1 around 4; variances 1 and 4, so pooled 2.5.
    df = spark.createDataFrame([(0, -1.0), (0, 0.0), (0, 1.0), (1, 2.0), (1, 4.0), (1, 6.0)], "y int, x double")
    m = linear.class_moments(df, ["x"], "y", [])
    assert [m.means[((), c)][0] for c in (0, 1)] == [0.0, 4.0]
    covs, params = linear.lda_params(m, 0.0)
    assert covs[()][0, 0] == pytest.approx(2.5)
    assert params[()]["w_1_0"] == pytest.approx(1.6) and params[()]["b_1"] == pytest.approx(-3.2 + math.log(0.5))
    covs, params = linear.qda_params(m, 0.0)
    assert covs[((), 1)][0][0, 0] == pytest.approx(4.0) and covs[((), 1)][1] == pytest.approx(math.log(4))
    point = linear.attach_params(spark.createDataFrame([(2.0,)], "x double"), params, [])
    scores = point.select(*[s for _, s in linear.qda_scores(["x"], [0, 1])]).collect()[0]
    assert scores[0] == pytest.approx(-2 + math.log(0.5)) and scores[1] == pytest.approx(-0.5 - math.log(2) + math.log(0.5))
