"""Categorical naive Bayes as counting jobs.

Fit: one shuffle counts (group, feature, value, class) over the long form of the
training rows; the vocabulary of each feature is its distinct training values over
all classes, and every (value, class) cell - zero counts included - gets

    log_prob = ln((count + alpha) / (N_c + alpha * V_j))

plus a per-(feature, class) fallback ``ln(alpha / (N_c + alpha * V_j))`` for values
never seen in training.  ``group_cols`` (folds, bin settings, smoothing grids)
make every model of a sweep one set of rows in the same tables.

Predict: each scored row looks its values up in a per-group table of
value -> log-likelihoods (values outside the vocabulary use the fallback row),
sums them with the log prior per class, and the highest score wins, the lowest
class on a tie.  The table is broadcast when its size is checked to be small;
a larger one is joined to the long form of the scored rows instead.  Either way a
missing value counts as unseen, and a feature without any training value is left out.  A zero
probability is carried as -inf, never as NULL, so it cannot be skipped by ``sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import argmax_label, ln_or_neg_inf, softmax_shares
from tessera.operators.quantiles import long_form


# Largest likelihood table (cells over all groups, features, values and classes)
# that is shipped to every task for lookup scoring; beyond it scoring joins.
MAX_LOOKUP_CELLS = 200_000


@dataclass
class NaiveBayesModel:
    group_cols: list[str]
    priors: DataFrame       # group..., class, n, prior
    likelihoods: DataFrame  # group..., feature, value (NULL = unseen), class, count, log_prob
    vocabulary: DataFrame   # group..., feature, value
    edges: DataFrame | None = None  # of the bins that values were put into, if any


def _long_ints(df: DataFrame, features: list[str], keep: list[str], keep_missing: bool = False) -> DataFrame:
    lf = long_form(df, features, keep=keep, keep_missing=keep_missing)
    return lf.withColumn("value", F.col("value").cast("long").cast("int"))


def fit(train: DataFrame, features: list[str], label: str, alpha, group_cols: list[str] | None = None
        ) -> NaiveBayesModel:
    """Fit on ``train``; ``alpha`` is a number or a column name holding it per group."""
    if not group_cols:
        model = fit(train.withColumn("_g", F.lit(0)), features, label, alpha, ["_g"])
        return NaiveBayesModel(["_g"], model.priors, model.likelihoods, model.vocabulary)
    group_cols = list(group_cols)
    if isinstance(alpha, (int, float)) and alpha < 0:
        raise ValueError("alpha must be >= 0")
    alpha_cols = [] if isinstance(alpha, (int, float)) else [alpha]
    class_n, counts = _counts(train, features, label, group_cols, alpha_cols)
    return _from_counts(class_n, counts, group_cols, alpha)


def fit_grid(class_n: DataFrame, counts: DataFrame, configs: DataFrame, shared: list[str], group_cols: list[str]
             ) -> NaiveBayesModel:
    """Fit every configuration of a grid whose models share counts.

    ``class_n`` (..., class, n) and ``counts`` (..., feature, value, class, count) hold the
    counts of every setting; ``configs`` maps a setting (its ``shared`` columns) to
    configurations with an ``alpha``, so only these small tables are expanded.
    """
    cfg = F.broadcast(configs)
    return _from_counts(class_n.join(cfg, shared), counts.join(cfg, shared), list(group_cols), "alpha")


def _counts(train: DataFrame, features: list[str], label: str, group_cols: list[str], carry: list[str]):
    """(class sizes, (group, feature, value, class) counts): the only passes over rows."""
    class_n = train.groupBy(*group_cols, *carry, F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    long = _long_ints(train.select(*set(group_cols + [label] + features)), features, group_cols + [label])
    counts = long.groupBy(*group_cols, "feature", "value", F.col(label).alias("class")).agg(
        F.count(F.lit(1)).alias("count"))
    return class_n, counts


def _from_counts(class_n: DataFrame, counts: DataFrame, group_cols: list[str], alpha) -> NaiveBayesModel:
    """Priors and smoothed log-likelihoods from the count tables (small tables only)."""
    a = F.lit(float(alpha)) if isinstance(alpha, (int, float)) else F.col(alpha)
    alpha_cols = [] if isinstance(alpha, (int, float)) else [alpha]
    priors = class_n.select(*group_cols, "class", "n").withColumn(
        "prior", F.col("n") / F.sum("n").over(Window.partitionBy(*group_cols)))
    counts = counts.select(*group_cols, "feature", "value", "class", "count")
    vocab = counts.select(*group_cols, "feature", "value").distinct()
    v_size = vocab.groupBy(*group_cols, "feature").agg(F.count(F.lit(1)).alias("_v"))
    per_group = class_n.select(*group_cols, *alpha_cols).distinct() if alpha_cols else None
    grid = vocab.join(class_n.select(*group_cols, "class", "n"), group_cols)
    grid = grid.join(v_size, [*group_cols, "feature"])
    if per_group is not None:
        grid = grid.join(per_group, group_cols)
    cells = grid.join(counts, [*group_cols, "feature", "value", "class"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long"))
    den = F.col("n") + a * F.col("_v")
    seen = cells.select(*group_cols, "feature", "value", "class", "count",
                        ln_or_neg_inf((F.col("count") + a) / den).alias("log_prob"))
    fallback_base = v_size.join(class_n.select(*group_cols, "class", "n"), group_cols)
    if per_group is not None:
        fallback_base = fallback_base.join(per_group, group_cols)
    fallback = fallback_base.select(*group_cols, "feature", F.lit(None).cast("int").alias("value"), "class",
                                    F.lit(0).cast("long").alias("count"), ln_or_neg_inf(a / den).alias("log_prob"))
    return NaiveBayesModel(group_cols, priors, seen.unionByName(fallback), vocab)


def _with_group(model: NaiveBayesModel, rows: DataFrame) -> DataFrame:
    return rows.withColumn("_g", F.lit(0)) if model.group_cols == ["_g"] and "_g" not in rows.columns else rows


def scores(model: NaiveBayesModel, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """(group..., key, class, score): log prior plus summed log-likelihoods.

    A model of at most MAX_LOOKUP_CELLS likelihood cells is scored by lookup (no
    shuffle of the scored rows); a larger one by joining the long form.
    """
    rows = _with_group(model, rows)
    integral = all(isinstance(rows.schema[g].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
                   for g in model.group_cols)
    if integral and model.likelihoods.count() <= MAX_LOOKUP_CELLS:
        return _scores_by_lookup(model, rows, key, features)
    return _scores_by_join(model, rows, key, features)


def _scores_by_lookup(model: NaiveBayesModel, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Scoring as a projection: one row per model group carries, per feature, a map
    from value to the log-likelihoods of every class (and the unseen-value row);
    that small table is broadcast-joined on the group columns, so the scored rows
    are never unpivoted or shuffled before the arg-max."""
    g = model.group_cols
    classes = sorted(r["class"] for r in model.priors.select("class").distinct().collect())
    per_value = model.likelihoods.groupBy(*g, "feature", "value").agg(
        F.array(*[F.max(F.when(F.col("class") == c, F.col("log_prob"))) for c in classes]).alias("_lp"))
    aggs = []
    for i, f in enumerate(features):
        here = F.col("feature") == f
        aggs.append(F.map_from_entries(F.collect_list(F.when(here & F.col("value").isNotNull(), F.struct(
            "value", "_lp")))).alias(f"_m{i}"))
        aggs.append(F.max(F.when(here & F.col("value").isNull(), F.col("_lp"))).alias(f"_u{i}"))
    table = per_value.groupBy(*g).agg(*aggs).join(model.priors.groupBy(*g).agg(
        F.array(*[F.max(F.when(F.col("class") == c, F.log(F.col("prior")))) for c in classes]).alias("_lprior")),
        g)
    joined = rows.join(F.broadcast(table), g)
    terms = []
    for i, f in enumerate(features):
        value = F.col(f).cast("long").cast("int")
        terms.append(F.coalesce(F.try_element_at(F.col(f"_m{i}"), value), F.col(f"_u{i}")).alias(f"_a{i}"))
    looked = joined.select(*g, key, "_lprior", *terms)
    per_class = []
    for j, c in enumerate(classes):
        ll = F.lit(0.0)
        for i in range(len(features)):
            ll = ll + F.coalesce(F.col(f"_a{i}")[j], F.lit(0.0))
        per_class.append(F.struct(F.lit(c).alias("class"), (F.col("_lprior")[j] + ll).alias("score"),
                                  F.col("_lprior")[j].isNotNull().alias("_present")))
    out = looked.select(*g, key, F.explode(F.array(*per_class)).alias("_s")).select(*g, key, "_s.*")
    return out.where("_present").drop("_present")


def _scores_by_join(model: NaiveBayesModel, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    g = model.group_cols
    long = _long_ints(rows, features, g + [key], keep_missing=True)
    known = model.vocabulary.withColumn("_seen", F.lit(True))
    marked = long.join(known, [*g, "feature", "value"], "left").select(
        *g, key, "feature", F.when(F.col("_seen"), F.col("value")).alias("value"))
    lik = model.likelihoods.select(*[F.col(c).alias(f"_l_{c}") for c in [*g, "feature", "value", "class",
                                                                        "log_prob"]])
    cond = [F.col(c) == F.col(f"_l_{c}") for c in [*g, "feature"]] + [
        F.col("value").eqNullSafe(F.col("_l_value"))]
    summed = marked.join(lik, cond).groupBy(*g, key, F.col("_l_class").alias("class")).agg(
        F.sum("_l_log_prob").alias("_ll"))
    return summed.join(model.priors, [*g, "class"]).select(
        *g, key, "class", (F.log(F.col("prior")) + F.col("_ll")).alias("score"))


def predict(model: NaiveBayesModel, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """(group..., key, prediction)."""
    s = scores(model, rows, key, features)
    return argmax_label(s, [*model.group_cols, key], "class", "score").withColumnRenamed("class", "prediction")


def proba(model: NaiveBayesModel, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
    """(group..., key, class, proba); NULL when every class scores -inf."""
    s = scores(model, rows, key, features)
    return softmax_shares(s, [*model.group_cols, key], "score", "proba").drop("score")


def zero_probability_audit(model: NaiveBayesModel, rows: DataFrame, key: str, features: list[str]
                           ) -> DataFrame:
    """(group..., feature, n_zero): scored rows whose value has count 0 in some class."""
    g = model.group_cols
    rows = _with_group(model, rows)
    long = _long_ints(rows, features, g + [key])
    zero_cells = (model.likelihoods.where(F.col("value").isNotNull()).groupBy(*g, "feature", "value")
                  .agg(F.min("count").alias("_min")))
    marked = long.join(zero_cells, [*g, "feature", "value"], "left").select(
        *g, "feature", (F.col("_min").isNull() | (F.col("_min") == 0)).alias("_zero"))
    return marked.groupBy(*g, "feature").agg(F.sum(F.col("_zero").cast("long")).alias("n_zero"))
