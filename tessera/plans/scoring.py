"""Score new, unlabelled intake records with a model trained on all labelled records.

``fit_intake_scorer`` fits everything once: cleaning state (medians, modes,
category dictionary), standardisation statistics over all prepared records and a
logistic model.  ``IntakeScorer.transform`` is then a pure row-wise projection,
so the same object scores a batch table or a stream.  A category value never seen
in training makes the probability and prediction NULL rather than guessing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import round_doubles, safe_sigmoid
from tessera.operators import cleaning, logistic, scaling
from tessera.plans.context import HOLDOUT
from tessera.plans.prepare import Preparation, clean_columns, distinct_records, load_spec, prepare
from tessera.session import write_table
from tessera.sources import FeatureSpec, read_table

SCORING_MODEL = logistic.GDConfig(learning_rate=0.1, n_epochs=2000, tol=1e-8, reg=0.1)

MODEL_STATE = ("means", "stds", "coef", "intercept", "positive", "negative")


@dataclass
class IntakeScorer:
    spec: FeatureSpec
    preparation: Preparation
    means: dict
    stds: dict
    coef: dict
    intercept: float
    positive: int
    negative: int
    dictionary_rows: list

    def transform(self, intake: DataFrame, key: str) -> DataFrame:
        """(key, proba, prediction); row-wise, so it also runs on a streaming DataFrame."""
        spec = self.spec
        cleaned = clean_columns(intake.select(key, *spec.features), spec)
        filled = self.preparation.impute(cleaned)
        maps = {}
        for column, value, code in self.dictionary_rows:
            maps.setdefault(column, []).append((value, code))
        z = F.lit(float(self.intercept))
        unseen = F.lit(False)
        cols = []
        for f in spec.features:
            x = F.col(f)
            if f in spec.categorical:
                text, _ = cleaning._order_key(filled, f)
                m = F.create_map(*[v for value, code in sorted(maps.get(f, []), key=lambda e: e[1])
                                   for v in (F.lit(value), F.lit(code))])
                code = F.try_element_at(m, text)
                unseen = unseen | (code.isNull() & x.isNotNull()) | x.isNull()
                x = code.cast("double")
            else:
                x = x.cast("double")
            cols.append(((x - F.lit(self.means[f])) / F.lit(self.stds[f])) * F.lit(self.coef[f]))
        for c in cols:
            z = z + c
        proba = F.when(unseen, F.lit(None).cast("double")).otherwise(safe_sigmoid(z))
        return filled.select(F.col(key), proba.alias("proba")).select(
            key, "proba", F.when(F.col("proba").isNull(), F.lit(None).cast("int"))
            .when(F.col("proba") >= 0.5, F.lit(self.positive)).otherwise(F.lit(self.negative)).alias("prediction"))

    def save(self, folder: str) -> None:
        """Writes all that scoring needs below ``folder``, for ``load``."""
        self.preparation.save(f"{folder}/preparation")
        model = {name: getattr(self, name) for name in MODEL_STATE}
        self.preparation.dictionary.table.sparkSession.createDataFrame([(json.dumps(model),)], "model string").write.parquet(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, spec: FeatureSpec) -> IntakeScorer:
        """A saved scorer; it scores exactly as the one that was saved."""
        preparation = Preparation.load(spark, f"{folder}/preparation", spec)
        model = json.loads(spark.read.parquet(f"{folder}/model").first()["model"])
        return cls(spec, preparation, dictionary_rows=_codes(preparation), **model)


def _codes(preparation: Preparation) -> list[tuple]:
    return [(r["column_name"], r["value"], r["code"]) for r in preparation.dictionary.table.collect()]


def fit_intake_scorer(spark: SparkSession, tables_dir: str, job: str = "score_intake"):
    """Fit the cleaning state, scaler and logistic model on all labelled records."""
    p = prepare(spark, tables_dir, job)
    p.preparation.require_values()
    spec = p.spec
    rows = p.records
    feats = list(spec.features)
    stats = {r["feature"]: r for r in scaling.scaler_stats(rows, feats).collect()}
    means = {f: float(stats[f]["mean"]) for f in feats}
    stds = {f: float(stats[f]["std"]) for f in feats}
    classes = sorted(r[0] for r in rows.select(spec.label).distinct().collect())
    if len(classes) != 2:
        raise ValueError("the scoring model needs two classes")
    lo, hi = classes
    std_rows = rows.select(*[((F.col(f).cast("double") - F.lit(means[f])) / F.lit(stds[f])).alias(f) for f in feats],
                           (F.col(spec.label) == hi).cast("double").alias("_y"), F.lit(HOLDOUT).alias("_ctx"))
    fit = logistic.fit_many(std_rows, "_ctx", "_y", feats, [(HOLDOUT, SCORING_MODEL)])[0]
    scorer = IntakeScorer(spec, p.preparation, means, stds, {f: float(c) for f, c in zip(feats, fit.coef)},
                          float(fit.intercept), hi, lo, _codes(p.preparation))
    scorer.save(f"{p.run_dir}/scorer")
    spark.createDataFrame([(f, float(c)) for f, c in zip(feats, fit.coef)] + [("intercept", float(fit.intercept))],
                          "term string, coef double").write.parquet(f"{p.run_dir}/scoring_model")
    return scorer, p.run_dir


def score_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of the positive class and prediction for every intake record."""
    scorer, run_dir = fit_intake_scorer(spark, tables_dir)
    intake = read_table(spark, tables_dir, "intake_records")
    return round_doubles(write_table(scorer.transform(intake, "intake_id"), f"{run_dir}/scored_intake"))


# Share used in place of an empty bin's 0 in the stability index (ln 0 is undefined).
PSI_FLOOR = 1e-4


def _feature_bins(df: DataFrame, spec: FeatureSpec, edges: DataFrame) -> DataFrame:
    """(feature, kind, bin) per row and feature: a quantile-bin number for continuous
    features, the category value for categorical ones, 'missing' for NULL."""
    cont = list(spec.continuous)
    binned = scaling.assign_bins(df, edges, cont) if cont else df
    items = []
    for f in spec.features:
        if f in spec.continuous:
            label, kind = F.col(f).cast("string"), "continuous"
        else:
            label, kind = cleaning._order_key(binned, f)[0], "categorical"
        items.append(F.struct(F.lit(f).alias("feature"), F.lit(kind).alias("kind"),
                              F.coalesce(label, F.lit("missing")).alias("bin")))
    return binned.select(F.explode(F.array(*items)).alias("_b")).select("_b.*")


def intake_drift(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """How far each intake feature's distribution has moved from the labelled records.

    Both sides are cleaned alike (NaN and sentinel zeros become missing) but not
    imputed, so a change in missing rates shows.  Continuous features are cut at
    exact quantile edges (``n_bins`` bins) fitted on the labelled records;
    categorical features compare value by value; missing values form their own bin.
    Per feature and bin: counts and shares on both sides, the bin's term
    (q - p) ln(q / p) of the population stability index, and the feature's index
    (their sum), with a share of 0 read as PSI_FLOOR inside the logarithm.

    Each side is one grouped count over (feature, bin), combined map-side, so the
    work is a scan of each table plus the exact-quantile fit.
    """
    spec = load_spec(spark, tables_dir)
    reference = distinct_records(spark, tables_dir, spec)
    intake = clean_columns(read_table(spark, tables_dir, "intake_records").select(*spec.features), spec)
    edges = scaling.quantile_edges(reference, list(spec.continuous), n_bins)

    def counts(df: DataFrame, name: str) -> DataFrame:
        return _feature_bins(df, spec, edges).groupBy("feature", "kind", "bin").agg(
            F.count(F.lit(1)).alias(name))

    joined = counts(reference, "train_n").join(counts(intake, "intake_n"), ["feature", "kind", "bin"], "full")
    joined = joined.fillna(0, ["train_n", "intake_n"])
    per_feature = Window.partitionBy("feature")
    p = F.col("train_n") / F.sum("train_n").over(per_feature)
    q = F.col("intake_n") / F.sum("intake_n").over(per_feature)
    out = joined.select("feature", "kind", "bin", F.col("train_n").cast("long"), F.col("intake_n").cast("long"),
                        p.alias("train_share"), q.alias("intake_share"))
    term = (F.col("intake_share") - F.col("train_share")) * F.log(
        F.greatest(F.col("intake_share"), F.lit(PSI_FLOOR)) / F.greatest(F.col("train_share"), F.lit(PSI_FLOOR)))
    out = out.withColumn("psi_term", term)
    out = out.withColumn("feature_psi", F.sum("psi_term").over(per_feature))
    return round_doubles(out)
