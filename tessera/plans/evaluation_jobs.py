"""Jobs that score stored prediction runs: metrics, histograms, pairings, selection.

Input is the prediction log (one row per run and scored record).  Every job is a
grouped aggregation keyed by run or configuration, so all runs are scored in one
pass; the pairwise jobs join the log to itself on the record key, where a record
occurs at most once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import round_doubles
from tessera.operators import cleaning, metrics
from tessera.sources import read_table

PREDICTIONS = "model_predictions"
GRID = "search_grid"


def _preds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PREDICTIONS)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (true, predicted) label pairs per run, every pair of the run's classes."""
    return metrics.confusion_matrix(_preds(spark, tables_dir), ["run_id"])


def severity_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How runs on severity confuse the four disease levels, worst first; healthy records are left out."""
    runs = _preds(spark, tables_dir).where(F.col("task") == "severity")
    return metrics.listed_confusion(runs, ["run_id"], [4, 3, 2, 1])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of correct predictions per run."""
    return round_doubles(metrics.accuracy(_preds(spark, tables_dir), ["run_id"]))


def class_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, FP, FN and support per run and class."""
    return metrics.class_error_counts(_preds(spark, tables_dir), ["run_id"])


def precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary, macro, micro and per-class precision per run."""
    return round_doubles(metrics.averaged(_preds(spark, tables_dir), ["run_id"], "precision"))


def recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary, macro, micro and per-class recall per run."""
    return round_doubles(metrics.averaged(_preds(spark, tables_dir), ["run_id"], "recall"))


def f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary, macro, micro and per-class F1 per run (macro is the mean of per-class F1)."""
    return round_doubles(metrics.averaged(_preds(spark, tables_dir), ["run_id"], "f1"))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support plus accuracy, macro and micro rows, per run."""
    rep = metrics.classification_report(_preds(spark, tables_dir), ["run_id"])
    return round_doubles(rep.select("run_id", "row_name", "precision", "recall", "f1", "support"))


def metrics_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and macro F1 of every holdout run per collection site of the scored records."""
    preds = _preds(spark, tables_dir).where(F.col("fold").isNull())
    sites = cleaning.drop_copies(read_table(spark, tables_dir, "heart_records").select("record_id", "dataset"),
                                 "record_id")
    joined = preds.join(sites, "record_id")
    s = metrics.summary_scores(joined, ["run_id", "dataset"])
    return round_doubles(s.select("run_id", "dataset", F.col("n").cast("long"), "accuracy", "macro_f1"))


def score_histogram(spark: SparkSession, tables_dir: str, n_bins: int = 20) -> DataFrame:
    """Equal-width histogram of scores per run and true label over that group's own range."""
    rows = _preds(spark, tables_dir).where(F.col("score").isNotNull())
    keys = ["run_id", "label"]
    rng = rows.groupBy(*keys).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    edges = rng.select(*keys, "_lo", "_hi", F.transform(
        F.sequence(F.lit(0), F.lit(n_bins)),
        lambda i: F.when(i == n_bins, F.col("_hi")).otherwise(F.col("_lo") + i * step)).alias("_edges"))
    # One row of n_bins + 1 edges per (run, label): bounded by the number of runs.
    binned = rows.join(F.broadcast(edges.select(*keys, "_edges")), keys).select(
        *keys, F.size(F.filter(F.slice("_edges", 2, n_bins - 1), lambda e: e <= F.col("score"))).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = edges.select(*keys, "_edges", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int"),
        F.element_at("_edges", F.col("bin") + 1).alias("bin_low"),
        F.element_at("_edges", F.col("bin") + 2).alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return round_doubles(out)


def _pairs(rows: DataFrame, cols: list[str], same: list[str]) -> DataFrame:
    """Rows of two different runs on the same record (run_a < run_b)."""
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    cond = [F.col("a_record_id") == F.col("b_record_id"), F.col("a_run_id") < F.col("b_run_id")]
    cond += [F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")) for c in same]
    return a.join(b, cond)


def score_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of two runs' scores over their shared records (same fold), per run pair."""
    rows = _preds(spark, tables_dir).where(F.col("score").isNotNull())
    p = _pairs(rows, ["run_id", "record_id", "fold", "score"], ["fold"])
    agg = p.groupBy(F.col("a_run_id").alias("run_a"), F.col("b_run_id").alias("run_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("a_score", "b_score").alias("_cov"),
        F.stddev_pop("a_score").alias("_sa"), F.stddev_pop("b_score").alias("_sb"))
    r = F.when((F.col("_sa") == 0) | (F.col("_sb") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_cov") / (F.col("_sa") * F.col("_sb")))
    return round_doubles(agg.where(F.col("n") >= 2).select("run_a", "run_b", "n", r.alias("r")))


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two holdout runs predict the same label, and are both right, per run pair."""
    rows = _preds(spark, tables_dir).where(
        F.col("fold").isNull() & (F.col("task") == "target") & F.col("prediction").isNotNull())
    p = _pairs(rows, ["run_id", "record_id", "label", "prediction"], [])
    agg = p.groupBy(F.col("a_run_id").alias("run_a"), F.col("b_run_id").alias("run_b")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("a_prediction") == F.col("b_prediction")).cast("double")).alias("agreement"),
        F.avg(((F.col("a_prediction") == F.col("a_label")) & (F.col("b_prediction") == F.col("a_label")))
              .cast("double")).alias("both_right"))
    return round_doubles(agg)


def _holdout_target(spark, tables_dir):
    return _preds(spark, tables_dir).where(
        F.col("fold").isNull() & (F.col("task") == "target") & F.col("prediction").isNotNull())


def select_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the configuration with the best holdout accuracy, first in grid order on a tie."""
    acc = metrics.accuracy(_holdout_target(spark, tables_dir), ["model", "config_id"])
    grid = read_table(spark, tables_dir, GRID).select("config_id", "grid_index")
    ranked = acc.join(grid, "config_id", "left")
    w = Window.partitionBy("model").orderBy(F.col("accuracy").desc(), F.col("grid_index").asc_nulls_last(),
                                             F.col("config_id"))
    best = ranked.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return round_doubles(best.select("model", "config_id", "accuracy", "n"))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configurations ranked by holdout accuracy, with macro scores and CV mean and std."""
    preds = _preds(spark, tables_dir).where((F.col("task") == "target") & F.col("prediction").isNotNull())
    holdout = metrics.summary_scores(preds.where(F.col("fold").isNull()), ["config_id"])
    per_fold = metrics.accuracy(preds.where(F.col("fold").isNotNull()), ["config_id", "fold"])
    cv = metrics.mean_std(per_fold, ["config_id"])
    configs = preds.select("config_id", "model").distinct()
    board = (configs.join(holdout, "config_id", "left").join(cv, "config_id", "left")
             .select("config_id", "model", F.col("accuracy").alias("test_accuracy"), "macro_precision",
                     "macro_recall", "macro_f1", "cv_mean", "cv_std"))
    # A configuration count, not a row count, is ranked here.
    rank = F.rank().over(Window.orderBy(F.col("test_accuracy").desc_nulls_last()))
    return round_doubles(board.withColumn("rank", rank.cast("int")))


# Probability cut-offs of the threshold sweep: 0.05, 0.10, ..., 0.95.
THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def _binary_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of binary-target runs that stored a class-1 probability."""
    return _preds(spark, tables_dir).where(
        (F.col("task") == "target") & F.col("proba").isNotNull() & F.col("label").isNotNull())


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy of every probabilistic run
    when class 1 is predicted at ``proba >= threshold``, for each threshold in THRESHOLDS.

    One grouped aggregate with a conditional count per threshold and class, so the
    prediction rows are read once and combined map-side; only the per-run result is
    unpivoted into one row per threshold.
    """
    rows = _binary_probabilities(spark, tables_dir)
    pos = F.col("label") == 1
    aggs = [F.sum(pos.cast("long")).alias("_p"), F.sum((~pos).cast("long")).alias("_n")]
    for i, t in enumerate(THRESHOLDS):
        hit = F.col("proba") >= F.lit(t)
        aggs.append(F.count(F.when(hit & pos, 1)).alias(f"_tp{i}"))
        aggs.append(F.count(F.when(hit & ~pos, 1)).alias(f"_fp{i}"))
    per_run = rows.groupBy("run_id", "model").agg(*aggs)
    long = per_run.select("run_id", "model", "_p", "_n", F.explode(F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"_tp{i}").alias("tp"), F.col(f"_fp{i}").alias("fp"))
        for i, t in enumerate(THRESHOLDS)])).alias("_t")).select("run_id", "model", "_p", "_n", "_t.*")
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("_p") - tp, F.col("_n") - fp
    prec = metrics.ratio_or_zero(tp, tp + fp)
    rec = metrics.ratio_or_zero(tp, F.col("_p"))
    out = long.select("run_id", "model", "threshold", "tp", "fp", fn.alias("fn"), tn.alias("tn"),
                      prec.alias("precision"), rec.alias("recall"))
    out = out.withColumn("f1", metrics.ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                                     F.col("precision") + F.col("recall")))
    out = out.withColumn("accuracy", (F.col("tp") + F.col("tn"))
                         / (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("double"))
    return round_doubles(out)


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability table of every probabilistic run: rows binned by tenths of the
    predicted class-1 probability ([0, 0.1), ..., [0.9, 1]), with the bin's mean
    probability, its observed share of class 1, their gap, and the run's expected
    calibration error (bin-size-weighted mean of |gap|).

    Equal-width bins are a plain grouped aggregate, so no run is ever sorted or
    gathered into one task.  Empty bins have no row.
    """
    rows = _binary_probabilities(spark, tables_dir)
    p = F.least(F.greatest(F.col("proba"), F.lit(0.0)), F.lit(1.0))
    bin_ = F.least(F.floor(p * 10), F.lit(9)).cast("int")
    bins = rows.groupBy("run_id", "model", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("proba").alias("mean_proba"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"))
    bins = bins.withColumn("gap", F.col("positive_rate") - F.col("mean_proba"))
    run = Window.partitionBy("run_id")
    ece = F.sum(F.col("n") * F.abs(F.col("gap"))).over(run) / F.sum("n").over(run)
    out = bins.select("run_id", "model", "bin", (F.col("bin") / 10.0).alias("bin_low"),
                      ((F.col("bin") + 1) / 10.0).alias("bin_high"), "n", "mean_proba", "positive_rate", "gap",
                      ece.alias("run_ece"))
    return round_doubles(out)
