"""Classification metrics as grouped aggregations.

Every metric takes ``group_cols`` (a run, a configuration, a fold, a site...), so
one job scores every model at once.  The only pass over the rows is a count by
(group, label, prediction), partially aggregated before the shuffle; everything
after works on that table of at most groups x K x K rows.

Conventions: the classes of a group are the union of its true and predicted
labels; a zero denominator gives 0.0; 'binary' scores class ``pos_label`` (0.0
when absent); 'macro' is the plain mean over classes; 'micro' pools the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVERAGES = ("binary", "macro", "micro", "none")


def ratio_or_zero(num, den):
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def pair_counts(pred: DataFrame, group_cols: list[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """(group..., label, prediction, n) over rows with a non-NULL prediction."""
    return (pred.where(F.col(prediction).isNotNull())
            .groupBy(*group_cols, F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def class_sets(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """(group..., class): union of true and predicted labels per group."""
    return (counts.select(*group_cols, F.col("label").alias("class"))
            .union(counts.select(*group_cols, F.col("prediction").alias("class"))).distinct())


def confusion_matrix(pred: DataFrame, group_cols: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(group..., label, prediction, n) for every pair of the group's classes, zeros included.

    The K x K grid is built per group from the class set (a join on the group key
    of two tables of K rows per group), then the counts are left-joined onto it.
    """
    counts = pair_counts(pred, group_cols, label, prediction)
    classes = class_sets(counts, group_cols)
    grid = classes.withColumnRenamed("class", "label").join(
        classes.withColumnRenamed("class", "prediction"), group_cols)
    return (grid.join(counts, [*group_cols, "label", "prediction"], "left")
            .select(*group_cols, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def listed_confusion(pred: DataFrame, group_cols: list[str], labels: list[int], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(group..., row_index, label, pred_<label>...): a matrix over the given labels in their order.

    Pairs with a true or predicted label outside the list count nowhere; every group has all
    rows, zeros included.
    """
    if not labels or len(set(labels)) != len(labels):
        raise ValueError("labels must be a list without repeats")
    cell = lambda t, p: F.count_if((F.col(label) == t) & (F.col(prediction) == p)).alias(f"pred_{p}")
    rows = [F.struct(*[cell(t, p) for p in labels]).alias(f"_{i}") for i, t in enumerate(labels)]
    counted = pred.groupBy(*group_cols).agg(*rows)
    lines = F.array(*[F.struct(F.lit(i).alias("row_index"), F.lit(t).cast("int").alias("label"), F.col(f"_{i}").alias("cells"))
                      for i, t in enumerate(labels)])
    return counted.select(*group_cols, F.explode(lines).alias("row")).select(*group_cols, "row.row_index", "row.label", "row.cells.*")


def class_error_counts(pred: DataFrame, group_cols: list[str], label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """(group..., class, tp, fp, fn, support)."""
    counts = pair_counts(pred, group_cols, label, prediction)
    by_label = counts.groupBy(*group_cols, F.col("label").alias("class")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = counts.groupBy(*group_cols, F.col("prediction").alias("class")).agg(
        F.sum("n").alias("predicted"))
    classes = class_sets(counts, group_cols)
    out = (classes.join(by_label, [*group_cols, "class"], "left")
           .join(by_pred, [*group_cols, "class"], "left"))
    tp = F.coalesce("tp", F.lit(0))
    return out.select(
        *group_cols, "class", tp.cast("long").alias("tp"),
        (F.coalesce("predicted", F.lit(0)) - tp).cast("long").alias("fp"),
        (F.coalesce("support", F.lit(0)) - tp).cast("long").alias("fn"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"))


def per_class_scores(errors: DataFrame) -> DataFrame:
    """Adds precision, recall and f1 per class."""
    p = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    r = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    return (errors.withColumn("precision", p).withColumn("recall", r)
            .withColumn("f1", ratio_or_zero(2 * F.col("precision") * F.col("recall"),
                                   F.col("precision") + F.col("recall"))))


def averaged(pred: DataFrame, group_cols: list[str], metric: str, pos_label: int = 1,
             label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(group..., average, <metric>) with rows 'binary', 'macro', 'micro' and 'class_<c>'."""
    if metric not in ("precision", "recall", "f1"):
        raise ValueError(f"unknown metric {metric}")
    scores = per_class_scores(class_error_counts(pred, group_cols, label, prediction))
    tp, fp, fn = F.sum("tp"), F.sum("fp"), F.sum("fn")
    micro_p, micro_r = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    micro = {"precision": micro_p, "recall": micro_r,
             "f1": ratio_or_zero(2 * micro_p * micro_r, micro_p + micro_r)}[metric]
    summary = scores.groupBy(*group_cols).agg(
        F.coalesce(F.max(F.when(F.col("class") == pos_label, F.col(metric))), F.lit(0.0)).alias("binary"),
        F.avg(metric).alias("macro"), micro.alias("micro"))
    rows = summary.select(*group_cols, F.explode(F.array(
        *[F.struct(F.lit(a).alias("average"), F.col(a).alias(metric)) for a in ("binary", "macro", "micro")]
    )).alias("_a")).select(*group_cols, "_a.*")
    per = scores.select(*group_cols, F.concat(F.lit("class_"), F.col("class").cast("string")).alias("average"),
                        metric)
    return rows.unionByName(per)


def accuracy(pred: DataFrame, group_cols: list[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """(group..., n, accuracy) over rows with a non-NULL prediction."""
    return (pred.where(F.col(prediction).isNotNull()).groupBy(*group_cols)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy")))


def summary_scores(pred: DataFrame, group_cols: list[str], label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """(group..., n, accuracy, macro_precision, macro_recall, macro_f1) in one pass."""
    scores = per_class_scores(class_error_counts(pred, group_cols, label, prediction))
    macro = scores.groupBy(*group_cols).agg(
        F.sum("support").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"))
    return macro


def classification_report(pred: DataFrame, group_cols: list[str], label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, f1, support; then 'accuracy', 'macro avg', 'micro avg'."""
    scores = per_class_scores(class_error_counts(pred, group_cols, label, prediction))
    per = scores.select(*group_cols, F.col("class").cast("string").alias("row_name"),
                        "precision", "recall", "f1", "support", F.lit(0).alias("_order"), "class")
    tp, fp, fn, n = F.sum("tp"), F.sum("fp"), F.sum("fn"), F.sum("support")
    mp, mr = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    summ = scores.groupBy(*group_cols).agg(
        ratio_or_zero(tp, n).alias("acc"), F.avg("precision").alias("mac_p"), F.avg("recall").alias("mac_r"),
        F.avg("f1").alias("mac_f"), mp.alias("mic_p"), mr.alias("mic_r"),
        ratio_or_zero(2 * mp * mr, mp + mr).alias("mic_f"), n.cast("long").alias("support"))
    nul = F.lit(None).cast("double")

    def row(name, p, r, f, order):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), F.col("support").alias("support"), F.lit(order).alias("_order"))
    extra = summ.select(*group_cols, F.explode(F.array(
        row("accuracy", nul, nul, F.col("acc"), 1),
        row("macro avg", F.col("mac_p"), F.col("mac_r"), F.col("mac_f"), 2),
        row("micro avg", F.col("mic_p"), F.col("mic_r"), F.col("mic_f"), 3),
    )).alias("_r")).select(*group_cols, "_r.*", F.lit(None).cast(per.schema["class"].dataType).alias("class"))
    return per.unionByName(extra)


def mean_std(per_fold: DataFrame, group_cols: list[str], value: str = "accuracy") -> DataFrame:
    """Unweighted mean and population std of a per-fold value."""
    return per_fold.groupBy(*group_cols).agg(F.avg(value).alias("cv_mean"),
                                             F.stddev_pop(value).alias("cv_std"))


def first_best(df: DataFrame, partition_cols: list[str], metric: str, order_col: str,
               flag: str = "is_best") -> DataFrame:
    """Flag the row with the highest ``metric`` per partition, lowest ``order_col`` on a tie."""
    w = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy(F.lit(0))
    ranked = df.withColumn("_r", F.row_number().over(
        w.orderBy(F.col(metric).desc_nulls_last(), F.col(order_col))))
    return ranked.withColumn(flag, F.col("_r") == 1).drop("_r")
