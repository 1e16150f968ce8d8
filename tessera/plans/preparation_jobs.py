"""Jobs that load, profile, clean, encode, scale, bin, split and fold the records.

All of them start from the raw export and the role table in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import nan_to_null, round_doubles
from tessera.operators import cleaning, scaling
from tessera.operators.quantiles import approx_quantiles, long_form
from tessera.operators.split import fold_membership as membership
from tessera.operators.split import kfold, train_test_split
from tessera.plans import features as fam
from tessera.plans.prepare import (
    N_SPLITS, RECORDS, SEED, TEST_SIZE, Preparation, distinct_records, holdout_design,
    load_spec, prepare,
)
from tessera.session import new_run_dir
from tessera.sources import INTAKE_SCHEMA, read_csv_table, read_table
from tessera.sources.tables import RECORD_SCHEMA


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated raw records: bad rows go, with a reason, to a quarantine table.

    A row is bad when its key is NULL, ``num`` lies outside 0-4, ``age`` outside
    0-120, or it was ingested before it was recorded.  Good rows keep every column;
    NaN in double columns becomes NULL.
    """
    raw = read_table(spark, tables_dir, RECORDS, RECORD_SCHEMA)
    age = nan_to_null(F.col("age"))
    reason = (F.when(F.col("record_id").isNull(), "record_id is NULL")
              .when((F.col("num") < 0) | (F.col("num") > 4), "num outside 0-4")
              .when((age < 0) | (age > 120), "age outside 0-120")
              .when(F.col("ingested_at") < F.col("recorded_at"), "ingested before recorded"))
    tagged = raw.withColumn("_reason", reason)
    run_dir = new_run_dir(spark, "load_records")
    tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason") \
        .write.parquet(f"{run_dir}/quarantine")
    good = tagged.where(F.col("_reason").isNull()).drop("_reason")
    return cleaning.nan_to_null_all(good)


def load_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records from headed CSV files, with the binary target and without the site.

    Rows that can't be read go, with the reason, to a quarantine table of the run.
    """
    rows = read_csv_table(spark, path, RECORD_SCHEMA)
    rows.where("problem is not null").write.parquet(f"{new_run_dir(spark, 'load_csv')}/quarantine")
    good = rows.where("problem is null").drop("problem", "dataset")
    return good.withColumn("target", cleaning.binarize(F.col("num")))


def prepare_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean, imputed, encoded, labelled feature row per record."""
    return round_doubles(prepare(spark, tables_dir, own_tables=True).records)


def binarize_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the binary label ``target = num > 0`` (NULL num gives 0)."""
    raw = read_table(spark, tables_dir, RECORDS)
    return raw.select("record_id", "num", cleaning.binarize(F.col("num")).alias("target"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows as (key, target, features array in position order)."""
    p = prepare(spark, tables_dir, "assemble_features")
    spec = p.spec
    return round_doubles(p.records.select(spec.key, spec.label, fam.feature_array(spec).alias("features")))


def _profile(df: DataFrame, spec, stage: str) -> DataFrame:
    items = []
    for c in spec.features:
        dtype = df.schema[c].dataType.simpleString()
        x = F.col(c)
        is_null = x.isNull() | (F.isnan(x) if dtype in ("double", "float") else F.lit(False))
        is_zero = (x == 0) if dtype not in ("string", "boolean") else F.lit(False)
        items += [F.sum(is_null.cast("long")).alias(f"{c}__null"),
                  F.sum(F.coalesce(is_zero, F.lit(False)).cast("long")).alias(f"{c}__zero")]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *items)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                     F.col(f"{c}__zero").alias("n_zero"),
                     F.lit(c in spec.zero_coded).alias("_zc")) for c in spec.features]
    out = wide.select("n_rows", F.explode(F.array(*rows)).alias("_p")).select("n_rows", "_p.*")
    missing = F.col("n_null") + F.when(F.col("_zc"), F.col("n_zero")).otherwise(0)
    return out.select(F.lit(stage).alias("stage"), "column_name", F.col("n_rows").cast("long"),
                      F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
                      F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"),
                      (missing / F.col("n_rows")).alias("missing_rate"))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL/NaN and zero counts per feature, raw (distinct records) and prepared."""
    p = prepare(spark, tables_dir, "missing_profile")
    raw = cleaning.drop_copies(read_table(spark, tables_dir, RECORDS), p.spec.key)
    return round_doubles(_profile(raw, p.spec, "raw").unionByName(_profile(p.records, p.spec, "prepared")))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each class overall, in train/test and in every fold."""
    p = prepare(spark, tables_dir, "class_balance")
    d = holdout_design(p)
    label = p.spec.label
    grouped = d.select(label, F.explode(F.array(
        F.lit("all"), F.col("split"),
        F.when(F.col("fold").isNotNull(), F.concat(F.lit("fold_"), F.col("fold").cast("string")))
    )).alias("group_name")).where(F.col("group_name").isNotNull())
    counts = grouped.groupBy("group_name", label).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    share = F.col("n") / F.sum("n").over(Window.partitionBy("group_name"))
    return round_doubles(counts.select("group_name", F.col(label).alias("target"), "n", share.alias("share")))


def _train(p) -> DataFrame:
    return holdout_design(p).where(F.col("split") == "train")


def bin_occupancy(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """Training rows per quantile bin and feature, empty bins below the highest shown as 0."""
    p = prepare(spark, tables_dir, "bin_occupancy")
    train = _train(p)
    cont = list(p.spec.continuous)
    binned = scaling.assign_bins(train, scaling.quantile_edges(train, cont, n_bins), cont)
    counts = long_form(binned, cont).groupBy("feature", F.col("value").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = counts.groupBy("feature").agg(F.max("bin").alias("_m")).select(
        "feature", F.explode(F.sequence(F.lit(0), F.col("_m"))).alias("bin"))
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", F.col("bin").cast("int"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def zero_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with sentinel zeros (and NaN) of the zero-coded columns as NULL."""
    spec = load_spec(spark, tables_dir)
    raw = read_table(spark, tables_dir, RECORDS)
    cols = [c for c in spec.zero_coded if c in raw.columns]
    return cleaning.zero_to_null(raw.select(spec.key, *cols), cols)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with missing continuous values filled by the exact median."""
    spec = load_spec(spark, tables_dir)
    d = distinct_records(spark, tables_dir, spec).cache()
    med = cleaning.exact_medians(d, list(spec.continuous))
    return round_doubles(cleaning.fill_missing(d.select(spec.key, *spec.continuous), med))


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with missing categorical values filled by the mode (smallest on a tie)."""
    spec = load_spec(spark, tables_dir)
    d = distinct_records(spark, tables_dir, spec).cache()
    levels = cleaning.category_levels(d, list(spec.categorical))
    modes = {r["column_name"]: cleaning.typed_value(r["value"], d.schema[r["column_name"]].dataType)
             for r in cleaning.modes_from_levels(levels).collect()}
    return round_doubles(cleaning.fill_missing(d.select(spec.key, *spec.categorical), modes))


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column_name, value, code) for every categorical level of the distinct records."""
    spec = load_spec(spark, tables_dir)
    d = distinct_records(spark, tables_dir, spec)
    return cleaning.dictionary_from_levels(cleaning.category_levels(d, list(spec.categorical)))


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake rows with categorical values replaced by the records' dictionary codes."""
    spec = load_spec(spark, tables_dir)
    d = distinct_records(spark, tables_dir, spec)
    dictionary = cleaning.CategoryDictionary(
        cleaning.dictionary_from_levels(cleaning.category_levels(d, list(spec.categorical))))
    intake = read_table(spark, tables_dir, "intake_records", INTAKE_SCHEMA)
    coded = dictionary.encode(intake.select("intake_id", *spec.categorical), list(spec.categorical))
    return coded.select("intake_id", *[F.col(c).cast("int") for c in spec.categorical])


def scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, population std (1 when constant), min and max of every feature on training rows."""
    p = prepare(spark, tables_dir, "scaler_stats")
    return round_doubles(scaling.scaler_stats(_train(p), list(p.spec.features)))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared row with all features standardised by training statistics."""
    p = prepare(spark, tables_dir, "standardize")
    d = holdout_design(p)
    out = fam.prepare_family(d, p.spec, "linear")
    return round_doubles(out.select(p.spec.key, "split", *p.spec.features))


def bin_edges_uniform(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """Evenly spaced edges from each continuous feature's training min to max."""
    p = prepare(spark, tables_dir, "bin_edges_uniform")
    return round_doubles(scaling.uniform_edges(_train(p), list(p.spec.continuous), n_bins))


def bin_edges_quantile(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """Exact quantile edges of each continuous feature on training rows, repeats removed."""
    p = prepare(spark, tables_dir, "bin_edges_quantile")
    return round_doubles(scaling.quantile_edges(_train(p), list(p.spec.continuous), n_bins))


def assign_bins(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """(record, feature, value, bin) for every prepared row by the training quantile edges."""
    p = prepare(spark, tables_dir, "assign_bins")
    d = holdout_design(p)
    cont = list(p.spec.continuous)
    edges = scaling.quantile_edges(d.where(F.col("split") == "train"), cont, n_bins)
    arrays = scaling.edge_arrays(edges, cont, [])
    row = arrays.collect()[0]
    values = long_form(d, cont, keep=[p.spec.key], keep_missing=True)
    lookup = F.create_map(*[x for c in cont for x in (F.lit(c), F.lit(row[f"{c}__edges"]))])
    out = values.select(p.spec.key, "feature", "value",
                        scaling.bin_of(F.col("value"), F.element_at(lookup, F.col("feature"))).alias("bin"))
    return round_doubles(out)


def prepare_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(family, key, split, features) for the knn, naive_bayes, linear and tree families."""
    p = prepare(spark, tables_dir, "prepare_by_role")
    d = holdout_design(p).cache()
    parts = []
    for family in fam.FAMILIES:
        x = fam.prepare_family(d, p.spec, family)
        parts.append(x.select(F.lit(family).alias("family"), p.spec.key, "split",
                              fam.feature_array(p.spec).alias("features")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return round_doubles(out)


def split_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, target, split) of the exact stratified 80/20 split, seed 42."""
    p = prepare(spark, tables_dir, "split_stratified")
    spec = p.spec
    out = train_test_split(p.records.select(spec.key, spec.label), spec.key, spec.label, SEED, TEST_SIZE)
    return out.select(spec.key, spec.label, "split")


def split_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, target, split) of the exact unstratified 80/20 split, seed 42."""
    p = prepare(spark, tables_dir, "split_plain")
    spec = p.spec
    out = train_test_split(p.records.select(spec.key, spec.label), spec.key, spec.label, SEED, TEST_SIZE,
                           stratify=False)
    return out.select(spec.key, spec.label, "split")


def kfold_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, target, fold) of five stratified contiguous folds of the training rows."""
    p = prepare(spark, tables_dir, "kfold_stratified")
    return holdout_design(p).where(F.col("split") == "train").select(p.spec.key, p.spec.label, "fold")


def kfold_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, target, fold) of five unstratified contiguous folds of the training rows."""
    p = prepare(spark, tables_dir, "kfold_plain")
    spec = p.spec
    train = holdout_design(p).where(F.col("split") == "train").select(spec.key, spec.label)
    return kfold(train, spec.key, spec.label, SEED, N_SPLITS, stratify=False).select(spec.key, spec.label, "fold")


def fold_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(fold, key, role): for each fold, which training rows validate and which train."""
    p = prepare(spark, tables_dir, "fold_membership")
    train = holdout_design(p).where(F.col("split") == "train")
    return membership(train, p.spec.key, N_SPLITS)


def approx_bin_edges_quantile(spark: SparkSession, tables_dir: str, n_bins: int = 5) -> DataFrame:
    """One-pass sketch quantile edges (rank error about n / 10,000) for very large tables."""
    p = prepare(spark, tables_dir, "approx_bin_edges_quantile")
    long = long_form(_train(p), list(p.spec.continuous))
    q = approx_quantiles(long, ["feature"], [i / n_bins for i in range(n_bins + 1)])
    return round_doubles(q.select("feature", F.posexplode(F.array_distinct("quantiles")))
                         .select("feature", F.col("pos").cast("int").alias("edge_index"),
                                 F.col("col").alias("edge")))


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with continuous gaps filled by a sketch median, for very large tables."""
    spec = load_spec(spark, tables_dir)
    d = distinct_records(spark, tables_dir, spec)
    cont = list(spec.continuous)
    row = d.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in cont]).collect()[0]
    return round_doubles(cleaning.fill_missing(d.select(spec.key, *cont), row.asDict()))


def group_impurity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini and entropy (log2) of the binary target per collection site, distinct records."""
    raw = cleaning.drop_copies(read_table(spark, tables_dir, RECORDS), "record_id")
    counts = raw.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cleaning.binarize(F.col("num"))).alias("_pos"))
    p1 = F.col("_pos") / F.col("n")
    p0 = 1 - p1

    def plogp(p):
        return F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))
    return round_doubles(counts.select("dataset", "n", (1 - p0 * p0 - p1 * p1).alias("gini"),
                                       (-(plogp(p0) + plogp(p1))).alias("entropy")))


def drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly class balance, cholesterol gaps and mean age per site, distinct records."""
    raw = cleaning.drop_copies(read_table(spark, tables_dir, RECORDS), "record_id")
    chol = nan_to_null(F.col("chol"))
    age = nan_to_null(F.col("age"))
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp(F.col("recorded_at"),
                                                               F.current_timezone())))
    return round_doubles(raw.groupBy("dataset", month.alias("visit_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(cleaning.binarize(F.col("num"))).alias("positive_rate"),
        F.avg((chol.isNull() | (chol == 0)).cast("double")).alias("chol_missing_rate"),
        F.avg(age).alias("mean_age")))


__all__ = [
    "Preparation", "load_records", "load_csv", "prepare_records", "binarize_target", "assemble_features",
    "missing_profile", "class_balance", "bin_occupancy", "zero_to_null", "impute_median",
    "impute_mode", "category_dictionary", "encode_categoricals", "scaler_stats", "standardize",
    "bin_edges_uniform", "bin_edges_quantile", "assign_bins", "prepare_by_role", "split_stratified",
    "split_plain", "kfold_stratified", "kfold_plain", "fold_membership",
    "approx_bin_edges_quantile", "approx_impute_median", "group_impurity", "drift_by_month",
]
