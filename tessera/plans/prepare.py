"""From raw visit records to clean, imputed, encoded, labelled feature rows.

    read (declared schema) -> one row per record -> NaN and sentinel 0 to NULL
      -> exact medians and modes -> category dictionary -> filled, coded rows

The fitted state (medians, modes, dictionary) is kept so that new, unlabelled rows
can be cleaned the same way.  ``holdout_design`` adds the repeatable split and
folds that every model job shares.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning
from tessera.operators.split import split_and_folds
from tessera.session import new_run_dir, write_table
from tessera.sources import FeatureSpec, read_table
from tessera.sources.tables import table_path

SEED = 42
TEST_SIZE = 0.2
N_SPLITS = 5
RECORDS = "heart_records"
ROLES = "feature_roles"


def load_spec(spark: SparkSession, tables_dir: str) -> FeatureSpec:
    return FeatureSpec.from_table(read_table(spark, tables_dir, ROLES))


def clean_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """NaN to NULL in every double feature, then sentinel zeros to NULL."""
    return cleaning.zero_to_null(cleaning.nan_to_null_all(df, list(spec.features)), list(spec.zero_coded))


def distinct_records(spark: SparkSession, tables_dir: str, spec: FeatureSpec,
                     extra: list[str] | None = None) -> DataFrame:
    """One cleaned row per record key: key, features, severity (and ``extra``)."""
    raw = read_table(spark, tables_dir, RECORDS)
    cols = [spec.key, *spec.features, *( [spec.severity] if spec.severity else []), *(extra or [])]
    return clean_columns(cleaning.drop_copies(raw.select(*cols), spec.key), spec)


@dataclass
class Preparation:
    """Fitted cleaning state: fill values per column and the category dictionary."""

    spec: FeatureSpec
    medians: dict
    modes: dict
    dictionary: cleaning.CategoryDictionary

    @classmethod
    def fit(cls, distinct: DataFrame, spec: FeatureSpec) -> "Preparation":
        medians = cleaning.exact_medians(distinct, list(spec.continuous))
        levels = cleaning.category_levels(distinct, list(spec.categorical)).cache()
        modes = {r["column_name"]: cleaning.typed_value(r["value"], distinct.schema[r["column_name"]].dataType)
                 for r in cleaning.modes_from_levels(levels).collect()}
        dictionary = cleaning.dictionary_from_levels(levels)
        dictionary = dictionary.sparkSession.createDataFrame(dictionary.collect(), dictionary.schema) \
            if dictionary.count() <= cleaning.MAX_LITERAL_LEVELS else dictionary
        levels.unpersist()
        return cls(spec, medians, modes, cleaning.CategoryDictionary(dictionary))

    def save(self, folder: str) -> None:
        """Writes the fill values and the category dictionary below ``folder``, for ``load``."""
        spark = self.dictionary.table.sparkSession
        fills = json.dumps({"medians": self.medians, "modes": self.modes})
        spark.createDataFrame([(fills,)], "fills string").write.parquet(f"{folder}/fill_values")
        self.dictionary.table.write.parquet(f"{folder}/category_dictionary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, spec: FeatureSpec) -> "Preparation":
        fills = json.loads(spark.read.parquet(f"{folder}/fill_values").first()["fills"])
        return cls(spec, fills["medians"], fills["modes"], cleaning.CategoryDictionary(spark.read.parquet(f"{folder}/category_dictionary")))

    def require_values(self) -> None:
        """Models can't be fitted on a feature that no record has a value of."""
        fills = {**self.medians, **self.modes}
        empty = [f for f in self.spec.features if fills.get(f) is None]
        if empty:
            raise ValueError(f"no record has a value of {', '.join(empty)}")

    def impute(self, df: DataFrame) -> DataFrame:
        return cleaning.fill_missing(df, {**self.medians, **self.modes})

    def transform(self, df: DataFrame, label: bool = True) -> DataFrame:
        """Fill, encode and (when a severity column is present) add the binary target."""
        spec = self.spec
        filled = self.impute(df)
        coded = self.dictionary.encode(filled, list(spec.categorical))
        out = [F.col(spec.key)]
        for f in spec.features:
            c = F.col(f)
            out.append(c.cast("double").alias(f) if f in spec.continuous else c.cast("int").alias(f))
        if label and spec.severity:
            out += [F.col(spec.severity).cast("int").alias(spec.severity),
                    cleaning.binarize(F.col(spec.severity)).alias(spec.label)]
        keep = [c for c in df.columns if c not in {spec.key, *spec.features, spec.severity}]
        return coded.select(*out, *keep)


@dataclass
class PreparedRecords:
    spec: FeatureSpec
    preparation: Preparation
    records: DataFrame
    run_dir: str


# Written preparations of this application, reused while their sources are unchanged.
_MATERIALIZED: dict[tuple, tuple] = {}


def _source_signature(spark: SparkSession, tables_dir: str) -> tuple:
    """(modification time, bytes, files) of the source tables, via the Hadoop file system."""
    sc = spark.sparkContext
    jvm = sc._jvm
    sig = []
    for name in (RECORDS, ROLES):
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(path)
        sig.append((fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return (sc.applicationId, tables_dir, tuple(sig))


def prepare(spark: SparkSession, tables_dir: str, job: str = "prepare_records", own_tables: bool = False) -> PreparedRecords:
    """Run the whole preparation; the prepared table and dictionary are written.

    Within one application, a preparation already written for unchanged source
    tables is read back instead of recomputed (a materialised intermediate).  With
    ``own_tables`` its tables are then written to this run's folder as well.
    """
    run_dir = new_run_dir(spark, job)
    key = _source_signature(spark, tables_dir)
    if key in _MATERIALIZED:
        spec, prep, prepared_path = _MATERIALIZED[key]
        prepared = spark.read.parquet(prepared_path)
        if own_tables:
            write_table(prepared, f"{run_dir}/prepared_records")
            prep.dictionary.table.write.parquet(f"{run_dir}/category_dictionary")
        return PreparedRecords(spec, prep, prepared, run_dir)
    spec = load_spec(spark, tables_dir)
    distinct = write_table(distinct_records(spark, tables_dir, spec), f"{run_dir}/distinct_records")
    prep = Preparation.fit(distinct, spec)
    prepared = write_table(prep.transform(distinct), f"{run_dir}/prepared_records")
    prep.dictionary.table.write.parquet(f"{run_dir}/category_dictionary")
    _MATERIALIZED[key] = (spec, prep, f"{run_dir}/prepared_records")
    return PreparedRecords(spec, prep, prepared, run_dir)


def holdout_design(prepared: PreparedRecords, label: str | None = None, seed: int = SEED,
                   test_size: float = TEST_SIZE, n_splits: int = N_SPLITS,
                   records: DataFrame | None = None) -> DataFrame:
    """Prepared rows with ``split`` and stratified ``fold`` columns, written once."""
    spec = prepared.spec
    label = label or spec.label
    rows = records if records is not None else prepared.records
    name = "design" if label == spec.label else f"design_{label}"
    key = ("design", _prepared_source(rows), label, seed, test_size, n_splits)
    if key[1] is not None and key in _MATERIALIZED:
        return prepared.records.sparkSession.read.parquet(_MATERIALIZED[key][0])
    design = write_table(split_and_folds(rows, spec.key, label, seed, test_size, n_splits),
                         f"{prepared.run_dir}/{name}")
    if key[1] is not None:
        _MATERIALIZED[key] = (f"{prepared.run_dir}/{name}",)
    return design


def _prepared_source(rows: DataFrame) -> str | None:
    """The written prepared table ``rows`` was read from, if it is exactly that table."""
    files = rows.inputFiles()
    for spec_, prep_, path in [v for v in _MATERIALIZED.values() if len(v) == 3]:
        if files and all(f.startswith(path.replace("file:", "")) or path in f for f in files):
            if rows.columns == rows.sparkSession.read.parquet(path).columns:
                return path
    return None
