"""Declared schemas of the clinical tables and a read that enforces them.

Reading with a declared schema, rather than trusting whatever the files say, means a
changed export fails loudly at the scan instead of silently producing wrong types
further down.  Only the declared columns are selected, so Catalyst prunes the
parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import nan_to_null


class SchemaMismatchError(ValueError):
    """A table's stored schema does not match its declaration."""


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_FEATURES = (
    ("age", T.DoubleType()),
    ("sex", T.StringType()),
    ("cp", T.StringType()),
    ("trestbps", T.DoubleType()),
    ("chol", T.DoubleType()),
    ("fbs", T.BooleanType()),
    ("restecg", T.StringType()),
    ("thalch", T.DoubleType()),
    ("exang", T.BooleanType()),
    ("oldpeak", T.DoubleType()),
    ("slope", T.StringType()),
    ("ca", T.DoubleType()),
    ("thal", T.StringType()),
)

RECORD_SCHEMA = _schema(
    ("record_id", T.LongType()),
    ("dataset", T.StringType()),
    *_FEATURES,
    ("num", T.IntegerType()),
    ("recorded_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("note", T.StringType()),
)

INTAKE_SCHEMA = _schema(
    ("intake_id", T.LongType()),
    ("dataset", T.StringType()),
    *_FEATURES,
    ("submitted_at", T.TimestampType()),
)

PREDICTION_SCHEMA = _schema(
    ("prediction_id", T.LongType()),
    ("run_id", T.LongType()),
    ("config_id", T.LongType()),
    ("model", T.StringType()),
    ("task", T.StringType()),
    ("fold", T.IntegerType()),
    ("record_id", T.LongType()),
    ("label", T.IntegerType()),
    ("prediction", T.IntegerType()),
    ("score", T.DoubleType()),
    ("proba", T.DoubleType()),
)

GRID_SCHEMA = _schema(
    ("config_id", T.LongType()),
    ("model", T.StringType()),
    ("grid_index", T.IntegerType()),
    ("k", T.IntegerType()),
    ("distance", T.StringType()),
    ("weights", T.StringType()),
    ("alpha", T.DoubleType()),
    ("n_bins", T.IntegerType()),
    ("bin_strategy", T.StringType()),
    ("reg", T.DoubleType()),
    ("learning_rate", T.DoubleType()),
    ("n_epochs", T.IntegerType()),
    ("tol", T.DoubleType()),
    ("criterion", T.StringType()),
    ("max_depth", T.IntegerType()),
    ("min_samples_leaf", T.IntegerType()),
)

ROLES_SCHEMA = _schema(
    ("column_name", T.StringType()),
    ("role", T.StringType()),
    ("zero_means_missing", T.BooleanType()),
    ("position", T.IntegerType()),
)

SCHEMAS = {
    "heart_records": RECORD_SCHEMA,
    "intake_records": INTAKE_SCHEMA,
    "model_predictions": PREDICTION_SCHEMA,
    "search_grid": GRID_SCHEMA,
    "feature_roles": ROLES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one table, verifying its stored schema against the declaration."""
    declared = schema if schema is not None else SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read headed CSV files into declared types, matching columns by their header name.

    Returns the declared columns and ``problem``: NULL for a readable row, otherwise why
    the row can't be trusted (a value that its column's type can't hold, or a line with
    too few or too many fields).  Empty fields and ``NaN`` become NULL.  A header without
    a declared column, or files with different headers, are errors.  ``options`` pass
    through to the CSV reader; ``timestampFormat`` also applies to timestamp columns.
    """
    options = {"header": "true", "nullValue": "", "multiLine": "true", "escape": '"', **options}
    header = spark.read.options(**options).csv(path).columns
    missing = [c for c in schema.fieldNames() if c not in header]
    if missing:
        raise SchemaMismatchError(f"{path}: the header lacks {', '.join(missing)}")
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_line"]])
    raw = spark.read.schema(texts).options(**options, enforceSchema="false", columnNameOfCorruptRecord="_line").csv(path)
    values, problem = [], F.when(F.col("_line").isNotNull(), "wrong number of fields")
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType) and "timestampFormat" in options:
            value = F.try_to_timestamp(text, F.lit(options["timestampFormat"]))
        else:
            value = text.try_cast(field.dataType)
        problem = problem.when(text.isNotNull() & value.isNull(), f"{field.name} is not {field.dataType.simpleString()}")
        values.append((nan_to_null(value) if isinstance(field.dataType, T.DoubleType) else value).alias(field.name))
    return raw.select(*values, problem.alias("problem"))
