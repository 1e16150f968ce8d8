"""Cleaning and encoding: copies, NaN, sentinel zeros, imputation, category codes.

Fill values and dictionaries are fitted by aggregations and come back as small
model state (one value per column, one row per category level); applying them is
a projection, so a full table is never pulled to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import nan_to_null
from tessera.operators.quantiles import exact_quantiles, long_form

# Above this many dictionary entries, encoding uses joins instead of map literals.
MAX_LITERAL_LEVELS = 20000


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key.  Re-sent rows are identical copies, so any one may be kept.

    ``dropDuplicates`` is an aggregate with a map-side partial step, so a key that
    is repeated a huge number of times is collapsed before the shuffle.
    """
    return df.dropDuplicates([key])


def double_columns(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    names = columns if columns is not None else df.columns
    return [c for c in names if isinstance(df.schema[c].dataType, T.DoubleType)]


def nan_to_null_all(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Treat NaN as missing in the given (default: all) double columns."""
    cols = set(double_columns(df, columns))
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def zero_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sentinel zeros (and NaN) become NULL in the zero-coded columns present in ``df``."""
    present = [c for c in columns if c in df.columns]
    out = []
    for c in df.columns:
        if c in present:
            v = nan_to_null(F.col(c))
            out.append(F.when(v == 0, F.lit(None).cast(df.schema[c].dataType)).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def binarize(source: Column, threshold: float = 0) -> Column:
    """1 when ``source > threshold``; 0 otherwise, NULL included."""
    return F.when(source > threshold, 1).otherwise(0).cast("int")


def _order_key(df: DataFrame, c: str) -> tuple[Column, Column]:
    """(text, numeric sort key) for a category column; strings sort by code point."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (T.BooleanType, T.NumericType)):
        num = nan_to_null(col.cast("double"))
        return F.when(num.isNotNull(), col.cast("string")), num
    return col.cast("string"), F.lit(None).cast("double")


def category_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, num_key, n): every non-missing level of every column.

    One scan and one partially aggregated shuffle for all columns together.
    """
    present = [c for c in columns if c in df.columns]
    items = []
    for c in present:
        text, num = _order_key(df, c)
        items.append(F.struct(F.lit(c).alias("column_name"), text.alias("value"), num.alias("num_key")))
    exploded = df.select(F.explode(F.array(*items)).alias("_l")).select("_l.*")
    return (exploded.where(F.col("value").isNotNull())
            .groupBy("column_name", "value", "num_key").agg(F.count(F.lit(1)).alias("n")))


def dictionary_from_levels(levels: DataFrame) -> DataFrame:
    """(column_name, value, code): 0-based rank of each level in its column's own order."""
    w = Window.partitionBy("column_name").orderBy(F.col("num_key").asc_nulls_last(), F.col("value"))
    return levels.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def modes_from_levels(levels: DataFrame) -> DataFrame:
    """(column_name, value): the most frequent level, the smallest on a tie."""
    w = Window.partitionBy("column_name").orderBy(
        F.col("n").desc(), F.col("num_key").asc_nulls_last(), F.col("value"))
    return (levels.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("column_name", "value"))


def typed_value(text: str, dtype: T.DataType):
    """Turn a level's text back into a value of the column's type."""
    if isinstance(dtype, T.BooleanType):
        return text == "true"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return float(text)
    if isinstance(dtype, T.IntegralType):
        return int(text)
    return text


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float]:
    """Exact median of each column's non-NULL values; an all-NULL column is absent."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return {}
    med = exact_quantiles(long_form(df, present), ["feature"], [{"prob": 0.5}])
    return {r["feature"]: r["quantile"] for r in med.collect()}


def fill_missing(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """coalesce each column with its fill value; other columns pass through."""
    out = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


@dataclass
class CategoryDictionary:
    """Fitted category codes: a (column_name, value, code) table."""

    table: DataFrame

    def encode(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Replace each value by its code; NULL and unseen values give NULL."""
        present = [c for c in columns if c in df.columns]
        n = self.table.count()
        if n <= MAX_LITERAL_LEVELS:
            return self._encode_literal(df, present)
        return self._encode_join(df, present)

    def _encode_literal(self, df: DataFrame, columns: list[str]) -> DataFrame:
        rows = self.table.collect()
        maps: dict[str, list] = {}
        for r in rows:
            maps.setdefault(r["column_name"], []).append((r["value"], r["code"]))
        out = []
        for c in df.columns:
            if c not in columns:
                out.append(F.col(c))
                continue
            text, _ = _order_key(df, c)
            entries = sorted(maps.get(c, []), key=lambda e: e[1])
            if not entries:
                out.append(F.lit(None).cast("int").alias(c))
                continue
            m = F.create_map(*[x for v, code in entries for x in (F.lit(v), F.lit(code))])
            out.append(F.try_element_at(m, text).cast("int").alias(c))
        return df.select(*out)

    def _encode_join(self, df: DataFrame, columns: list[str]) -> DataFrame:
        out = df
        for c in columns:
            text, _ = _order_key(out, c)
            d = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias("_v"), F.col("code").alias("_code"))
            out = (out.withColumn("_t", text).join(d, F.col("_t") == F.col("_v"), "left")
                   .withColumn(c, F.col("_code").cast("int")).drop("_t", "_v", "_code"))
        return out.select(*df.columns)
