"""Small column expressions used across the library.

They are plain ``pyspark.sql.functions`` compositions, so they run inside
whole-stage code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEG_INF = float("-inf")

# Output doubles are rounded to this many decimal places so that results are
# stable across engines and partitionings (last-bit float noise is dropped).
OUTPUT_PLACES = 9


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def seeded_hash(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"``; the repeatable shuffle order of rows."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def safe_sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z) written so that neither branch overflows for large |z|."""
    ez = F.exp(-F.abs(z))
    return F.when(z >= 0, 1.0 / (1.0 + ez)).otherwise(ez / (1.0 + ez))


def ln_or_neg_inf(x: Column) -> Column:
    """Natural log that gives -inf at 0 (Spark's ``ln(0)`` is NULL)."""
    return F.when(x <= 0, F.lit(NEG_INF)).otherwise(F.log(x))


def argmax_label(df: DataFrame, group_cols: list[str], label_col: str, score_col: str) -> DataFrame:
    """Per group, the label with the highest score; the lowest label on a tie.

    Implemented as ``min`` over a (-score, label) struct, which partially
    aggregates before the shuffle and settles ties deterministically.
    """
    best = F.min(F.struct((-F.col(score_col)).alias("neg"), F.col(label_col).alias("lab")))
    return df.groupBy(*group_cols).agg(best.alias("_b")).select(
        *group_cols, F.col("_b.lab").alias(label_col)
    )


def softmax_shares(df: DataFrame, group_cols: list[str], score_col: str, out_col: str) -> DataFrame:
    """exp(score - max) / sum(exp(score - max)) within each group.

    A group whose scores are all -inf gets NULL shares.
    """
    w = Window.partitionBy(*group_cols)
    mx = F.max(score_col).over(w)
    e = F.when(mx == F.lit(NEG_INF), F.lit(None).cast("double")).otherwise(
        F.exp(F.col(score_col) - mx)
    )
    tmp = df.withColumn("_e", e)
    return tmp.withColumn(out_col, F.col("_e") / F.sum("_e").over(w)).drop("_e")


def round_doubles(df: DataFrame, places: int = OUTPUT_PLACES, skip: Iterable[str] = ()) -> DataFrame:
    """Round every double column (and double arrays) to ``places`` decimals."""
    skip = set(skip)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(F.round(c, places).alias(f.name))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.DoubleType):
            cols.append(F.transform(c, lambda x: F.round(x, places)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)
