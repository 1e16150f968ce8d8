"""Exact, repeatable train/test splits and cross-validation folds.

Rows are shuffled by a seeded hash of their key, ``md5("<seed>:<key>")``, with the
key breaking hash ties; partitioning never changes the result.

A plain ``row_number()`` over ``Window.partitionBy(label)`` would send each class
- half the table for a binary label - to one task.  Instead rows are grouped into
buckets by a prefix of their hash, which preserves the hash order across
buckets.  Counting rows per (stratum, bucket) gives a table of at most
strata x 16^prefix rows, whose running totals are the starting rank of every
bucket; a ``row_number`` inside each bucket then yields the exact global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import seeded_hash
from tessera.operators.positions import with_positions

HASH_PREFIX = 4  # 65,536 buckets per stratum


def exact_ranks(df: DataFrame, key: str, strata: list[str], seed: int,
                rank_col: str = "_rank", size_col: str = "_n",
                prefix: int = HASH_PREFIX) -> DataFrame:
    """Add the 0-based rank of each row within its stratum, ordered by (hash, key).

    Also adds the stratum size.  ``strata`` may be empty for one global order.
    """
    strata_cols = list(strata) if strata else []
    base = df.withColumn("_h", seeded_hash(F.col(key), seed)).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, prefix), 16, 10).cast("int"))
    if not strata_cols:
        base = base.withColumn("_stratum", F.lit(0))
        strata_cols = ["_stratum"]
    counts = base.groupBy(*strata_cols, "_bucket").agg(F.count(F.lit(1)).alias("_bc"))
    before = Window.partitionBy(*strata_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *strata_cols, "_bucket",
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*strata_cols)).alias(size_col),
    )
    # offsets has at most (#strata x 16^prefix) rows: a bounded broadcast.
    inner = Window.partitionBy(*strata_cols, "_bucket").orderBy("_h", key)
    ranked = base.join(F.broadcast(offsets), [*strata_cols, "_bucket"]).withColumn(
        rank_col, F.col("_off") + F.row_number().over(inner) - 1)
    drop = ["_h", "_bucket", "_off"] + (["_stratum"] if not strata else [])
    return ranked.drop(*drop)


def test_quota(n: Column, test_size: float) -> Column:
    """max(1, floor(test_size * n)) in double arithmetic."""
    return F.greatest(F.lit(1), F.floor(F.lit(float(test_size)) * n.cast("double")).cast("long"))


def fold_of(rank: Column, n: Column, n_splits: int) -> Column:
    """Chunk of a 0-based rank when n rows are cut into n_splits contiguous chunks,
    the first ``n mod n_splits`` chunks one row longer (``numpy.array_split``)."""
    q = F.floor(n / n_splits).cast("long")
    r = (n % n_splits).cast("long")
    big = r * (q + 1)
    in_big = F.floor(rank / (q + 1))
    in_small = r + F.floor((rank - big) / F.when(q > 0, q).otherwise(F.lit(1)))
    return F.when(rank < big, in_big).otherwise(in_small).cast("int")


def check_split_args(test_size: float | None = None, n_splits: int | None = None) -> None:
    if test_size is not None and not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    if n_splits is not None and (not isinstance(n_splits, int) or n_splits < 2):
        raise ValueError("n_splits must be an integer >= 2")


def train_test_split(df: DataFrame, key: str, label: str | None, seed: int = 42,
                     test_size: float = 0.2, stratify: bool = True,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test'): per stratum the first max(1, floor(share*N)) rows
    in hash order are test."""
    check_split_args(test_size=test_size)
    strata = [label] if stratify and label else []
    ranked = exact_ranks(df, key, strata, seed)
    quota = test_quota(F.col("_n"), test_size)
    return ranked.withColumn(split_col, F.when(F.col("_rank") < quota, "test").otherwise("train")).drop(
        "_rank", "_n")


def split_and_folds(df: DataFrame, key: str, label: str, seed: int = 42, test_size: float = 0.2,
                    n_splits: int = 5, stratify: bool = True) -> DataFrame:
    """Stratified split plus stratified folds of the training rows, in one ranking pass.

    Test rows come first in hash order, so a training row's rank among the training
    rows of its class is its class rank minus the test quota.  ``fold`` is NULL on
    test rows.
    """
    check_split_args(test_size=test_size, n_splits=n_splits)
    strata = [label] if stratify else []
    ranked = exact_ranks(df, key, strata, seed)
    quota = test_quota(F.col("_n"), test_size)
    train_rank = F.col("_rank") - quota
    n_train = F.col("_n") - quota
    return (ranked
            .withColumn("split", F.when(F.col("_rank") < quota, "test").otherwise("train"))
            .withColumn("fold", F.when(F.col("_rank") >= quota, fold_of(train_rank, n_train, n_splits)))
            .drop("_rank", "_n"))


def kfold(df: DataFrame, key: str, label: str | None, seed: int = 42, n_splits: int = 5,
          stratify: bool = True, fold_col: str = "fold") -> DataFrame:
    """Contiguous folds over the rows of ``df`` in hash order, per stratum or overall."""
    check_split_args(n_splits=n_splits)
    strata = [label] if stratify and label else []
    ranked = exact_ranks(df, key, strata, seed)
    return ranked.withColumn(fold_col, fold_of(F.col("_rank"), F.col("_n"), n_splits)).drop("_rank", "_n")


def ordered_folds(df: DataFrame, *order: Column | str, n_splits: int = 5, fold_col: str = "fold") -> DataFrame:
    """Contiguous folds of the rows in the given order, neither shuffled nor stratified.

    ``order`` should end with a key, so that equal rows always land in the same fold.
    """
    check_split_args(n_splits=n_splits)
    placed = with_positions(df, *order, position_col="_rank")
    return placed.withColumn(fold_col, fold_of(F.col("_rank"), F.lit(placed.count()), n_splits)).drop("_rank")


def fold_membership(folded: DataFrame, key: str, n_splits: int = 5, fold_col: str = "fold") -> DataFrame:
    """(fold, key, role): each row validates in its own fold and trains in the others."""
    return folded.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("_f"), key, fold_col
    ).select(
        F.col("_f").cast("int").alias("fold"), key,
        F.when(F.col(fold_col) == F.col("_f"), "validate").otherwise("train").alias("role"))
