"""Exact positions of rows in a global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import new_run_dir, write_table


def with_positions(df: DataFrame, *order: Column | str, position_col: str = "position") -> DataFrame:
    """Writes the rows in the given order and adds each one's position, counted from 0.

    Rows are dealt to tasks by ranges of the order and sorted there; the sizes of the ranges
    before a row's own make up the rest of its position.  Rows that are equal in all of
    ``order`` take consecutive positions in any order, so name a key last.  A column already
    named ``position_col`` is replaced.
    """
    row, part = "__row", "__part"
    # The id of a sorted row is its task's number above 33 bits and its place within the task below.
    ranged = (df.drop(position_col).repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn(row, F.monotonically_increasing_id()))
    # Range limits are sampled anew by every job, so the sizes are those of the written rows.
    written = write_table(ranged, new_run_dir(df.sparkSession, "positions"))
    written = written.withColumn(part, F.shiftright(row, 33)).withColumn(row, F.col(row).bitwiseAND((1 << 33) - 1))
    sizes = written.groupBy(part).agg(F.count(F.lit(1)).alias("__size"))
    before = F.coalesce(F.sum("__size").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(part, before.alias("__start"))  # one row per task of the sort
    return (written.join(F.broadcast(starts), part)
            .withColumn(position_col, F.col("__start") + F.col(row)).drop(part, row, "__start"))


def with_running_sums(df: DataFrame, keys: list[str], order_col: str, sum_cols: list[str], next_col: str) -> DataFrame:
    """Replaces ``sum_cols`` by their running sums within ``keys`` in the order of ``order_col``,
    and adds ``next_col``, the value of ``order_col`` that follows (null for the last).

    ``order_col`` must not repeat within ``keys``.  Rows are cut into ranges of values; each
    range is summed on its own and starts from the totals of the ranges before it, so no task
    has to sort all values of one key.
    """
    part = "__part"
    ranged = df.repartitionByRange(*keys, order_col).withColumn(part, F.spark_partition_id())
    cut = write_table(ranged, new_run_dir(df.sparkSession, "running_sums"))
    totals = cut.groupBy(*keys, part).agg(F.min(order_col).alias("__first"), *[F.sum(c).alias(f"__{c}") for c in sum_cols])
    over = Window.partitionBy(*keys).orderBy(part)  # one row for each range
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, part, F.lead("__first").over(over).alias("__following"),
                           *[F.coalesce(F.sum(f"__{c}").over(before), F.lit(0)).alias(f"__{c}") for c in sum_cols])
    within = Window.partitionBy(*keys, part).orderBy(order_col)
    run = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut.select("*", F.lead(order_col).over(within).alias("__next"), *[F.sum(c).over(run).alias(f"__run_{c}") for c in sum_cols])
    others = [c for c in df.columns if c not in (*keys, *sum_cols)]
    return local.join(starts, [*keys, part]).select(
        *keys, *others, *[(F.col(f"__run_{c}") + F.col(f"__{c}")).alias(c) for c in sum_cols],
        F.coalesce("__next", "__following").alias(next_col))
