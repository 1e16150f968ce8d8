"""Mixes the sources of a corpus to target weights by repeating or leaving out documents.

Every document has a fixed hash.  A source whose target is ``q`` whole copies plus a
remainder gives every document ``q`` times and those below a hash threshold once more.
The threshold comes from histograms: sizes are summed by source and leading hash
digit, the digit where the running sum passes the remainder is the boundary, and only
its documents are summed again by the next digit.  Nothing is sorted by document, and
applying the thresholds is a filter.  Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import WORD_PATTERN
from tessera.session import cut_lineage

#: Hash digits of 10 bits; four of them part about 10^12 documents.
DIGIT_BITS, DIGITS = 10, 4

#: A table with one row per source is broadcast up to this many rows, else joined by a shuffle.
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def small_side(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Target size per source from (source, source_size), one row per source.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``budget`` times all sizes.  A target stops at ``most`` times its source's size; the
    excess is shared again by weight until no target is above its limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    shares = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
              .withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight")))
    # Sources reach their limits in order of limit by weight; ``level`` is what one unit
    # of weight would get if exactly the sources before this one stood at their limits.
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = shares.withColumn("level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    full = F.col("ratio") <= F.col("level")
    final = F.min_by(F.when(~full, F.col("level")), F.when(~full, F.struct("ratio", F.col("source").isNull(), "source"))).over(everything)
    return levels.select("source", "source_size", F.when(full, F.col("limit")).otherwise(F.col("weight") * final).alias("target"))


def same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def source_thresholds(documents: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """One row per source: source_size, target, copies, threshold and ``swap``.

    ``documents`` has source, size and hash.  Documents with ``hash`` under
    ``threshold`` are taken ``copies + 1`` times, the others ``copies`` times; the one
    whose hash is ``swap`` the other way round, as that brings the sum nearest the target.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    state = source_targets(sizes, weights, budget, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = state.withColumn("copies", copies.cast("int")).withColumn("threshold", F.lit(0).cast("long")) \
        .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
    state = cut_lineage(state)
    for digit in range(1, DIGITS + 1):
        rest = DIGIT_BITS * (DIGITS - digit)
        cell = F.shiftright(F.col("d.hash"), rest)
        inside = F.shiftright(cell, DIGIT_BITS) == F.shiftright(F.col("s.threshold"), rest + DIGIT_BITS)
        cells = (documents.alias("d").join(small_side(state).alias("s"), same_source("d", "s") & inside)
                 .groupBy("d.source", cell.alias("cell")).agg(F.sum("d.size").alias("size")))
        so_far = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
        sums = cells.withColumn("sum", F.sum("size").over(so_far))
        # The boundary is the first cell that would pass what is left to take.
        edge = (sums.alias("c").join(small_side(state).alias("s"), same_source("c", "s"))
                .groupBy("c.source").agg(F.min(F.when(F.col("c.sum") > F.col("s.left"), F.struct("c.cell", (F.col("c.sum") - F.col("c.size")).alias("below")))).alias("edge"),
                                         F.max("c.cell").alias("top"), F.max("c.sum").alias("all")))
        state = cut_lineage(
            state.alias("s").join(edge.alias("e"), same_source("s", "e"), "left")
            .select("s.source", "source_size", "target", "copies",
                    F.coalesce(F.shiftleft(F.coalesce(F.col("edge.cell"), F.col("top") + 1), rest), F.col("threshold")).alias("threshold"),
                    (F.col("left") - F.coalesce(F.col("edge.below"), F.col("all"), F.lit(0))).alias("left")))
    # What is still missing is less than one document; one swap makes up most of it.
    gap = F.abs(F.col("d.size") - F.col("s.left"))
    swap = (documents.alias("d").join(small_side(state).alias("s"), same_source("d", "s") & (F.col("d.hash") >= F.col("s.threshold")))
            .groupBy("d.source").agg(F.min(F.when(gap < F.col("s.left"), F.struct(gap, "d.hash"))).alias("best")))
    return cut_lineage(state.alias("s").join(swap.alias("w"), same_source("s", "w"), "left")
                       .select("s.source", "source_size", "target", "copies", "threshold", F.col("best.hash").alias("swap")))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds to every document how often the mix takes it.

    The result has the input's columns and a struct ``mix`` (an input column of that
    name is replaced) with size (words of the text, 0 for null), source_size, target
    and copies.  A null source is a source of its own.  Rows that are equal in id and
    size are taken alike.  An empty table gives an empty result.
    """
    size = word_count(F.col(text_col))
    key = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col), size), 64 - DIGIT_BITS * DIGITS)
    sized = documents.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("hash"))
    cut = source_thresholds(cut_lineage(sized), weights, budget, most)
    rules = cut.select(F.struct(*cut.columns).alias("__rule"))
    rows = documents.withColumn("mix", F.struct(size.alias("size"), key.alias("hash")))
    extra = (F.col("mix.hash") < F.col("__rule.threshold")) | (F.col("mix.hash") == F.coalesce(F.col("__rule.swap"), F.lit(-1)))
    return (rows.join(small_side(rules), F.col(source_col).eqNullSafe(F.col("__rule.source")))
            .withColumn("mix", F.struct("mix.size", "__rule.source_size", "__rule.target",
                                        (F.col("__rule.copies") + extra.cast("int")).alias("copies")))
            .drop("__rule"))
