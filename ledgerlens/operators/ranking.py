"""Ranks over a whole table, without a window that puts all its rows into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, order: Sequence[Column], out: str, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``out``: gapless ranks from 1 over all rows, in an ``order`` without ties.

    Rows are dealt by ranges of that order and sorted. Each range is numbered on its own, starting after the number of
    rows in the ranges before it, so no task holds more than one range. ``materialize`` must store its argument and return
    it, since range limits come from a sample and may differ when computed again.
    """
    in_order = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts the rows of each range from 0 in its lower 33 bits; the number of the range stands above them.
    numbered = in_order.withColumn("_id", F.monotonically_increasing_id())
    place = {"_range": F.shiftright("_id", 33), "_place": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1}
    dealt = materialize(numbered.withColumns(place).drop("_id"))
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the sum over those before it needs no partitioning.
    before = sizes.select(F.col("_range").alias("_r"), (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"))
    ranked = dealt.join(F.broadcast(before), F.col("_range") == F.col("_r"))
    return ranked.select(*df.columns, (F.col("_before") + F.col("_place")).cast("long").alias(out))
