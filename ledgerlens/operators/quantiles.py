"""Exact and approximate quantiles of a numeric column.

The exact quantile is computed without gathering all values (or all
distinct values) in one task:

1. values are pre-aggregated to (value, count) pairs with a map-side combine;
2. ``buckets - 1`` approximate quantiles of the values cut the value range
   into buckets of roughly equal row counts; each pair finds its bucket with
   a balanced comparison tree (log2(buckets) comparisons);
3. per-bucket row counts (one row per bucket) give each bucket's first rank;
4. only the one or two buckets holding ranks ``floor(h)`` and ``floor(h) + 1``
   (``h = q * (n - 1)``) are ordered exactly, and the two values are
   interpolated linearly.

The largest single-task step holds one bucket's distinct values or the
bucket table itself, both bounded by ``buckets`` and the sketch accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucket_of(value: Column, bounds: Column, lo: int, hi: int) -> Column:
    """Number of ``bounds[lo:hi]`` strictly below ``value``, plus ``lo`` (bounds ascending)."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value > bounds[mid], _bucket_of(value, bounds, mid + 1, hi)).otherwise(
        _bucket_of(value, bounds, lo, mid)
    )


def _covers(first: str, count: str, rank: Column) -> Column:
    """The ranks first .. first + count - 1 include ``rank``."""
    return (F.col(first) <= rank) & (rank < F.col(first) + F.col(count))


def exact_quantile(
    df: DataFrame, col: str, q: float, out: str = "p", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """One row: ``n`` non-null values and their exact ``q`` quantile (double),
    linearly interpolated between the sorted values at ranks floor(h) and
    floor(h) + 1, where h = q * (n - 1). Null when there are no values."""
    vals = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull())
    pairs = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = vals.agg(F.percentile_approx("_v", cuts, 10 * buckets).alias("_bounds"))  # one row
    tagged = pairs.crossJoin(F.broadcast(bounds)).select(
        "_v", "_c", _bucket_of(F.col("_v"), F.col("_bounds"), 0, buckets - 1).alias("_bucket")
    )
    per_bucket = tagged.groupBy("_bucket").agg(F.sum("_c").alias("_bc"))  # at most `buckets` rows
    ordered = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    per_bucket = per_bucket.select(
        "_bucket",
        "_bc",
        (F.sum("_bc").over(ordered) - F.col("_bc")).alias("_start"),
        F.sum("_bc").over(whole).alias("_n"),
    )
    h = F.lit(float(q)) * (F.col("_n") - 1)
    k = F.floor(h).cast("long")
    targets = per_bucket.filter(_covers("_start", "_bc", k) | _covers("_start", "_bc", k + 1)).select(
        F.col("_bucket").alias("_tb"), "_start", "_n"
    )
    inside = tagged.join(F.broadcast(targets), F.col("_bucket") == F.col("_tb"))
    in_bucket = Window.partitionBy("_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select(
        "_v", "_c", "_n",
        (F.col("_start") + F.sum("_c").over(in_bucket) - F.col("_c")).alias("_first_rank"),
    )
    picked = ranked.agg(
        F.max("_n").alias("_n"),
        F.max(F.when(_covers("_first_rank", "_c", k), F.col("_v"))).cast("double").alias("_lo"),
        F.max(F.when(_covers("_first_rank", "_c", k + 1), F.col("_v"))).cast("double").alias("_hi"),
    )
    # the bucket table already counts every value, so no extra pass counts n;
    # with no values the aggregate still yields one row, with a null _n
    frac = h - F.floor(h)
    value = F.col("_lo") + frac * (F.coalesce(F.col("_hi"), F.col("_lo")) - F.col("_lo"))
    return picked.select(F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("n"), value.alias(out))


def approx_quantiles(
    df: DataFrame,
    col: str,
    qs: Sequence[float],
    outs: Sequence[str],
    rel_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles, each an observed value
    whose rank is within ``rel_error * n`` of the target (Greenwald-Khanna sketch,
    merged map-side)."""
    accuracy = int(max(1.0, 1.0 / rel_error)) * 2
    vals = df.filter(F.col(col).isNotNull())
    qarr = F.percentile_approx(col, list(qs), accuracy)
    agg = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), qarr.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(o) for i, o in enumerate(outs)])
