"""Running sums over the whole past of a key, at the cost of one sort.

A sliding window visits every row once for each row that looks back on it, which is
square work for a busy key. The sum over any span of time is the running sum at its end
less that at its start, so rows ask for running sums instead. Rows are dealt by
(key, time bucket); the sums of a key's earlier buckets come from a small table with
one row per key and bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.bursts import MICROS_PER_MINUTE

MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def with_sums_before(
    rows: DataFrame, key: str, at: str, order: Sequence[str], values: Sequence[str], bucket_micros: int = MICROS_PER_DAY
) -> DataFrame:
    """Replace each of ``values`` by its sum over the key's rows that come earlier by (``at``, ``order``).

    ``at`` is in microseconds. Neither it nor ``key`` may be null; a null value counts as zero.
    """
    kept = [c for c in rows.columns if c not in values]
    dealt = rows.withColumn("_bucket", F.floor(F.col(at) / F.lit(bucket_micros)).cast("long"))
    earlier = Window.partitionBy(key, "_bucket").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.select(*kept, "_bucket", *[F.sum(v).over(earlier).alias(v) for v in values])
    buckets = dealt.groupBy(key, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    past = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"), *[F.sum(v).over(past).alias(f"_past_{v}") for v in values])
    joined = inside.join(carry, (F.col(key) == F.col("_ck")) & (F.col("_bucket") == F.col("_cb")))
    return joined.select(*kept, *[(F.coalesce(v, F.lit(0)) + F.coalesce(f"_past_{v}", F.lit(0))).alias(v) for v in values])


def dealt_by_period(rows: DataFrame, at: str, width: int, before: int = 0, after: int = 0) -> DataFrame:
    """Add the period ``_bucket`` of ``width`` microseconds that holds ``at``, and ``_own`` (true).

    Rows that lie up to ``before`` earlier than another period, or up to ``after`` later, are repeated for
    it with ``_own`` false. So a window over (key, ``_bucket``) sees all that its own rows look back or ahead on.
    """
    def period(us: Column) -> Column:
        return F.floor(us / F.lit(width)).cast("long")

    periods = F.sequence(period(F.col(at) - after), period(F.col(at) + before))
    return rows.select("*", F.explode(periods).alias("_bucket")).withColumn("_own", F.col("_bucket") == period(F.col(at)))
