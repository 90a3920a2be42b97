"""Validity intervals and as-of lookups on keyed states.

A state holds from its own time until the next one of the same key. Windows over
a whole key would put a very busy key into one task, so rows are windowed per
(key, time bucket), and what a bucket needs from its neighbours is carried over
on a small table with one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.bursts import HALF_YEAR_MINUTES, MICROS_PER_MINUTE, SPREAD_BUCKETS, epoch_micros

# Most keys have several rows in a half-year; with shorter buckets the table of buckets would be as long as the rows.
BUCKET_MINUTES = HALF_YEAR_MINUTES


def _bucket(ts: str, minutes: int) -> Column:
    return F.floor(epoch_micros(ts) / F.lit(minutes * MICROS_PER_MINUTE)).cast("long")


def with_end(states: DataFrame, key: str, since: str, until: str, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``until``: the time of the key's next state, null for its last.

    ``states`` holds one row per ``key`` and ``since``, neither null.
    """
    rows = states.withColumn("_bucket", _bucket(since, bucket_minutes))
    rows = rows.withColumn("_next", F.lead(since).over(Window.partitionBy(key, "_bucket").orderBy(since)))
    first = rows.groupBy(key, "_bucket").agg(F.min(since).alias("_first"))
    carry = first.select(
        F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"),
        F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry"),
    )
    joined = rows.join(carry, (F.col(key) == F.col("_ck")) & (F.col("_bucket") == F.col("_cb")))
    return joined.select(*states.columns, F.coalesce("_next", "_carry").alias(until))


def with_state_at(
    events: DataFrame,
    states: DataFrame,
    event_key: str,
    at: str,
    state_key: str,
    since: str,
    columns: dict[str, str],
    bucket_minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Add to every event the ``columns`` (source -> output name) of its key's state at that time.

    That is the latest state with ``since <= at``. An event without a key or a time, or before the first
    state of its key, gets nulls. Each event is returned once. Within a bucket, states and
    events are sorted together and the last state is carried forward, so no event meets more than one state.
    """
    state = F.struct(*[F.col(source).alias(out) for source, out in columns.items()])
    known = F.col(event_key).isNotNull() & F.col(at).isNotNull()
    spread = -1 - F.pmod(F.xxhash64(*events.columns), F.lit(SPREAD_BUCKETS))
    asked = events.select(
        F.struct(*events.columns).alias("_event"),
        F.when(known, F.col(event_key)).alias("_key"),
        F.when(known, _bucket(at, bucket_minutes)).otherwise(spread).alias("_bucket"),
        F.when(known, F.col(at)).alias("_at"),
    )
    held = states.select(F.col(state_key).alias("_key"), _bucket(since, bucket_minutes).alias("_bucket"), F.col(since).alias("_at"), state.alias("_state"))
    both = asked.unionByName(held, allowMissingColumns=True)
    # States come before events of the same time.
    so_far = Window.partitionBy("_key", "_bucket").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_latest", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_event").isNotNull())

    last = held.groupBy("_key", "_bucket").agg(F.max_by("_state", "_at").alias("_last"))
    buckets = last.unionByName(asked.where(F.col("_key").isNotNull()).select("_key", "_bucket").distinct(), allowMissingColumns=True)
    buckets = buckets.groupBy("_key", "_bucket").agg(F.first("_last", ignorenulls=True).alias("_last"))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(F.col("_key").alias("_ck"), F.col("_bucket").alias("_cb"), F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    joined = found.join(carry, (F.col("_key") == F.col("_ck")) & (F.col("_bucket") == F.col("_cb")), "left")
    return joined.select("_event.*", F.coalesce("_latest", "_carry").alias("_found")).select(*events.columns, "_found.*")
