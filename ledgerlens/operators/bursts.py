"""Per-account time windows: trailing-hour counts and gaps between transactions.

Both operators order each account's dated rows by (time, id). A plain window
partitioned by account puts a very busy account into one task, so the rows
are partitioned by (account, time bucket) instead, with buckets as wide as the
look-back. Each row is also sent as a narrow *halo* copy to the next bucket, so
every bucket sees all rows that can lie within the look-back of its own rows.
The largest task then holds one account's rows for two buckets, not its whole
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00"
MICROS_PER_MINUTE = 60_000_000
# Undated rows and rows without an account take one of this many spread
# buckets, so they never pile into a single window task.
SPREAD_BUCKETS = 1024
# Half-years of a key's dated rows are counted in a ring, so that each is one bit of a long.
HALF_YEAR_MINUTES = 180 * 24 * 60
SLOTS = 62


def epoch_micros(ts: str) -> Column:
    """Microseconds since 1970 of a ``timestamp_ntz`` column (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col(ts))


def rows_in_trailing_window(
    df: DataFrame,
    key: str = "AccountOriginID",
    ts: str = "TransactionDate",
    tiebreak: str = "TransactionID",
    minutes: int = 60,
    out: str = "rows_in_hour",
) -> DataFrame:
    """Add ``out``: rows of the same key at or before this one in (ts, tiebreak)
    order whose time is at least ``ts - minutes`` (bound inclusive, itself counted).

    Ties in time count by position, so seven rows at one instant count 1..7.
    Null for rows with a null key or time. Every input row is returned once,
    with all its columns.
    """
    width = minutes * MICROS_PER_MINUTE
    own = _dealt(df, key, ts, tiebreak, width).withColumns({"_at": F.col("_us"), "_before": F.lit(0)})
    # Rows of the bucket before are inside at first, and sorted by the last moment at which they still are.
    halo = own.filter(F.col("_us").isNotNull()).select(
        key, (F.col("_bucket") + 1).alias("_bucket"), (F.col("_us") + width).alias("_at"), F.lit(1).alias("_before")
    )
    order = Window.partitionBy(key, "_bucket").orderBy("_at", "_before", tiebreak)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    inside = F.sum("_before").over(whole) + F.sum(1 - 2 * F.col("_before")).over(so_far)
    # The running sum counts own rows up to this one, less the earlier rows that have left.
    counted = own.unionByName(halo, allowMissingColumns=True).withColumn("_count", F.when(F.col("_us").isNotNull(), inside.cast("long")))
    return counted.filter(F.col("_before") == 0).select(*df.columns, F.col("_count").alias(out))


def time_slot(key: str, ts: str, tiebreak: str, minutes: int = 60) -> Column:
    """The half-year of a row, one of ``SLOTS`` that are used again every 31 years; for undated rows ``SLOTS``.

    So few slots fit into the bits of one number per key. Rows without a key are spread over negative slots.
    """
    spread = -1 - F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(SPREAD_BUCKETS))
    period = F.floor(epoch_micros(ts) / F.lit(_slot_micros(minutes)))
    return F.when(F.col(key).isNull(), spread).otherwise(F.coalesce(F.pmod(period, F.lit(SLOTS)), F.lit(SLOTS))).cast("long")


def _slot_micros(minutes: int) -> int:
    return max(minutes, HALF_YEAR_MINUTES) * MICROS_PER_MINUTE


def completes_burst(
    df: DataFrame,
    more_than: int,
    key: str = "AccountOriginID",
    ts: str = "TransactionDate",
    tiebreak: str = "TransactionID",
    minutes: int = 60,
    out: str = "completes_burst",
    slot_out: str | None = None,
) -> DataFrame:
    """Add boolean ``out``: ``rows_in_trailing_window`` would count more than ``more_than`` rows.

    That is so when the row ``more_than`` places earlier lies within the look-back, so nothing is
    counted. Rows are dealt by key and ``time_slot``, and only rows near the end of a slot are copied to the
    next one. With ``slot_out`` the slot is kept: a join on both then needs no further shuffle of ``df``.
    """
    width, span = minutes * MICROS_PER_MINUTE, _slot_micros(minutes)
    us = F.when(F.col(key).isNotNull(), epoch_micros(ts))
    own = df.select("*", us.alias("_us"), time_slot(key, ts, tiebreak, minutes).alias("_slot"), F.lit(True).alias("_own"))
    halo = own.filter(F.pmod(F.col("_us"), F.lit(span)) >= span - width).select(
        key, tiebreak, "_us", F.pmod(F.col("_slot") + 1, F.lit(SLOTS)).alias("_slot"), F.lit(False).alias("_own")
    )
    earlier = F.lag("_us", more_than).over(Window.partitionBy(key, "_slot").orderBy("_us", tiebreak))
    marked = own.unionByName(halo, allowMissingColumns=True).withColumn("_burst", F.coalesce(earlier >= F.col("_us") - width, F.lit(False)))
    kept = [F.col("_slot").alias(slot_out)] if slot_out else []
    return marked.filter("_own").select(*df.columns, F.col("_burst").alias(out), *kept)


def _dealt(df: DataFrame, key: str, ts: str, tiebreak: str, width: int) -> DataFrame:
    """Add the time in microseconds (null without a key) and the time bucket of that width."""
    us = F.when(F.col(key).isNotNull(), epoch_micros(ts))
    spread = -1 - F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(SPREAD_BUCKETS))
    return df.select("*", us.alias("_us"), F.coalesce(F.floor(us / F.lit(width)), spread).alias("_bucket"))


def previous_event(
    df: DataFrame,
    key: str = "AccountOriginID",
    ts: str = "TransactionDate",
    tiebreak: str = "TransactionID",
    bucket_minutes: int = 24 * 60,
    prev_out: str = "prev_transaction_date",
    minutes_out: str = "minutes_since_prev",
) -> DataFrame:
    """Add the time of the previous row of the same key in (ts, tiebreak) order,
    and the fractional minutes since it. Null for the key's first dated row,
    undated rows and rows with a null key.

    Rows are windowed per (key, time bucket); the first row of a bucket takes
    the last time of the key's previous non-empty bucket, found on a small
    table with one row per (key, bucket).
    """
    width = bucket_minutes * MICROS_PER_MINUTE
    eligible = F.col(key).isNotNull() & F.col(ts).isNotNull()
    micros = epoch_micros(ts)
    spread = -1 - F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(SPREAD_BUCKETS))
    rows = df.withColumns(
        {
            "_eligible": eligible,
            "_us": F.when(eligible, micros),
            "_bucket": F.when(eligible, F.floor(micros / F.lit(width))).otherwise(spread),
        }
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("_us", tiebreak)
    rows = rows.withColumn("_lag", F.lag(ts).over(in_bucket))
    last_per_bucket = (
        rows.filter(F.col("_eligible"))
        .groupBy(key, "_bucket")
        .agg(F.max(ts).alias("_last"))
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    carry = last_per_bucket.select(
        F.col(key).alias("_ck"), F.col("_bucket").alias("_cb"),
        F.lag("_last").over(by_bucket).alias("_carry"),
    )
    rows = rows.join(carry, (F.col(key) == F.col("_ck")) & (F.col("_bucket") == F.col("_cb")), "left")
    prev = F.when(F.col("_eligible"), F.coalesce(F.col("_lag"), F.col("_carry")))
    rows = rows.withColumn(prev_out, prev)
    gap = F.timestamp_diff("MICROSECOND", F.col(prev_out), F.col(ts)) / F.lit(float(MICROS_PER_MINUTE))
    rows = rows.withColumn(minutes_out, F.when(F.col(prev_out).isNotNull(), gap))
    return rows.drop("_eligible", "_us", "_bucket", "_lag", "_ck", "_cb", "_carry")
