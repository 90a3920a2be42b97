"""First row per key, exact deduplication, orphan flags and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast to every task.
BROADCAST_MAX_BYTES = 10 * 1024 * 1024


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one row per key: the first by ``order_by`` (e.g. file order ``SourceLine``).

    ``row_number() == 1`` plans as a WindowGroupLimit, which also runs before the
    shuffle, so repeated keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_exact(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal in every listed column (nulls equal each other)."""
    return df.dropDuplicates(list(cols) if cols else None)


def estimated_size_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and projections; no job runs)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the side's estimated size is within ``max_bytes``.

    The estimate is the one Spark's own broadcast threshold uses. Larger sides
    get no hint and are joined by shuffle (or converted at run time by
    adaptive execution when they turn out small), so a dimension that grows
    with the data never exhausts executor memory.
    """
    if estimated_size_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def flag_orphans(
    child: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    flag: str,
) -> DataFrame:
    """Add boolean ``flag``: the foreign key is null or matches no parent key.

    A left join to the distinct parent keys keeps every child row exactly once
    (a null key never matches, so it is an orphan, unlike SQL ``NOT IN``).
    """
    marker = f"_hit_{flag}"
    keys = parent.select(F.col(pk).alias(marker + "_k")).dropDuplicates().withColumn(marker, F.lit(True))
    joined = child.join(keys, F.col(fk) == F.col(marker + "_k"), "left")
    return joined.withColumn(flag, F.col(marker).isNull()).drop(marker, marker + "_k")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    columns: dict[str, str],
    how: str = "inner",
    on: str | None = None,
) -> DataFrame:
    """Join a small lookup on ``key`` (column ``on`` of ``df``, by default of the same name)
    and bring ``columns`` (source -> output name)."""
    side = lookup.select(F.col(key).alias("_lk"), *[F.col(s).alias(o) for s, o in columns.items()])
    side = broadcast_if_small(side)
    return df.join(side, F.col(on or key) == F.col("_lk"), how).drop("_lk")
