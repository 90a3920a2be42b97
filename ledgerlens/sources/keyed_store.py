"""A keyed Parquet table updated incrementally by merges.

Rows are spread over ``buckets`` hash buckets of the key. A merge rewrites
only the buckets its batch touches, into a new folder, and then appends one
small log file that points those buckets at the new folder. Readers use, per
bucket, the newest logged folder. The log file appears in one step when its
write job commits, so a merge stopped midway leaves the table as it was
before; folders that no log entry names are never read.

Which row wins for a key is set by ``order_by``: the first row in that order
(for example the lowest ``SourceLine``). Merging the same batch twice
therefore leaves the table unchanged.

The log also holds the number of buckets. Opening a table with another number
would look for keys in the wrong place, so that is an error.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.keys import keep_first

LOG_SCHEMA = "version long, bucket int, data_path string, buckets int"


def _buckets(rows: DataFrame) -> list[int]:
    return sorted(r["store_bucket"] for r in rows.select("store_bucket").distinct().collect())


class KeyedStore:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order_by: Sequence[str | Column],
        buckets: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.order_by = list(order_by)
        self.buckets = buckets

    @property
    def _log_path(self) -> str:
        return os.path.join(self.path, "_log")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException:
            return None

    def _current_paths(self) -> tuple[int, dict[int, str]]:
        """Latest version and, per bucket, its newest data folder (at most ``buckets`` rows)."""
        log = self._log()
        if log is None:
            return 0, {}
        latest = log.groupBy("bucket").agg(F.max_by("data_path", "version").alias("p"), F.max("version").alias("v"), F.max("buckets").alias("n"))
        rows = latest.collect()
        written = {r["n"] for r in rows} - {None, self.buckets}
        if written:
            raise ValueError(f"{self.path} was written with {written.pop()} buckets, not {self.buckets}")
        version = max((r["v"] for r in rows), default=0)
        return version, {r["bucket"]: r["p"] for r in rows}

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, schema=None) -> DataFrame | None:
        """The current table, or None before the first merge."""
        _, paths = self._current_paths()
        if not paths:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[paths[b] for b in sorted(paths)])

    def merge(self, batch: DataFrame) -> int:
        """Merge ``batch`` (same columns as the table); returns the new version."""
        version, paths = self._current_paths()
        tagged = batch.withColumn("store_bucket", self.bucket_of(F.col(self.key)))
        old = []
        if paths:
            touched = _buckets(tagged)
            if not touched:
                return version
            old = [paths[b] for b in touched if b in paths]
        merged = tagged
        if old:
            existing = self.spark.read.schema(batch.schema).parquet(*old)
            existing = existing.withColumn("store_bucket", self.bucket_of(F.col(self.key)))
            merged = existing.unionByName(tagged)
        # Several tasks write each bucket, so a merge is not held up by their number. Rows are dealt
        # to them before the choice of winners, which then needs no shuffle of its own.
        parts = max(2, 2 * int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets)
        dealt = merged.withColumn("_part", F.pmod(F.xxhash64(F.lit(parts), self.key), F.lit(parts))).repartition("store_bucket", "_part")
        winners = keep_first(dealt, ["store_bucket", "_part", self.key], self.order_by).drop("_part")
        new_version = version + 1
        folder = os.path.join(self.path, "data", f"v{new_version:08d}-{uuid.uuid4().hex}")
        winners.write.partitionBy("store_bucket").parquet(folder)
        if not paths:
            # The first batch is not computed a second time just to learn its buckets.
            touched = _buckets(self.spark.read.schema("store_bucket int").parquet(folder))
            if not touched:
                return version
        entries = self.spark.createDataFrame(
            [(new_version, b, os.path.join(folder, f"store_bucket={b}"), self.buckets) for b in touched], LOG_SCHEMA
        )
        entries.coalesce(1).write.mode("append").parquet(self._log_path)
        return new_version
