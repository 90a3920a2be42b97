"""Deal documents into shards of near-equal bytes, equal texts staying together.

Karmarkar-Karp differencing: every group of equal texts starts as a partition of
its own with one filled part. The two partitions with the largest spread between
their fullest and emptiest part are combined, the fullest part of one with the
emptiest of the other, until one partition is left.

Differencing works on partial partitions as well as on single groups, so Spark
runs it in blocks of bounded size and then combines the blocks' results in the
same way. A group too large for a mean shard gets one of its own, and the others are balanced over the rest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

BLOCK = 20_000
FAN_IN = 512
SLOTS = 50_000


def differencing(partitions: np.ndarray) -> np.ndarray:
    """The final part of each part of each partial partition; ``partitions`` holds their sizes, one row each."""
    n, k = partitions.shape
    sums = list(partitions)
    joined: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    heap = [(-int(s.max() - s.min()), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        down, up = np.argsort(-sums[a], kind="stable"), np.argsort(sums[b], kind="stable")
        total = sums[a][down] + sums[b][up]
        sums[a] = sums[b] = None
        joined.append((a, b, down, up))
        sums.append(total)
        heapq.heappush(heap, (-int(total.max() - total.min()), n + len(joined) - 1))
    part = np.empty((n + len(joined), k), np.int16)
    part[-1] = np.arange(k)
    for i in range(len(joined) - 1, -1, -1):
        a, b, down, up = joined[i]
        part[a][down] = part[b][up] = part[n + i]
    return part[:n]


def combined(parts: DataFrame, shards: int) -> DataFrame:
    """``block, part, shard``: how the blocks' parts (``block, part, bytes``) come together.

    At most ``FAN_IN`` blocks meet in a task; more blocks take more levels.
    """

    def combine(found: pa.Table) -> pa.Table:
        block, part, size = (found[c].to_numpy() for c in ("block", "part", "bytes"))
        names, row = np.unique(block, return_inverse=True)
        sizes = np.zeros((len(names), shards), np.int64)
        sizes[row, part] = size
        final = differencing(sizes)
        return pa.table({
            "block": np.repeat(names, shards),
            "part": np.tile(np.arange(shards), len(names)),
            "above": np.full(len(names) * shards, int(found["above"][0].as_py())),
            "shard": final.ravel().astype(np.int64),
        })

    level = parts.withColumn("above", F.floor(F.col("block") / FAN_IN).cast("long"))
    step = stored(level.groupBy("above").applyInArrow(combine, "block long, part long, above long, shard long"), "shard-levels")
    if (step.agg(F.max("above")).first()[0] or 0) == 0:
        return step.select("block", "part", "shard")
    sizes = step.join(parts, ["block", "part"]).groupBy(F.col("above").alias("block"), F.col("shard").alias("part")).agg(F.sum("bytes").alias("bytes"))
    higher = combined(sizes, shards).select(F.col("block").alias("above"), F.col("part").alias("shard"), F.col("shard").alias("last"))
    return step.join(higher, ["above", "shard"]).select("block", "part", F.col("last").alias("shard"))


def balanced_groups(groups: DataFrame, shards: int) -> DataFrame:
    """A ``shard`` for each row of ``groups`` (``key long, bytes long``), with near-equal bytes in every shard."""
    n = groups.count()
    blocks = -(-n // BLOCK) or 1

    def divide(found: pa.Table) -> pa.Table:
        sizes = np.zeros((found.num_rows, shards), np.int64)
        sizes[:, 0] = found["bytes"].to_numpy()
        return found.append_column("part", pa.array(differencing(sizes)[:, 0].astype(np.int64)))

    dealt = groups.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))
    dealt = stored(dealt.groupBy("block").applyInArrow(divide, "key long, bytes long, block long, part long"), "shard-blocks")
    final = combined(dealt.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")), shards)
    return dealt.join(final, ["block", "part"]).select("key", "shard")


def own_shards(groups: DataFrame, shards: int) -> list[int]:
    """The keys of those ``groups`` (``key, bytes``) that outweigh what a shard would hold without them, largest first.

    They are fewer than the shards, so only that many groups are looked at.
    """
    left, out = groups.agg(F.sum("bytes")).first()[0] or 0, []
    for key, size in groups.orderBy(F.desc("bytes"), "key").limit(shards).select("key", "bytes").collect():
        if size * (shards - len(out)) <= left:
            break
        out.append(key)
        left -= size
    return out


def slots(docs: DataFrame, by: str, order: str) -> DataFrame:
    """Adds ``slot``: gapless numbers from 0 within each value of ``by``, counted in chunks of bounded size."""
    chunks = -(-docs.count() // SLOTS) or 1
    cut = docs.withColumn("_chunk", F.pmod(F.xxhash64(order), F.lit(chunks)))
    sizes = cut.groupBy(by, "_chunk").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(by).orderBy("_chunk")) - F.col("_n")
    place = F.row_number().over(Window.partitionBy(by, "_chunk").orderBy(order)) - 1
    return cut.withColumn("_place", place).join(sizes.withColumn("_before", before).drop("_n"), [by, "_chunk"]).withColumn("slot", F.col("_before") + F.col("_place")).drop("_chunk", "_place", "_before")


def text_size(text: Column) -> Column:
    """Bytes that a shard needs for a text: its UTF-8 bytes and an eight-byte length."""
    return (F.octet_length(text) + 8).cast("long")


def byte_balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    Equal texts share a shard, always. Where the copies of one text outweigh a mean shard, they
    have a shard to themselves, which is then the larger one, and the others stay even. A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", text_size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    sized = stored(sized, "shard-sizes")
    keyed = sized.select("doc_id", "size", "text_crc32", F.xxhash64("_text", "text_crc32", "size").alias("key"))
    groups = stored(keyed.groupBy("key").agg(F.sum("size").alias("bytes")), "shard-groups")
    alone = own_shards(groups, shards)
    single = groups.where(F.col("key").isin(alone)).select("key", (F.array_position(F.array(*map(F.lit, alone)), F.col("key")) - 1).alias("shard")) if alone else None
    dealt = balanced_groups(groups.where(~F.col("key").isin(alone)), shards - len(alone)).select("key", (F.col("shard") + len(alone)).alias("shard"))
    return slots(keyed.join(dealt.unionByName(single) if alone else dealt, "key").drop("key"), "shard", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return byte_balanced_shards(docs, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
