"""How five document filters interact: what each removes alone, after others, and on average.

The last filter removes repeated texts, which needs a comparison across the whole
table. Comparing all texts would shuffle the corpus, so a counting Bloom filter
clears the unique ones first. A text adds one to ``PICKS`` of the 64 counters in one block, all chosen
by its hash. Spark merges the counters of each task before and after the shuffle, so a text
that fills a third of the table costs a few rows a task. A text with a counter that stayed at one
is certainly unique. Only the others are shuffled in full, to find the smallest id of each exactly.
The merged filter is one number for each of at most ``BLOCKS`` blocks, which bounds what is broadcast.
A larger corpus fills it up, so more unique texts are shuffled too; the result stays the same.

Every document then has a mask with one bit for each filter that it fails. Counts by mask
add up over any documents, and they alone give the result of every order of the filters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

FILTERS = "ABCDE"
MASKS = 2 ** len(FILTERS)
BLOCKS = 2**20
PICKS = 3
MARKUP = re.compile(rb"[#$%&*|]")
ALL_BUT_CAPITALS = bytes(x for x in range(256) if not 65 <= x <= 90)


def own_failures(text: bytes) -> int:
    """The mask of the filters that look at one text alone.

    A: under 200 words. B: under half of the words are different. C: over 2 % of the
    characters are capitals A to Z. D: the text holds markup characters.
    """
    words = text.split()
    fails = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(text.translate(None, ALL_BUT_CAPITALS)) > 2 * len(text.decode("utf-8", "replace")),
        MARKUP.search(text) is not None,
    ]
    return sum(failed << i for i, failed in enumerate(fails))


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id, part, text_hash, mask`` of every row: its source, and the filters that its text alone fails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = pa.array([own_failures(x) for x in batch["text"].to_pylist()], pa.int32())
            yield batch.drop_columns("text").append_column("mask", masks)

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    rows = docs.select("doc_id", part, F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, part string, text_hash long, mask int")


def block(text_hash: Column, blocks: int) -> Column:
    return F.pmod(text_hash, F.lit(blocks)).alias("block")


def counters(text_hash: Column) -> list[Column]:
    """The counters of its block that a text adds to, each from 0 to 63; two may be the same."""
    return [F.shiftrightunsigned(text_hash, 64 - 6 * (i + 1)).bitwiseAND(F.lit(63)).cast("int") for i in range(PICKS)]


def crowded_counters(hashes: DataFrame, blocks: int) -> DataFrame:
    """``block, crowded``: of each block the counters above one, as the bits of a number."""
    added = hashes.select(block(F.col("text_hash"), blocks), F.explode(F.array_distinct(F.array(*counters(F.col("text_hash"))))).alias("counter"))
    counts = added.groupBy("block", "counter").agg(F.count("*").alias("n")).where("n > 1")
    return counts.groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, counter)")).alias("crowded"))


def smallest_ids(docs: DataFrame, hashes: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``text_hash, first``: of all repeated texts, the smallest ``doc_id`` of each.

    ``first`` is a list, as different texts could have the same hash.
    """
    crowded = F.broadcast(stored(crowded_counters(hashes, blocks), "filter-audit-counters"))  # at most ``blocks`` rows of two numbers
    text_hash = F.xxhash64("text")
    full = reduce(Column.__and__, [F.getbit("crowded", x) == 1 for x in counters(text_hash)])
    texts = docs.select("doc_id", "text", block(text_hash, blocks)).join(crowded, "block").where(full)
    texts = texts.groupBy("text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    texts = texts.groupBy(text_hash.alias("text_hash")).agg(F.collect_set("first").alias("first"), F.sum("n").alias("n"))
    return texts.where("n > 1").drop("n")


def masks(docs: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """``doc_id, part, mask`` of every row of ``docs`` (``doc_id, source, text``).

    A null text is empty and a null source the part ``""``. Rows that repeat a
    ``doc_id`` with its text are no copies of each other, and a row without ``doc_id`` is no copy of any.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(judged(docs), "filter-audit-rows")
    rows = rows.join(smallest_ids(docs, rows.select("text_hash"), blocks), "text_hash", "left")
    copy = F.coalesce(~F.array_contains("first", F.col("doc_id")), F.lit(False))
    return rows.select("doc_id", "part", (F.col("mask") + copy.cast("int") * 16).alias("mask"))


def totals(counts: DataFrame) -> DataFrame:
    """Per part, how many documents fail none of a set of filters, for every set.

    ``docs``, ``good`` and ``toxic`` are arrays with a place for each set of filters as a mask.
    """
    spared = [[F.sum(F.when(F.col("mask").bitwiseAND(F.lit(removed)) == 0, F.col(c)).otherwise(0)) for removed in range(MASKS)] for c in ("docs", "good", "toxic")]
    only = [F.sum(F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0)) for i in range(len(FILTERS))]
    return counts.groupBy("part").agg(*[F.array(*x).alias(c) for x, c in zip([*spared, only], ("docs", "good", "toxic", "only"))])


def steps() -> list[tuple[str, int, int, int]]:
    """Every order of the filters with each of its steps: the filter's place in ``FILTERS`` and the mask of those before it."""
    orders = ["".join(x) for x in permutations(FILTERS)]
    return [(order, i + 1, FILTERS.index(letter), sum(1 << FILTERS.index(x) for x in order[:i])) for order in orders for i, letter in enumerate(order)]


def average_share(filter_index: int) -> Column:
    """What a filter removes, added up over all orders: every set of others comes first in some of them."""
    others = [m for m in range(MASKS) if not m >> filter_index & 1]
    orders = {m: factorial(m.bit_count()) * factorial(len(FILTERS) - 1 - m.bit_count()) for m in others}
    return sum((F.get("docs", F.lit(m)) - F.get("docs", F.lit(m | 1 << filter_index))) * n for m, n in orders.items())


def interactions(docs: DataFrame, labels: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """For every part, order of the filters and step: what stays, what goes and what that costs.

    ``labels`` (``doc_id, quality, toxic``) may cover any of the documents; a document with
    several labels counts as good or toxic if one of them says so. An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    counts = masks(docs, blocks).join(known, "doc_id", "left").groupBy("part", "mask").agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])
    parts = totals(counts).withColumn("shares", F.array(*map(average_share, range(len(FILTERS)))))
    every = F.array(*[F.struct(*map(F.lit, step)) for step in steps()])
    rows = parts.select("*", F.inline(every).alias("filter_order", "step", "filter", "before"))
    own = F.expr("shiftleft(1, filter)")
    after = F.col("before") + own
    removed, good, toxic = (F.get(c, F.col("before")) - F.get(c, after) for c in ("docs", "good", "toxic"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        F.get("docs", after).alias("kept"),
        removed.alias("removed"),
        (F.get("docs", F.lit(0)) - F.get("docs", own) - removed).alias("redundant"),
        F.get("only", F.col("filter")).alias("unique_fails"),
        good.alias("good_lost"),
        toxic.alias("toxic_lost"),
        F.get("shares", F.col("filter")).alias("shapley"),
    )


def document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions of the filters in every source of the documents."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(docs, labels)
