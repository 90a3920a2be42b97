"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its five-word shingles (words in lower case,
without punctuation), each labelled with how often it occurred before. A sketch
takes the shingles with the smallest hashes under one hash function and keeps
them in text order, so two documents share it when they agree in content and in
order: it follows edit similarity. ``SKETCHES`` such sketches per document bring
pairs of similarity 0.8 together with a chance of over 99.9 %.

Documents that share a sketch lie in one bucket. The member whose buckets are the largest
leads a bucket: in a group of near copies that is one close to the original, and so similar to
most others. Every document is compared with the one leader it shares most buckets with,
which joins large groups at the cost of one comparison a document. The next-heaviest members
then lead once more, for those that differ from the first leader just too much. Documents
in buckets that still hold several classes are then split by rare shingles: with the
shingles of every text in one order, the rarest first, two similar texts share one
among the first few, and its place in both leaves room for all that they must share.
All texts of different classes for which that holds are compared, so no similar pair of these buckets is missed.

Every document carries the parity of its shingles in ``BITS`` classes of
hashes. Two documents differ in at least as many shingles as they do in these bits,
so most unlike pairs are ruled out at once, and no similar pair is. The rest is verified
by aligning their shingles within the band that the threshold allows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import mixed, separators, text_slices, word_hashes
from ledgerlens.llm.storage import shared_folder, stored
from ledgerlens.operators.graph import connected_components

WORDS = 5
SMALLEST = 3
LEADERS = 2
SKETCHES = 14
SIMILARITY = 0.8
BITS = 1024
SLOTS = 2**20
RUN = 2**16
PUNCTUATION = separators(bytes(x for x in range(33, 127) if not chr(x).isalnum()))
FACTORS = np.random.default_rng(7).integers(1, 2**62, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)
STEPS = np.random.default_rng(8).integers(1, 2**62, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of the shingles, repeated ones labelled by their occurrence; a shorter text is one shingle."""
    n = max(1, len(words) - WORDS + 1)
    if not len(words):
        return np.zeros(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        found += words[i : i + n] * STEPS[i]
    found = mixed(found)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    again = ranked[1:] == ranked[:-1]
    if again.any():
        new = np.flatnonzero(np.concatenate([[True], ~again]))
        occurrence = np.arange(n) - np.repeat(new, np.diff(new, append=n))
        found[order] = np.where(occurrence, mixed(ranked + occurrence.astype(np.uint64)), ranked)
    return found


def sketches(found: np.ndarray) -> np.ndarray:
    """One number for each hash function: its smallest shingles in text order.

    Shingles are ranked in runs of ``RUN``, so that a very long text needs little more memory than its shingles.
    """
    if not len(found):
        return np.zeros(SKETCHES, np.uint64)
    at = np.concatenate([i + smallest(found[None, i : i + RUN]) for i in range(0, len(found), RUN)], axis=1)
    if len(found) > RUN:
        at = np.take_along_axis(at, smallest(found[at]), axis=1)
    at.sort(axis=1)
    out = np.zeros(SKETCHES, np.uint64)
    for i in range(at.shape[1]):
        out = mixed(out * STEPS[0] + found[at[:, i]] + np.uint64(i))
    return out


def smallest(found: np.ndarray) -> np.ndarray:
    """The places of the ``SMALLEST`` shingles, or of all if they are fewer, under each hash function."""
    ranked = found * FACTORS[:, None]
    k = min(SMALLEST, ranked.shape[1])
    return np.argpartition(ranked, k - 1, axis=1)[:, :k]


def parities(found: np.ndarray) -> np.ndarray:
    """For each of ``BITS`` classes of hashes one bit: whether it holds an odd number of shingles."""
    odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % BITS, minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared shingles of an alignment over all shingles of both.

    At similarity ``least`` an aligned pair can be shifted only by what one text
    has and the other lacks; pairs outside that band are ignored.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    order = np.argsort(b)
    place = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    at = order[place]
    band = int((1 - least) * (len(a) + len(b))) + 1
    aligned = at[(b[at] == a) & (np.abs(at - np.arange(len(a))) <= band)]
    n = len(aligned)
    if n < least * (len(a) + len(b) - n):
        return n / (len(a) + len(b) - n)
    if (np.diff(aligned) < 0).any():  # the longest run in the order of both texts
        ends: list[int] = []
        for x in aligned.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        n = len(ends)
    return n / (len(a) + len(b) - n)


def lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays of one length as a column of lists."""
    flat = np.concatenate(rows).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, len(rows[0])), pa.int32()), pa.array(flat))


SKETCHED = "doc_id long, same1 long, same2 long, size long, bits array<long>, sketches array<long>"


def sketched(docs: DataFrame) -> DataFrame:
    """For every document a hash of all its words, its number of shingles, their parities and its sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, begins in text_slices(batches, "text"):
            at, words = word_hashes(data, PUNCTUATION)
            edges = np.searchsorted(at, begins)
            found, same, odd = [], [], []
            for i, j in zip(edges[:-1], edges[1:]):
                all_shingles = shingles(words[i:j])
                found.append(sketches(all_shingles))
                odd.append(parities(all_shingles))
                place = np.arange(len(all_shingles), dtype=np.uint64)
                same.append([int(x) for x in (mixed(all_shingles + place).sum().astype(np.int64), (mixed(all_shingles ^ STEPS[1]) * (place * STEPS[2] + STEPS[3])).sum().astype(np.int64))] + [len(all_shingles)])
            columns = [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*same)), lists(odd), lists(found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same1", "same2", "size", "bits", "sketches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SKETCHED)


@lru_cache(256)
def shingles_of(text: bytes) -> np.ndarray:
    return shingles(word_hashes(np.frombuffer(text, np.uint8), PUNCTUATION)[1])


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The classes (``low, high``) of those ``pairs`` (``a, b``) whose texts are at least that similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [similarity(shingles_of(x.as_py()), shingles_of(y.as_py()), least) >= least for x, y in zip(batch["x"], batch["y"])]
            yield batch.select(["low", "high"]).filter(pa.array(kept, pa.bool_()))

    member = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))
    leader = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x"))
    # Few bytes, much work: a fixed number keeps Spark from putting the small pairs into one task.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks, "a", "b")
    return pairs.join(member, "b").join(leader, "a").select("low", "high", "x", "y").mapInArrow(run, "low long, high long").distinct()


def alike(a: str, b: str, least: float) -> Column:
    """Whether texts of these shapes (``size, bits``) can be as similar as ``least``."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = sum(F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITS // 64))
    return (F.least(size, other) >= F.greatest(size, other) * F.lit(least)) & (apart * F.lit(1 + least) <= (size + other) * F.lit(1 - least) + F.lit(1e-6))


def with_closest_leader(members: DataFrame, least: float) -> DataFrame:
    """Pairs of every document with one leader, as ``a, b, low, high``.

    ``members`` has ``bucket, doc_id, shape, weight, class_id``. A bucket is led by its heaviest member. A document meets
    the leader of another class that it shares most buckets with.
    """
    leaders = members.groupBy("bucket").agg(F.max_by(F.struct("doc_id", "shape", "class_id"), F.struct("weight", F.xxhash64("doc_id"))).alias("to"))
    shared = members.join(leaders, "bucket").where((F.col("class_id") != F.col("to.class_id")) & alike("shape", "to.shape", least))
    shared = shared.groupBy("doc_id", "class_id", F.col("to.doc_id").alias("leader"), F.col("to.class_id").alias("leads")).agg(F.count("*").alias("n"))
    closest = shared.groupBy("doc_id", "class_id").agg(F.max_by(F.struct("leader", "leads"), F.struct("n", F.xxhash64("leader"))).alias("to"))
    return closest.select(F.col("to.leader").alias("a"), F.col("doc_id").alias("b"), F.least("class_id", "to.leads").alias("low"), F.greatest("class_id", "to.leads").alias("high"))


def of_mixed_buckets(members: DataFrame) -> DataFrame:
    """Those ``members`` whose bucket holds several classes."""
    classes = members.groupBy("bucket").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).where("first < last")
    return members.join(classes.select("bucket"), "bucket", "left_semi")


def slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(20)).astype(np.int64) % SLOTS


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` fall into each of ``SLOTS`` classes of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, slots(shingles_of(text.as_py())), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    found = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest(found: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
    """The shingles of which a text as similar as ``least`` has at least one among its own, rarest first."""
    common = int(np.ceil(least * len(found) - 1e-6))
    return found[np.lexsort((found, counts[slots(found)]))[: len(found) - common + 1]]


def by_rare_shingles(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """All pairs of ``members`` (``doc_id, shape, class_id``) of different classes that can be similar."""
    texts = texts.join(members.select("doc_id"), "doc_id", "left_semi")
    counts = shingle_counts(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                all_shingles = shingles_of(text.as_py())
                rare = rarest(all_shingles, counts, least)
                left = len(all_shingles) - np.arange(len(rare))
                columns = [pa.array(rare.view(np.int64)), pa.array(np.full(len(rare), doc_id.as_py())), pa.array(np.full(len(rare), len(all_shingles))), pa.array(left)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "doc_id", "size", "left"])

    rare = texts.select("doc_id", "text").mapInArrow(run, "bucket long, doc_id long, size long, left long")
    rare = stored(rare.join(members.select("doc_id", "class_id"), "doc_id"), "near-duplicate-rare-shingles")

    def fit(left: Column, size: Column, other: Column) -> Column:
        """Whether texts of these sizes can be similar, where the first shingle that they share leaves room for ``left`` more."""
        return left * F.lit(1 + least) >= (size + other) * F.lit(least) - F.lit(1e-6)

    # Of two classes in a bucket one at least is not its largest, so the largest need not meet itself.
    classes = rare.groupBy("bucket", "class_id").agg(F.count("*").alias("n"), F.max("left").alias("most"), F.min("size").alias("smallest"))
    mixed = classes.groupBy("bucket").agg(F.max_by("class_id", F.struct("n", "class_id")).alias("largest"), F.max("most").alias("most"), F.min("smallest").alias("smallest"), F.count("*").alias("classes"))
    shared = rare.join(mixed.where("classes > 1"), "bucket").where(fit(F.least("left", "most"), F.col("size"), F.col("smallest")))
    shared = shared.select("bucket", "doc_id", "class_id", "left", "largest").join(members.select("doc_id", "shape"), "doc_id")
    others = shared.where("class_id != largest").select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "left", "class_id", "shape")])
    near = fit(F.least("left", "other_left"), F.col("shape.size"), F.col("other_shape.size")) & alike("shape", "other_shape", least)
    met = shared.join(others, "bucket").where((F.col("class_id") != F.col("other_class_id")) & near)
    ends = [F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")]
    return met.select(*ends, F.least("class_id", "other_class_id").alias("low"), F.greatest("class_id", "other_class_id").alias("high")).distinct()


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id, text``).

    The class is named after its smallest document; a document without near
    duplicates is its own class. Texts with the same words are copies of each
    other, and so are all texts without words, null included. Rows that repeat a
    ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    known = stored(sketched(docs), "near-duplicate-sketches")
    copies = known.groupBy("same1", "same2").agg(F.min("doc_id").alias("first"), F.first(F.struct("size", "bits")).alias("shape"), F.first("sketches").alias("sketches"))
    copies = stored(copies, "near-duplicate-texts")
    buckets = copies.select("first", "shape", F.posexplode("sketches").alias("band", "value"))
    full = buckets.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    buckets = buckets.join(full, ["band", "value"]).select(F.xxhash64("band", "value").alias("bucket"), F.col("first").alias("doc_id"), "shape", "n")
    buckets = stored(buckets, "near-duplicate-buckets")
    wanted = buckets.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    texts = stored(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "near-duplicate-candidates")
    labels = stored(wanted.select("doc_id", "weight", F.col("doc_id").alias("class_id")), "near-duplicate-classes")
    for turn in range(LEADERS + 1):
        members = of_mixed_buckets(buckets.join(labels, "doc_id"))
        if turn < LEADERS:
            pairs = stored(with_closest_leader(members, least), "near-duplicate-leaders")
            led = pairs.select(F.col("a").alias("doc_id"), F.lit(0).alias("spent")).distinct()
            labels = labels.join(led, "doc_id", "left").select("doc_id", F.coalesce("spent", "weight").alias("weight"), "class_id")
        else:
            members = stored(members.select("doc_id", "shape", "class_id").dropDuplicates(["doc_id"]), "near-duplicate-rest")
            pairs = by_rare_shingles(members, texts, least)
        found = stored(verified(pairs, texts, least), "near-duplicate-links")
        if not found.limit(1).count():
            continue
        parts = connected_components(found, "low", "high", checkpoint_root=shared_folder(spark))
        merged = labels.join(parts, F.col("class_id") == F.col("node"), "left")
        labels = stored(merged.select("doc_id", "weight", F.coalesce("component", "class_id").alias("class_id")), "near-duplicate-classes")
    joined = labels.where("class_id != doc_id").withColumnRenamed("doc_id", "first")
    named = copies.join(joined, "first", "left").select("same1", "same2", F.coalesce("class_id", "first").alias("class_id"))
    return known.join(named, ["same1", "same2"]).select("doc_id", "class_id")


def one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with the smallest document of every class of near duplicates; all columns stay."""
    extra = near_duplicate_classes(docs, least).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
