"""Find benchmark passages in documents, also where some words were replaced.

A spaced seed looks at chosen places of a short run of words and ignores the
others, so a replaced word at an ignored place does not hide the match. Hashes of
all seeds of all documents meet those of the benchmark in a join. A hit fixes how
the two texts line up; around it the words are compared place by place, and a
passage counts where at least ``SHARE`` of ``PASSAGE`` words in a row are equal.
Wherever the replaced words of such a passage stand, one of the seeds misses them all.

Words are compared in lower case and without punctuation. Benchmark items of
fewer than ``SHORTEST`` words count only where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let
from ledgerlens.llm.storage import stored

# The fewest masks of five words that find every passage of 10 to 13 words with any two replaced.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
SHORTEST = 10
PASSAGE = 13
SHARE = 0.8
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    plain = F.lower(F.coalesce(text, F.lit("")))
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def seeds(texts: DataFrame, key: str, lengths: list[int], whole: bool = False) -> DataFrame:
    """``key, at, seed``: the seeds at every place of every text (``key, words``).

    Besides the spaced seeds these are all runs of ``lengths`` words. With ``whole``,
    a text of fewer than ``SHORTEST`` words has one seed, the run of all its words.
    """
    size, at = F.size("words"), F.col("at")
    starts = texts.select(key, "words", F.explode(F.when(size > 0, F.sequence(F.lit(0), size - 1))).alias("at"))

    def seed(name: int, places: Sequence[int], wanted: Column) -> Column:
        return F.when((at + max(places) < size) & wanted, F.xxhash64(F.lit(name), *[F.get("words", at + k) for k in places]))

    spaced = [seed(i, mask, size >= SHORTEST if whole else F.lit(True)) for i, mask in enumerate(MASKS)]
    runs = [seed(-n, range(n), size == n if whole else F.lit(True)) for n in lengths]
    return starts.select(key, "at", F.explode(F.array(*spaced, *runs)).alias("seed")).where("seed is not null")


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_equal``: every benchmark passage in ``docs``.

    ``first_word`` is where the passage begins in the document, counted in words
    from 0, and ``n_equal`` how many words agree where both texts overlap. Null
    texts hold no words.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).distinct()
    short = items.select(F.size("words").alias("n")).where(f"n between 1 and {SHORTEST - 1}").distinct()
    lengths = sorted(r.n for r in short.collect())
    wanted = stored(seeds(items, "item_id", lengths, whole=True).withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    hits = seeds(texts, "doc_id", lengths).join(wanted, "seed")
    hits = stored(hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "benchmark-hits")
    lined_up = docs.select("doc_id", "text").join(hits, "doc_id").join(items.withColumnRenamed("words", "item"), "item_id")
    passage = let(words(F.col("text")), lambda w: let(equal_places(w, F.col("item"), F.col("shift")), lambda same: passage_in(same, F.size("item"))))
    found = lined_up.select("doc_id", "item_id", F.greatest(F.lit(0), F.col("shift")).alias("begin"), passage.alias("passage")).where("passage.at is not null")
    return found.select("doc_id", "item_id", (F.col("begin") + F.col("passage.at")).alias("first_word"), F.col("passage.n_equal").alias("n_equal")).distinct()


def equal_places(document: Column, item: Column, shift: Column) -> Column:
    """1 or 0 for each place where the item, moved by ``shift``, lies over the document."""
    places = F.sequence(F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(document) - shift) - 1)
    return F.transform(places, lambda i: (F.get(item, i) == F.get(document, i + shift)).cast("int"))


def passage_in(same: Column, size: Column) -> Column:
    """Where the first passage begins among the places (null: nowhere), and how many are equal.

    Of an item of ``size`` words that a document's edge cuts, ``SHORTEST`` must be left.
    """
    total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)
    width = F.least(F.lit(PASSAGE), F.size(same))
    starts = F.sequence(F.lit(1), F.size(same) - width + 1)
    enough = F.filter(starts, lambda i: (F.size(same) >= F.least(F.lit(SHORTEST), size)) & (total(F.slice(same, i, width)) >= SHARE * width))
    return F.struct((F.get(enough, F.lit(0)) - 1).alias("at"), total(same).alias("n_equal"))


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns stay."""
    return docs.join(overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return overlaps(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
