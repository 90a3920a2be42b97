"""Quality rules for training documents, run as a short-circuit cascade.

Every rule is one Spark expression that says whether a document fails. Rules
differ widely in cost (counting symbols against finding repeated passages) and
in how many documents they reject, so ``ordered`` measures both on a sample and
puts the rules with the most rejections per second first. ``CASE WHEN`` then
evaluates a later rule only for documents that passed the earlier ones. The
order changes the cost alone, never the verdict.

A null text counts as empty; an empty or very short text fails ``too_short``.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_chars(word_list: Column) -> Column:
    """Code points in all words."""
    return F.length(F.array_join(word_list, "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters that markup and tables leave behind."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long")


def lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))


def n_dup_lines(line_list: Column) -> Column:
    """Lines equal to an earlier one."""
    return (F.size(line_list) - F.size(F.array_distinct(line_list))).cast("long")


def n_repeat_words(word_list: Column) -> Column:
    """Words inside any eight-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hash. Only texts with a repeated hash pay for
    sorting, so the cost stays near-linear in the text's length.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(word_list) - WINDOW),
        lambda i: F.xxhash64(*[F.get(word_list, i + k) for k in range(WINDOW)]),
    )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.get(starts, i + 1) - p))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated_starts(ranked: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return (x["h"] == F.get(ranked, i - 1)["h"]) | (x["h"] == F.get(ranked, i + 1)["h"])

        return F.sort_array(F.transform(F.filter(ranked, again), lambda x: x["at"]))

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(
            let(let(ranked, repeated_starts), covered)
        )

    return F.when(F.size(word_list) <= WINDOW, F.lit(0).cast("long")).otherwise(let(hashes, count))


def base_rules(n_words: Column, repeat_words: Column) -> dict[str, Column]:
    """True where a document fails: fewer than 20 words, or over 30 % of its words repeated."""
    return {"too_short": n_words < 20, "repetitive": 100 * repeat_words > 30 * n_words}


def extra_rules(n_words: Column, chars: Column, symbols: Column, dup_lines: Column, line_count: Column) -> dict[str, Column]:
    """True where a document fails.

    Over one symbol for every ten words is markup or a table; repeated
    lines in the majority are a template; a mean word of over 20 characters is code, keys or links.
    """
    return {
        "symbols": 10 * symbols > n_words,
        "repeated_lines": 2 * dup_lines > line_count,
        "word_length": chars > 20 * n_words,
    }


def rules(text: Column, word_list: Column) -> dict[str, Column]:
    """Every rule, computed from the text and its words alone."""
    n_words = F.size(word_list)
    line_list = lines(text)
    return base_rules(n_words, n_repeat_words(word_list)) | {
        "symbols": extra_rules(n_words, n_words, n_symbols(text), n_words, n_words)["symbols"],
        "repeated_lines": let(line_list, lambda x: 2 * n_dup_lines(x) > F.size(x)),
        "word_length": word_chars(word_list) > 20 * n_words,
    }


def ordered(docs: DataFrame, text: str, sample_rows: int = 500) -> list[str]:
    """Rule names, most rejections per second of work first, as measured on a sample.

    The sample is at most ``sample_rows`` texts. It decides the order only.
    """
    sample = docs.select(F.col(text).alias("t")).where(F.rand(11) < 0.2).limit(sample_rows).withColumn("w", words(F.col("t"))).cache()
    n = sample.count()
    worth = {}
    for name, fails in rules(F.col("t"), F.col("w")).items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails)).first()[0]
        worth[name] = (rejected + 1) / (n + 2) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(worth, key=worth.get, reverse=True)


def passes(docs: DataFrame, text: str = "text", order: list[str] | None = None) -> Column:
    """A condition on ``docs``: true where no rule rejects the document."""

    def cascade(word_list: Column) -> Column:
        fails = rules(F.col(text), word_list)
        verdict = None
        for name in order or ordered(docs, text):
            verdict = F.when(fails[name], False) if verdict is None else verdict.when(fails[name], False)
        return verdict.otherwise(True)

    return let(words(F.col(text)), cascade)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it is kept.

    One row per row of ``docs``; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("_words"), lines(text).alias("_lines"))
    word_list = F.col("_words")
    counted = split.select(
        "doc_id",
        F.size(word_list).cast("long").alias("n_words"),
        word_chars(word_list).alias("word_chars"),
        n_symbols(F.col("text")).alias("n_symbols"),
        n_dup_lines(F.col("_lines")).alias("n_dup_lines"),
        let(word_list, n_repeat_words).alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"),
    )
    c = {x: F.col(x) for x in counted.columns}
    base = base_rules(c["n_words"], c["n_repeat_words"])
    fails = base | extra_rules(c["n_words"], c["word_chars"], c["n_symbols"], c["n_dup_lines"], c["n_lines"])
    kept = None
    for name in ordered(docs, "text"):
        kept = F.when(fails[name], False) if kept is None else kept.when(fails[name], False)
    return counted.select(
        *counted.columns[:-1],
        (base["too_short"] | base["repetitive"]).alias("base_failed"),
        kept.otherwise(True).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, with the counts behind each verdict."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
