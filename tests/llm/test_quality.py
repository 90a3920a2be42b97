import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm import quality

SCHEMA = "doc_id long, text string, n_words string"  # n_words: an extra column whose name clashes


def expected(text, words_of):
    text = text or ""
    w = words_of(text)
    filled = [x for x in text.split("\n") if words_of(x)]
    seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    inside = {j for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(w) < 20 or 100 * len(inside) > 30 * len(w)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(inside), failed


def test_counts_equal_a_plain_python_version(spark, odd_texts, words_of):
    rng = random.Random(3)
    phrases = [" ".join(rng.choice("abcdefg") for _ in range(9)) for _ in range(6)]
    texts = odd_texts + ["\n".join(rng.choice(phrases) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "word", "x")], SCHEMA)
    rows = quality.quality_report(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:7] == expected(texts[r.doc_id], words_of)
        assert not (r.base_failed and r.kept)


def test_the_order_of_the_rules_never_changes_the_verdict(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    names = list(quality.rules(F.col("text"), F.col("text")))
    kept = [{r.doc_id for r in docs.where(quality.passes(docs, order=order)).collect()} for order in (names, names[::-1])]
    report = {r.doc_id for r in quality.quality_report(docs).where("kept").collect()}
    assert kept[0] == kept[1] == report and 0 < len(report) < docs.count()


def test_good_documents_stay_and_junk_goes(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    kept = quality.quality_report(docs).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k"))
    share = {r.quality: r.k for r in kept.collect()}
    assert share[1] > 0.999 and share[0] < 0.05


def test_no_rows(spark):
    assert quality.quality_report(spark.createDataFrame([], SCHEMA)).count() == 0
