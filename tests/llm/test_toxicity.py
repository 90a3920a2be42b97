import itertools
import math
import random
import time

from pyspark.sql import functions as F

from ledgerlens.llm import toxicity


def brute_force(values):
    """Maximal scoring segments by definition: take the best one, then search what lies left and right of it."""
    best = None
    for i, j in itertools.combinations(range(len(values) + 1), 2):
        total = sum(values[i:j])
        if total > 1e-9 and (best is None or total > best[0] + 1e-9 or (abs(total - best[0]) <= 1e-9 and j - i < best[2] - best[1])):
            best = (total, i, j)
    if not best:
        return []
    total, i, j = best
    return [*brute_force(values[:i]), total, *brute_force(values[j:])]


def test_segments_equal_their_definition():
    rng = random.Random(5)
    for _ in range(200):
        values = [rng.choice([-1.0, -1.0, -1.0, rng.uniform(0.3, 3)]) for _ in range(rng.randrange(1, 14))]
        at = [i for i, v in enumerate(values) if v > 0]
        found = [s for _, _, s in toxicity.segments(at, [values[i] for i in at], gap=1.0)]
        assert [round(x, 6) for x in found] == [round(x, 6) for x in brute_force(values)]


def test_slope_solves_its_equation():
    x = toxicity.slope([(2.0, 0.01), (4.0, 0.001)])
    assert abs(0.989 * math.exp(-x * toxicity.GAP) + 0.01 * math.exp(2 * x) + 0.001 * math.exp(4 * x) - 1) < 1e-6


def test_held_out_documents_are_told_apart(spark, data_root):
    rows = toxicity.document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = [(r.score, r.toxic) for r in rows.join(labels, "doc_id").where("held_out").collect()]
    bad, good = [s for s, t in held if t], [s for s, t in held if not t]
    assert sum((a > b) + (a == b) / 2 for a in bad for b in good) / len(bad) / len(good) > 0.9
    assert sum(s >= 0.3 for s in good) / len(good) < 0.02


def test_odd_rows_and_missing_classes(spark, odd_texts):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(odd_texts)] * 2, "doc_id long, text string, score int")
    model = toxicity.ToxicityModel({"idiot": 5.0}, bias=-2.0, gain=1.0)
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == 2 * len(odd_texts) and all(0 <= r.score <= 1 for r in rows)
    assert max(rows, key=lambda r: r.score).doc_id == len(odd_texts) - 1
    assert toxicity.fit(docs.withColumn("toxic", F.lit(0))).lexicon == {}
    assert toxicity.fit(docs.withColumn("toxic", F.lit(None).cast("int"))).lexicon == {}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_scattered_hits_take_linear_time():
    """Hits that never merge, the worst case for a search through all earlier segments."""

    def seconds(n):
        began = time.process_time()
        assert len(toxicity.segments(list(range(0, 100 * n, 100)), [1.0] * n, gap=0.05)) == n
        return time.process_time() - began

    assert seconds(200_000) < 10  # a quadratic search would take over half an hour
