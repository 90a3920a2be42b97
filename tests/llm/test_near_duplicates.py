import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.llm import near_duplicates as near
from ledgerlens.llm.storage import stored

SCHEMA = "doc_id long, text string, class_id string"


def plain_similarity(a, b):
    """Shared five-word shingles over all, counted with repeats."""
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter() for w in (re.findall(r"[^\W_]+", (t or "").lower()) for t in (a, b)))
    return sum((x & y).values()) / sum((x | y).values()) if x or y else 1.0


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[], ["new"], [words[i].upper() + ",", "more"]])
    return " ".join(words)


def test_classes_are_the_connected_groups_of_similar_texts(spark, odd_texts):
    rng = random.Random(2)
    texts = list(odd_texts)
    for _ in range(25):
        words = [f"v{rng.randrange(4000)}" for _ in range(rng.randrange(60, 400))]
        texts += [edited(words, round(len(words) * rng.uniform(0, 0.03)), rng) for _ in range(8)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "word", "x")], SCHEMA)
    rows = near.near_duplicate_classes(docs).collect()
    assert len(rows) == len(texts) + 1
    found, parent = {r.doc_id: r.class_id for r in rows}, list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i in range(len(texts)):
        for j in range(i):
            if plain_similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert found == {i: root(i) for i in range(len(texts))}


def test_alignment_equals_shared_shingles_for_texts_in_the_same_order():
    rng = random.Random(3)
    for _ in range(50):
        words = [f"v{rng.randrange(300)}" for _ in range(200)]
        other = edited(words, rng.randrange(8), rng)
        a, b = (near.shingles_of(t.encode()) for t in (" ".join(words), other))
        expected = plain_similarity(" ".join(words), other)
        if expected >= 0.8:
            assert near.similarity(a, b) == pytest.approx(expected, abs=0.03)
    assert near.similarity(a, np.roll(a, len(a) // 2)) < 0.8  # same shingles, other order


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(5, text, "a"), (2, text + " end", "b"), (9, "other " * 30, "c"), (7, None, "d")], SCHEMA)
    kept = near.one_of_each(docs)
    assert kept.columns == docs.columns and {tuple(r) for r in kept.select("doc_id", "class_id").collect()} == {(2, "b"), (9, "c"), (7, "d")}
    assert near.one_of_each(docs.limit(0)).count() == 0


def test_parities_differ_in_no_more_places_than_the_texts_in_shingles():
    rng = random.Random(4)
    for _ in range(50):
        words = [f"v{rng.randrange(900)}" for _ in range(rng.randrange(2000))] + ["end"]
        a, b = (near.shingles_of(t.encode()) for t in (" ".join(words), edited(words, rng.randrange(40), rng)))
        x, y = (near.parities(s).view(np.uint64) for s in (a, b))
        assert np.bitwise_count(x ^ y).sum() <= len(set(a.tolist()) ^ set(b.tolist()))


def test_pairs_that_share_only_a_template_are_found(spark):
    template = [f"t{i}" for i in range(240)]
    own = [[f"v{i}x{k}" for k in range(56)] for i in range(300)]
    texts = [" ".join(template + w) for w in own]
    sketches = [near.sketches(near.shingles_of(t.encode())) for t in texts]
    sizes, twins = Counter((band, x) for s in sketches for band, x in enumerate(s.tolist())), {}
    for i, words in enumerate(own):
        twin = " ".join(template + [w if k % 10 else f"{w}y" for k, w in enumerate(words)])
        other = near.sketches(near.shingles_of(twin.encode()))
        # Only buckets of many members: these pairs share the template and nothing rarer.
        if all(sizes[band, sketches[i][band]] > 16 for band in np.flatnonzero(other == sketches[i])):
            twins[len(texts)] = i
            texts.append(twin)
            if len(twins) == 2:
                break
    assert len(twins) == 2
    for i, j in twins.items():
        assert plain_similarity(texts[i], texts[j]) >= 0.8 > plain_similarity(texts[i], texts[j - 1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near.near_duplicate_classes(docs).collect()}
    assert found == {i: twins.get(i, i) for i in range(len(texts))}


def test_similar_texts_share_a_rare_shingle_with_room_for_the_others():
    rng = random.Random(7)
    for _ in range(200):
        words = [f"v{rng.randrange(900)}" for _ in range(rng.randrange(1, 300))]
        a, b = (near.shingles_of(t.encode()) for t in (" ".join(words), edited(words, rng.randrange(8), rng)))
        if near.similarity(a, b) >= 0.8:
            counts = np.random.default_rng(len(a)).integers(0, 9, near.SLOTS)
            x, y = (near.rarest(s, counts, 0.8).tolist() for s in (a, b))
            first = next(s for s in x if s in y)
            assert min(len(a) - x.index(first), len(b) - y.index(first)) * 1.8 >= 0.8 * (len(a) + len(b)) - 1e-6


def test_large_groups_cost_few_comparisons(spark):
    """Copies of one text with up to eight words replaced: half of them are unlike each other."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(1500):
        words = list(original)
        for k in range(rng.randrange(9)):
            words[rng.randrange(150)] = f"x{i}y{k}"
        texts.append(" ".join(words))
    docs = stored(near.sketched(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "sketches")
    members = docs.selectExpr("doc_id", "doc_id class_id", "struct(size, bits) shape", "explode(sketches) bucket").withColumn("weight", F.count("*").over(Window.partitionBy("bucket")))
    members = members.withColumn("weight", F.sum("weight").over(Window.partitionBy("doc_id")))
    assert near.with_closest_leader(members, 0.8).count() <= 1500
    close = [i for i, t in enumerate(texts) if plain_similarity(t, " ".join(original)) >= 0.8]
    class_id = F.when(F.col("doc_id").isin(close), -1).otherwise(F.col("doc_id")).alias("class_id")
    apart = members.select("doc_id", "shape", class_id).distinct()
    frame = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    assert near.by_rare_shingles(apart, frame, 0.8).count() <= 1500


def test_long_texts_have_the_same_sketches_in_runs(monkeypatch):
    found = near.mixed(np.arange(5000, dtype=np.uint64))
    whole = near.sketches(found)
    monkeypatch.setattr(near, "RUN", 999)
    assert (near.sketches(found) == whole).all()
