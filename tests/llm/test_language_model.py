import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import language_model as lm
from ledgerlens.llm.hashing import word_hashes

SCHEMA = "doc_id long, text string, score string"


def lower(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_model(texts):
    """The same model with dictionaries, straight from its formulas."""
    pairs = Counter(p for t in texts for p in zip(["<s>", *lower(t)], [*lower(t), "</s>"]))
    after, heads, times = defaultdict(list), Counter(), Counter()
    for (h, w), n in pairs.items():
        after[h].append(n)
        heads[w] += 1
        times[w] += n
    freq = lambda counts: [sum(c == i for c in counts) for i in (1, 2, 3, 4)]
    d, e = lm.discounts(*freq(pairs.values())), lm.discounts(*freq(heads.values()))
    rest = sum(e[min(n, 3)] for n in heads.values()) / len(pairs)

    def p(h, w):
        low = (heads[w] - e[min(heads[w], 3)]) / len(pairs) + rest / (len(heads) + 1)
        if h not in after:
            return low
        n = pairs[h, w]
        return (n - d[min(n, 3)] + sum(d[min(c, 3)] for c in after[h]) * low) / sum(after[h])

    return p, times, sum(times.values())


@pytest.fixture(scope="module")
def texts(odd_texts):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["The", "the", "é"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return odd_texts + [" ".join(rng.choices(vocabulary, weights, k=rng.randrange(60))) for _ in range(300)]


def test_scores_equal_the_formulas(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "BUCKET_BYTES", 5000)
    train, docs = texts[::2], spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    rows = lm.score(docs, lm.fit(docs.where("doc_id % 2 = 0"))).collect()
    p, times, n = plain_model(train)
    assert len(rows) == len(texts)
    for r in rows:
        w = [*lower(texts[r.doc_id]), "</s>"]
        assert (r.n_tokens, r.n_known) == (len(w), sum(times[x] > 0 for x in w))
        assert r.base_score == pytest.approx(sum(math.log10((times[x] + 0.5) / (n + 0.5 * (len(times) + 1))) for x in w))
        assert r.score == pytest.approx(sum(math.log10(p(*x)) for x in zip(["<s>", *w], w)))
    for h in ("the", "w0", "never seen"):
        assert sum(p(h, w) for w in [*times, "unknown"]) == pytest.approx(1)


def test_a_frequent_word_is_spread_over_buckets(spark):
    """Pairs that all begin with one word, made up for the test."""
    docs = spark.createDataFrame([(i, " ".join(f"the w{i * 50 + j}" for j in range(50)), "x") for i in range(40)], SCHEMA)
    rows = lm.pair_counts(docs, 8).groupBy("bucket").sum("pairs").collect()
    sizes = [r["sum(pairs)"] for r in rows]
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_held_out_documents_are_better_predicted_than_by_single_words(spark, data_root):
    rows = lm.document_scores(spark, f"{data_root}/sf0.01").collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in rows)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_nothing_to_learn_from_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "x")], SCHEMA)
    model = lm.fit(docs.limit(0))
    assert [(r.n_known, r.score) for r in lm.score(docs, model).collect()] == [(0, 0.0)] * 2
    assert lm.score(docs.limit(0), model).count() == 0


def test_word_hashes_do_not_depend_on_the_block(monkeypatch):
    from ledgerlens.llm import hashing

    data = np.frombuffer((" ".join(f"Word{i % 97}" for i in range(500)) + " " + "y" * 300).encode(), np.uint8)
    whole = word_hashes(data)
    monkeypatch.setattr(hashing, "BLOCK", 64)
    assert all(np.array_equal(a, b) for a, b in zip(whole, word_hashes(data)))
    assert len(set(whole[1].tolist())) == 98
