import hashlib
import random
from collections import Counter

import numpy as np

from ledgerlens.llm import repeated_passages as repeats

SCHEMA = "doc_id long, text string, kept string"


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()


def test_exactly_the_repeated_strings_go(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 700)
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abé ", k=n))
    shared = [letters(n) for n in (150, 199, 200, 201, 260, 400, 900)]
    texts = [t if len(t or "") < 5000 else t[:3000] for t in odd_texts]
    for _ in range(80):
        parts = [rng.choice([letters(rng.randrange(120)), rng.choice(shared), rng.choice(shared)[rng.randrange(60) :]]) for _ in range(5)]
        texts.append("".join(parts))
    texts += [texts[-1], texts[-2][:-1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    found = repeats.without_repeats(docs).collect()
    assert len(found) == len(texts)
    expected = list(plain(texts))
    assert sum(e[1] > 0 for e in expected) > 20
    for r in found:
        assert (r.n_bytes, r.n_bytes - len(r.kept), r.n_spans, hashlib.sha256(r.kept).hexdigest()) == expected[r.doc_id]


def test_blind_trie_sorts():
    rng = random.Random(1)
    for _ in range(100):
        strings = [b"p" * 16 + bytes(rng.choices(b"ab", k=12)) for _ in range(rng.randrange(1, 40))]
        assert [strings[i] for i in repeats.blind_trie(strings, 16)] == sorted(strings)


def test_rows_given_twice_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "".join(map(str, range(300))), "x")] * 2 + [(2, None, "x")], SCHEMA)
    assert sorted((r.doc_id, len(r.kept)) for r in repeats.without_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 0)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_rows_without_an_id_stay(spark):
    shared = "".join(map(str, range(300)))
    docs = spark.createDataFrame([(None, "own " + shared, "a"), (None, "other", "b"), (1, shared, "c"), (1, "twice", "d")], "doc_id long, text string, source string")
    assert {tuple(r) for r in repeats.trimmed(docs).collect()} == {(None, "own ", "a"), (None, "other", "b"), (1, "", "c"), (1, "twice", "d")}
