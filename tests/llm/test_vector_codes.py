import hashlib
import math

import numpy as np
import pytest

from ledgerlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """The codes by comparing every part with every entry, one at a time."""
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    d = len(kept[0][1]) // parts
    cut = [[v[p * d : (p + 1) * d] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        away = [sum((a - b) ** 2 for a, b in zip(x, entry)) for entry in book]
        return away.index(min(away)), min(away)

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], books[p])[0], []).append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[j])] if j in members else entry for j, entry in enumerate(books[p])]
    out, labels = {}, {}
    for (i, _, label), v in zip(kept, cut):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        out[i] = ["".join(f"{c:02x}" for c, _ in found), sum(e for _, e in found), label]
        labels[label] = labels.get(label, 0) + out[i][1]
    checksum = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (code, error, labels[label], checksum) for i, (code, error, label) in out.items()}


def made_vectors(n, d, rng):
    """Clusters of different width, copies, and vectors on a coarse grid, which lie equally near to several entries."""
    centres = rng.normal(size=(7, d))
    out = centres[rng.integers(0, 7, n)] + rng.normal(size=(n, d)) * rng.choice([0, 0.01, 0.3], (n, 1))
    out[::5] = np.round(out[::5])
    out[1::9] = out[3]
    return out.astype(np.float32)


def test_codes_equal_plain_k_means(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(int(i) * 7 % 1201, v.tolist(), int(rng.integers(3)) or None) for i, v in enumerate(made_vectors(700, 16, rng))]
    rows += [(-5, None, 1), (-4, [1.0, None] * 8, 1), (-3, [float("nan")] * 16, 2), (-2, [float("inf")] + [0.0] * 15, 2), (-1, [], 1)]
    spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_codes(rows)


def test_balls_are_owned_wholly_and_give_the_nearest_entry():
    rng = np.random.default_rng(4)
    for _ in range(20):
        points = vector_codes.whole(made_vectors(int(rng.integers(1, 900)), 4, rng))
        entries = points[rng.integers(0, len(points), 9)]  # also equal ones
        balls, ordered, places = vector_codes.Tree(points).packed()
        balls, ordered = np.frombuffer(balls, vector_codes.ball_type(4)), np.frombuffer(ordered, np.int32).reshape(-1, 4).astype(np.int64)
        assert (points[np.frombuffer(places, np.int32)] == ordered).all() and balls["n"][-1] == len(points)
        expected = vector_codes.squared(ordered, entries).argmin(axis=1)
        assert (vector_codes.codes(balls, ordered, entries) == expected).all()
        total = vector_codes.sums(balls, ordered, entries)
        assert total[:, 0].tolist() == np.bincount(expected, minlength=9).tolist() and (total[:, 1:].sum(axis=0) == points.sum(axis=0)).all()
    wholly = sum(len(at) for at, _, whole in vector_codes.nearest(balls, ordered, entries) if whole)
    assert wholly > 5


def test_few_vectors_and_none(spark):
    empty, books = vector_codes.compressed(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.size == 0
    rows = [(3, [1.0] * 8, None, "x"), (3, [1.0] * 8, None, "x"), (4, [2.0] * 8, 1, "x"), (9, [1e30] * 8, 1, "x"), (5, [1.0] * 9, 1, "x")]
    found, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 4, 1)
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == [(3, "00" * 8, 0), (3, "00" * 8, 0), (4, "02" * 8, 0), (9, "03" * 8, 0)]
    with pytest.raises(ValueError):
        vector_codes.compressed(spark.createDataFrame(rows[-1:], SCHEMA))
