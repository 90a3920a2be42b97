import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, id long"


def plain_nearest(rows, k, every):
    """All inner products, compared one query at a time."""
    kept = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and v and len(v) == 16 and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(kept))
    vectors = np.array([kept[i] for i in ids])
    out = {}
    for q in ids[ids % every == 0]:
        scores = (vectors * kept[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out[int(q)] = [(int(ids[i]), pytest.approx(float(scores[i]), abs=1e-12)) for i in order]
    return out


def found(spark, rows, k, every):
    frame = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    out = {}
    for r in nearest_vectors.nearest(frame, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def made_vectors(n, rng):
    """Clusters of vectors of different lengths; a third of them are copies of one, and some lie on a grid and tie."""
    out = rng.normal(size=(30, 16))[rng.integers(0, 30, n)] + rng.normal(size=(n, 16)) * 0.05
    out *= rng.uniform(0.8, 1.2, (n, 1))
    out[::3] = out[0]
    out[1::7] = np.round(out[1::7])
    return [[float(x) for x in v] for v in out]


def test_one_leaf_gives_all_neighbours_in_order(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), v) for i, v in zip(rng.permutation(5000), made_vectors(600, rng))]
    rows += rows[:5]  # delivered twice
    rows += [(10000, None), (10005, [0.0] * 16), (10010, [float("nan")] * 16), (10015, [1.0, None] * 8), (10020, [1.0] * 9), (10025, []), (None, rows[0][1])]
    assert found(spark, rows, 6, 5) == plain_nearest(rows, 6, 5)


def test_the_forest_finds_nine_of_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAF", 64)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 50)  # leaves of several blocks
    rng = np.random.default_rng(2)
    rows = list(enumerate(made_vectors(1500, rng) + rng.normal(size=(1500, 16)).tolist()))
    result, expected = found(spark, rows, 10, 20), plain_nearest(rows, 10, 20)
    assert result.keys() == expected.keys() and all(len(x) == 10 for x in result.values())
    hits = sum(len({i for i, _ in result[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_near_neighbours_need_few_leaves():
    rng = np.random.default_rng(3)
    sample = rng.normal(size=(4000, 32))
    sample /= np.linalg.norm(sample, axis=1)[:, None]
    forest = nearest_vectors.Forest(sample, 64 * nearest_vectors.LEAF, 3)
    opened = [[len(list(forest.opened(q, score, 1.0, 0.05))) for q in sample[:50]] for score in (0.99, 0.5)]
    assert np.mean(opened[0]) < 10 < np.mean(opened[1]) <= 3 * 64


def test_few_vectors_and_none(spark):
    rows = [(20, [1.0] * 16), (3, [0.5] * 16), (40, [-1.0] * 16)]
    assert found(spark, rows, 5, 20) == {20: [(3, 8.0), (40, -16.0)], 40: [(3, -8.0), (20, -16.0)]}
    assert found(spark, rows[:1], 5, 20) == {} and found(spark, [], 5, 20) == {}
