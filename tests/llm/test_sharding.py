import random
import zlib
from collections import defaultdict

import numpy as np

from ledgerlens.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def check(rows, docs, shards):
    assert sorted(r.doc_id for r in rows) == sorted(i for i, *_ in docs)
    texts, held, total = dict((i, t or "") for i, t, *_ in docs), defaultdict(list), defaultdict(int)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        held[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in held.values())
    return [total[s] for s in range(shards)]


def test_bytes_are_even_and_copies_stay_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK", 40)
    monkeypatch.setattr(sharding, "FAN_IN", 3)
    rng = random.Random(1)
    texts = ["é" * rng.randrange(2000) for _ in range(700)]
    docs = [(i, t, "x") for i, t in enumerate(texts + texts[:50] + [None, ""])]
    rows = sharding.byte_balanced_shards(spark.createDataFrame(docs, SCHEMA), 5).collect()
    total = check(rows, docs, 5)
    assert max(total) - min(total) <= sum(total) / 5 / 1000
    where = {r.doc_id: r.shard for r in rows}
    assert all(where[i] == where[700 + i] for i in range(50))


def test_copies_that_outweigh_a_shard_have_one_to_themselves(spark):
    docs = [(i, "x" * 100, "x") for i in range(600)] + [(600 + i, "y" * i, "x") for i in range(60)] + [(700 + i, "z" * 200, "x") for i in range(9)]
    rows = sharding.byte_balanced_shards(spark.createDataFrame(docs, SCHEMA), 5).collect()
    total = check(rows, docs, 5)
    where = {r.doc_id: r.shard for r in rows}
    assert len({where[i] for i in range(600)}) == len({where[i] for i in range(700, 709)}) == 1
    assert sorted(total)[-1] == 600 * 108 and sorted(total)[-2] == 9 * 208
    assert sorted(total)[2] - sorted(total)[0] <= 8


def test_differencing_is_no_worse_than_greedy():
    rng = np.random.default_rng(2)
    sizes = np.zeros((500, 6), np.int64)
    sizes[:, 0] = rng.integers(1, 10**6, 500)
    part = sharding.differencing(sizes)[:, 0]
    total, greedy = np.bincount(part, sizes[:, 0], 6), np.zeros(6)
    for s in sorted(sizes[:, 0], reverse=True):
        greedy[greedy.argmin()] += s
    assert np.ptp(total) <= np.ptp(greedy)


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert [(r.size, r.slot) for r in sharding.byte_balanced_shards(one, 24).collect()] == [(8, 0)]
    assert sharding.byte_balanced_shards(one.limit(0), 24).count() == 0
