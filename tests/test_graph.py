import random

from pyspark.sql import functions as F

from ledgerlens.operators import graph


def components(spark, pairs):
    rows = graph.connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_a_long_path_is_one_component(spark):
    n = 2000
    path = [1, *range(n, 1, -1)]
    rounds = []
    real = graph._to_smallest
    graph._to_smallest = lambda links: rounds.append(1) or real(links)
    try:
        found = components(spark, list(zip(path, path[1:])))
    finally:
        graph._to_smallest = real
    assert set(found) == set(path) and set(found.values()) == {1}
    assert len(rounds) // 2 <= 36


def test_random_graphs_match_union_find(spark):
    rng = random.Random(6)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(5, 5), (None, 3)]
    parent = list(range(300))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    nodes = set()
    for a, b in pairs:
        if a is not None and a != b:
            nodes |= {a, b}
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert components(spark, pairs) == {x: root(x) for x in nodes}


def test_no_edges(spark):
    assert graph.connected_components(spark.range(0).select(F.col("id").alias("src"), F.col("id").alias("dst"))).count() == 0
