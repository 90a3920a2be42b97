"""Nearest vectors by inner product, from a forest of random-projection trees.

Every level of a tree projects the vectors on a random direction and divides them at the
median, so a tree cuts all vectors into leaves of about ``LEAF`` rows. The cuts are fitted on at
most ``SAMPLE`` vectors; every vector is then put into its leaf of every tree.

A query first looks into the leaves where it lies itself. What it finds there tells
how near its neighbours are at least, and so how likely one of them lies on either side of a cut.
All trees then share one priority queue of nodes, the likeliest first, which opens leaves until
a neighbour is missed with a chance of at most ``MISSED``. Queries in dense places open few leaves.
Where all vectors are about equally far, as random ones are, most leaves must be opened.
Candidates are ranked by their exact inner products.

Leaves and the queries that open them meet in a shuffle. A leaf that holds many rows is dealt in
blocks, and the queries stream past each block, so a task holds one block at a time. Equal vectors count as one,
with the few smallest of their ids: those behind them can't be among the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.vectors import matrix, usable

NEAREST = 20
TREES = 3
LEAF = 2048
BLOCK = 16384
SAMPLE = 16384
MISSED = 0.04


class Forest:
    """Random-projection trees; node 1 is a root, and node ``n`` divides into ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, rows: int, trees: int):
        d = sample.shape[1]
        self.depth = max(0, min(math.ceil(math.log2(max(rows, 1) / LEAF)), int(math.log2(max(len(sample), 1))) - 4))
        self.cuts = np.zeros((trees, 2**self.depth))
        rng = np.random.default_rng(5)
        turns = [np.hstack([np.linalg.qr(rng.normal(size=(d, d)))[0] for _ in range(self.depth // d + 1)]) for _ in range(trees)]
        self.directions = np.array(turns)[:, :, : self.depth]
        self.blocks = np.ones((trees, 2 ** (self.depth + 1)), np.int64)
        for tree in range(trees):
            places, node = sample @ self.directions[tree], np.ones(len(sample), np.int64)
            for level in range(self.depth):
                for n in range(2**level, 2 ** (level + 1)):
                    if (node == n).any():
                        self.cuts[tree, n] = np.median(places[node == n, level])
                node = 2 * node + (places[:, level] > self.cuts[tree, node])
            held = np.bincount(node, minlength=2 ** (self.depth + 1))
            self.blocks[tree] = np.maximum(1, np.ceil(held * rows / max(len(sample), 1) / BLOCK))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree."""
        out = np.ones((len(vectors), len(self.cuts)), np.int64)
        for tree, cuts in enumerate(self.cuts):
            places = vectors @ self.directions[tree]
            for level in range(self.depth):
                out[:, tree] = 2 * out[:, tree] + (places[:, level] > cuts[out[:, tree]])
        return out

    def opened(self, query: np.ndarray, score: float, size: float, missed: float) -> Iterator[tuple[int, int]]:
        """The leaves (tree, node) to search for vectors of squared length ``size`` with that inner product.

        Such a vector is a multiple of the query plus a rest, whose projection on a random direction is about normal.
        """
        own = query @ query
        rest = math.sqrt(max(size - score**2 / own, 1e-12 * size) / len(query))
        places = query @ self.directions * (score / own)
        queue, left = [(-1.0, tree, 1) for tree in range(len(self.cuts))], [1.0] * len(self.cuts)
        while queue and math.prod(left) > missed:
            chance, tree, node = heappop(queue)
            if node >= 2**self.depth:
                left[tree] = max(0.0, left[tree] + chance)
                yield tree, node
                continue
            below = math.erfc((places[tree, node.bit_length() - 1] - self.cuts[tree, node]) / rest / math.sqrt(2)) / 2
            heappush(queue, (chance * below, tree, 2 * node))
            heappush(queue, (chance * (1 - below), tree, 2 * node + 1))

    def keys(self, tree: int, node: int) -> range:
        """The numbers of a leaf's blocks."""
        first = (tree << 52) + (node << 32)
        return range(first, first + int(self.blocks[tree, node]))


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """``id, ids, embedding``: every different vector with the ``k + 1`` smallest of its ids."""
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    return few.groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).select(F.get("ids", F.lit(0)).alias("id"), "ids", "embedding")


def in_leaves(points: DataFrame, forest: Forest) -> DataFrame:
    """``leaf, id, ids, embedding``: every point once for each tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for tree, nodes in enumerate(forest.leaves(matrix(batch["embedding"])).T):
                keys = (tree << 52) + (nodes << 32) + ids % forest.blocks[tree, nodes]
                yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["leaf", *batch.schema.names])

    return points.mapInArrow(run, "leaf long, " + columns(points))


def to_leaves(queries: DataFrame, forest: Forest, k: int, missed: float) -> DataFrame:
    """``leaf, query, embedding, least`` for every leaf that a query (``query, embedding, n, least, size``) opens.

    Without ``n`` those are its own. With fewer than ``k + 1`` vectors found there, all leaves of one tree follow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["embedding"])
            rows, keys = [], []
            for i, (vector, own, n, least, size) in enumerate(zip(vectors, forest.leaves(vectors).tolist(), *(batch[c].to_pylist() for c in ("n", "least", "size")))):
                if n is None:
                    leaves = enumerate(own)
                elif n <= k:
                    leaves = ((0, node) for node in range(2**forest.depth, 2 ** (forest.depth + 1)) if node != own[0])
                else:
                    leaves = ((tree, node) for tree, node in forest.opened(vector, least, size, missed) if node != own[tree])
                new = [key for leaf in leaves for key in forest.keys(*leaf)]
                keys += new
                rows += [i] * len(new)
            for at in range(0, len(rows), BLOCK):
                chosen = batch.select(["query", "embedding", "least"]).take(pa.array(rows[at : at + BLOCK], pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + BLOCK], pa.int64()), *chosen.columns], ["leaf", *chosen.schema.names])

    return queries.mapInArrow(run, "leaf long, " + columns(queries.select("query", "embedding", "least")))


def columns(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def ranked(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``queries``, rows of ``points`` and inner products of the best ``k + 1`` of each query, ties by ``ids``."""
    scores = queries @ points.T
    near = 1e-12 * (1 + np.abs(scores).max(axis=1))  # products are added up in another order below
    cut = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if scores.shape[1] > k else np.full(len(queries), -np.inf)
    query, point = np.nonzero(scores >= (np.maximum(cut, least) - near)[:, None])
    exact = (queries[query] * points[point]).sum(axis=1)
    order = np.lexsort((ids[point], -exact, query))
    query, point, exact = query[order], point[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place <= k], point[place <= k], exact[place <= k]


def searched(index: DataFrame, opened: DataFrame, k: int) -> DataFrame:
    """``query, id, ids, score, size``: the best ``k + 1`` vectors for every query in every leaf that it opens."""
    rows = index.select("leaf", F.lit(False).alias("asks"), "id", "ids", "embedding", F.lit(0.0).alias("least"))
    asks = opened.select("leaf", F.lit(True), "query", F.array().cast("array<long>"), "embedding", F.coalesce("least", F.lit(float("-inf"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, points, ids = None, [], None, None
        for batch in batches:
            leaf, asking = batch["leaf"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(leaf) | np.diff(asking.astype(np.int8))) + 1
            for at, to in zip([0, *edges], [*edges, len(leaf)]):
                part = batch.slice(at, to - at)
                if leaf[at] != current:
                    current, held, points = leaf[at], [], None
                if not asking[at]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if points is None:
                    points, ids = np.concatenate([matrix(x["embedding"]) for x in held]), pa.concat_arrays([x["id"] for x in held]).to_numpy()
                    all_ids, sizes = pa.concat_arrays([x["ids"] for x in held]), (points**2).sum(axis=1)
                for i in range(0, part.num_rows, 256):
                    few = part.slice(i, 256)
                    query, point, score = ranked(points, ids, matrix(few["embedding"]), few["least"].to_numpy(), k)
                    chosen = pa.array(point)
                    yield pa.RecordBatch.from_arrays([few["id"].take(pa.array(query)), pa.array(ids[point]), all_ids.take(chosen), pa.array(score), pa.array(sizes[point])], ["query", "id", "ids", "score", "size"])

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = rows.union(asks).repartition(tasks, "leaf").sortWithinPartitions("leaf", "asks")
    return met.mapInArrow(run, "query long, id long, ids array<long>, score double, size double")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k + 1`` best different vectors of every query."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.dropDuplicates(["query", "id"]).withColumn("place", place).where(F.col("place") <= k + 1).drop("place")


def nearest(vectors: DataFrame, asks: Column, k: int = NEAREST, trees: int = TREES, missed: float = MISSED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors of every row where ``asks`` holds.

    ``vectors`` has ``vec_id, embedding``. Vectors that are null or zero or hold null or non-finite components
    take no part, and neither do those of another length than the vector with the smallest id.
    Equal scores rank by ``vec_id``. A repeated row counts once. A query with fewer than ``k`` candidates gets all of them.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(asks, F.lit(False)).alias("asks"))
    vectors = vectors.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    d = vectors.agg(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    vectors = vectors.where(F.size("embedding") == F.lit(d))
    points = stored(distinct_vectors(vectors, k), "nearest-vectors")
    rows = points.count()
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(2**20)) < F.lit(math.ceil(2**20 * min(1, SAMPLE / max(rows, 1))))).select("embedding").limit(2 * SAMPLE).toArrow()
    forest = Forest(matrix(sample["embedding"].combine_chunks()).reshape(-1, d or 1), rows, trees)
    index = stored(in_leaves(points, forest), "nearest-leaves")
    wanted = vectors.where("asks").select("vec_id", "embedding").distinct()
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("n", "long"), ("least", "double"), ("size", "double"))]
    queries = stored(wanted.groupBy("embedding").agg(F.min("vec_id").alias("query")), "nearest-queries")
    close = stored(best(searched(index, to_leaves(queries.select("*", *nothing), forest, k, missed), k), k), "nearest-own-leaves")
    known = close.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least"), F.avg("size").alias("size"))
    more = searched(index, to_leaves(queries.join(known, "query"), forest, k, missed), k)
    every = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("behind"), i.alias("vec_id")))))
    lists = best(close.unionByName(more), k).groupBy("query").agg(F.sort_array(every).alias("found"))
    answers = wanted.join(queries.join(lists, "query").select("embedding", "found"), "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("vec_id")), 1, k)
    out = answers.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("place", "one"))
    return out.select("query_id", (F.col("place") + 1).alias("rank"), "one.vec_id", (-F.col("one.behind")).alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest others of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
