"""Product codes of vectors, learned by k-means over metric trees.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry in that part's codebook. The codebooks come from k-means, which compares every
part with every entry in every round. Metric trees avoid most of that.

The parts of a block of rows become one tree each, built from the middle out: about
sqrt(n) anchors first share out the points, every new anchor being the point
farthest from its own, and taking only points that the triangle inequality leaves open. Anchors are
then merged in pairs up to the root and divided in the same way down to the leaves.
Every ball caches its number of points and their sum. A round hands a list of candidate entries from ball to
ball: entries that cannot be nearest anywhere in a ball leave its list, and a ball with one entry left is
wholly owned, so its cached sum is added without looking at its points.

Trees are built once and stored. A round sends one small sum for each codebook entry and task.
All arithmetic on components is exact, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.vectors import matrix, usable

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 2**25
BLOCK = 4096
LEAF = 16


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components as integers, in steps of 1/``SCALE``; those beyond ``LARGEST`` count as that."""
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST).astype(np.int64)


def anchors(points: np.ndarray) -> np.ndarray:
    """For each of ``points`` the anchor that owns it, about sqrt(n) in all."""
    owner, pivots = np.zeros(len(points), np.int64), [points[0]]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(pivots) ** 2 < len(points):
        farthest = int(away.argmax())
        if not away[farthest]:
            break
        new = points[farthest]
        half = np.linalg.norm(np.array(pivots) - new, axis=1) / 2
        open_points = np.flatnonzero(away >= half[owner])
        closer = np.linalg.norm(points[open_points] - new, axis=1)
        taken = closer < away[open_points]
        owner[open_points[taken]], away[open_points[taken]] = len(pivots), closer[taken]
        pivots.append(new)
    return owner


def ball_type(d: int) -> np.dtype:
    """A ball over ``n`` points from ``start`` on, with their sum, and the two smaller ones that it holds, -1 in a leaf."""
    return np.dtype([("left", "i4"), ("right", "i4"), ("start", "i4"), ("n", "i4"), ("radius", "f8"), ("centre", "f8", d), ("sum", "i8", d)])


class Tree:
    """Balls over whole-number points; the last ball is the root."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.balls: list[tuple] = []
        self.leaves: dict[int, np.ndarray] = {}
        self.grow(np.arange(len(points)))

    def add(self, left: int, right: int, n: int, radius: float, centre: np.ndarray, total: np.ndarray) -> int:
        self.balls.append((left, right, 0, n, radius, centre, total))
        return len(self.balls) - 1

    def grow(self, members: np.ndarray) -> int:
        """Add the ball of ``members`` and all below it; returns its number."""
        points = self.points[members]
        owner = anchors(points.astype(np.float64)) if len(members) > LEAF else np.zeros(len(members), np.int64)
        if owner.any():
            return self.merge([self.grow(members[owner == i]) for i in np.unique(owner)])
        total = points.sum(axis=0)
        centre = total / len(members)
        ball = self.add(-1, -1, len(members), np.linalg.norm(points - centre, axis=1).max(), centre, total)
        self.leaves[ball] = members
        return ball

    def merge(self, balls: list[int]) -> int:
        """Join the two balls that fit into the smallest one, until one is left."""
        radii, centres = (np.array([self.balls[b][i] for b in balls]) for i in (4, 5))
        around = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
        np.fill_diagonal(around, np.inf)
        gone = np.zeros(len(balls), bool)
        for _ in range(len(balls) - 1):
            i, j = divmod(int(around.argmin()), len(balls))
            n, total = (self.balls[balls[i]][k] + self.balls[balls[j]][k] for k in (3, 6))
            centre = total / n
            radius = max(np.linalg.norm(centre - centres[x]) + radii[x] for x in (i, j))
            balls[i] = self.add(balls[i], balls[j], n, radius, centre, total)
            centres[i], radii[i], gone[j] = centre, radius, True
            fit = np.linalg.norm(centres - centre, axis=1) + radii + radius
            fit[gone], fit[i] = np.inf, np.inf
            around[i], around[:, i], around[j], around[:, j] = fit, fit, np.inf, np.inf
        return balls[i]

    def packed(self) -> tuple[bytes, bytes, bytes]:
        """The balls, the points in such an order that each ball is one run of them, and that order."""
        out = np.array(self.balls, ball_type(self.points.shape[1]))
        order = []
        for i in range(len(out) - 1, -1, -1):  # a ball comes after those it holds
            left, right = out["left"][i], out["right"][i]
            if left >= 0:
                out["start"][left], out["start"][right] = out["start"][i], out["start"][i] + out["n"][left]
        for i in sorted(self.leaves, key=lambda i: out["start"][i]):
            order.append(self.leaves[i])
        order = np.concatenate(order)
        return out.tobytes(), self.points[order].astype(np.int32).tobytes(), order.astype(np.int32).tobytes()


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries) ** 2).sum(axis=2)


def runs(balls: np.ndarray) -> np.ndarray:
    """The places of all points in ``balls``, ball by ball."""
    n = balls["n"].astype(np.int64)
    return np.repeat(balls["start"] - np.cumsum(n) + n, n) + np.arange(n.sum())


def nearest(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """The nearest entry of all points; of equally near ones the first.

    Gives arrays of balls that one entry owns wholly (true), or else of single points, each with their entries.
    """
    between = np.sqrt(squared(entries, entries).astype(np.float64))
    first = ~np.tril(between == 0, -1).any(axis=1)
    level, lists = np.array([len(balls) - 1]), first[None, :]
    while len(level):
        here = balls[level]
        away = np.where(lists, squared(here["centre"], entries), np.inf)
        best, least = away.argmin(axis=1), away.min(axis=1)[:, None]
        reach = 2 * here["radius"][:, None] * between[best]
        # Beyond that reach, an entry is farther than the best one from every point in the ball; a little more allows for rounding.
        lists = lists & (away - least <= reach + 1e-9 * (1 + least + reach))
        one = lists.sum(axis=1) == 1
        yield level[one], best[one], True
        leaf = ~one & (here["left"] < 0)
        at = runs(here[leaf])
        away = np.where(np.repeat(lists[leaf], here["n"][leaf], axis=0), squared(points[at], entries), np.iinfo(np.int64).max)
        yield at, away.argmin(axis=1), False
        inner = ~one & ~leaf
        level, lists = np.concatenate([here["left"][inner], here["right"][inner]]), np.concatenate([lists[inner], lists[inner]])


def sums(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For every entry the number of points nearest to it, and their sum."""
    out = np.zeros((len(entries), 1 + points.shape[1]), np.int64)
    for at, entry, wholly in nearest(balls, points, entries):
        n, total = (balls["n"][at], balls["sum"][at]) if wholly else (np.ones(len(at), np.int64), points[at])
        np.add.at(out, entry, np.column_stack([n, total]))
    return out


def codes(balls: np.ndarray, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point."""
    out = np.zeros(len(points), np.int64)
    for at, entry, wholly in nearest(balls, points, entries):
        if wholly:
            at, entry = runs(balls[at]), np.repeat(entry, balls["n"][at])
        out[at] = entry
    return out


def with_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """The rows of ``vectors`` in blocks of up to ``BLOCK``, with a tree for every part."""
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                packed = [Tree(x).packed() for x in np.split(whole(matrix(rows["embedding"])), parts, axis=1)]
                columns = [pa.array([rows[c].to_pylist()], pa.list_(rows[c].type)) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array([list(x)]) for x in zip(*packed))], ["vec_id", "label", "balls", "points", "places"])

    return vectors.mapInArrow(run, f"vec_id array<long>, label array<{label}>, balls array<binary>, points array<binary>, places array<binary>")


def unpacked(row: dict, part: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["balls"][part], ball_type(d)), np.frombuffer(row["points"][part], np.int32).reshape(-1, d).astype(np.int64)


def one_round(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one round of k-means."""
    parts, entries, d = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((parts, entries, 1 + d), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for part in range(parts):
                    out[part] += sums(*unpacked(row, part, d), codebooks[part])
        flat = out.reshape(parts * entries, 1 + d)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), *map(pa.array, flat.T.copy())], names)

    names = ["entry", "n", *(f"x{i}" for i in range(d))]
    found = trees.select("balls", "points").mapInArrow(run, ", ".join(f"{x} long" for x in names))
    out = codebooks.reshape(parts * entries, d).copy()
    for entry, n, *total in found.groupBy("entry").agg(*[F.sum(x) for x in names[1:]]).collect():
        if n:
            out[entry] = [x // n for x in total]
    return out.reshape(codebooks.shape)


def coded(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every row in the blocks."""
    parts, _, d = codebooks.shape
    label = trees.schema["label"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                code, error = np.zeros((len(row["vec_id"]), parts), np.uint8), np.zeros(len(row["vec_id"]), np.int64)
                for part in range(parts):
                    balls, points = unpacked(row, part, d)
                    found, places = codes(balls, points, codebooks[part]), np.frombuffer(row["places"][part], np.int32)
                    code[places, part] = found
                    error[places] += ((points - codebooks[part][found]) ** 2).sum(axis=1)
                columns = [batch[c].slice(i, 1).flatten() for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes().hex() for x in code], pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, embedding, label``) and the codebooks they refer to.

    The codebooks start as the vectors with the smallest ids. Vectors that are null or hold
    null or non-finite components are left out, as are those of another length than the
    first; that length must divide into ``parts``. Fewer vectors than ``entries`` give smaller
    codebooks, none give no codes. Rows that repeat an id each get their code.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label").where(usable(F.col("embedding")))
    by_id = [F.asc_nulls_last("vec_id"), "embedding"]
    first = vectors.orderBy(*by_id).first()
    d = len(first["embedding"]) if first else parts
    if d % parts:
        raise ValueError(f"vectors of {d} components can't be cut into {parts} equal parts")
    vectors = vectors.where(F.size("embedding") == d)
    start = whole(np.array([row["embedding"] for row in vectors.orderBy(*by_id).limit(entries).collect()], np.float64).reshape(-1, d))
    codebooks = np.ascontiguousarray(start.reshape(-1, parts, d // parts).transpose(1, 0, 2))
    trees = stored(with_trees(vectors, parts), "vector-trees")
    for _ in range(rounds if len(start) else 0):
        codebooks = one_round(trees, codebooks)
    return coded(trees, codebooks), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a checksum of the codebooks."""
    found, codebooks = compressed(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    found = stored(found, "vector-codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    rows = found.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
