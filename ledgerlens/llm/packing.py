"""Pack documents into as few fixed-length token sequences as possible.

A document longer than a sequence is cut into full sequences and one shorter
rest. Rests and short documents are packed by a grouping genetic algorithm,
whose genes are whole sequences rather than single documents: a child takes the
best-filled sequences of one parent, drops the other parent's sequences that hold
any of the same documents, and puts the displaced documents back by best fit.

Spark deals the pieces into blocks of bounded size. Several islands evolve each
block apart and pass their best solution to the next island between epochs. The
documents of badly filled sequences then meet those of other blocks in a further
round, until no more sequences can be saved.
"""

from __future__ import annotations

import math
import os
import random
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.storage import stored

BLOCK = 2000
ISLANDS = 2
EPOCHS = 2
CHILDREN = 12
WELL_FILLED = 0.995
CACHED_WORDS = 500_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def byte_letters() -> list[str]:
    """The printable stand-in that byte-level vocabularies use for each byte: itself, or the next free code point from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordIds(dict):
    """White-space separated words (UTF-8, A-Z lowered) to their token ids as little-endian 32-bit numbers.

    The vocabulary ignores white space, so the ids of a text are those of its
    words in turn. Two generations of bounded size keep the frequent words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, word: bytes) -> bytes:
        if word[-1:] in b".," and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        if word.isalpha():
            return packed(t.id for t in self.tokenizer.model.tokenize(word.decode()))
        text = word.decode()
        plain = unicodedata.normalize("NFC", text).lower()
        if plain.isalpha() and max(plain) < "ɐ":
            return packed(t.id for t in self.tokenizer.model.tokenize("".join(self.letters[b] for b in plain.encode())))
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of(self, text: bytes) -> bytes:
        if b"<|" in text:  # may name a special token, which is matched before lowering
            return packed(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.lower().split()))


@cache
def word_ids(path: str) -> WordIds:
    """One cache for all tasks of a Python worker."""
    return WordIds(path)


def packed(ids: Iterator[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """The token ids of every text and ``end_id``, cut into pieces of at most ``size`` (a null text is empty)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = ids.of(text.as_py() or b"") + packed([end_id])
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(cut, PIECES)


Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], length: list[int], size: int) -> Bins:
    """Put each item, longest first, where the least room stays free."""
    free = sorted((size - sum(length[i] for i in b), k) for k, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -length[i]):
        at = bisect_left(free, (length[item], -1))
        if at < len(free):
            room, k = free.pop(at)
            bins[k].append(item)
        else:
            room, k = size, len(bins)
            bins.append([item])
        insort(free, (room - length[item], k))
    return bins


def fitness(bins: Bins, length: list[int], size: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, rather full and empty ones than evenly filled ones."""
    return -len(bins), sum((sum(length[i] for i in b) / size) ** 2 for b in bins)


def crossed(a: Bins, b: Bins, length: list[int], size: int, rng: random.Random) -> Bins:
    """A child: well-filled sequences of ``b`` injected into ``a``, displaced items best-fitted."""
    fullest = sorted(b, key=lambda x: -sum(length[i] for i in x))
    injected = [list(x) for x in fullest[: max(1, int(len(b) * rng.uniform(0.3, 0.8)))]]
    inside = {i for x in injected for i in x}
    kept, displaced = injected, []
    for x in a:
        rest = [i for i in x if i not in inside]
        if len(rest) == len(x):
            kept.append(list(x))
        else:
            displaced += rest
    return best_fit(kept, displaced, length, size)


def evolved(population: list[Bins], length: list[int], size: int, rng: random.Random, children: int = CHILDREN) -> Bins:
    """The best solution after ``children`` crossovers; stops at the least number of sequences that could do."""
    least = math.ceil(sum(length) / size)
    everything = list(range(len(length)))
    while len(population) < 4:
        seeds = rng.sample(everything, len(everything) // 3) if population else []
        start = best_fit([], seeds, length, size)
        inside = set(seeds)
        population.append(best_fit(start, [i for i in everything if i not in inside], length, size))
        if len(population[-1]) == least:
            return population[-1]
    score = lambda x: fitness(x, length, size)
    for _ in range(children):
        a, b = rng.sample(population, 2)
        child = crossed(a, b, length, size, rng)
        population[population.index(min(population, key=score))] = child
        if len(child) == least:
            break
    return max(population, key=score)


def evolve(items: DataFrame, size: int, blocks: int, seed: int) -> DataFrame:
    """``row, length, block, bin, place, fill`` of the best island of every block, for ``items`` (``row, length``)."""
    schema = "row long, length long, block long, island long, bin long, place long, fill long, bins long"

    def epoch(found: pa.Table) -> pa.Table:
        rows = found.select(["row", "length", "source", "bin"]).to_pydict()
        order = sorted(set(zip(rows["row"], rows["length"])))
        number = {r: i for i, (r, _) in enumerate(order)}
        length = [n for _, n in order]
        parents: dict[int, dict[int, list[int]]] = {}
        for r, source, b in zip(rows["row"], rows["source"], rows["bin"]):
            if b is not None:
                parents.setdefault(source, {}).setdefault(b, []).append(number[r])
        block, island = found["block"][0].as_py(), found["island"][0].as_py()
        population = [list(p.values()) for _, p in sorted(parents.items())]
        best = evolved(population, length, size, random.Random(f"{seed} {block} {island} {len(population)}"))
        out = []
        for k, b in enumerate(best):
            place, fill = 0, sum(length[i] for i in b)
            for i in b:
                out.append((order[i][0], length[i], block, island, k, place, fill, len(best)))
                place += length[i]
        names = ["row", "length", "block", "island", "bin", "place", "fill", "bins"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    tasks = max(items.sparkSession.sparkContext.defaultParallelism, blocks // 32)
    islands = F.explode(F.array(*[F.lit(i).cast("long") for i in range(ISLANDS)]))
    state = items.select("row", "length", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(blocks)).alias("block"), islands.alias("island"))
    state = state.withColumns({"source": F.col("island"), "bin": F.lit(None).cast("long")})
    for i in range(EPOCHS):
        state = state.repartition(tasks, "block", "island").groupBy("block", "island").applyInArrow(epoch, schema)
        if i < EPOCHS - 1:  # every island keeps its best solution and gets that of its neighbour
            to = F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS))
            state = state.select("row", "length", "block", to.alias("to"), F.col("island").alias("source"), "bin").withColumnRenamed("to", "island")
    state = stored(state, "packing-islands")
    best = state.groupBy("block").agg(F.min_by("island", F.struct("bins", "island")).alias("island"))
    return state.join(best, ["block", "island"]).select("row", "length", "block", "bin", "place", "fill")


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Adds ``sequence_id`` and a gapless ``offset`` to ``pieces`` (with a ``length`` of at most ``size``)."""
    pieces = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "packing-pieces")
    placed = pieces.where(F.col("length") == size).select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = pieces.where(F.col("length") < size).select("row", "length")
    n, base, turn = left.count(), 0, 0
    while n:
        blocks = -(-n // BLOCK)
        tried = stored(evolve(left, size, blocks, turn), "packing-round")
        again = tried.where(F.col("fill") < WELL_FILLED * size)
        rest = again.count() if blocks > 1 else 0
        if rest > 0.7 * n:  # the rest is hard to fill anywhere
            rest = 0
        done = tried.where(F.col("fill") >= WELL_FILLED * size) if rest else tried
        number = F.shiftleft(F.col("block") + base, 20) + F.col("bin")
        placed = placed.unionByName(done.select("row", number.alias("sequence_id"), F.col("place").alias("offset")))
        left, base, n, turn = again.select("row", "length"), base + blocks, rest, turn + 1
    return pieces.join(placed, "row").drop("row")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most ``size`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, size, end_id), size)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
