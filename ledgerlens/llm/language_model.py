"""An interpolated, modified Kneser-Ney bigram model of a corpus.

Counting runs in Spark. Map tasks hash words and combine their word pairs; pairs are
dealt into buckets by a hash of the whole pair, so a frequent word spreads over all of
them. Each bucket is merged and written to the shared folder as sorted hash arrays with
counts. A second, smaller pass adds up for each word how often it occurs, after how many
different words, and what follows it. Scoring maps those files into memory, so all
workers of a machine share one copy, and looks up whole batches of pairs by binary search.
A file is found by the number of its bucket, so no list of files is kept anywhere.

Words are known by 48-bit hashes: among a hundred million words about twenty
pairs are taken for each other.
"""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import text_slices, word_hashes
from ledgerlens.llm.storage import new_path, stored

BITS = 48
START, END = np.uint64(1), np.uint64(2)
COMBINED = 2_000_000
BUCKET_BYTES = 12_000_000
SLICE = 4 << 20


def tokens(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a slice of texts, the token before each, and where each text's tokens begin.

    A text's tokens are its words and one end.
    """
    at, hashes = word_hashes(data)
    hashes = (hashes >> np.uint64(64 - BITS)) | np.uint64(4)  # keeps clear of START and END
    counts = np.diff(np.searchsorted(at, begins))
    first = np.concatenate([[0], np.cumsum(counts + 1)])
    word = np.full(first[-1], END, np.uint64)
    is_word = np.ones(len(word), bool)
    is_word[first[1:] - 1] = False
    word[is_word] = hashes
    before = np.concatenate([[START], word[:-1]]).astype(np.uint64)
    before[first[:-1]] = START
    return word, before, first[:-1]


def summed(keys: tuple[np.ndarray, ...], *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the first key leading, with the sums of their values."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    at = np.flatnonzero(new)
    return *(k[at] for k in keys), *(np.add.reduceat(v[order], at) if len(at) else v[:0] for v in values)


def bucket_of(key: np.ndarray, buckets: int, bits: int = BITS) -> np.ndarray:
    """Grows with the key, so sorted keys lie in sorted buckets."""
    return ((key >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def planes(x: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each number, all first bytes together, and so on: equal ones then compress well."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def numbers(data: memoryview, n: int, width: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, n * width).reshape(width, n).T
    return out.view("<u8").ravel()


WIDTHS = (6, 4, 6, 4)  # bytes of a first word, its number of pairs, a second word, a count
BLOBS = "bucket long, firsts long, pairs long, data binary"


def pair_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """Partial counts of word pairs, packed by bucket."""

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        before, word = (np.concatenate(x) for x in zip(*parts))
        before, word, n = summed((before, word), np.ones(len(word), np.uint64))
        bucket = bucket_of(pair_key(before, word), buckets, 64)
        order = np.argsort(bucket, kind="stable")
        before, word, n = before[order], word[order], n[order]
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            i, j = edges[b], edges[b + 1]
            first, runs = np.unique(before[i:j], return_counts=True)
            data = b"".join(planes(x, w) for x, w in zip((first, runs, word[i:j], n[i:j]), WIDTHS))
            rows.append((b, len(first), int(j - i), data))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "firsts", "pairs", "data"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for _, data, begins in text_slices(batches, "text"):
            word, before, _ = tokens(data, begins)
            parts.append((before, word))
            size += len(word)
            if size >= COMBINED:
                yield packed(parts)
                parts, size = [], 0
        if parts:
            yield packed(parts)

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, BLOBS)


def write_arrays(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write a file of arrays after their lengths. It takes its name once it is whole, so a task may run twice."""
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root, recursive=True)
    path = f"{root}/{uuid.uuid4().hex}.part"
    with target.open_output_stream(path, compression=None) as out:
        for a in (np.array([len(a) for a in arrays], "<u8"), *arrays):
            out.write(a.tobytes())
    target.move(path, f"{root}/{name}")


def mapped(folder: str, name: str) -> memoryview | None:
    """The file in memory, shared by all processes that map it; None if there is none.

    A file on remote storage is first copied; the copy has no name any more once
    it is mapped, so it vanishes with the process.
    """
    source, root = fs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if source.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(source, fs.LocalFileSystem):
        with open(path, "rb") as f:
            return memoryview(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))
    with tempfile.TemporaryFile() as copy, source.open_input_stream(path) as f:
        while chunk := f.read(1 << 24):
            copy.write(chunk)
        copy.flush()
        return memoryview(mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ))


def pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before * np.uint64(0x9E3779B97F4A7C15)) ^ (word * np.uint64(0xC2B2AE3D27D4EB4F))


def of_counts(n: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int(np.count_nonzero(n == i)) for i in (1, 2, 3, 4)]


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more; half a count where the data are too few to tell."""
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.01), i - 0.01) for i, d in enumerate(found, 1))])


@dataclass
class BigramModel:
    """Where the model's files are, and its few global numbers."""

    folder: str
    buckets: int
    tokens: int
    vocabulary: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float


PAIRS = ("<u8", "<u8", "<u8", "u1")  # keys; keys and counts of those above 254; all counts up to 255
WORDS = ("<u8", "<u8", "<u8", "<u4", "<u4", "<u4", "<u4")  # words and their WORD_SUMS
# How often a word occurs and is followed, after how many different words it occurs, and how many follow it once, twice and more.
WORD_SUMS = {"times": 6, "followed": 6, "types": 4, "one": 4, "two": 4, "more": 4}  # each with its bytes
FREQUENCIES = ("n1", "n2", "n3", "n4")
MERGED = "n1 long, n2 long, n3 long, n4 long, target long, words long, data binary"
TOTALS = "n1 long, n2 long, n3 long, n4 long, vocabulary long, types long, tokens long"


def fit(docs: DataFrame) -> BigramModel:
    """Learn from every row of ``docs`` (``text``; null is an empty text)."""
    spark = docs.sparkSession
    folder = new_path(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-size // BUCKET_BYTES))

    def merge(found: pa.Table) -> pa.Table:
        parts = []
        for firsts, pairs, data in zip(found["firsts"].to_pylist(), found["pairs"].to_pylist(), found["data"]):
            view, at, out = memoryview(data.as_buffer()), 0, []
            for n, width in zip((firsts, firsts, pairs, pairs), WIDTHS):
                out.append(numbers(view[at : at + n * width], n, width))
                at += n * width
            parts.append((np.repeat(out[0], out[1].astype(np.int64)), out[2], out[3]))
        before, word, n = (np.concatenate(x) for x in zip(*parts))
        before, word, n = summed((before, word), n)
        key = pair_key(before, word)
        order = np.argsort(key)
        key, count = key[order], n[order]
        large = count > 254
        write_arrays(folder, f"pairs-{found['bucket'][0]}", [key, key[large], count[large], np.minimum(count, 255).astype(np.uint8)])
        rows = [dict(zip(FREQUENCIES, of_counts(n)))]
        none, one = np.zeros(len(n), np.uint64), np.ones(len(n), np.uint64)
        as_first = (none, n, none, *((x).astype(np.uint64) for x in (n == 1, n == 2, n > 2)))
        as_second = (n, none, one, none, none, none)
        word, *sums = summed((np.concatenate([before, word]),), *(np.concatenate(x) for x in zip(as_first, as_second)))
        edges = np.searchsorted(bucket_of(word, buckets), np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(edges)).tolist():
            i, j = edges[b], edges[b + 1]
            data = b"".join(planes(x[i:j], w) for x, w in zip((word, *sums), (6, *WORD_SUMS.values())))
            rows.append({"target": b, "words": int(j - i), "data": data})
        return pa.Table.from_pylist(rows, schema=arrow_schema(MERGED))

    merged = stored(pair_counts(docs, buckets).groupBy("bucket").applyInArrow(merge, MERGED), "language-model-pairs")

    def merge_words(found: pa.Table) -> pa.Table:
        parts = []
        for n, data in zip(found["words"].to_pylist(), found["data"]):
            view, at, out = memoryview(data.as_buffer()), 0, []
            for width in (6, *WORD_SUMS.values()):
                out.append(numbers(view[at : at + n * width], n, width))
                at += n * width
            parts.append(out)
        word, *sums = (np.concatenate(x) for x in zip(*parts))
        word, *sums = summed((word,), *sums)
        write_arrays(folder, f"words-{found['target'][0]}", [x.astype(kind) for x, kind in zip((word, *sums), WORDS)])
        times, _, types = sums[:3]
        one = dict(zip(FREQUENCIES, of_counts(types)), vocabulary=int(np.count_nonzero(types)), types=int(types.sum()), tokens=int(times.sum()))
        return pa.Table.from_pylist([one], schema=arrow_schema(TOTALS))

    def total(df: DataFrame) -> dict[str, int]:
        return {name: n or 0 for name, n in df.agg(*[F.sum(c).alias(c) for c in df.columns]).first().asDict().items()}

    of_pairs = total(merged.select(*FREQUENCIES))
    words = total(merged.where("target is not null").select("target", "words", "data").groupBy("target").applyInArrow(merge_words, TOTALS))
    of_words = [words[c] for c in FREQUENCIES]
    cut = discounts(*of_words)
    taken = cut[1] * of_words[0] + cut[2] * of_words[1] + cut[3] * (words["vocabulary"] - of_words[0] - of_words[1])
    return BigramModel(
        folder, buckets, words["tokens"], words["vocabulary"], words["types"],
        discounts(*of_pairs.values()), cut, taken / words["types"] if words["types"] else 1.0,
    )


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


@cache
def arrays(folder: str, name: str, kinds: tuple[str, ...]) -> list[np.ndarray]:
    """The arrays of a file, mapped once for each worker process; empty ones if there is no such file."""
    data, out = mapped(folder, name), []
    if data is None:
        return [np.zeros(0, kind) for kind in kinds]
    lengths, at = np.frombuffer(data, "<u8", len(kinds)), 8 * len(kinds)
    for kind, n in zip(kinds, lengths.tolist()):
        out.append(np.frombuffer(data, kind, n, at))
        at += out[-1].nbytes
    return out


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted key its place in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def by_bucket(key: np.ndarray, buckets: int, bits: int = BITS) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets that ``key`` needs, each with the places of its keys in key order."""
    order = np.argsort(key)
    which = bucket_of(key[order], buckets, bits)
    edges = np.flatnonzero(np.diff(which, prepend=-1, append=-1))
    for i, j in zip(edges[:-1], edges[1:]):
        yield int(which[i]), order[i:j]


def word_sums(model: BigramModel, word: np.ndarray) -> np.ndarray:
    """A row for each of WORD_SUMS, with the sums of every word; zeros for unknown words."""
    out = np.zeros((len(WORD_SUMS), len(word)), np.int64)
    for b, at in by_bucket(word, model.buckets):
        keys, *sums = arrays(model.folder, f"words-{b}", WORDS)
        place, known = find(keys, word[at])
        at, place = at[known], place[known]
        for row, values in zip(out, sums):
            row[at] = values[place]
    return out


def probabilities(model: BigramModel, word: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each word after the one before it, and how often training had the word.

    ``before`` holds START where a text begins, and else the word in front.
    """
    sums = word_sums(model, word)
    times, _, types = sums[:3]
    context = np.roll(sums, 1, axis=1)
    context[:, before == START] = word_sums(model, np.array([START], np.uint64))
    _, followed, _, one, two, more = context
    p = np.full(len(word), model.word_rest / (model.vocabulary + 1))
    if model.pair_types:
        p += (types - model.word_discounts[np.minimum(types, 3)]) / model.pair_types
    count = np.zeros(len(word), np.int64)
    key = pair_key(before, word)
    for b, at in by_bucket(key, model.buckets, 64):
        keys, large_keys, large_counts, counts = arrays(model.folder, f"pairs-{b}", PAIRS)
        place, seen = find(keys, key[at])
        count[at[seen]] = counts[place[seen]]
        place, seen = find(large_keys, key[at])
        count[at[seen]] = large_counts[place[seen]]
    d = model.pair_discounts
    rest = d[1] * one + d[2] * two + d[3] * more
    return np.where(followed > 0, (count - d[np.minimum(count, 3)] + rest * p) / np.maximum(followed, 1), p), times


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Log10 probability of every text (``doc_id, text``), and that of a smoothed unigram model to compare with.

    ``n_tokens`` counts the words and one end, so an empty or null text has one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, begins in text_slices(batches, "text", SLICE):
            word, before, first = tokens(data, begins)
            p, times = probabilities(model, word, before)
            base = np.log10((times + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            out = [np.diff(first, append=len(word)), *(np.add.reduceat(x, first) for x in ((times > 0).astype(np.int64), base, np.log10(p)))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(x) for x in out)], [x.split()[0] for x in SCORES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SCORES)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their number, is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable the language model finds every document; perplexity is 10 ** (-score / n_tokens)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
