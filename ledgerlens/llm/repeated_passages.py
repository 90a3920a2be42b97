"""Remove passages of 200 bytes or more that occur more than once in a corpus.

A suffix array of every byte of a large corpus would be far larger than the
corpus. Only suffixes at anchors are sorted here, and the result is still exact:

1. Each 200-byte string has one anchor, the 100-byte string inside it with the
   smallest hash. Equal strings have equal anchors at the same place.
2. Anchors that occur once cannot lie in a repeated string. A range-partitioned
   sort finds the others; an anchor shared by many documents spreads over tasks.
3. For the rest, Spark gathers what stands before and after each anchor, equal
   surroundings once. A deep-shallow sort orders these strings: a multikey sort
   by their first bytes, then a blind trie for each group that still ties.
   Common prefixes of neighbours then tell which strings around two anchors are
   equal, for every position of the string over its anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.hashing import running, windows
from ledgerlens.llm.storage import stored

LENGTH = 200
ANCHOR = 100
SHIFTS = LENGTH - ANCHOR + 1
SHALLOW = 16
BLOCK = 1 << 20
CHUNK = 100_000


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive strings with one anchor: the first string's place, their number, the anchor's place and hash."""
    found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]]
    low = np.uint64((1 << 21) - 1)
    for at in range(0, len(text) - LENGTH + 1, BLOCK):
        hashes = windows(running(text[at : at + BLOCK + LENGTH - 1]), ANCHOR)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= SHIFTS:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(least) - (SHIFTS - size)], least[SHIFTS - size :])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        found.append([first + at, np.diff(first, append=len(place)), place[first] + at, hashes[place[first]]])
    return tuple(np.concatenate(x) for x in zip(*found))


def shared_anchors(texts: DataFrame) -> DataFrame:
    """``doc_id, anchors``: for each document its anchors that occur again, and perhaps a few that do not."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                hashes.append(anchors(np.frombuffer(text.as_py(), np.uint8))[3])
                ids.append(np.full(len(hashes[-1]), doc_id, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(hashes).astype(np.int64))], ["doc_id", "anchor"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows whose neighbour has the same anchor; the ends of a batch may have theirs elsewhere."""
        for batch in batches:
            if len(batch):
                anchor = batch["anchor"].to_numpy()
                same = np.concatenate([[True], anchor[1:] == anchor[:-1], [True]])
                yield batch.filter(pa.array(same[1:] | same[:-1]))

    schema = "doc_id long, anchor long"
    found = stored(texts.mapInArrow(find, schema), "passage-anchors")
    ranked = found.repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor")
    return ranked.mapInArrow(again, schema).groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def blind_trie(strings: list[bytes], depth: int) -> list[int]:
    """The order of ``strings``, which agree in their first ``depth`` bytes.

    Inner nodes hold only the place of the first difference below them. A string
    walks down by those bytes alone, is compared once with a leaf it meets, and
    branches off where they differ. Equal strings share a leaf.
    """
    root: list = [None, [0]]  # [place, {byte: node}] or [None, members]
    for i in range(1, len(strings)):
        text, node = strings[i], root
        while node[0] is not None:
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        if other == text:
            node[1].append(i)
            continue
        at, end = depth, min(len(text), len(other))
        while text[at : at + 16] == other[at : at + 16]:
            at += 16
        while at < end and text[at] == other[at]:
            at += 1
        node = root
        while node[0] is not None and node[0] < at:
            node = node[1][text[node[0]]]
        if node[0] == at:
            node[1][text[at]] = [None, [i]]
        else:
            node[:] = [at, {other[at]: [node[0], node[1]], text[at]: [None, [i]]}]
    out, stack = [], [root]
    while stack:
        place, below = stack.pop()
        if place is None:
            out += below
        else:
            stack += [below[b] for b in sorted(below, reverse=True)]
    return out


def deep_shallow_sort(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The order of the rows of ``text`` (equally long byte strings) within each ``key``."""
    words = text[:, :SHALLOW].copy().view(">u8").astype(np.uint64)
    order = np.lexsort((words[:, 1], words[:, 0], key))
    k, w = key[order], words[order]
    new = np.concatenate([[True], (k[1:] != k[:-1]) | (w[1:] != w[:-1]).any(axis=1), [True]])
    edges = np.flatnonzero(new)
    for i in np.flatnonzero(np.diff(edges) > 1).tolist():
        members = order[edges[i] : edges[i + 1]]
        order[edges[i] : edges[i + 1]] = members[blind_trie([x.tobytes() for x in text[members]], SHALLOW)]
    return order


def common_prefixes(key: np.ndarray, text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each row in ``order`` shares with the one before it; -1 where the key changes."""
    out = np.full(len(order), -1, np.int64)
    for i in range(1, len(order), CHUNK):
        here, before = order[i : i + CHUNK], order[i - 1 : i - 1 + len(order[i : i + CHUNK])]
        unequal = text[here] != text[before]
        shared = np.where(unequal.any(axis=1), unequal.argmax(axis=1), text.shape[1])
        out[i : i + CHUNK] = np.where(key[here] == key[before], shared, -1)
    return out


def padded(texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(t.ljust(SHIFTS + 3, b"\0") for t in texts), np.uint8).reshape(-1, SHIFTS + 3)


def repeated_shifts(key: np.ndarray, before: list[bytes], after: list[bytes], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each anchor and shift, whether the string that begins ``shift`` bytes before the anchor occurs at another row.

    ``before`` runs backwards from the anchor. Only shifts from ``first`` to ``last`` belong to a row.
    """
    sides = []
    for texts in (before, after):
        table = padded(texts)
        order = deep_shallow_sort(key, table)
        sides.append((order, common_prefixes(key, table, order)))
    out = np.zeros((len(key), SHIFTS), bool)
    for shift in range(SHIFTS):
        rows = np.flatnonzero((first <= shift) & (shift <= last))
        if len(rows) < 2:
            continue
        classes = np.zeros((2, len(key)), np.int64)
        for i, ((order, shared), depth) in enumerate(zip(sides, (shift, SHIFTS - 1 - shift))):
            classes[i, order] = np.cumsum(shared < depth)
        both = classes[0, rows] * (len(key) + 1) + classes[1, rows]
        ranked = np.argsort(both)
        same = np.diff(both[ranked]) == 0
        out[rows[ranked[np.concatenate([[False], same]) | np.concatenate([same, [False]])]], shift] = True
    return out


RUNS = "doc_id long, first long, n long, shift long, anchor long, same long"


def runs(candidates: DataFrame, surroundings: bool) -> DataFrame:
    """The runs of strings around shared anchors; with ``surroundings`` also the bytes before (backwards) and after."""
    schema = RUNS + (", before binary, after binary" if surroundings else "")
    names = [x.split()[0] for x in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, known in zip(batch["doc_id"].to_pylist(), batch["text"], batch["anchors"]):
                text = text.as_py()
                first, n, at, anchor = anchors(np.frombuffer(text, np.uint8))
                wanted = np.isin(anchor.astype(np.int64), known.values.to_numpy(zero_copy_only=False))
                first, n, at, anchor = first[wanted], n[wanted], at[wanted], anchor[wanted].astype(np.int64)
                sides = [(text[i:m][::-1], text[m + ANCHOR : i + k - 1 + LENGTH]) for i, k, m in zip(first.tolist(), n.tolist(), at.tolist())]
                same = [int.from_bytes(hashlib.blake2b(b"%d %d " % (len(b), a) + b + c, digest_size=8).digest(), "little", signed=True) for a, (b, c) in zip(anchor.tolist(), sides)]
                columns = [np.full(len(first), doc_id, np.int64), first, n, at - first, anchor, np.array(same, np.int64)]
                more = [pa.array(x, pa.binary()) for x in (zip(*sides) if sides else [[], []])] if surroundings else []
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *more], names)

    return candidates.mapInArrow(cut, schema)


def repeats(candidates: DataFrame) -> DataFrame:
    """``doc_id, runs``: the runs of strings that hold a repeated one, each with a flag for every string."""
    here = stored(runs(candidates, False), "passage-runs")
    around = runs(candidates, True).groupBy("same").agg(*[F.first(c).alias(c) for c in ("anchor", "n", "shift", "before", "after")], F.count("*").alias("copies"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in the order of their anchors; those of one anchor are held together."""
        kept: list[pa.RecordBatch] = []

        def flags(table: pa.Table) -> pa.RecordBatch:
            key, n, shift, copies = (table[c].to_numpy() for c in ("anchor", "n", "shift", "copies"))
            found = repeated_shifts(key, table["before"].to_pylist(), table["after"].to_pylist(), shift - n + 1, shift)
            found[copies > 1] = True
            some = found.any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array(table["same"].to_numpy()[some]), pa.array([np.packbits(x).tobytes() for x in found[some]], pa.binary())], ["same", "flags"])

        for batch in batches:
            kept.append(batch)
            if sum(map(len, kept)) >= CHUNK:
                table = pa.Table.from_batches(kept)
                key = table["anchor"].to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield flags(table.slice(0, cut))
                kept = table.slice(cut).to_batches()
        if kept:
            yield flags(pa.Table.from_batches(kept))

    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = around.repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInArrow(compare, "same long, flags binary")
    return here.join(found, "same").groupBy("doc_id").agg(F.collect_set(F.struct("first", "n", "shift", "flags")).alias("runs"))


def removed_spans(found: list[dict] | None) -> list[tuple[int, int]]:
    """Where repeated strings lie in a document: merged (start, end) in bytes."""
    starts = []
    for run in found or ():
        shifts = run["shift"] - np.arange(run["n"])
        flags = np.unpackbits(np.frombuffer(run["flags"], np.uint8))[shifts]
        starts.append(run["first"] + np.flatnonzero(flags))
    if not starts:
        return []
    at = np.sort(np.concatenate(starts))
    new = np.flatnonzero(np.diff(at, prepend=-LENGTH - 1) > LENGTH)
    return list(zip(at[new].tolist(), (np.append(at[new[1:] - 1], at[-1]) + LENGTH).tolist()))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept binary, n_bytes, n_spans`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` is the text's UTF-8 without the bytes of any 200-byte string that
    also begins elsewhere in the corpus or the same text; what remains is joined.
    It may cut a character in two. A null text is empty, and a row given twice is
    a copy of itself.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    marked = stored(texts.join(shared_anchors(texts), "doc_id", "left"), "passage-texts")
    candidates = marked.where("anchors is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_bytes, n_spans = [], [], []
            for text, found in zip(batch["text"], batch["runs"]):
                text, at, parts = text.as_py(), 0, []
                spans = removed_spans(found.as_py())
                for start, end in spans:
                    parts.append(text[at:start])
                    at = end
                kept.append(b"".join([*parts, text[at:]]))
                n_bytes.append(len(text))
                n_spans.append(len(spans))
            columns = [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(n_bytes, pa.int64()), pa.array(n_spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_spans long"
    whole = marked.where("anchors is null").select("doc_id", F.col("text").alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans"))
    changed = candidates.select("doc_id", "text").join(repeats(candidates), "doc_id", "left").select("doc_id", "text", "runs")
    return whole.unionByName(changed.mapInArrow(cut, schema))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur more than once."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def trimmed(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` brought up to date; all rows and columns stay.

    Where a cut splits a character, its rest becomes the replacement character.
    """
    # Ids can be missing or given twice, so rows are told apart by a number of their own, stored to stay the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "passage-rows")
    kept = without_repeats(rows.select(F.col("_row").alias("doc_id"), "text"))
    kept = kept.select(F.col("doc_id").alias("_row"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
    whole = kept.join(rows.drop("text"), "_row")
    if "n_chars" in docs.columns:
        whole = whole.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.select(docs.columns)
