"""Toxic passages: maximum-scoring segments over token log-odds.

1. Spark counts, in toxic and in other labelled documents, every word and the
   beginnings of words (which catch inflections and compounds).
2. Each such term gets its log-odds between the two classes under an
   informative Dirichlet prior, the prior being the term's share of all text.
   Only terms whose log-odds stay above ``LEAST_ODDS`` after several standard
   errors are taken off enter the lexicon.
3. A document's tokens are scanned once. Lexicon words add their log-odds, all
   others cost ``GAP``; every maximal segment with a positive total is a
   suspected toxic passage.
4. Under random text such totals follow an extreme-value law. Its slope comes
   from the lexicon words' rate in non-toxic documents, which turns segment
   totals into a chance of seeing them in a clean text of that length, and a
   logistic fit on labelled documents turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7, 8)
GAP = 0.05
PRIOR = 500.0
ERRORS = 3.0
LEAST_ODDS = 0.7
TRAINING_ROWS = 20_000
CACHED_WORDS = 200_000


def terms(text: Column) -> Column:
    """Every word in lower case, and the beginnings of longer words marked by ``-``, once for each text.

    Counting texts keeps one that repeats itself from marking its own words.
    """
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)"), 1)
    stems = [F.transform(F.filter(found, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("-"))) for n in STEMS]
    return F.array_distinct(F.concat(found, *stems))


def log_odds(labelled: DataFrame) -> list[tuple[str, float]]:
    """The terms that mark toxic text, with their log-odds.

    ``labelled`` has ``text`` and ``toxic``. The number of labelled rows bounds theirs.
    """
    counts = (
        labelled.select("toxic", F.explode(terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") != 1).alias("b"))
    )
    n = labelled.select("toxic", F.size(terms(F.col("text"))).alias("n")).agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.sum(F.when(F.col("toxic") != 1, F.col("n")))
    ).first()
    if not n[0] or not n[1]:
        return []
    prior = F.lit(PRIOR) * (F.col("a") + F.col("b")) / (n[0] + n[1]) + 0.5
    a, b = F.col("a") + prior, F.col("b") + prior
    odds = F.log(a / (n[0] + PRIOR - a)) - F.log(b / (n[1] + PRIOR - b))
    weight = odds - ERRORS * F.sqrt(1 / a + 1 / b) - LEAST_ODDS
    marked = counts.where("a >= 5").select("term", odds.alias("odds"), weight.alias("weight")).where("weight > 0")
    return [(r.term, r.odds) for r in marked.orderBy(F.desc("weight"), "term").collect()]


def segments(at: list[int], gain: list[float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first word, last word, total), in one pass.

    ``at`` and ``gain`` give the positions and scores of the lexicon words; each
    word between them costs ``gap``. Segments are kept on a stack with the
    running totals at their two ends; a new one merges with an earlier one when
    that makes both larger. Each remembers the last one before it that starts at a
    lower total, so the search for it skips all between, and the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for i, g in zip(at, gain):
        left = total - gap * (i - before - 1)
        total, before = left + g, i
        first, right, k = i, total, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= right:
                break
            first, left, lower = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = lower
        found.append((first, i, left, right, k))
    return [(a, b, right - left) for a, b, left, right, _ in found]


@dataclass
class ToxicityModel:
    """A lexicon of bounded size, the extreme-value slope and the logistic calibration."""

    lexicon: dict[str, float]
    slope: float = 1.0
    bias: float = -3.0
    gain: float = 0.0

    def word_scores(self) -> dict[str, float]:
        lexicon = self.lexicon

        class Scores(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= CACHED_WORDS:
                    self.clear()
                known = [lexicon[t] for t in (word, *(word[:n] + "-" for n in STEMS if len(word) > n)) if t in lexicon]
                self[word] = score = max(known, default=0.0)
                return score

        return Scores()

    def passages(self, text: str | None, scores: dict[str, float]) -> tuple[list[tuple[int, int, float]], int]:
        """Toxic passages of a whole text in word positions, and its number of words."""
        found = WORD.findall((text or "").lower())
        values = [scores[w] for w in found]
        at = [i for i, v in enumerate(values) if v]
        return segments(at, [values[i] for i in at]), len(found)

    def evidence(self, passages: list[tuple[int, int, float]], n_words: int) -> float:
        """Nats by which the passages exceed what chance gives in a text of this length.

        The chance of a segment of total S in n words is about n exp(-slope S);
        independent passages add up.
        """
        beyond = sum(max(0.0, self.slope * s - math.log(n_words + 1)) for _, _, s in passages)
        best = max((self.slope * s for _, _, s in passages), default=0.0) - math.log(n_words + 1)
        return beyond if beyond > 0 else best

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.gain * evidence))))


def slope(gains: list[tuple[float, float]], gap: float = GAP) -> float:
    """The positive root of sum p exp(slope x score) = 1 over a clean word's scores; ``gains`` holds (score, share)."""
    rest = 1 - sum(p for _, p in gains)
    low, high = 0.0, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        value = rest * math.exp(-mid * gap) + sum(p * math.exp(min(700.0, mid * s)) for s, p in gains)
        low, high = (mid, high) if value < 1 else (low, mid)
    return max(low, 0.05)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and gain by Newton's method with a slight ridge."""
    z, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + 1e-3 * np.eye(2), z.T @ (y - p) - 1e-3 * w)
        w = w + np.clip(step, -3, 3)
    return float(w[0]), float(max(w[1], 0.0))


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labelled`` (``text``, ``toxic``), of which about ``training_rows`` rows are used.

    The rows are chosen by a hash of their text. Without both classes the model
    calls everything harmless.
    """
    labelled = labelled.where("toxic is not null").select("text", "toxic")
    n = labelled.count()
    if n > training_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * training_rows / n))
    labelled = stored(labelled, "toxicity-training")
    model = ToxicityModel(dict(log_odds(labelled)))
    if not model.lexicon:
        return model

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.word_scores()
        for batch in batches:
            rows = batch.to_pydict()
            for text, toxic in zip(rows["text"], rows["toxic"]):
                found = [scores[w] for w in WORD.findall((text or "").lower())]
                hits = [v for v in found if v]
                yield pa.RecordBatch.from_pydict({"toxic": [toxic] * (len(hits) + 1), "gain": [round(v, 1) for v in hits] + [0.0], "n": [1] * len(hits) + [len(found) - len(hits)]})

    clean = labelled.where("toxic = 0").withColumn("toxic", F.col("toxic").cast("long"))
    shares = clean.mapInArrow(gains, "toxic long, gain double, n long").groupBy("gain").agg(F.sum("n").alias("n")).collect()
    total = sum(r.n for r in shares) or 1
    model.slope = slope([(r.gain, r.n / total) for r in shares if r.gain])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.word_scores()
        for batch in batches:
            rows = batch.to_pydict()
            found = [model.evidence(*model.passages(t, scores)) for t in rows["text"]]
            yield pa.RecordBatch.from_pydict({"toxic": [float(t) for t in rows["toxic"]], "x": found})

    points = np.array([tuple(r) for r in labelled.mapInArrow(weigh, "toxic double, x double").collect()])
    model.bias, model.gain = logistic(points[:, 1], points[:, 0])
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: probability of being toxic, number of toxic passages and the strongest one in word positions.

    ``docs`` has ``doc_id`` and ``text``; null and empty texts get the score of a text without any evidence.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.word_scores()
        for batch in batches:
            out = []
            for text in batch["text"]:
                found, n = model.passages(text.as_py(), scores)
                sure = [x for x in found if model.slope * x[2] > math.log(n + 1)]
                best = max(sure, key=lambda x: x[2], default=(None, None, 0.0))
                out.append((model.probability(model.evidence(found, n)), len(sure), best[0], best[1]))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.float64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "score", "n_passages", "first_word", "last_word"],
            )

    schema = "doc_id long, score double, n_passages long, first_word long, last_word long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by their number, is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = fit(docs.where(~held_out(F.col("doc_id"))).join(labels, "doc_id"))
    scored = score(docs, model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "n_passages",
        "first_word",
        "last_word",
    )
