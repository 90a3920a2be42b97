import random
import re
from itertools import permutations

from ledgerlens.llm import filter_audit

DOCS = "doc_id long, source string, text string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int, text string"


def plain_failures(docs, words_of):
    """The failing filters of each document, from their definitions."""
    out = []
    for doc_id, source, text in docs:
        text, words = text or "", words_of(text)
        fails = set()
        if len(words) < 200:
            fails.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if doc_id is not None and any(other is not None and other < doc_id and (t or "") == text for other, _, t in docs):
            fails.add("E")
        out.append((doc_id, source or "", fails))
    return out


def plain_interactions(failures, labels):
    quality, toxic = ({x for x, *flags in labels if flags[i] == 1} for i in (0, 1))
    out = {}
    for part in {p for _, p, _ in failures}:
        rows = [(i, f) for i, p, f in failures if p == part]
        average = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                average[letter] += len(gone)
                failing = sum(letter in f for _, f in rows)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in rows), sum(i in quality for i in gone), sum(i in toxic for i in gone)]
        for part_, order, step in list(out):
            if part_ == part:
                out[part, order, step].append(average[order[step - 1]])
    return out


def made_texts(rng):
    """Invented texts that fail different filters, with copies."""
    texts = []
    for _ in range(60):
        words = [rng.choice(["tree", "House", "river", "CAPS", "x"]) + str(rng.randrange(rng.choice([20, 3000]))) for _ in range(rng.choice([0, 3, 150, 250, 300]))]
        texts.append(" ".join(words) + rng.choice(["", "", " #", " |\n", " É\x1c"]))
    return texts + rng.choices(texts, k=60)


def test_interactions_equal_those_of_filtering_in_every_order(spark, odd_texts, words_of):
    rng = random.Random(5)
    texts = odd_texts + made_texts(rng)
    docs = [(i * 3 % 1009, rng.choice(["web", "web", "news", None, ""]), t) for i, t in enumerate(texts)] + [(None, "web", texts[3]), (None, "web", "only here")]
    docs.append(docs[5])  # a row delivered twice
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 900, 2)]
    # Columns that the operator uses itself must not disturb it.
    frame = spark.createDataFrame([(*d, "other", 9) for d in docs], DOCS)
    expected = plain_interactions(plain_failures(docs, words_of), labels)
    label_frame = spark.createDataFrame([(*x, "t") for x in labels], LABELS)
    for blocks in (filter_audit.BLOCKS, 1):  # one block: the filter clears nothing, the result is the same
        rows = filter_audit.interactions(frame, label_frame, blocks).collect()
        assert len(rows) == len(expected)
        assert {tuple(r[:3]): list(r[3:]) for r in rows} == expected


def test_unique_texts_are_not_compared_in_full(spark):
    docs = spark.range(2000).selectExpr("id doc_id", "concat('text ', id % 1990) text")
    hashes = docs.selectExpr("xxhash64(text) text_hash")
    crowded = filter_audit.crowded_counters(hashes, filter_audit.BLOCKS)
    assert crowded.count() <= 12  # ten repeated texts, and hardly any other
    found = {(r.first[0], len(r.first)) for r in filter_audit.smallest_ids(docs, hashes).collect()}
    assert found == {(i, 1) for i in range(10)}


def test_empty_tables_give_no_rows(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.interactions(docs, labels).count() == 0
    one = filter_audit.interactions(spark.createDataFrame([(1, "a", "b", "", 0)], DOCS), labels)
    assert one.count() == 600 and one.where("kept + removed > 1").count() == 0
