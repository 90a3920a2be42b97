import random
from itertools import combinations

from ledgerlens.llm import decontamination as leaks

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"


def test_copied_and_altered_passages_are_found(spark, odd_texts):
    rng = random.Random(1)
    word = lambda: f"v{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.randrange(15, 50))] for _ in range(30)]
    texts, expected = list(odd_texts), set()
    for i, item in enumerate(items):
        for replaced in (0, 1, 2):
            start = [word() for _ in range(rng.randrange(80))]
            inside = list(item)
            for k in rng.sample(range(len(item)), replaced):
                inside[k] = "other"
            expected.add((len(texts), i, len(start)))
            texts.append(" ".join(start + [w.upper() + "," for w in inside] + [word() for _ in range(40)]))
        texts.append(" ".join(item[:5] + [word() for _ in range(60)]))  # five words in common are chance
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "word", "x")], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, "too short"), (0, " ".join(items[0]))], ITEMS)
    found = leaks.overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d, i, _ in expected}
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.n_equal == len(items[r.item_id])} <= expected
    clean = leaks.uncontaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) + 1 - len(expected)


def test_some_seed_misses_any_two_replaced_words():
    for n in range(10, leaks.PASSAGE + 1):
        for replaced in combinations(range(n), 2):
            assert any(not set(replaced) & {at + k for k in mask} for mask in leaks.MASKS for at in range(n - max(mask)))


def test_regular_replacement_and_short_items(spark):
    item = [f"w{i}" for i in range(40)]
    fifth = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(item))
    docs = [(1, f"before {fifth} after", ""), (2, "So: the Short, item!", ""), (3, "the short other item", ""), (4, " ".join(item[-9:] + ["end"] * 20), ""), (5, "short", "")]
    items = [(1, " ".join(item)), (2, "the short item"), (3, "w1 w2 w3 other w5 w6 w7 w8 w9")]
    found = leaks.overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_equal) for r in found} == {(1, 1, 1, 32), (2, 2, 1, 3)}


def test_the_shuffled_join_finds_the_same(spark, data_root, monkeypatch):
    small = leaks.document_overlaps(spark, f"{data_root}/sf0.001").collect()
    monkeypatch.setattr(leaks, "BROADCAST_ROWS", 0)
    assert small and {tuple(r) for r in leaks.document_overlaps(spark, f"{data_root}/sf0.001").collect()} == {tuple(r) for r in small}


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a " * 30)], ITEMS)
    assert leaks.overlaps(docs, items).count() == 0
    assert leaks.overlaps(spark.createDataFrame([(1, "a " * 30, "")], DOCS), items.limit(0)).count() == 0
