import math
import os
import random
import zlib

from tokenizers import Tokenizer

from ledgerlens.llm import packing

SCHEMA = "doc_id long, text string, length string"


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_tokenizer(odd_texts):
    ids, whole = packing.WordIds(vocabulary()), Tokenizer.from_file(vocabulary())
    odd = ["It's ÉTÉ, İstanbul ΣΑΣ éa 12.5% a b \x1c.,", "x<|endoftext|>y <|ENDOFTEXT|>", "don't.. a.b., Straße ŉ ǅ 你好 𝔸", ". , .,"]
    for text in [t or "" for t in odd_texts] + odd:
        assert ids.of(text.encode()) == packing.packed(whole.encode(text, add_special_tokens=False).ids), text


def test_every_token_is_packed_once(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 40)
    rng = random.Random(4)
    texts = odd_texts + [" ".join(rng.choices(["the", "cat", "sat,"], k=rng.randrange(1, 150))) for _ in range(200)]
    rows = packing.packed_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), vocabulary(), size=64).collect()
    whole = Tokenizer.from_file(vocabulary())
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in found] == [(k, 64 * k, min(64, len(ids) - 64 * k)) for k in range(math.ceil(len(ids) / 64))]
        assert all(r.ids_crc32 == zlib.crc32(packing.packed(ids[r.start : r.start + r.length])) for r in found)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 64 + 1


def test_evolution_beats_or_equals_best_fit():
    rng = random.Random(9)
    for _ in range(5):
        length = [rng.randrange(200, 700) for _ in range(120)]
        greedy = packing.best_fit([], list(range(120)), length, 1000)
        best = packing.evolved([], length, 1000, rng, 60)
        assert sorted(i for b in best for i in b) == list(range(120))
        assert all(sum(length[i] for i in b) <= 1000 for b in best) and len(best) <= len(greedy)


def test_no_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "same", "x"), (1, "same", "x")], SCHEMA)
    assert sorted(r.offset for r in packing.packed_documents(docs, vocabulary()).collect()) == [0, 2]
    assert packing.packed_documents(docs.limit(0), vocabulary()).count() == 0
