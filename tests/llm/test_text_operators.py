"""Encoding, fingerprints, toxicity and language model, on rows made up here."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import bpe, katz, quartiles, toxicity

ODD_TEXTS = ["", " \n\t", "Hello  World's 123", "ΣΑΣ İx é é", "a<|endoftext|>b <|startoftext|>", "\x1c\x85 日本 \x00", "x" * 30_000, "ab " * 9_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, NULLs and a column whose name clashes with one that is made."""
    rows = [(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], None), (None, "Hello", "s"), (99, None, "t")]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_are_those_of_the_tokenizers_library(spark, odd, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("abé'strevml <|>endof12\n#日", k=rng.randint(0, 40))) for _ in range(2_000)]
    encoder, library = bpe.Encoder(open(vocabulary, encoding="utf-8").read()), Tokenizer.from_file(vocabulary)
    mine = [[i for s in cut for i in encoder.known[s]] for cut in encoder.stretches(texts)]
    assert mine == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]

    encoded = bpe.decode(bpe.encode(odd, vocabulary), vocabulary).collect()
    assert len(encoded) == odd.count()
    digests = {(r.doc_id, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trip(odd, vocabulary).collect()}
    for row in encoded:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == want and row.decoded == library.decode(want, skip_special_tokens=False)
        sha = [hashlib.sha256(s.encode()).hexdigest() for s in (" ".join(map(str, want)), row.decoded)]
        assert (row.doc_id, *sha) in digests


def test_encoding_an_empty_table(spark, odd, vocabulary):
    assert bpe.encode(odd.limit(0), vocabulary).count() == 0


def test_fingerprints_tell_edited_texts_from_others(spark, odd):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(20)]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in quartiles.edit_test(docs).collect()}
    for i, text in enumerate(texts):
        row, new = rows[i * 3], quartiles.edited(text, texts[(i + 1) % 20])
        assert row.edited_sha256 == hashlib.sha256(new.encode()).hexdigest() and row.n_chars == len(text)
        assert row.fingerprint == quartiles.digest(text) and row.near_edited > row.near_next
    assert quartiles.edit_test(odd).count() == odd.count()
    assert quartiles.edit_test(odd.limit(0)).count() == 0
    assert quartiles.likeness(quartiles.digest(texts[0]), quartiles.digest(texts[0])) == 1


def test_toxic_texts_are_found_on_held_out_rows(spark):
    """Made-up prose in which toxic texts hold some of a few insulting words."""
    rng = random.Random(9)
    words, bad = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(3_000)], ["vile", "rotten", "wretch", "filth"]
    rows, labels = [], []
    for i in range(900):
        toxic = i % 6 == 0
        text = rng.choices(words, k=80) + rng.choices(bad, k=4) * toxic
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(None, None), (5000, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, marks, F.expr("doc_id % 3 <> 1"))
    score = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [i for i in range(900) if i % 3 == 1]
    assert np.mean([(score[i] >= 0.7) == (i % 6 == 0) for i in held]) > 0.97
    assert 0 <= score[5000] < 0.7 and score[5000] == score[None]
    nothing = toxicity.train(docs, marks.limit(0))
    assert max(r.score for r in toxicity.score(docs, nothing).collect()) < 1e-6


def _katz(texts: list[list[str]], order: int):
    """A plain model: the probability of a word after a history, from counts in dictionaries."""
    lines = [["<s>"] * (order - 1) + t + ["</s>"] for t in texts]
    count = [Counter(tuple(x[i - k: i + 1]) for x in lines for i in range(order - 1, len(x))) for k in range(order)]
    kept = []
    for table in count:
        left = katz.discounts(Counter(table.values()))
        kept.append({g: left[c] if c <= katz.RARE else c for g, c in table.items()})
    sizes = Counter(count[0].values())
    total = sum(count[0].values())
    whole = max(total, sum(kept[0].values()) + 0.5)
    unknown = (whole - sum(kept[0].values())) / whole
    missing = max(1.0, sizes[1] ** 2 / (2 * max(1, sizes[2])))

    def chance(history: tuple, word: str) -> float:
        if not history:
            return kept[0][word,] / whole if (word,) in kept[0] else unknown / missing
        k = len(history)
        after = [g[-1] for g in count[k] if g[:-1] == history]
        if not after:
            return chance(history[1:], word)
        seen = sum(count[k][*history, w] for w in after) + 0.5
        if word in after:
            return kept[k][*history, word] / seen
        free = 1 - sum(kept[k][*history, w] for w in after) / seen
        return free / (1 - sum(chance(history[1:], w) for w in after)) * chance(history[1:], word)

    return chance, [g[0] for g in count[0]], missing, count[0]


@pytest.mark.parametrize("order", [2, 3])
def test_katz_scores_are_those_of_a_plain_model(spark, monkeypatch, order):
    rng = random.Random(order)
    rows = [(i, " ".join(rng.choice("aaaaabbbccdefghij") + rng.choice("xxxy") for _ in range(rng.randrange(30)))) for i in range(120)]
    rows += [(200, None), (201, " "), (7, rows[7][1]), (None, "AX bx unheard ax"), (203, "ax " * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit(1))
    said = [(i, (t or "").lower().split()) for i, t in rows]
    chance, vocabulary, missing, alone = _katz([t for i, t in said if i is not None and i % 5], order)
    for history in (("ax",), ("<s>",), ("bx",), ("ax", "bx"), ("never",))[: 3 + 2 * (order > 2)]:
        assert sum(chance(history, w) for w in vocabulary) + missing * chance(history, "unheard") == pytest.approx(1)
    monkeypatch.setattr(katz, "BUCKET", 500)
    monkeypatch.setattr(katz, "FREQUENT", 0.02)
    got = katz.score(docs, F.col("doc_id") % 5 != 0, order).collect()
    tokens = sum(alone.values())
    wanted = []
    for i, words in said:
        line = ["<s>"] * (order - 1) + words + ["</s>"]
        score = sum(np.log10(chance(tuple(line[j - order + 1: j]), line[j])) for j in range(order - 1, len(line)))
        base = sum(np.log10((alone[w,] + 1) / (tokens + len(alone) + 1)) for w in line[order - 1:])
        wanted.append((i or -1, len(words) + 1, sum((w,) in alone for w in line[order - 1:]), base, score))
    found = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in got)
    assert np.allclose(np.array(found), np.array(sorted(wanted)), rtol=1e-9)
    assert {r.train_tokens for r in got} == {tokens}


def test_katz_without_texts_or_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in katz.score(docs, F.lit(False)).collect()}
    assert rows[1].n_known == 0 and rows[1].score == rows[2].score == 0
    assert katz.score(docs.limit(0), F.lit(True)).count() == 0


def test_katz_stores_little_for_each_word(spark, tmp_path, monkeypatch):
    """Random made-up words, the same in every run."""
    draw = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(draw.paretovariate(0.4)) % 5000}" for _ in range(120))) for i in range(2000)], "doc_id long, text string")
    monkeypatch.setattr(katz, "BUCKET", 20_000)
    monkeypatch.setattr(katz, "stored", lambda spark, df, label: (df.write.parquet(f"{tmp_path}/{label}"), spark.read.parquet(f"{tmp_path}/{label}"))[1])
    katz.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    n_grams, sums = (sum(f.stat().st_size for f in (tmp_path / label).glob("*.parquet")) / (2000 * 121) for label in ("n-grams", "sums"))
    assert n_grams < 2.65 and sums < 1.8


def test_toxicity_scores_are_those_of_the_trained_function(spark):
    rng = random.Random(8)
    stems = ["".join(rng.choices("abcdefgh", k=7)) for _ in range(30)]
    words = [s + e for s in stems for e in ("", "en", "er", "ung")]  # words that share beginnings
    rows = [(i, " ".join(rng.choices(words[:24] if i % 5 == 0 else words[20:], k=rng.randint(0, 80)))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    weight = dict(zip(model.features.tolist(), model.weights.tolist()))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    for i, text in [*rows, (900, ""), (901, "")]:
        total = model.bias + sum(weight.get(f, 0.0) for f in toxicity.text_features(text).tolist())
        assert abs(got[i] - 1 / (1 + np.exp(-total))) < 1e-9
    kept = {r.doc_id for r in toxicity.without_toxic(docs, model, 0.7).collect()}
    assert kept == {i for i, s in got.items() if s < 0.7} and 900 in kept and len(kept) < len(got)
