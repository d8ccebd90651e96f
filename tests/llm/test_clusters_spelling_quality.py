"""Centroid clusters, spelling variants and quality scores against plain versions, on rows made up here."""

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from starmart.llm import centroids, quality, spelling


def plain_clusters(rows, length, count, rounds, seed, scale):
    """Clusters by comparing every vector with every centroid, in Python's whole numbers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted((sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    means = [v for _, v in start[:count]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), n) for n, m in enumerate(means))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in kept:
            groups[closest(v)[1]].append(v)
        means = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else m for n, m in enumerate(means)]
    found = [(i, *closest(v)) for i, v in kept]
    own = Counter()
    for _, d, n in found:
        own[n] += d
    return [(i, n, d, own[n], sum(own.values()), sha256(",".join(map(str, means[n])).encode()).hexdigest()) for i, d, n in found]


def test_clusters_are_those_of_comparing_with_every_centroid(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.1]) + rng.random() * (i % 3) for _ in range(4)]) for i in range(150)]
    rows += [(7, rows[7][1]), (200, rows[8][1]), (None, [0.1] * 4), (201, None), (202, [1.0] * 3), (203, [None, 1.0, 1.0, 1.0]),
             (204, [math.nan] * 4), (205, [math.inf] * 4), (206, [0.0] * 4), (207, [])]
    # columns that clash with those made on the way
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    for count in (1, 12, 500):
        got = centroids.clusters(df, length=4, count=count, rounds=3).collect()
        want = plain_clusters(rows, 4, count, 3, 2, 256)
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert centroids.clusters(df.limit(0), length=4).count() == 0


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, times):
    """Forms and roots by comparing all pairs of words."""
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {w: min(o, key=lambda v: (-counts[v], v)) for w, o in others.items() if o}
    form = {w: f for w, f in form.items() if counts[f] >= times * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(others[w]), counts[form[w]] if w in form else None))
    return rows


def test_spelling_variants_are_those_of_comparing_all_pairs(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abÉé", k=rng.randint(3, 6))) for _ in range(250)}
    long = "".join(rng.choices("abcdef", k=3_000))  # one run of letters, as in encoded data
    words |= {long, long[:1_500] + long[1_501:], long[:-1] + "g", "g" + long, "aaa", "aaaa", "aaaaa", "x" * 39, "x" * 40, "x" * 41}
    often = {w: rng.choice([1, 2, 2, 9, 50, 300]) for w in sorted(words)}
    said = [w for w, n in often.items() for _ in range(n)]
    rng.shuffle(said)
    texts = [" 1,".join(w.upper() if w.isascii() and i % 2 else w for i, w in enumerate(said[k::40])) for k in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "ab a 12"])], "word long, text string")
    got = spelling.variants(docs, length=3, count=2, times=5).collect()
    want = plain_variants({w: n for w, n in often.items() if n >= 2}, 5)
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(r.root not in (r.word, r.form) for r in got) > 0
    assert spelling.variants(docs.limit(0)).count() == 0


def test_a_run_of_many_letters_costs_short_rows():
    keys = list(spelling.rotations("abcdefg" * 30_000))
    assert len(keys) == len(set(keys)) == 420_001 and max(len(k) for k, _ in keys) < 80


def test_quality_is_learned_and_holds_for_new_texts(spark):
    rng = random.Random(5)
    good = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]

    def text(quality):
        said = rng.choices(good, k=rng.randint(20, 120))
        if not quality:  # marks after every word, or words said over and over
            said = [w + "#$" for w in said] if rng.random() < 0.5 else [w for w in said[:5] for _ in range(20)]
        return " ".join(said)

    rows = [(i, text(i % 4 != 0), int(i % 4 != 0)) for i in range(600)]
    odd = [(None, "", None), (900, None, 1), (901, "", 0), (902, "la " * 400_000, 0), (3, rows[3][1], 1)]
    made = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int")
    docs, labels = made.select("doc_id", "text", "quality"), made.select("doc_id", "quality", "text")
    model = quality.train(docs, labels, learn=made.doc_id % 3 != 1)
    got = quality.score(docs, model).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    held_out = [(score[i], y) for i, _, y in rows if i % 3 == 1]
    assert np.mean([(s >= 0.5) == y for s, y in held_out]) > 0.97

    # the mapped parts give what averaging the vectors gives
    for i, t, _ in rows[:20]:
        hashes, shares = quality.text_features(t)
        assert abs(quality.chances(shares @ model.vectors[hashes] @ model.labels + model.bias)[1] - score[i]) < 1e-4
    assert quality.score(docs.limit(0), model).count() == 0
    nothing = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs, nothing).collect()} == {0.5}
