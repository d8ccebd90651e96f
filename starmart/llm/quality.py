"""Quality of texts, from subword embeddings learned with labelled documents.

Each word of a text, and each run of a few characters in it, has a vector, found by its hash. A text is
the average of all its vectors, and a softmax over a linear map of that average gives the chance of each
label. Vectors and map are learned together by stochastic gradient descent. Punctuation and case belong
to a word. Each word that repeats the one before it also counts as the word ``AGAIN``, so that text
made of repetitions looks alike whatever it repeats.

Fitting uses at most ``rows`` labelled documents, chosen by a hash of the id; scoring reads every text
whole. Labelled rows without an id, a document or a label are left out, and repeated ones count as often as
they occur. NULL and empty texts have no vectors, so their score is the one the map alone gives. Without
labelled documents every text scores 0.5.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_arrow, texts

#: Hashed vectors.
SPACE = 1 << 18
#: Lengths of the runs of characters that have vectors of their own, in words marked ``<`` and ``>``.
RUNS = (3,)
#: Stands for a word that repeats the one before it; no word holds a blank.
AGAIN = "= ="
#: Words that a Python worker remembers before it starts afresh, and the longest of them.
REMEMBERED, LONGEST = 300_000, 60


@dataclass(frozen=True)
class Model:
    """A vector for each hash, and a linear map from their average to the two labels."""

    vectors: np.ndarray
    labels: np.ndarray
    bias: np.ndarray


def features(word: str) -> list[int]:
    """Hashes of a word and of the runs of characters in it."""
    marked = f"<{word}>"
    runs = [marked[i: i + n] for n in RUNS for i in range(len(marked) - n + 1)]
    return [crc32(f"{word} ".encode()) % SPACE] + [crc32(r.encode()) % SPACE for r in runs]


def words(text: str) -> Counter[str]:
    """How often each word occurs, and how many repeat the one before them."""
    said = text.split()
    counts = Counter(said)
    if again := sum(map(eq, said, said[1:])):
        counts[AGAIN] = again
    return counts


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of a text and the share of each among all."""
    counts = words(text)
    hashes = [features(w) for w in counts]
    every = np.array([f for h in hashes for f in h], dtype=np.int64)
    often = np.repeat(np.fromiter(counts.values(), dtype=float, count=len(counts)), [len(h) for h in hashes])
    found, at = np.unique(every, return_inverse=True)
    total = np.bincount(at, often, len(found)) if len(found) else np.zeros(0)
    return found, total / max(total.sum(), 1)


def chances(scores: np.ndarray) -> np.ndarray:
    """Softmax."""
    e = np.exp(scores - scores.max())
    return e / e.sum()


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], *, size: int = 12, passes: int = 6, rate: float = 10.0,
        seed: int = 1) -> Model:
    """Learn vectors of ``size`` components from rows of hashes, shares and label (0 or 1)."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (SPACE, size)).astype(np.float32)
    labels, bias = np.zeros((size, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    for step in range(passes):
        for done, i in enumerate(random.permutation(len(rows))):
            hashes, shares, label = rows[i]
            now = rate * (1 - (step + done / len(rows)) / passes)
            mean = shares @ vectors[hashes]
            wrong = chances(mean @ labels + bias)
            wrong[label] -= 1
            back = labels @ wrong
            labels -= 0.1 * now * np.outer(mean, wrong)
            bias -= 0.01 * now * wrong
            vectors[hashes] -= now * np.outer(shares, back)
    return Model(vectors, labels, bias)


def train(docs: DataFrame, labels: DataFrame, mark: str = "quality", learn: Column | None = None, *, rows: int = 6_000) -> Model:
    """Fit a model to the texts of ``docs`` and the column ``mark`` (0 or 1) of ``labels``.

    ``learn`` is a condition on ``doc_id`` for the rows that may be learned from.
    """
    known = labels.where((F.lit(True) if learn is None else learn) & F.col("doc_id").isNotNull() & F.col(mark).isin(0, 1))
    known = known.select(F.col("doc_id").cast("long"), F.col(mark).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    picked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(known), "doc_id")  # at most so many rows

    def parts(batch):
        found = [text_features(t) for t in texts(batch)]
        return batch.column("doc_id"), batch.column("label"), [h for h, _ in found], [s for _, s in found]

    found = map_arrow(picked, parts, "doc_id long, label int, hashes array<int>, shares array<float>").orderBy("doc_id", "label").toArrow()
    return fit([(h, s, y) for h, s, y in zip(found["hashes"].to_numpy(), found["shares"].to_numpy(), found["label"].to_pylist())])


def _scorer(docs: DataFrame, model: Model) -> Callable[[list[str]], list[float]]:
    """A function from texts to the chance of label 1, for use inside tasks.

    With two labels the softmax depends on the difference of their scores alone, and the map is linear:
    so each vector is mapped to its part of that difference once, and parts are averaged instead of vectors.
    """
    parts = (model.vectors @ (model.labels[:, 1] - model.labels[:, 0])).astype(np.float64)
    bias = float(model.bias[1] - model.bias[0])
    shared = docs.sparkSession.sparkContext.broadcast(parts.tolist())  # SPACE numbers
    cache: dict[str, tuple[float, int]] = {}

    def part(word: str) -> tuple[float, int]:
        known = shared.value
        hashes = features(word)
        found = sum([known[h] for h in hashes]), len(hashes)
        if len(word) <= LONGEST:
            if len(cache) >= REMEMBERED:
                cache.clear()
            cache[word] = found
        return found

    def scores(said: list[str]) -> list[float]:
        out = []
        for text in said:
            total = number = 0.0
            for word, n in words(text).items():
                value, size = cache.get(word) or part(word)
                total += n * value
                number += n * size
            out.append(total / (number or 1) + bias)
        return (1 / (1 + np.exp(-np.clip(out, -50, 50)))).tolist()

    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) of every document."""
    scores = _scorer(docs, model)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_arrow(rows, lambda b: (b.column("doc_id"), scores(texts(b))), "doc_id long, score double")
