"""Toxicity scores from confirmed toxic examples and unlabelled text.

A linear classifier over the distinct words of a text is trained by non-negative
positive-unlabelled learning: the risk on negatives is estimated from unlabelled texts, corrected by
the share of toxic texts (the class prior) among them, and never allowed below zero. Features are
hashed words and hashed word beginnings, so inflected and compound forms share weights.

Fitting uses a bounded sample (``positives`` and ``unlabelled`` rows, chosen by a hash of the id);
scoring reads every text whole. A NULL or empty text scores like a text without any known word.
Without confirmed toxic examples every text scores 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_arrow, texts

WORDS = re.compile(r"[^\W\d_]+")
#: Hashed features.
SPACE = 1 << 20
#: A word counts with its whole form and with beginnings of these lengths.
BEGINNINGS = (5, 7)
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED = 500_000


@dataclass(frozen=True)
class Model:
    """A weight for each hashed feature that has one, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(word: str) -> list[int]:
    """Hashed features of a lower-cased word."""
    whole = [crc32(word.encode()) % SPACE]
    return whole + [crc32(f"{word[:n]}-".encode()) % SPACE for n in BEGINNINGS if len(word) >= n]


def text_features(text: str) -> np.ndarray:
    """Distinct features of a text."""
    return np.unique(np.array([f for w in set(WORDS.findall(text.lower())) for f in features(w)], dtype=np.int32))


def examples(docs: DataFrame, toxic: DataFrame, positives: int, unlabelled: int) -> tuple[DataFrame, DataFrame]:
    """Features of at most so many confirmed toxic and unlabelled documents, by a hash of the id."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sample(df: DataFrame, n: int, seed: int) -> DataFrame:
        ids = df.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(n)
        picked = rows.join(F.broadcast(ids), "doc_id", "left_semi")  # at most n ids
        return map_arrow(picked, lambda b: [[text_features(t) for t in texts(b)]], "features array<int>")

    return sample(toxic, positives, 1), sample(rows.where("doc_id IS NOT NULL"), unlabelled, 2)


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, *, steps: int = 400,
        rate: float = 0.05, shrink: float = 0.02, least: int = 3) -> Model:
    """Minimise the non-negative positive-unlabelled risk of a linear model by gradient steps.

    Features are those in at least ``least`` toxic texts that are more frequent among toxic than
    among unlabelled texts; ``shrink`` is the weight of the absolute-value penalty.
    """
    if not positive or not unlabelled or not prior:
        return Model(np.zeros(0, np.int64), np.zeros(0), -50.0)

    def frequency(rows: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=SPACE)

    p, u = frequency(positive), frequency(unlabelled)
    chosen = np.flatnonzero((p >= min(least, max(1, len(positive) // 10))) & (p * len(unlabelled) > 2 * u * len(positive)))
    at = np.full(SPACE, -1, dtype=np.int64)
    at[chosen] = np.arange(len(chosen))

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [k[k >= 0] for r in rows for k in (at[r],)]
        return np.repeat(np.arange(len(rows)), [len(k) for k in kept]), np.concatenate([*kept, np.zeros(0, np.int64)])

    sets = [(*matrix(rows), len(rows)) for rows in (positive, unlabelled)]
    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior))) if prior < 1 else 0.0
    moment, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)

    def chance(rows, cols, n):
        return 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[cols], n) + bias, -50, 50)))

    def slope(rows, cols, per_text):
        return np.append(np.bincount(cols, per_text[rows], len(weights)), per_text.sum())

    for step in range(1, steps + 1):
        (pr, pc, pn), (ur, uc, un) = sets
        on_p, on_u = chance(pr, pc, pn), chance(ur, uc, un)
        # logistic loss: toxic texts as toxic, and what unlabelled texts cost as clean beyond the toxic among them
        clean = -np.log(1 - on_u + 1e-12).mean() + prior * np.log(1 - on_p + 1e-12).mean()
        as_clean = slope(ur, uc, on_u / un) - prior * slope(pr, pc, on_p / pn)
        gradient = prior * slope(pr, pc, (on_p - 1) / pn) + as_clean if clean >= 0 else -as_clean
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.999 * speed + 0.001 * gradient**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.maximum(weights - rate * shrink, 0)  # features only speak for toxicity
    kept = weights > 0
    return Model(chosen[kept], weights[kept], bias)


class _Known(dict):
    """The features of each word that have a weight, worked out when first asked for."""

    def __init__(self, weights: dict[int, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = tuple([f for f in features(word) if f in self.weights])
        return found


def _scorer(docs: DataFrame, model: Model):
    """A function from texts to scores, for use inside tasks.

    As in training, a feature counts once in a text, however many of its words share it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a weight for each hashed feature at most
    cache: dict[str, _Known] = {}

    def scores(said: list[str]) -> np.ndarray:
        if "known" not in cache:
            cache["known"] = _Known(dict(zip(shared.value.features.tolist(), shared.value.weights.tolist())))
        known, weights = cache["known"], cache["known"].weights
        found = [set().union(*[known[w] for w in set(WORDS.findall(t.lower()))]) for t in said]
        total = [shared.value.bias + sum([weights[f] for f in sorted(fs)]) for fs in found]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""
    scores = _scorer(docs, model)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_arrow(rows, lambda b: (b.column("doc_id"), scores(texts(b))), "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Model, threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose texts score below ``threshold``."""
    scores = _scorer(docs, model)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(scores(texts(batch)) < threshold, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def train(docs: DataFrame, labels: DataFrame, learn: Column | None = None, *, positives: int = 6_000,
          unlabelled: int = 12_000) -> Model:
    """Fit a model to ``docs`` and the ``toxic`` flags of ``labels``.

    ``learn`` is a condition on ``doc_id`` for the rows that may be learned from. The class prior is
    the share of toxic rows among the labelled ones.
    """
    learn = F.lit(True) if learn is None else learn
    marks = labels.where(learn & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    marks = marks.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    prior = marks.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    sets = examples(docs.where(learn), marks.where("toxic = 1"), positives, unlabelled)
    rows = [[np.asarray(x, dtype=np.int32) for x in s.toArrow().column(0).to_numpy()] for s in sets]
    return fit(*rows, prior)
