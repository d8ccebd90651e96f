"""Log probabilities of texts under a Katz backoff model of word n-grams.

Rare n-grams are discounted by Good-Turing, and half an occurrence is set aside after every history.
What that frees goes to the words never seen after the history, in proportion to their probability
after the history without its first word, down to single words; backoff weights make every distribution
add up to one exactly. The unseen share of single words is spread over the estimated number of words
that the corpus doesn't hold.

Texts travel once. Their n-grams are dealt into buckets by their last words, so that all occurrences of
an n-gram, and of its own endings, meet: a rare word has one bucket, a frequent one a bucket for each word
before it, and its count is broadcast. At most ``1 / FREQUENT`` words can be frequent. Buckets are stored
as one row each. The probability of an n-gram is a quotient whose parts are known in different buckets,
so each bucket adds up logarithms per document, and only n-grams that training never saw look up the
backoff weight of their history in a table.

Defined results: a NULL, empty or blank text is its end mark alone. Without training texts every word
is unknown, and a text has the probability of that alone. Repeated rows are scored one by one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, record_batch, stored

#: Hashes that stand for the end of a text and for what comes before its first word.
END, START = 0, 1
#: Counts up to this one are discounted.
RARE = 5
#: Share of all words from which on a word is frequent.
FREQUENT = 1e-6
#: Words that are dealt out together, and words of a bucket on average.
TOGETHER, BUCKET = 1_000_000, 700_000
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Sums of logarithms of one bucket are kept as multiples of this, far below what tells scores apart, to take less disk.
FINE = 2.0 ** -32


class _Hashes(dict):
    """The hash of each word, worked out when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        h = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        self[word] = h = h if h not in (END, START) else 2
        return h


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, equal bytes of neighbouring numbers side by side."""
    flat = [(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes()) for a in arrays]
    return zstandard.compress(pickle.dumps(flat), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays of ``pack``."""
    return [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(np.dtype(t).itemsize, -1).T).view(t).reshape(-1)
            for t, b in pickle.loads(zstandard.decompress(data))]


def _mixed(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A hash of two hashes."""
    x = last.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + before.view(np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))).view(np.int64)


def _read(batches: Iterator[pa.RecordBatch], hashes: _Hashes) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Ids, learning marks and word hashes of documents, some million words at a time."""
    ids, learn, words, size = [], [], [], 0
    for batch in batches:
        for doc_id, mark, said in zip(batch.column("doc_id").to_pylist(), batch.column("learn").to_pylist(), batch.column("text")):
            text = said.as_py()  # one at a time, as texts can be long
            own = [hashes[w] for w in text.encode("utf-8", "surrogatepass").lower().split()] if text else []
            own.append(END)
            ids.append(doc_id)
            learn.append(mark)
            words.append(np.array(own, dtype=np.int64))
            size += len(own)
            if size > TOGETHER:
                yield ids, learn, words
                ids, learn, words, size = [], [], [], 0
    if ids:
        yield ids, learn, words


def _word_counts(rows: DataFrame) -> DataFrame:
    """``word`` and its number ``c`` in the training texts."""
    kind = arrow_schema("word long, n long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _read(batches, _Hashes()):
            yield record_batch(kind, np.unique(np.concatenate(words), return_counts=True))

    return rows.where("learn").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))


def discounts(seen: dict[int, int]) -> np.ndarray:
    """What is left of each count up to ``RARE``, where ``seen[c]`` n-grams have the count ``c``.

    Where there are too few for the Good-Turing estimate, half an occurrence is taken off.
    """
    out = np.arange(RARE + 1, dtype=np.float64)
    for c in range(1, RARE + 1):
        share = 0.0
        if seen.get(c) and seen.get(1):
            turing, common = (c + 1) * seen.get(c + 1, 0) / (c * seen[c]), (RARE + 1) * seen.get(RARE + 1, 0) / seen[1]
            share = (turing - common) / (1 - common) if common < 1 else 0.0
        out[c] = c * share if 0 < share < 1 else c - 0.5
    return out


@dataclass(frozen=True)
class Words:
    """Single words of the training texts: totals, what discounting leaves, and the frequent ones in order."""

    tokens: int
    distinct: int
    texts: int
    kept: np.ndarray
    whole: float
    unknown: float
    frequent: np.ndarray
    count: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """The count of each word that is frequent, else 0."""
        if not len(self.frequent):
            return np.zeros(len(words), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.count[at], 0)

    def probability(self, c: np.ndarray) -> np.ndarray:
        """The probability of words by their counts."""
        return np.where(c > 0, _kept(c, self.kept) / self.whole, self.unknown)


def _kept(c: np.ndarray, rare: np.ndarray) -> np.ndarray:
    return np.where(c > RARE, c, rare[np.minimum(c, RARE)])


def _single_words(rows: DataFrame) -> Words:
    table = stored(rows.sparkSession, _word_counts(rows), "word-counts")
    tokens, distinct, texts = table.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.coalesce(F.max(F.when(F.col("word") == END, F.col("c"))), F.lit(0))).first()
    seen = {r["c"]: r["count"] for r in table.where(F.col("c") <= RARE + 1).groupBy("c").count().collect()}
    rare = discounts(seen)
    kept = tokens - sum((c - rare[c]) * seen.get(c, 0) for c in range(1, RARE + 1))
    whole = max(float(tokens), kept + 0.5)  # something is always left for unknown words
    missing = max(1.0, seen.get(1, 0) ** 2 / (2 * max(1, seen.get(2, 0))))  # words that the corpus doesn't hold
    # at most 1 / FREQUENT rows
    often = table.where(F.col("c") >= F.lit(FREQUENT * tokens)).orderBy("word").toArrow()
    frequent, count = (often.column(c).to_numpy().astype(np.int64) for c in ("word", "c"))
    return Words(tokens, distinct, texts, rare, whole, (whole - kept) / whole / missing, frequent, count)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _spread(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    return np.repeat(values, np.diff(np.append(starts, size)))


def _learned(n: np.ndarray) -> np.ndarray:
    """How often n-grams occur in texts that are learned from, by their numbers as ``_deal`` has them."""
    return np.where(n & 1, 0, n >> 1).astype(np.int64)


def _deal(rows: DataFrame, order: int, buckets: int, words: Words) -> DataFrame:
    """The n-grams of some documents for one bucket in each row; documents are numbered within ``part``.

    Bucket -1 has the documents' ids. Numbers of n-grams are doubled, plus one in texts that aren't learned from.
    """
    share, kind = rows.sparkSession.sparkContext.broadcast(words), arrow_schema("bucket int, part long, data binary")
    hot = words.tokens / buckets / 8

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for ids, learn, texts in _read(batches, _Hashes()):
            part += 1
            sizes = np.array([len(t) for t in texts])
            pad = np.full(order - 1, START)
            line = np.concatenate([x for t in texts for x in (pad, t)])
            doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
            at = np.arange(len(doc)) + (doc.astype(np.int64) + 1) * (order - 1)
            known, code = np.unique(line, return_inverse=True)
            code = code.astype(np.int32)
            del line, texts
            often = share.value.find(known)
            # frequent words first: they travel as places in the table that all tasks have
            by = np.argsort(often == 0, kind="stable")
            to = np.empty(len(by), dtype=np.int32)
            to[by] = np.arange(len(by))
            known, often, code = known[by], often[by], to[code]
            place = np.searchsorted(share.value.frequent, known[often > 0])
            count = np.where(known == START, share.value.texts, often)
            grams = [code[at - k] for k in range(order)]
            last, before = known[grams[0]], known[grams[1]]
            key = np.where(count[grams[0]] == 0, last, np.where(count[grams[1]] > hot, _mixed(last, before), before))
            bucket = (_mixed(key, key).view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            by = np.lexsort((*grams[:1:-1], (grams[0].astype(np.int64) << 32) | grams[1], bucket))  # keeps documents in order
            grams, doc, bucket = [g[by] for g in grams], doc[by], bucket[by]
            first = _starts(bucket, doc, *grams)
            n = np.diff(np.append(first, len(doc))) * 2 + ~np.array(learn)[doc[first]]
            grams, doc, bucket = [g[first] for g in grams], doc[first], bucket[first]
            none = np.array([i is None for i in ids])
            out = [(-1, part, pack(np.array([i or 0 for i in ids]), none, np.array(learn)))]
            del at, code, by, first
            edges = np.append(_starts(bucket), len(bucket))
            for a, b in zip(edges[:-1], edges[1:]):
                used = np.zeros(len(known), dtype=bool)
                for g in grams:
                    used[g[a:b]] = True
                new = np.cumsum(used, dtype=np.int32) - 1
                table, rare = np.diff(place[used[:len(place)]], prepend=0), known[len(place):][used[len(place):]]
                out.append((int(bucket[a]), part, pack(table.astype(np.int32), rare, doc[a:b], n[a:b].astype(np.int32), *[new[g[a:b]] for g in grams])))
            yield record_batch(kind, zip(*out))

    return rows.mapInArrow(deal, "bucket int, part long, data binary")


def _gather(dealt: DataFrame, order: int, buckets: int, words: Words) -> DataFrame:
    """One row per bucket, its n-grams in order, with the number of n-grams of each small count in ``seen``."""
    share, kind = dealt.sparkSession.sparkContext.broadcast(words.frequent), arrow_schema("bucket int, part long, data binary, seen array<long>")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("bucket", "part", "data")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, some in groupby(rows(batches), key=lambda r: r[0]):
            if bucket < 0:
                for row in some:
                    yield record_batch(kind, zip((*row, [])))
                continue
            parts, blocks = zip(*[(part, unpack(data)) for _, part, data in some])
            own = [np.concatenate([share.value[np.cumsum(b[0])], b[1]]) for b in blocks]
            known = np.unique(np.concatenate(own))
            places = [np.searchsorted(known, o).astype(np.int32) for o in own]
            grams = [np.concatenate([p[b[4 + k]] for p, b in zip(places, blocks)]) for k in range(order)]
            doc, n = (np.concatenate([b[k] for b in blocks]) for k in (2, 3))
            part = np.repeat(np.arange(len(blocks), dtype=np.int32), [len(b[2]) for b in blocks])
            by = np.lexsort((*grams[:1:-1], (grams[0].astype(np.int64) << 32) | grams[1]))
            grams, doc, n, part = [g[by] for g in grams], doc[by], n[by], part[by]
            seen = []
            for k in range(2, order + 1):
                c = np.add.reduceat(_learned(n), _starts(*grams[:k]))
                seen += np.bincount(np.minimum(c, RARE + 2), minlength=RARE + 3)[: RARE + 2].tolist()
            yield record_batch(kind, zip((bucket, None, pack(known, np.array(parts), part, doc, n, *grams), seen)))

    # ids travel with any bucket
    to = F.when(F.col("bucket") < 0, F.col("part") % buckets).otherwise(F.col("bucket"))
    near = dealt.withColumn("to", to).repartition(buckets, "to").sortWithinPartitions("bucket", "part").drop("to")
    return near.mapInArrow(gather, "bucket int, part long, data binary, seen array<long>")


SUMS = "part long, data binary, doc int, n int, top boolean, found boolean, history long, low long, c double, kept double, lower double"


def _add_up(gathered: DataFrame, order: int, words: Words, rare: list[np.ndarray]) -> DataFrame:
    """What each bucket knows: sums per document (``data``), n-grams to look up (``doc``), and histories (``c``)."""
    share, kind = gathered.sparkSession.sparkContext.broadcast(words), arrow_schema(SUMS)

    def table(**columns: np.ndarray) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return record_batch(kind, [columns[f.name] if f.name in columns else pa.nulls(size, f.type) for f in kind])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = share.value
        for batch in batches:
            for packed in batch.column("data"):
                known, parts, part, doc, n, *grams = unpack(packed.as_py())
                learned, size = _learned(n), len(n)
                n = n >> 1
                counts, firsts = [], []
                for k in range(1, order + 1):
                    firsts.append(_starts(*grams[:k]))
                    counts.append(_spread(np.add.reduceat(learned, firsts[-1]), firsts[-1], size))
                often = single.find(known)[grams[0]]
                counts[0] = np.where(often > 0, often, counts[0])
                left = [single.probability(counts[0])] + [_kept(c, r) for c, r in zip(counts[1:], rare)]
                # the history of a word ends in the word before it
                past = [known[grams[1]]]
                for g in grams[2:]:
                    past.append(_mixed(past[-1], known[g]))

                value, open_ = np.zeros(size), np.ones(size, dtype=bool)
                for k in range(order - 1, -1, -1):
                    hit = open_ & (counts[k] > 0) if k else open_
                    value[hit] = np.log10(left[k][hit])
                    if k:
                        ask = open_ if k < order - 1 else open_ & ~hit
                        open_ = open_ & ~hit
                        if ask.any():
                            yield table(part=parts[part[ask]], doc=doc[ask], n=n[ask], top=np.full(ask.sum(), k == order - 1), found=hit[ask], history=past[k - 1][ask])
                # what follows this word is divided by how often the words up to here were seen
                value -= np.where(known[grams[0]] == END, 0, np.log10(counts[order - 2] + 0.5))
                base = np.log10((counts[0] + 1) / (single.tokens + single.distinct + 1))
                # by document: one number holds part and place
                who, at = np.unique((part.astype(np.int64) << 32) | doc, return_inverse=True)
                sums = [np.bincount(at, weights=n * v) for v in (np.ones(size), counts[0] > 0, base, value)]
                edges = np.append(_starts(who >> 32), len(who))
                blocks = [(parts[who[a] >> 32], pack((who[a:b] & 0xFFFFFFFF).astype(np.int32), *[s[a:b].astype(np.int32) for s in sums[:2]], *[np.rint(s[a:b] / FINE) * FINE for s in sums[2:]]))
                          for a, b in zip(edges[:-1], edges[1:])]
                yield table(part=np.array([p for p, _ in blocks]), data=[d for _, d in blocks])
                for k in range(1, order):
                    some = firsts[k][counts[k][firsts[k]] > 0]
                    if len(some):
                        history, one, at = np.unique(past[k - 1][some], return_index=True, return_inverse=True)
                        c, kept, lower = (np.bincount(at, weights=v[some]) for v in (counts[k], left[k], left[k - 1]))
                        low = {"low": past[k - 2][some][one]} if k > 1 else {}
                        yield table(history=history, c=c, kept=kept, lower=lower, **low)

    return gathered.where("bucket >= 0").select("data").mapInArrow(add_up, SUMS)


def _documents(gathered: DataFrame, sums: DataFrame, words: Words) -> DataFrame:
    """A row per document with the sums of all buckets."""
    fields = "part long, doc int, doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"
    kind = arrow_schema(fields)
    blocks = gathered.where("bucket < 0").select("part", F.lit(0).alias("kind"), "data").union(
        sums.where("data IS NOT NULL").select("part", F.lit(1), "data"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, data) for batch in batches for p, data in zip(batch.column("part").to_pylist(), batch.column("data").to_pylist()))
        for part, some in groupby(rows, key=lambda r: r[0]):
            ids, none, learn = unpack(next(some)[1])
            total = np.zeros((4, len(ids)))
            for _, data in some:
                doc, *more = unpack(data)
                total[:, doc] += more
            total[3] -= np.log10(words.texts + 0.5)  # for the first word
            yield record_batch(kind, [np.full(len(ids), part), np.arange(len(ids)), pa.array(ids, mask=none), learn, *total[:2].astype(np.int64), *total[2:]])

    return blocks.repartition("part").sortWithinPartitions("part", "kind").select("part", "data").mapInArrow(collect, fields)


def _weights(sums: DataFrame, order: int) -> DataFrame:
    """``history``, how often it was seen (``c``) and the logarithm of its backoff weight (``weight``)."""
    table = sums.where("c IS NOT NULL").groupBy("history").agg(*[F.sum(c).alias(c) for c in ("c", "kept", "lower")], F.max("low").alias("low"))
    below = F.lit(1.0)
    if order > 2:
        table = stored(sums.sparkSession, table, "histories")
        table = table.join(table.select(F.col("history").alias("low"), (F.col("c") + 0.5).alias("below")), "low", "left")
        below = F.coalesce("below", F.lit(1.0))
    free = (1 - F.col("kept") / (F.col("c") + 0.5)) / F.greatest(1 - F.col("lower") / below, F.lit(1e-12))
    return table.select("history", "c", F.log10(free).alias("weight"))


def score(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """A row per document: ``doc_id``, ``learn``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model has n-grams of up to ``order`` words (2 or more) from the rows where ``learn`` holds. Scores are in
    log10, to nine decimals; ``base_score`` takes each word alone, with one added to its count and one unknown word.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = _single_words(rows)
    buckets = words.tokens // BUCKET + 1
    gathered = stored(spark, _gather(_deal(rows, order, buckets, words), order, buckets, words), "n-grams")
    size = RARE + 2
    seen = gathered.agg(*[F.coalesce(F.sum(F.get("seen", F.lit(i))), F.lit(0)) for i in range(size * (order - 1))]).first()
    rare = [discounts(dict(enumerate(seen[i: i + size]))) for i in range(0, len(seen), size)]
    sums = stored(spark, _add_up(gathered, order, words, rare), "sums")
    asked = sums.where("doc IS NOT NULL").select("part", "doc", "n", "top", "found", "history").join(_weights(sums, order), "history", "left")
    often = F.log10(F.coalesce("c", F.lit(0)) + 0.5)
    gain = F.when(F.col("found"), -often).otherwise(F.coalesce("weight", F.lit(0)) + F.when(F.col("top"), often).otherwise(0))
    backed = asked.groupBy("part", "doc").agg(F.sum(F.col("n") * gain).alias("backed"))
    out = _documents(gathered, sums, words).join(backed, ["part", "doc"], "left")
    return out.select("doc_id", "learn", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"),
                      F.round("base_score", 9).alias("base_score"), F.round(F.col("score") + F.coalesce("backed", F.lit(0)), 9).alias("score"))
