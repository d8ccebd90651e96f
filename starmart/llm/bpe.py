"""Byte-pair encoding and decoding with the vocabulary file of a word-level tokenizer.

Tokens are first guessed by greedy longest match. A guess is right exactly when every two
neighbouring tokens are compatible, that is, when merging their joined text from scratch gives the
same two tokens back; this is tested for all pairs of a batch at once with numpy. Only the words
that fail are merged step by step, in merge order.

White space never lies inside a token, so each stretch between white space is encoded on its own and
remembered; a text then costs one dictionary look-up for each stretch.

Defined results: a NULL or blank text has no tokens; texts of any length are encoded whole; other
columns of the input are passed through by :func:`encode`.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_arrow, texts

#: Stretches that one Python worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Control characters that Python counts as white space and the vocabulary's rules do not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
BLANKS = regex.compile(r"\p{White_Space}+")


class Vocabulary:
    """Merge tables of a tokenizer file: byte-level symbols, word ends marked by a suffix."""

    def __init__(self, text: str) -> None:
        conf = json.loads(text)
        model = conf["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in conf["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        pattern = next(p["pattern"]["Regex"] for p in conf["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(pattern)
        self.marked = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.longest = max(map(len, self.ids))

        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(printable)]
        self.symbols = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}

        size = max(self.tokens) + 1
        self.born = np.full(size, -1, dtype=np.int64)  # the merge that makes a token; -1: a single symbol
        self.left = np.zeros(size, dtype=np.int64)
        self.right = np.zeros(size, dtype=np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            x, y, made = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges.setdefault((x, y), (rank, made))
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, x, y
        keys = np.array([(x << 32) | y for x, y in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], dtype=np.int64)[order]

    def guess(self, word: str) -> list[int]:
        """Greedy longest match over the symbols of a word; its last token carries the end mark."""
        ids, end, out, at, n = self.ids, self.end, [], 0, len(word)
        while True:
            if n - at <= self.longest and (last := ids.get(word[at:] + end)) is not None:
                out.append(last)
                return out
            stop = min(n - 1, at + self.longest) if end else min(n, at + self.longest)
            while word[at:stop] not in ids:
                stop -= 1
            out.append(ids[word[at:stop]])
            at = stop

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair, whether merging the joined text of both tokens gives the two tokens back.

        Walks back in time from the finished tokens: whichever of the two symbols at the border was
        made last is taken apart, and the border must offer no merge that would have come first.
        """
        good = np.ones(len(a), dtype=bool)
        open_, limit = np.arange(len(a)), np.full(len(a), np.iinfo(np.int64).max)
        a, b = a.copy(), b.copy()
        while len(open_):
            keys = (a << 32) | b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            clash = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < limit)
            good[open_[clash]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~clash & ((born_a >= 0) | (born_b >= 0))
            first = born_a > born_b
            limit = np.where(first, born_a, born_b + 1)[go]
            a, b, open_ = np.where(first, self.right[a], a)[go], np.where(first, b, self.left[b])[go], open_[go]
        return good

    def merge(self, word: str) -> list[int]:
        """Exact merging: the earliest merge first, from left to right."""
        ids = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        n = len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        queue = [(m[0], i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, i, x, y = heapq.heappop(queue)
            j = after[i]
            if ids[i] != x or j >= n or ids[j] != y:
                continue
            ids[i], ids[j] = self.merges[x, y][1], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if m := self.merges.get((ids[i], ids[k])):
                    heapq.heappush(queue, (m[0], i, ids[i], ids[k]))
            if (h := before[i]) >= 0 and (m := self.merges.get((ids[h], ids[i]))):
                heapq.heappush(queue, (m[0], h, ids[h], ids[i]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words given as byte-level symbols: guess all, test all pairs, mend the rest."""
        found = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter((i for f in found for i in f), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(found)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = owner[inside[~self.compatible(flat[inside], flat[inside + 1])]]
        for k in np.unique(wrong):
            found[k] = self.merge(words[k])
        return found

    def split(self, stretch: str) -> list[str | int]:
        """The words of a stretch without white space; special tokens as their ids."""
        out: list[str | int] = []
        for part in self.marked.split(stretch) if self.marked and "<" in stretch else [stretch]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                # letter by letter, as the rules ask: a final sigma is lower-cased like any other
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += [p.encode("utf-8").decode("latin-1").translate(self.symbols) for p in self.pieces.findall(part)]
        return out


class Encoder:
    """Remembers the tokens of each stretch between white space, as ids and as joined text."""

    def __init__(self, file_text: str) -> None:
        self.vocabulary = Vocabulary(file_text)
        self.words: dict[str, list[int]] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}
        self.said: dict[str, tuple[int, str, str]] = {}

    def stretches(self, batch: list[str]) -> list[list[str]]:
        """Each text cut at white space, every stretch known afterwards."""
        cut = [[s for s in BLANKS.split(t) if s] if SEPARATORS.search(t) else t.split() for t in batch]
        if len(self.known) > REMEMBERED:  # what is used again is taken over, so only rare stretches are forgotten
            self.earlier, self.known, self.words, self.said = self.known, {}, {}, {}
        known, words, earlier = self.known, self.words, self.earlier
        unknown = [s for s in set().union(*cut) if s not in known]
        known.update({s: earlier[s] for s in unknown if s in earlier})
        new = {s: self.vocabulary.split(s) for s in unknown if s not in known}
        todo = list({w for parts in new.values() for w in parts if isinstance(w, str) and w not in words})
        words.update(zip(todo, self.vocabulary.encode_words(todo) if todo else []))
        for s, parts in new.items():
            known[s] = tuple(i for w in parts for i in (words[w] if isinstance(w, str) else (w,)))
        return cut

    def spoken(self, stretches: list[str]) -> list[tuple[int, str, str]]:
        """For each known stretch: how many tokens it has, their ids and the tokens themselves, joined by blanks."""
        said, known, name = self.said, self.known, self.vocabulary.tokens
        for s in stretches:
            if s not in said:
                ids = known[s]
                said[s] = len(ids), " ".join(map(str, ids)), " ".join([name[i] for i in ids])
        return [said[s] for s in stretches]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(file_text: str) -> Encoder:
    """One encoder for each vocabulary and Python worker."""
    key = hashlib.sha256(file_text.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(file_text)
    return _ENCODERS[key]


def _slices(batch: list[str], chars: int = 4_000_000) -> list[list[str]]:
    """A batch in runs of about so many characters, to bound what is held at once."""
    out: list[list[str]] = [[]]
    size = 0
    for t in batch:
        if size > chars:
            out.append([])
            size = 0
        out[-1].append(t)
        size += len(t)
    return out


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as an array; a column named ``into`` is replaced."""
    tables = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))
    kept = docs.drop(into)
    names = kept.columns

    def run(batches):
        encoder = _encoder(tables.value)
        for batch in batches:
            values, sizes = [], [0]
            for part in _slices(texts(batch, text)):
                for stretches in encoder.stretches(part):
                    ids = np.fromiter((i for s in stretches for i in encoder.known[s]), dtype=np.int32)
                    values.append(ids)
                    sizes.append(sizes[-1] + len(ids))
            ids = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(values) if values else [], pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*names, into])

    schema = kept.withColumn(into, F.array().cast("array<int>")).schema
    return kept.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids stand for: the tokens' own strings, one blank between them."""
    tokens = {int(i): t for i, t in Vocabulary(_read(tokenizer_file)).tokens.items()}
    tables = docs.sparkSession.sparkContext.broadcast(tokens)
    kept = docs.drop(into)
    names = kept.columns

    def run(batches):
        for batch in batches:
            name = tables.value
            said = [" ".join([name[i] for i in row or [] if i in name]) for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(said, pa.string())], names=[*names, into])

    return kept.mapInArrow(run, kept.withColumn(into, F.lit("")).schema)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them, one row per document.

    Both are made where the text is read, so neither ids nor decoded texts cross a shuffle.
    """
    tables = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_file))

    def digests(batch: pa.RecordBatch):
        encoder = _encoder(tables.value)
        counts, of_ids, of_text = [], [], []
        for part in _slices(texts(batch)):
            for stretches in encoder.stretches(part):
                rows = encoder.spoken(stretches)
                counts.append(sum([r[0] for r in rows]))
                of_ids.append(hashlib.sha256(" ".join([r[1] for r in rows]).encode()).hexdigest())
                of_text.append(hashlib.sha256(" ".join([r[2] for r in rows]).encode()).hexdigest())
        return batch.column("doc_id"), counts, of_ids, of_text

    return map_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), digests,
                     "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()
