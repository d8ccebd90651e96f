"""Groups of spelling variants: words that differ by one letter, tied to the usual form.

Words are marked with a terminator and turned: each rotation of ``word$`` starts at another letter. Two
words that differ in one replaced letter have rotations that agree up to that letter, which comes last;
a word with a letter more agrees, up to that letter, with a whole rotation of the shorter word. So all
rotations are sorted by what comes before the last letter, and words found side by side are near each
other. Such a group never has more members than the alphabet has letters, plus one, however frequent
its words are. From each group a word only takes along how many others it has, and the most frequent.

A rotation is sorted by its first letters and, where it is longer, by a 128-bit digest of all of them,
so a run of a million letters costs a million short rows, not a million long ones.

NULL and empty texts have no words; repeated rows count as often as they occur; an empty table gives no
rows. All texts are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, record_batch, stored, texts

LETTERS = "A-Za-zÀ-ÿ"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
#: Letters by which rotations are sorted before their digest.
HEAD = 40
#: Distinct words that a task counts before it sends them on, and rotations sent on at once.
HELD = 300_000
ROWS = 50_000
#: Odd multipliers of the two halves of a digest.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_counts(docs: DataFrame, length: int) -> DataFrame:
    """``word`` (runs of letters, A-Z in lower case) of at least ``length`` letters, and ``n``, how often it occurs."""
    kind, runs = arrow_schema("word string, n long"), re.compile(f"[{LETTERS}]{{{length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def lower() -> pa.RecordBatch:
            batch = record_batch(kind, ([w.translate(LOWER) for w in held], held.values()))
            held.clear()
            return batch

        for batch in batches:
            for text in texts(batch):
                held.update(runs.findall(text))
                if len(held) > HELD:
                    yield lower()
        yield lower()

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def digests(word: str) -> list[np.ndarray]:
    """Digests of ``word[i + 1:] + "$" + word[:i]`` for each letter ``i``, then of each whole rotation of ``word$``.

    Each of the two arrays (one for each base) takes time in proportion to the word's length.
    """
    codes = np.frombuffer(f"{word}$".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    codes = (codes + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    codes ^= codes >> np.uint64(32)
    size, at = len(codes), np.arange(len(codes) + 1)
    out = []
    for base in BASES:
        up = np.cumprod(np.append(np.uint64(1), np.full(size, base, dtype=np.uint64)))
        down = np.cumprod(np.append(np.uint64(1), np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64)))
        before = np.append(np.uint64(0), np.cumsum(codes * up[:-1]))  # letters to the left, each at its own place

        def turned(start: np.ndarray, left: np.ndarray) -> np.ndarray:
            return (before[size] - before[start]) * down[start] + before[left] * up[size - start]

        out.append(np.append(turned(at[1:size], at[: size - 1]), turned(at[:size], at[:size])))
    return out


def rotations(word: str) -> Iterator[tuple[str, int]]:
    """Sorting keys of a word's rotations, each with what was left out at the end.

    0: nothing, this is a whole rotation. 1: a letter like the one before it. 2: any other letter. Of
    equal letters in a row, leaving out any gives the same word, so only the first (2) counts.
    """
    size, twice = len(word), f"{word}${word}"
    keys = [twice[i + 1: i + 1 + size] for i in range(size)] if size <= HEAD else []
    keys += [twice[i: i + size + 1] for i in range(size + 1)] if size < HEAD else []
    if size >= HEAD:  # what is longer than HEAD is cut and told apart by its digest
        ends = [f" {a:016x}{b:016x}" for a, b in zip(*[d.tolist() for d in digests(word)])]
        starts = [*range(1, size + 1), *range(size + 1)]
        keys += [twice[starts[i]: starts[i] + HEAD] + ends[i] for i in range(len(keys), len(starts))]
    for i in range(size):
        yield keys[i], 1 if i and word[i] == word[i - 1] else 2
    for key in keys[size:]:
        yield key, 0


def near(words: DataFrame) -> DataFrame:
    """Per ``id``: ``n_near``, its words at one letter's difference, and ``first``, the most frequent (``n``, ``-id``).

    ``words`` has ``id`` (ascending with the word), ``word`` and ``n``; words without any are left out.
    """
    schema = "key string, kind byte, id long, n long"
    kind = arrow_schema(schema)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for id, word, n in zip(*[batch.column(c).to_pylist() for c in ("id", "word", "n")]):
                for key, left_out in rotations(word):
                    rows.append((key, left_out, id, n))
                    if len(rows) == ROWS:
                        yield record_batch(kind, zip(*rows))
                        rows = []
        if rows:
            yield record_batch(kind, zip(*rows))

    turned = words.select("id", "word", "n").mapInArrow(turn, schema)
    # a group has at most one row for each letter of the alphabet and one whole rotation
    group = W.partitionBy("key").orderBy(F.desc("n"), "id").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    row = F.struct("n", (-F.col("id")).alias("id"))
    found = turned.select(
        "id", "kind", "n",
        F.count("*").over(group).alias("members"), F.count_if(F.col("kind") == 0).over(group).alias("whole"),
        F.count_if(F.col("kind") == 2).over(group).alias("longer"),
        F.first(row).over(group).alias("first"), F.nth_value(row, 2).over(group).alias("second"))
    others = (F.when(F.col("kind") == 0, F.col("longer")).when(F.col("kind") == 2, F.col("members") - 1)
              .otherwise(F.col("members") - 1 - F.col("whole")))
    best = F.when(F.col("first.id") == -F.col("id"), F.col("second")).otherwise(F.col("first"))
    found = found.where("members > 1").select("id", others.alias("others"), best.alias("best"))
    return found.groupBy("id").agg(F.sum("others").alias("n_near"), F.max("best").alias("first"))


def roots(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, where following ``form`` ends, for rows of ``id`` and ``form``.

    Each round doubles the steps taken; a form is several times as frequent as its word, so the steps
    grow with the logarithm of the largest count.
    """
    spark = forms.sparkSession
    now = stored(spark, forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("id").alias("root"), F.col("root").alias("beyond"))
        steps = now.join(further, "root", "left").select(
            "id", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        steps = stored(spark, steps, "roots")
        now = steps.select("id", "root")
        if steps.where("moved").isEmpty():
            return now


def variants(docs: DataFrame, *, length: int = 6, count: int = 5, times: int = 5) -> DataFrame:
    """Words of the ``text`` of ``docs``, each with its usual form.

    Words have at least ``length`` letters and occur at least ``count`` times. Two are near if one letter is
    inserted, deleted or replaced. A word's ``form`` is its most frequent near word (ties: the first in
    code-point order), if that is at least ``times`` as frequent (over 1); ``root`` is where following forms ends.
    Columns: ``word``, ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n`` (count of the form).
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its words, or following forms may never end")
    spark = docs.sparkSession
    words = word_counts(docs, length).where(F.col("n") >= count)
    # ids ascend with the words: partitions hold ranges and are sorted; written, so that they stay as they are
    words = stored(spark, words.repartitionByRange("word").sortWithinPartitions("word").select(
        F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    found = near(words).select("id", "n_near", F.col("first.n").alias("form_n"), (-F.col("first.id")).alias("form"))
    found = stored(spark, found, "near-words")
    forms = words.select("id", "n").join(found, "id").where(F.col("form_n") >= times * F.col("n")).select("id", "form", "form_n")
    ends = forms.select("id", "form", "form_n").join(roots(forms), "id")
    name = words.select("id", "word")
    ends = (ends.join(name.toDF("form", "form_word"), "form").join(name.toDF("root", "root_word"), "root")
            .select("id", "form_word", "root_word", "form_n"))
    return words.join(found.select("id", "n_near"), "id", "left").join(ends, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
