"""What the operators that remove repeated passages share: a filter for repeated keys, and the cutting.

A document is known by ``doc_id`` and ``tie``, a hash of its text. Of rows that repeat both, and of
documents that repeat a whole text, the first by ``doc_id`` (NULL last) stands for the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, record_batch

#: Bits of the filter, as a power of two: 16 MB, whatever the size of the corpus.
FILTER_BITS = 27


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``tie`` and ``text`` of every document, NULL texts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("tie"), text.alias("text"))


def place(*more: str) -> Column:
    """What documents, and places in them, are ordered by."""
    return F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id"), *more)


#: What documents are dealt out and joined by.
KEY = ["_none", "_id", "_tie"]


def with_key(rows: DataFrame) -> DataFrame:
    """``rows`` and the columns of ``KEY``: ``doc_id`` and ``tie`` without NULL."""
    return rows.withColumns({"_none": F.col("doc_id").isNull(), "_id": F.coalesce("doc_id", F.lit(0)), "_tie": F.col("tie")})


def dealt(docs: DataFrame) -> DataFrame:
    """The keyed documents, dealt out by ``KEY``. Spark moves the texts once for all uses of this in one query."""
    return with_key(keyed(docs)).repartition(*KEY)


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap in which the bit of every ``key`` is set.

    Other keys may share a bit. The bitmap has a fixed size, so with more keys than bits it lets more
    through, and what follows gets slower but finds the same.
    """
    bit = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = keys.select(F.shiftright(bit, 15).alias("page"), F.expr(f"key & {(1 << 15) - 1}").alias("bit"))
    pages = bits.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros((1 << FILTER_BITS - 15, 4096), dtype=np.uint8)
    for page, bits in pages.toLocalIterator():
        out[page] = np.frombuffer(bits, dtype=np.uint8)
    return out.reshape(-1)


def repeated_keys(keys: DataFrame) -> np.ndarray:
    """The bitmap of every ``key`` found in two different texts (``tie``), or marked ``twice``."""
    many = keys.groupBy("key").agg(F.min("tie").alias("low"), F.max("tie").alias("high"), F.max("twice").alias("twice"))
    return bitmap(many.where("low <> high OR twice").select("key"))


def may_repeat(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys have their bit set."""
    bit = keys.astype(np.int64) & ((1 << FILTER_BITS) - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[at] > 1


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of ranges, as disjoint ranges that don't touch, in order."""
    order = np.argsort(starts, kind="stable")
    out: list[tuple[int, int]] = []
    for a, b in zip(starts[order].tolist(), ends[order].tolist()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


FIELDS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def cut_out(docs: DataFrame, spans: DataFrame, *, least: int, shortest_copy: int, with_text: bool = False) -> DataFrame:
    """Remove the byte ranges of ``spans`` from the texts, and every later copy of a whole text.

    ``spans`` has ``doc_id``, ``tie``, ``start`` and ``end``; overlapping ranges are joined, and those
    under ``least`` bytes stay. Texts of at least ``shortest_copy`` bytes stay in their first document
    only. Returns a row per document with sizes and a digest of what is left, and on request the
    remaining ``text`` (a character cut in two is dropped).
    """
    rows = keyed(docs)
    ranges = spans.groupBy("doc_id", "tie").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    same = rows.select("tie", "doc_id").groupBy("tie").agg(F.min(place()).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = rows.select("tie", "doc_id").distinct().join(same, "tie").where(place() != F.col("first"))
    marks = ranges.withColumn("copy", F.lit(False)).unionByName(copies.select("doc_id", "tie", F.lit(True).alias("copy")), True)
    marks = marks.groupBy("doc_id", "tie").agg(F.first("starts", True).alias("starts"), F.first("ends", True).alias("ends"), F.max("copy").alias("copy"))
    both = dealt(docs).join(with_key(marks).drop("doc_id", "tie"), KEY, "left")
    kind = arrow_schema(FIELDS + ", text string" * with_text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            ids, ties, said = (batch.column(c).to_pylist() for c in ("doc_id", "tie", "text"))
            starts, ends, later = (batch.column(c) for c in ("starts", "ends", "copy"))
            for i, (doc_id, tie, text) in enumerate(zip(ids, ties, said)):
                data = text.encode("utf-8", "surrogatepass")
                copy = later[i].as_py() or (doc_id, tie) == before
                before = (doc_id, tie)
                cut: list[tuple[int, int]] = []
                if copy and len(data) >= shortest_copy:
                    cut = [(0, len(data))]
                elif starts[i].is_valid:
                    cut = merged(np.array(starts[i].as_py()), np.array(ends[i].as_py()))
                    cut = [(a, b) for a, b in cut if b - a >= least]
                edges = [0, *(e for ab in cut for e in ab), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                row = (doc_id, len(data), len(data) - len(left), len(cut), hashlib.sha256(left).hexdigest())
                out.append(row + (left.decode("utf-8", "ignore"),) * with_text)
            if out:
                yield record_batch(kind, zip(*out))

    return both.sortWithinPartitions(*KEY).drop(*KEY).mapInArrow(run, FIELDS + ", text string" * with_text)
