"""Document fingerprints that can be compared: a digest of byte triplets by quartile.

Every three neighbouring bytes of a text are hashed into one of 256 buckets. The digest says, for
each bucket, in which quarter of all bucket counts its count lies, and roughly how long the text is.
Texts that share much of their content have similar bucket counts, wherever the shared parts stand.
Two digests are compared bucket by bucket; the likeness is 1 for equal digests and 0 from the
difference on that unrelated digests have on average.

Defined results: NULL counts as the empty text; texts under three bytes have no triplets and are told
apart by length alone; equal texts have equal digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, record_batch, stored

BUCKETS = 256
#: What a difference of 0 to 3 quarters counts.
COST = np.array([0, 1, 2, 6])
#: The mean difference of two unrelated digests: 6/16, 4/16 and 2/16 of all buckets are 1, 2 and 3 quarters apart.
UNRELATED = BUCKETS * (6 * 1 + 4 * 2 + 2 * 6) / 16


def digest(text: str) -> str:
    """Hexadecimal digest: a byte for the length, then two bits for each bucket."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, max(0, len(data) - 2), 1 << 20):
        x = data[at: at + (1 << 20) + 2]
        hashed = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D))
        counts += np.bincount((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(24), minlength=BUCKETS)
    ranked = np.sort(counts)
    quarter = (counts[:, None] > ranked[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]).sum(axis=1)
    packed = (quarter.reshape(-1, 4) << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    return bytes([min(255, round(12 * log(len(data) + 1)))]).hex() + packed.tobytes().hex()


def likeness(a: str, b: str) -> float:
    """How alike two digests are, from 0 to 1; a few steps of length count as a bucket or two."""
    x, y = (np.frombuffer(bytes.fromhex(d), dtype=np.uint8) for d in (a, b))
    quarters = [(v[1:, None] >> np.array([6, 4, 2, 0])) & 3 for v in (x.astype(int), y.astype(int))]
    apart = COST[np.abs(quarters[0] - quarters[1])].sum() + abs(int(x[0]) - int(y[0])) / 4
    return float(max(0.0, 1 - apart / UNRELATED))


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


FIELDS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _row(doc_id: int | None, text: str, mark: str, following: str, next_mark: str) -> tuple:
    new = edited(text, following)
    new_mark = mark if new == text else digest(new)
    sha = hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), sha, mark, new_mark, likeness(mark, new_mark), likeness(mark, next_mark)


def edit_test(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and a copy of it that ends like the next document by ``doc_id``.

    Documents are sorted once, by range, so neighbours meet where they lie. Only the first and last
    text of each range is carried over to its neighbour, in a second, small step. NULL ids come
    first; documents of one id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    schema = f"{FIELDS}, part int, first string, last string"
    wide, kind = arrow_schema(schema), arrow_schema(FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                mark = digest(text)
                if before is None:
                    out.append((None,) * 7 + (part, text, None))
                else:
                    out.append(_row(*before, text, mark) + (None,) * 3)
                before = (doc_id, text, mark)
            if out:
                yield record_batch(wide, zip(*out))
        if before is not None:
            last = (before[0],) + (None,) * 6 + (part, None, before[1])
            yield record_batch(wide, [[v] for v in last])

    done = stored(spark, ranged.mapInArrow(run, schema), "fingerprints")
    inner = done.where("part IS NULL").select(*[c.split()[0] for c in FIELDS.split(", ")])
    # one first and one last text per range; the last range goes on with the first
    edge = done.where("part IS NOT NULL").groupBy("part").agg(
        F.first("first", True).alias("first"), F.first("last", True).alias("last"), F.max("doc_id").alias("doc_id"))
    order = edge.select("part").withColumn("at", F.row_number().over(W.orderBy("part")) - 1).withColumn("n", F.count("*").over(W.partitionBy()))
    edge = edge.join(order, "part")
    after = edge.select(((F.col("at") - 1 + F.col("n")) % F.col("n")).alias("at"), F.col("first").alias("following"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_row(r["doc_id"], r["last"], digest(r["last"]), r["following"], digest(r["following"])) for r in batch.to_pylist()]
            if out:
                yield record_batch(kind, zip(*out))

    return inner.union(edge.join(after, "at").select("doc_id", "last", "following").mapInArrow(close, FIELDS))

