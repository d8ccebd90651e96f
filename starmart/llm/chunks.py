"""Remove repeated passages found by content-defined chunks.

A gear hash rolls over the bytes of a text; a border lies where the hash meets a pattern. The hash
depends on the last few bytes only, so an insertion moves no later border and equal passages have
equal borders wherever they stand. A chunk starts at every border and ends at the first one that is
``CHUNK`` bytes away or more: borders are close, so that even short passages hold some, while chunks
overlap and stay long enough to tell passages from common phrases. A chunk whose digest has occurred
before (smaller id, or earlier in the text) is a repeat; runs of repeats of some length are removed.

Only chunks that may repeat are ever compared as rows. Defined results: NULL and empty texts have no
chunks and stay; a whole text that has occurred before is removed, unless it is very short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_arrow, stored
from starmart.llm.repeats import cut_out, keyed, may_repeat, place, repeated_keys, twice

#: A random number for each byte value.
GEAR = np.random.default_rng(20_011).integers(0, 1 << 64, 256, dtype=np.uint64)

#: Bytes of a chunk at least.
CHUNK = 48


def borders(data: bytes, least: int = 12, mean: int = 12, most: int = 512) -> list[int]:
    """Borders in ``data`` and its end: ``least`` bytes apart or more, ``mean`` beyond that on average."""
    if not data:
        return []
    rolled = GEAR[np.frombuffer(data, dtype=np.uint8)]
    for step in (1, 2, 4, 8):  # each doubling adds the bytes before, shifted: 16 bytes in all
        older = np.zeros_like(rolled)
        older[step:] = rolled[:-step] << np.uint64(step)
        rolled = rolled + older
    ends = np.flatnonzero((rolled & np.uint64(0xFFFF)) < np.uint64((1 << 16) // mean)) + 1
    out, last = [], 0
    for end in [*ends.tolist(), len(data)]:
        while end - last > most:
            last += most
            out.append(last)
        if end - last >= least or end == len(data) and end > last:
            out.append(end)
            last = end
    return out


def spans(data: bytes) -> tuple[list[int], list[int]]:
    """Starts and ends of the chunks of ``data``; a shorter text is one chunk."""
    ends = np.array(borders(data), dtype=np.int64)
    starts = np.append(0, ends[:-1])[: len(ends)]
    starts = starts[(starts == 0) | (starts + CHUNK <= len(data))]
    to = np.minimum(np.searchsorted(ends, starts + CHUNK), len(ends) - 1)
    return starts.tolist(), ends[to].tolist()


def _chunks(batch: pa.RecordBatch):
    """Document, start, end and digest of each chunk of a batch."""
    for row, text in enumerate(batch.column("text").to_pylist()):
        data = text.encode("utf-8", "surrogatepass")
        starts, ends = spans(data)
        yield row, starts, ends, [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(starts, ends)]


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks (``doc_id``, ``tie``, ``start``, ``end``) whose content has occurred before."""
    rows = keyed(docs)

    def keys(batch: pa.RecordBatch):
        found = [(row, np.frombuffer(b"".join(digests), dtype=np.int64)[::2]) for row, _, _, digests in _chunks(batch) if digests]
        ties = batch.column("tie").to_numpy()
        sizes = [len(k) for _, k in found]
        return (np.concatenate([k for _, k in found] or [np.zeros(0, np.int64)]), np.repeat(ties[[r for r, _ in found]], sizes) if found else ties[:0],
                np.concatenate([twice(k) for _, k in found] or [np.zeros(0, bool)]))

    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_keys(map_arrow(rows, keys, "key long, tie long, twice boolean")))

    def hits(batch: pa.RecordBatch):
        out: list[tuple] = []
        ids, ties = batch.column("doc_id").to_pylist(), batch.column("tie").to_pylist()
        for row, starts, ends, digests in _chunks(batch):
            if digests:
                near = may_repeat(bitmap.value, np.frombuffer(b"".join(digests), dtype=np.int64)[::2])
                out += [(ids[row], ties[row], starts[i], ends[i], digests[i]) for i in np.flatnonzero(near).tolist()]
        return list(zip(*out)) or [[]] * 5

    found = stored(docs.sparkSession, map_arrow(rows, hits, "doc_id long, tie long, start int, end int, digest binary"), "chunks")
    firsts = found.groupBy("digest").agg(F.min(place("tie", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(docs.sparkSession, firsts, "first-chunks")  # on its own, so that Spark can split the rows of a very common chunk
    return found.join(firsts, "digest").where(place("tie", "start") != F.col("first")).select("doc_id", "tie", "start", "end")


def without_repeats(docs: DataFrame, *, least: int = 96, with_text: bool = False) -> DataFrame:
    """A row per document with what is left after runs of repeated chunks of ``least`` bytes are removed."""
    return cut_out(docs, repeated_chunks(docs), least=least, shortest_copy=least, with_text=with_text)
