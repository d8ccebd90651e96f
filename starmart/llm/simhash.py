"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit among the hashes of all word shingles.
Fingerprints are cut into blocks; two that differ in few bits agree on some of the blocks, so each
fingerprint is filed under every choice of ``agree`` blocks and compared only with those filed under
the same bits. Every comparison checks the bit distance itself.

Equal fingerprints are merged first, so exact copies cost nothing. A file with thousands of close
fingerprints is never expanded into pairs: those that differ within one group of bits are linked
through their smallest member, and only links between different groups are searched for.

Defined results: a NULL or blank text has the fingerprint zero, which links like any other; rows
without ``doc_id`` get the component of their fingerprint, and NULL if no row in it has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_arrow, packed, stored, texts
from starmart.llm.components import components, forest, local_labels

#: Files up to this length are compared by shifting the sorted column against itself.
SHORT = 24


def fingerprint(text: str, words: int = 4) -> int:
    """The 64-bit fingerprint of a text, from shingles of so many words (A-Z lower-cased)."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.array([digest(join(s), 42) for s in shingles], dtype=">u8")
    bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)]
        bits += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id``, ``tie`` (a hash of the text) and ``bits`` (the fingerprint, signed) of every document."""
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), F.col("text").cast("string"))
    return map_arrow(rows, lambda b: (b.column("doc_id"), b.column("tie"), [fingerprint(t, words) for t in texts(b)]),
                     "doc_id long, tie long, bits long")


def _clump(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Enough links to connect the many fingerprints of one file, without comparing all pairs."""
    ends = []
    width = max(1, distance)
    for low in range(0, 64, width):  # all that differ within these bits only are close enough
        group = bits & ~np.uint64(((1 << width) - 1) << low & 0xFFFFFFFFFFFFFFFF)
        order = np.argsort(group, kind="stable")
        same = group[order[1:]] == group[order[:-1]]
        ends.append((order[:-1][same], order[1:][same]))
    a, b = (np.concatenate(x) for x in zip(*ends))
    label = local_labels(len(bits), a, b) if distance else np.arange(len(bits))
    # the largest group so far needs no search of its own: each of the rest is compared with all
    largest = np.bincount(label).argmax()
    more = [(a, b)]
    for i in np.flatnonzero(label != largest):
        near = np.flatnonzero((np.bitwise_count(bits ^ bits[i]) <= distance) & (label != label[i]))
        more.append((np.full(len(near), i), near))
    a, b = (np.concatenate(x) for x in zip(*more))
    return bits[a], bits[b]


def _file_links(keys: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within files, given fingerprints sorted by file."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    long = sizes > SHORT
    found = [_clump(bits[s: s + n], distance) for s, n in zip(starts[long], sizes[long])]
    small = np.repeat(~long, sizes)
    keys, bits = keys[small], bits[small]
    for shift in range(1, min(SHORT, len(keys))):
        same = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(same):
            break
        near = same[np.bitwise_count(bits[same] ^ bits[same + shift]) <= distance]
        found.append((bits[near], bits[near + shift]))
    a, b = (np.concatenate([*x]) for x in zip((bits[:0], bits[:0]), *found))
    return forest(a, b)


def links(distinct: DataFrame, distance: int = 4, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``bits`` at most ``distance`` apart.

    With ``blocks`` blocks, close fingerprints agree on ``blocks - distance`` of them at least; more
    blocks mean longer, rarer keys and more rows. Keys of about 20 bits suit up to a billion
    fingerprints.
    """
    edges = np.linspace(0, 64, blocks + 1).round().astype(int)
    masks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges[:-1], edges[1:])]
    keys = [sum(masks[i] for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    filed = distinct.select("bits", F.explode(F.array(*[
        F.xxhash64(F.lit(n), F.col("bits").bitwiseAND(F.lit(k).cast("long"))) for n, k in enumerate(signed)])).alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def out(keys, bits):
            a, b = _file_links(keys, bits, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            bits = np.concatenate([bits, batch.column("bits").to_numpy().view(np.uint64)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last file may go on in the next batch
            if last > 100_000 or last and len(keys) - last > 1000:
                yield out(keys[:last], bits[:last])
                keys, bits = keys[last:], bits[last:]
        if len(keys):
            yield out(keys, bits)

    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, *, words: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """``doc_id``, ``tie``, ``bits``, ``component`` and ``component_id`` of every document.

    A component holds all documents that are connected over fingerprints at most ``distance`` apart;
    ``component_id`` is the smallest id in it, ``component`` one of its fingerprints.
    """
    spark = docs.sparkSession
    marks = stored(spark, fingerprints(docs, words), "fingerprints")
    distinct = stored(spark, marks.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-ids")
    groups = components(links(distinct.select("bits"), distance, blocks))
    named = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left")
    named = named.withColumn("component", F.coalesce("component", "bits"))
    firsts = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return marks.join(named.join(firsts, "component").drop("first"), "bits").select(
        "doc_id", "tie", "bits", "component", "component_id")


def representatives(docs: DataFrame, *, words: int = 4, distance: int = 4, blocks: int = 6) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept, the one of smallest id."""
    groups = near_duplicates(docs, words=words, distance=distance, blocks=blocks)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), "tie")).alias("_key"))
    keys = first.select(F.col("_key.col1").alias("none"), F.col("_key.col2").alias("id"), F.col("_key.tie").alias("tie"))
    rows = packed(docs, none=F.col("doc_id").isNull(), id=F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), tie=F.xxhash64("text"))
    return rows.join(keys, ["none", "id", "tie"], "left_semi").dropDuplicates(["none", "id", "tie"]).select("row.*")
