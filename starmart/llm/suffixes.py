"""Remove every byte of a string of some length that has occurred before, by suffix arrays.

Equal strings contain equal byte runs at equal places. In each string of ``length`` bytes the run of
``RUN`` bytes with the smallest hash is its anchor; neighbouring strings share their anchor, so a
text is covered by one segment per anchor, and equal strings always lie in segments of one anchor.
Anchors that occur in one place only are dropped early, and so are copies of a segment. The segments of each other anchor are sorted
by suffix; equal strings then stand side by side, and all but the first are marked. The result is
exact: every string of the text is in one segment, and every match is compared byte by byte.

The suffix array is built in linear time from groups of suffixes that share their Lyndon prefix:
groups are taken from the highest to the lowest, each refining the groups of the suffixes just before
its own members that are still smaller; one pass upwards then orders the members of all groups.

Defined results: NULL texts count as empty and lose nothing; matches never cross documents; a whole
text that has occurred before is removed if it has at least ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, map_arrow, record_batch, stored
from starmart.llm.repeats import KEY, bitmap, cut_out, dealt, keyed, may_repeat, place, twice, with_key

#: Bytes of an anchor.
RUN = 40
#: Symbols that are sorted together at most, and segments of one anchor beyond which it is split up.
TOGETHER, CROWDED = 20_000, 2_000
#: Bytes of a text whose segments are looked for at once.
PIECE = 1 << 20
#: The longest strings that can be looked for.
CONTEXT = 10_000
ODD = 0x9E3779B97F4A7C15
#: Bytes of the texts whose segments are packed together.
TAKEN = 8 << 20
#: Parts that the anchors are dealt into, so that one is held at a time.
PART_BITS = 10
PARTS = 1 << PART_BITS
#: A segment as it travels: its anchor, digest and place. ``at`` is -1 for a range that is known to repeat.
SPOT = np.dtype([("anchor", "<u8"), ("digest", "<u8"), ("id", "<i8"), ("tie", "<i8"), ("start", "<i4"), ("size", "<i4"), ("at", "<i2"), ("none", "?"), ("told", "?")])


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order, the empty suffix first."""
    n = len(text)
    members: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        members.setdefault(c, []).append(i)
    names = sorted(members)
    items = [members[c] for c in names]  # groups of suffixes; lower and upper link them in order
    lower, upper = [*range(-1, len(items) - 1)], [*range(1, len(items) + 1)]
    upper[-1:] = [-1] * bool(items)
    group = [0] * n
    for g, own in enumerate(items):
        for i in own:
            group[i] = g
    open_ = [*range(n)] + [-1]  # leads to the nearest suffix before that is not yet done; the last is a stop
    before = [-1] * n
    at, final = len(items) - 1, []
    while at >= 0:
        own = [i for i in items[at] if group[i] == at]
        items[at] = own
        final.append(at)
        for i in own:
            open_[i] = i - 1
        follows: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and open_[j] != j:
                open_[j] = open_[open_[j]] if open_[j] >= 0 else -1
                j = open_[j]
            before[i] = j
            if j >= 0:
                follows[j] = follows.get(j, 0) + 1
        if follows:  # more repeats of this group's prefix after a suffix put it higher
            parts: dict[tuple[int, int], list[int]] = {}
            for j, times in follows.items():
                parts.setdefault((group[j], -times), []).append(j)
            for g, times in sorted(parts):
                new, above = len(items), upper[g]
                moved = parts[g, times]
                items.append(moved)
                lower.append(g)
                upper.append(above)
                upper[g] = new
                lower[above] = new  # g lies below the group at hand, so there is one above
                for j in moved:
                    group[j] = new
        at = lower[at]
    order, slot, free = [n] + [0] * n, [0] * len(items), 1
    for g in reversed(final):
        slot[g] = free
        free += len(items[g])
    placed = [False] * n
    for at in range(n + 1):
        j = order[at] - 1
        while j >= 0 and not placed[j]:  # the suffixes whose Lyndon prefix ends here
            g = group[j]
            order[slot[g]] = j
            slot[g] += 1
            placed[j] = True
            j = before[j]
    return order


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, upwards and downwards."""
    up, down = (np.full(PIECE + CONTEXT, x, dtype=np.uint64) for x in (ODD, pow(ODD, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_hashes(data: bytes) -> np.ndarray:
    """A hash of each run of ``RUN`` bytes, from differences of one running sum."""
    up, down = _powers()
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((np.frombuffer(data, dtype=np.uint8) + np.uint64(1)) * up[: len(data)], out=total[1:])
    hashes = (total[RUN:] - total[:-RUN]) * down[: len(data) - RUN + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first string, number of strings and place of the anchor of each segment of a text.

    Of equal runs in one string the first is the anchor: the place of a run settles ties, in the low
    bits of its hash, which is why very long texts are taken in pieces.
    """
    out = []
    for base in range(0, len(data) - length + 1, PIECE):
        hashes = run_hashes(data[base: base + PIECE + length - 1])
        low = (hashes & ~np.uint64(2 * PIECE - 1)) | np.arange(len(hashes), dtype=np.uint64)
        step, width = 1, length - RUN + 1
        while step * 2 <= width:
            low, step = np.minimum(low[:-step], low[step:]), step * 2
        if width > step:
            low = np.minimum(low[: len(low) - (width - step)], low[width - step:])
        at = (low & np.uint64(2 * PIECE - 1)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        out.append((hashes[at[starts]].view(np.int64), starts + base, np.diff(np.append(starts, len(at))), at[starts] - starts))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def repeated_strings(segment: list[bytes], anchor: list[int], first: list[tuple], length: int) -> list[list[int]]:
    """Of each segment, the starts of strings that also occur in a segment with an earlier ``first``.

    ``anchor`` numbers the anchors. The anchor itself is one symbol in the text that is sorted: it is
    the same in all segments compared, and every string holds it.
    """
    text: list[int] = []
    owner: list[int] = []
    shift: list[int] = []
    for k, data in enumerate(segment):
        last = len(data) - length  # the last string; the anchor starts at or after it
        at = first[k][-1]
        text += data[:at]
        text.append(256 + len(segment) + anchor[k])
        text += data[at + RUN:]
        text.append(256 + k)  # ends differ, so no match runs past one
        owner += [k] * (len(text) - len(owner))
        shift += [*range(last + 1)] + [-1] * (len(text) - len(shift) - last - 1)
    out: list[list[int]] = [[] for _ in segment]
    same: list[tuple[int, int]] = []
    seen = None

    def close() -> None:
        if len(same) > 1:
            best = min((first[k][:-2], first[k][-2] + s) for k, s in same)
            for k, s in same:
                if (first[k][:-2], first[k][-2] + s) != best:
                    out[k].append(s)

    for i in suffix_array(text)[1:]:
        s = shift[i]
        if s >= 0:
            k = owner[i]
            string = segment[k][s: s + length]
            if string != seen:
                close()
                same, seen = [], string
            same.append((k, s))
    close()
    return out


def _reach(sides: list[bytes]) -> list[int]:
    """How many bytes each of ``sides`` shares at most with the start of another one."""
    order, out = sorted(range(len(sides)), key=sides.__getitem__), [0] * len(sides)
    for i, j in pairwise(order):
        n = min(len(sides[i]), len(sides[j]))
        n -= ((int.from_bytes(sides[i][:n]) ^ int.from_bytes(sides[j][:n])).bit_length() + 7) // 8
        out[i], out[j] = max(out[i], n), max(out[j], n)
    return out


def _in_common(some: list[dict], length: int) -> tuple[list[dict], list[tuple]]:
    """Cut segments down to what they can share with another one of their anchor; those without a whole string drop out.

    Of parts that are equal then, the first is returned to be sorted, and the ranges of the others as repeats.
    """
    firsts: dict[tuple, dict] = {}
    ranges = []
    for anchor, group in groupby(some, key=lambda r: r["anchor"]):
        rows = list(group)
        left = _reach([r["data"][: r["at"]][::-1] for r in rows])
        right = _reach([r["data"][r["at"] + RUN:] for r in rows])
        for r, before, after in sorted(zip(rows, left, right), key=lambda x: (x[0]["none"], x[0]["doc_id"] or 0, x[0]["tie"], x[0]["start"])):
            if before + RUN + after >= length:
                skip = r["at"] - before
                part = r | {"data": r["data"][skip: r["at"] + RUN + after], "start": r["start"] + skip, "at": before}
                first = firsts.setdefault((anchor, before, part["data"]), part)
                if any(first[c] != part[c] for c in ("doc_id", "tie", "start")):
                    ranges.append((r["doc_id"], r["tie"], part["start"], part["start"] + len(part["data"])))
    return list(firsts.values()), ranges


def spots(batch: pa.RecordBatch, shared: np.ndarray, length: int) -> tuple[list[int], list[bytes]]:
    """The segments of a batch of documents, as packed ``SPOT`` rows by part of their anchors.

    Of equal texts only the first is looked at. Segments that equal an earlier one of the batch are settled here
    and travel as ranges, so that a very common passage has one row in a batch, not one for each document.
    """
    none = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
    ids, ties = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("tie").to_numpy()
    order = np.lexsort((ties, ids, none))
    order = order[np.sort(np.unique(ties[order], return_index=True)[1])]
    found, digests = [], []
    for i in order.tolist():
        data = batch.column("text")[i].as_py().encode("utf-8", "surrogatepass")
        found.append(segments(data, length))
        starts, counts, ats = (x.tolist() for x in found[-1][1:])
        digests.append(np.array([xxhash.xxh3_64_intdigest(data[b: b + n + length - 1], at) for b, n, at in zip(starts, counts, ats)], dtype=np.uint64))
    if not sum(map(len, digests)):
        return [], []
    doc = np.repeat(order, [len(f[0]) for f in found])
    anchor, start, count, at = (np.concatenate(x) for x in zip(*found))
    # anchors have small hashes, so these are spread out first; shorter numbers take less room
    anchor = (anchor.view(np.uint64) * np.uint64(ODD)) & ~np.uint64((1 << 24) - 1)
    digest = np.concatenate(digests) >> np.uint64(16)
    by = np.lexsort((digest, anchor))
    again = np.zeros(len(by), dtype=bool)
    again[by[1:]] = (anchor[by[1:]] == anchor[by[:-1]]) & (digest[by[1:]] == digest[by[:-1]])
    settled, by = np.flatnonzero(again), by[~again[by]]
    apart = np.append(True, (np.diff(settled) > 1) | (np.diff(doc[settled]) != 0))[: len(settled)]
    head, tail = settled[apart], settled[np.append(apart[1:], True)[: len(settled)]]
    rows = np.zeros(len(by) + len(head), dtype=SPOT)
    at_row = np.concatenate([by, head])
    rows["anchor"][: len(by)], rows["digest"][: len(by)] = anchor[by], digest[by]
    rows["anchor"][len(by):] = (np.arange(len(head), dtype=np.uint64) % np.uint64(PARTS)) << np.uint64(64 - PART_BITS)
    rows["at"][: len(by)], rows["at"][len(by):] = at[by], -1
    rows["start"] = start[at_row]
    rows["size"] = (start + count)[np.concatenate([by, tail])] + length - 1 - start[at_row]
    rows["none"], rows["id"] = none[doc[at_row]], ids[doc[at_row]]
    rows["told"] = rows["none"] | may_repeat(shared, rows["id"])
    rows["tie"] = np.where(rows["told"], ties[doc[at_row]], 0)
    part = (rows["anchor"] >> np.uint64(64 - PART_BITS)).astype(np.int64)
    if len(head):
        by = np.argsort(part, kind="stable")
        rows, part = rows[by], part[by]
    edges = np.append(np.flatnonzero(np.append(True, np.diff(part) != 0)), len(part)).tolist()
    table = rows.view(np.uint8).reshape(len(rows), SPOT.itemsize)  # column by column, bytes that hardly change compress well
    return part[edges[:-1]].tolist(), [table[a:b].T.tobytes() for a, b in zip(edges, edges[1:])]


def compare(packed: list[bytes], crowded: int) -> list:
    """Settle the segments of some anchors: columns ``doc_id``, ``tie``, ``start``, ``end``, ``at`` and ``crowded``.

    Of equal segments all but the first are repeats as a whole; ``at`` is NULL there. The first ones are returned with
    the place of their anchor if their anchor has different segments, which must be sorted then.
    """
    rows = np.concatenate([np.frombuffer(p, np.uint8).reshape(SPOT.itemsize, -1).T.copy().view(SPOT).ravel() for p in packed])
    settled, rows = rows[rows["at"] < 0], rows[rows["at"] >= 0]
    rows = rows[twice(rows["anchor"])]
    rows = rows[np.lexsort([rows[c] for c in ("start", "tie", "id", "none", "digest", "anchor")])]
    other = np.append(True, rows["anchor"][1:] != rows["anchor"][:-1])[: len(rows)]
    new = other | np.append(True, rows["digest"][1:] != rows["digest"][:-1])[: len(rows)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = np.zeros(len(rows), dtype=bool)
    for c in ("none", "id", "tie", "start"):  # equal rows share their places
        later |= rows[c] != rows[c][first]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(other))[np.cumsum(other) - 1] if len(rows) else np.zeros(0, np.int64)
    sort = new & (kinds > 1)
    out = np.concatenate([settled, rows[later], rows[sort]])
    whole = np.arange(len(out)) < len(out) - sort.sum()
    many = np.concatenate([np.zeros(whole.sum(), dtype=bool), kinds[sort] > crowded])
    return [pa.array(out["id"], mask=out["none"]), pa.array(out["tie"], mask=~out["told"]), pa.array(out["start"]),
            pa.array(out["start"] + out["size"]), pa.array(out["at"], mask=whole), pa.array(many)]


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Byte ranges (``doc_id``, ``tie``, ``start``, ``end``) of strings that have occurred before.

    Digests of all segments are compared first, packed by anchor. Bytes travel only for the first of equal
    segments, where the segments of one anchor differ. What is moved and stored grows in proportion to the texts.
    """
    spark, rows, crowded = docs.sparkSession, keyed(docs), CROWDED
    # most documents are known by their id alone; the tie travels only where different texts share an id
    ids = stored(spark, rows.groupBy("doc_id").agg(F.min("tie").alias("low"), F.max("tie").alias("high")), "document-ids")
    shared = spark.sparkContext.broadcast(bitmap(ids.where("low <> high AND doc_id IS NOT NULL").select(F.col("doc_id").alias("key"))))
    parts = arrow_schema("part int, spots binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // TAKEN
            edges = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), batch.num_rows]
            for a, b in pairwise(edges):
                yield record_batch(parts, spots(batch.slice(a, b - a), shared.value, length))

    packed = rows.mapInArrow(pack, "part int, spots binary")
    columns = "doc_id long, tie long, start int, end int, at int, crowded boolean"
    settled = arrow_schema(columns)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns)))
        for _, some in groupby(pairs, key=lambda pair: pair[0]):
            yield record_batch(settled, compare([spots for _, spots in some], crowded))

    found = packed.repartition("part").sortWithinPartitions("part").mapInArrow(settle, columns)
    found = found.groupBy("doc_id", "tie").agg(F.collect_list(F.struct("start", "end", "at", "crowded")).alias("spots"))
    found = found.withColumn("known", F.coalesce("tie", "doc_id")).join(ids.select(F.col("doc_id").alias("known"), "low"), "known", "left")
    found = stored(spark, found.select("doc_id", F.coalesce("tie", "low").alias("tie"), "spots"), "segments")
    later = found.select("doc_id", "tie", F.inline(F.filter("spots", lambda s: s["at"].isNull()))).select("doc_id", "tie", "start", "end")

    def surroundings(which: Column) -> DataFrame:
        """The bytes of the segments to be sorted, of anchors that are crowded or not."""
        wanted = with_key(found.select("doc_id", "tie", F.filter("spots", lambda s: s["at"].isNotNull() & (s["crowded"] == which)).alias("spots")))
        both = dealt(docs).join(wanted.where(F.size("spots") > 0).drop("doc_id", "tie"), KEY).drop(*KEY)
        columns = "none boolean, doc_id long, tie long, anchor long, at int, start int, data binary"
        kind = arrow_schema(columns)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = set()  # rows that repeat id and text share their places
            for batch in batches:
                out: list[tuple] = []
                for doc_id, tie, text, some in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tie", "text", "spots"))):
                    if (doc_id, tie) not in seen:
                        seen.add((doc_id, tie))
                        data = text.encode("utf-8", "surrogatepass")
                        for s in some:
                            start, at = s["start"], s["at"]
                            anchor = xxhash.xxh3_64_intdigest(data[start + at: start + at + RUN]) - (1 << 63)
                            out.append((doc_id is None, doc_id, tie, anchor, at, start, data[start: s["end"]]))
                if out:
                    yield record_batch(kind, zip(*out))

        return both.mapInArrow(cut, columns)

    few = surroundings(F.lit(False)).repartition("anchor").sortWithinPartitions("anchor")
    kind = arrow_schema("doc_id long, tie long, start int, end int")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def solve(some: list[dict]) -> pa.RecordBatch:
            some, out = _in_common(some, length)
            numbers: dict[int, int] = {}
            anchor = [numbers.setdefault(r["anchor"], len(numbers)) for r in some]
            first = [(r["none"], r["doc_id"] or 0, r["tie"], r["start"], r["at"]) for r in some]
            marks = repeated_strings([r["data"] for r in some], anchor, first, length)
            out += [(r["doc_id"], r["tie"], r["start"] + s, r["start"] + s + length) for r, m in zip(some, marks) for s in m]
            return record_batch(kind, list(zip(*out)) or [[]] * 4)

        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > TOGETHER and row["anchor"] != held[-1]["anchor"]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["data"])
        if held:
            yield solve(held)

    def _strings(batch: pa.RecordBatch):
        out = [(r["none"], r["doc_id"], r["tie"], r["start"] + s, xxhash.xxh3_128_digest(r["data"][s: s + length]))
               for r in batch.to_pylist() for s in range(len(r["data"]) - length + 1)]
        return list(zip(*out)) or [[]] * 5

    # an anchor with thousands of different surroundings is spread out by string instead of held in one task
    many = map_arrow(surroundings(F.lit(True)).select("none", "doc_id", "tie", "start", "data"), _strings,
                     "none boolean, doc_id long, tie long, start int, digest binary")
    ahead = many.groupBy("digest").agg(F.min(place("tie", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    spread = many.join(ahead, "digest").where(place("tie", "start") != F.col("first")).select("doc_id", "tie", "start", (F.col("start") + length).alias("end"))
    return later.union(few.mapInArrow(sort, "doc_id long, tie long, start int, end int")).union(spread)


def without_repeats(docs: DataFrame, *, length: int = 100, with_text: bool = False) -> DataFrame:
    """A row per document with what is left once all bytes of repeated strings are removed."""
    return cut_out(docs, repeated_spans(docs, length), least=0, shortest_copy=length, with_text=with_text)
