"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are scaled to whole numbers. The nearest centroid is found by an equal-average
equal-variance search: centroids are kept in the order of their mean component, the search starts at
the vector's own mean and moves outwards, and a centroid is passed over once the difference in mean,
or in mean and deviation, already exceeds the best distance found. What is left is compared exactly,
so the result is that of comparing with all centroids.

Each round is one pass over the vectors: a task sends on no more than one sum for each centroid and
component. Vectors that are NULL, of another length, or hold a component that is NULL, not finite or
too large for exact sums (65,536 and more for 64 components at the usual scale) take no part. Repeated
rows count as often as they occur. A row without an id is assigned, but no clustering starts from it.
With fewer vectors than centroids, every vector starts as a centroid; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, map_arrow, record_batch, stored

#: Bound of the sum of a vector's components, so that all squares below fit 64 bits.
REACH = 1 << 30


@dataclass(frozen=True)
class Centroids:
    """Centroids in ascending order of their sum, with their numbers and spreads."""

    numbers: np.ndarray
    vectors: np.ndarray
    sums: np.ndarray
    spreads: np.ndarray


def spread(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Number of components times standard deviation, of each vector."""
    return np.sqrt((vectors.shape[1] * np.einsum("ij,ij->i", vectors, vectors) - sums**2).astype(float))


def ordered(vectors: np.ndarray) -> Centroids:
    """Centroids numbered by row, made ready for searching."""
    sums = vectors.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    return Centroids(order, vectors[order], sums[order], spread(vectors, sums)[order])


def nearest(vectors: np.ndarray, among: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller) and its squared distance."""
    count, length = vectors.shape
    last, far = len(among.numbers) - 1, 2 * REACH + 1
    sums = vectors.sum(axis=1)
    spreads = spread(vectors, sums)
    right = np.searchsorted(among.sums, sums)
    left = right - 1
    best, number = np.full(count, (1 << 62) // length), np.full(count, last + 1)
    todo = np.arange(count)
    while len(todo):
        down = np.where(left[todo] >= 0, sums[todo] - among.sums[left[todo]], far)
        up = np.where(right[todo] <= last, among.sums[np.minimum(right[todo], last)] - sums[todo], far)
        # the mean further out differs even more: the search ends once it alone rules a centroid out
        gap = np.minimum(down, up)
        more = gap**2 <= length * best[todo]
        todo, gap, below = todo[more], gap[more], (down <= up)[more]
        at = np.where(below, left[todo], right[todo])
        left[todo[below]] -= 1
        right[todo[~below]] += 1
        # a little less than the difference in deviation, so that rounding never rules out the nearest
        apart = np.maximum(np.abs(spreads[todo] - among.spreads[at]) * (1 - 1e-9) - 1e-5, 0)
        close = gap.astype(float) ** 2 + apart**2 <= length * best[todo] * (1 + 1e-9)
        own, at = todo[close], at[close]
        apart = vectors[own] - among.vectors[at]
        distance, name = np.einsum("ij,ij->i", apart, apart), among.numbers[at]
        better = (distance < best[own]) | ((distance == best[own]) & (name < number[own]))
        best[own[better]], number[own[better]] = distance[better], name[better]
    return number, best


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    among, kind = ordered(centroids), arrow_schema("cluster int, totals array<long>")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                cluster, _ = nearest(x, among)
                order = np.argsort(cluster, kind="stable")
                names, first = np.unique(cluster[order], return_index=True)
                totals[names, 1:] += np.add.reduceat(x[order], first)
                totals[names, 0] += np.diff(first, append=len(x))
        used = np.flatnonzero(totals[:, 0])
        yield record_batch(kind, (used, list(totals[used])))

    parts = vectors.select("vector").mapInArrow(sums, "cluster int, totals array<long>")
    parts = parts.select("cluster", F.posexplode("totals").alias("place", "total"))
    new, counts = centroids.copy(), {}
    # at most one row for each centroid and component, counts (place 0) first
    for row in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).orderBy("place").collect():
        if row.place == 0:
            counts[row.cluster] = row.total
        else:
            new[row.cluster, row.place - 1] = row.total // counts[row.cluster]
    return new


def clusters(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", length: int = 64, scale: int = 256,
             count: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of every vector, with figures of the cluster and of the whole.

    A component ``x`` becomes ``floor(scale * x)``. The ``count`` vectors whose ids, after ``seed``
    and a colon, have the smallest SHA-256 digests start as centroids. Each round assigns all vectors
    and moves the centroids. Columns: the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and ``centroid_sha256`` (digest of
    the centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    whole = F.col(vector).cast("array<double>")
    fits = F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) * scale < REACH // length))
    kept = stored(spark, vectors.where((F.size(vector) == length) & fits).select(
        F.col(id).alias("id"), F.transform(whole, lambda x: F.floor(x * scale).cast("int")).alias("vector")), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id IS NOT NULL").orderBy(drawn, "vector").limit(count).collect()  # at most count rows
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, length)
    for _ in range(rounds if len(first) else 0):
        centroids = moved(kept, centroids)

    among = ordered(centroids)
    id_type = kept.schema["id"].dataType.simpleString()
    assigned = map_arrow(kept if len(first) else kept.limit(0), lambda b: (b.column("id"), *nearest(_matrix(b), among)),
                         f"id {id_type}, cluster int, distance long")
    assigned = stored(spark, assigned, "clusters")
    inertia = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    figures = [(n, total, sum(inertia.values()), sha256(",".join(map(str, centroids[n].tolist())).encode()).hexdigest())
               for n, total in inertia.items()]
    figures = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # one row for each centroid
    return assigned.join(F.broadcast(figures), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
