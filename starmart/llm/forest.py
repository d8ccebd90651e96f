"""Nearest neighbours by inner product, through a forest of random-projection trees.

Each tree splits the space again and again: two vectors of a node are drawn, and the others fall to
the side of the one they lie closer to. The trees are fitted to a bounded sample of vectors, then
every vector is sent down every tree. A query opens its share of the leaves of all trees, those behind the
nearest borders first; the vectors in those leaves are ranked by their exact inner product in double precision.
The table is dealt into parts of bounded size, and each part is searched by itself.

Equal vectors are indexed once, with as many of their smallest ids as a result can hold. Vectors that
are NULL, empty, zero or hold NULL or non-finite components, or that differ in length from the first,
take no part. Rows that repeat an id and vector count once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.batches import arrow_schema, record_batch, stored

#: About how many vectors, and how many queries, one task holds.
PART = 10_000


@dataclass(frozen=True)
class Tree:
    """Inner nodes with a hyperplane each; a child below zero is leaf ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray


def grow(sample: np.ndarray, leaf: int, random: np.random.Generator) -> Tree:
    """Split a sample until no part has more than ``leaf`` vectors."""
    normals, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), -1, 0)]
    while todo:
        own, parent, side = todo.pop()
        name = len(normals)
        if len(own) <= leaf:
            leaves += 1
            name = -leaves
        else:
            a, b = sample[random.choice(own, 2, replace=False)]
            normal = a / np.linalg.norm(a) - b / np.linalg.norm(b)
            if not normal.any():
                normal = random.standard_normal(sample.shape[1])
            at = sample[own] @ normal
            offset = np.median(at)  # halves, so that no leaf stays large
            low = own[np.argsort(at, kind="stable")[: len(own) // 2]]
            normals.append(normal / np.linalg.norm(normal))
            offsets.append(offset / np.linalg.norm(normal))
            children.append([0, 0])
            todo += [(low, name, 0), (np.setdiff1d(own, low), name, 1)]
        if parent >= 0:
            children[parent][side] = name
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2))


def leaves(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls into."""
    at = np.full(len(vectors), 0 if len(tree.normals) else -1)
    while len(inner := np.flatnonzero(at >= 0)):
        node = at[inner]
        right = np.einsum("ij,ij->i", vectors[inner], tree.normals[node]) > tree.offsets[node]
        at[inner] = tree.children[node, right.astype(np.int64)]
    return -1 - at


def distances(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """Per vector and leaf: the squared distances from all borders that lie between them, summed."""
    margins = vectors @ tree.normals.T - tree.offsets
    far, inner = np.zeros((len(vectors), len(tree.normals) + 1)), {0: np.zeros(len(vectors))}
    for node, children in enumerate(tree.children.tolist()):  # parents come before their children
        own = inner.pop(node)
        for child, wrong in zip(children, (margins[:, node], -margins[:, node])):
            crossed = own + np.maximum(wrong, 0) ** 2
            if child < 0:
                far[:, -1 - child] = crossed
            else:
                inner[child] = crossed
    return far


def best(trees: list[Tree], share: int, queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``k`` vectors of largest inner product in the ``share`` leaves nearest to it, as pairs of positions.

    Ties go to the vector that comes first."""
    far = np.hstack([distances(t, queries) for t in trees])
    share = min(share, far.shape[1])
    opened = np.zeros(far.shape, dtype=bool)
    np.put_along_axis(opened, np.argpartition(far, share - 1, axis=1)[:, :share], True, axis=1)
    scores = np.full((len(queries), len(vectors)), -np.inf)
    first = 0
    for tree in trees:
        cells = leaves(tree, vectors)
        for cell in np.unique(cells):
            who, own = np.flatnonzero(opened[:, first + cell]), np.flatnonzero(cells == cell)
            scores[np.ix_(who, own)] = queries[who] @ vectors[own].T
        first += len(tree.normals) + 1
    k = min(k, len(vectors))
    least = np.partition(scores, len(vectors) - k, axis=1)[:, len(vectors) - k]
    query, vector = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((vector, -scores[query, vector], query))
    query, vector = query[order], vector[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vector[kept]


def _valid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x <> 0)")
    rows = rows.where("forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))").distinct()
    size = rows.agg(F.min_by(F.size("vector"), "id")).first()[0]
    return rows.where(F.size("vector") == (size or 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
               trees: int = 8, leaf: int = 200, sample: int = 20_000, share: float = 0.15, seed: int = 11) -> DataFrame:
    """The ``k`` vectors nearest to each query, itself left out: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``sample`` bounds the vectors that each tree is fitted to, ``leaf`` the part of them in one leaf,
    and ``share`` is the part of all leaves that a query opens, at least three per tree: more finds more. Every vector is
    indexed. Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    rows = _valid(vectors, id_column, vector_column)
    order = W.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    rows = rows.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    rows = stored(spark, rows.select("vector", "ids", F.col("ids")[0].alias("first")), "vectors")
    asked = _valid(queries, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector"))

    picked = rows.orderBy(F.xxhash64("first", F.lit(seed)), "first").limit(sample).select("vector").toArrow()
    random = np.random.default_rng(seed)
    space = _matrix(picked.column(0)) if picked.num_rows else np.zeros((0, 1))
    asked = asked.where(F.size("vector") == space.shape[1])
    forest = spark.sparkContext.broadcast([grow(space, leaf, random) for _ in range(trees)])  # bounded by the sample
    most = max(3 * trees, round(share * sum(len(t.normals) + 1 for t in forest.value)))
    # Each part of the vectors meets each part of the queries once; no part grows with the table.
    asked = stored(spark, asked, "queries")
    parts, blocks = rows.count() // PART + 32, asked.count() // PART + 1
    part, block = F.pmod(F.xxhash64("first"), F.lit(parts)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    filed = rows.select("first", "vector", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    opened = asked.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"))
    kind = arrow_schema("id long, first long, score double")

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best of one part for each query: one more than asked for, as one may be itself."""
        if not left.num_rows or not right.num_rows:
            return kind.empty_table()
        left = left.sort_by("first")
        x, firsts, out = _matrix(left.column("vector")), left.column("first").to_numpy(), []
        for start in range(0, right.num_rows, 512):
            some = right.slice(start, 512)
            q = _matrix(some.column("vector"))
            query, vector = best(forest.value, most, q, x, k + 1)
            out.append(record_batch(kind, [some.column("id").to_numpy()[query], firsts[vector], np.einsum("ij,ij->i", q[query], x[vector])]))
        return pa.Table.from_batches(out)

    found = filed.groupBy("part", "block").cogroup(opened.groupBy("part", "block")).applyInArrow(rank, "id long, first long, score double")
    nearest = W.partitionBy("id").orderBy(F.desc("score"), "first")
    found = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    every = found.join(rows.select("first", "vector", "ids"), "first").select("id", F.explode("ids").alias("vec_id"), "score").where("id <> vec_id")
    every = every.groupBy("id", "vec_id").agg(F.max("score").alias("score"))
    last = W.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
