"""Connected components, within one task with numpy and over a whole table with Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import stored


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of the nodes 0 to n-1 reaches over the edges (a, b)."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == label).all():
            return label
        label = new


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect what (a, b) connect: from each node to the smallest it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    low = nodes[local_labels(len(nodes), at[: len(a)], at[len(a):])]
    return nodes[nodes != low], low[nodes != low]


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with an edge.

    Alternates two steps until nothing changes: every neighbour above a node is tied to the smallest
    neighbour of that node, then every neighbour below it is. Each round is a few aggregations and
    joins on the node; the number of edges never grows, and the rounds grow with the logarithm of
    the longest path.
    """
    spark = edges.sparkSession
    tied = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    tied, before = stored(spark, tied, "edges"), None
    while True:
        both = tied.union(tied.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select("low", F.explode(F.array("a", "b")).alias("a"))
        small = small.where("a <> low").select("a", F.col("low").alias("b")).distinct()
        tied = stored(spark, small, "edges")
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.max("b")).first()
        if now == before:
            break
        before = now
    return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tied.select("b", "b").distinct())
