"""Connected components of a table of links, and union-find for the links inside one task.

Links and labels stay distributed. In each round every label takes the smallest
label beside it and the links are rewritten to the new labels; links within one
label go. Labels start as hashes of the ids: in a chain of ids in ascending order,
such as the versions of a page, each round then still merges a fixed share of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position that each of ``n`` positions reaches over the pairs (left, right)."""
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(left.tolist(), right.tolist()):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return np.array([find(x) for x in range(n)], dtype=np.int64)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes in ``links`` (a, b)."""
    links = materialize(links.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("label", F.xxhash64("node"))
    pairs = links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).where("a != b")
    while not pairs.isEmpty():
        beside = pairs.union(pairs.select("b", "a")).groupBy(F.col("a").alias("label")).agg(F.min("b").alias("least"))
        moved = materialize(beside.select("label", F.least("label", "least").alias("to")))
        labels = materialize(labels.join(moved, "label", "left").select("node", F.coalesce("to", "label").alias("label")))
        pairs = materialize(
            pairs.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
            .where("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
