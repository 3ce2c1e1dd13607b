"""Connected components: within one task by arrays, across tasks by star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.batches import stored


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges and, for each, the smallest node that it is connected to."""
    nodes, index = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = index[:len(left)], index[len(left):]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def star_step(edges: DataFrame) -> DataFrame:
    """One contraction of edges (``high, low``): nodes move to the smallest neighbour seen."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    large = (both.where("other > node").join(least, "node")
             .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    least = large.groupBy("node").agg(F.min("other").alias("least"))
    small = (large.join(least, "node")
             .select(F.explode(F.array("node", "other")).alias("high"), F.col("least").alias("low"))
             .where("high > low"))
    return small.distinct()


def roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``high, low`` with high > low) that is no root.

    The root is the smallest node of the component. Edges are stored after each contraction; the
    number of contractions grows with the logarithm of the number of nodes.
    """
    edges = stored(edges.distinct())
    while True:
        loose = edges.groupBy("high").count().where("count > 1").limit(1).count()
        if not loose and edges.join(edges.select(F.col("high").alias("low")), "low",
                                    "left_semi").limit(1).count() == 0:
            return edges.toDF("node", "root")
        edges = stored(star_step(edges))
