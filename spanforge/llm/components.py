"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforge.session import cut_lineage


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that join the same nodes: each node with the smallest node it reaches.

    A dense group of n nodes can hold n² links; this leaves fewer than n.
    """
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = flat[: len(a)], flat[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        for side in (left, right):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        while not np.array_equal(jumped := new[new], new):
            new = jumped
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(node, component)``, the smallest node of each component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Both are a grouped
    minimum (combined before the shuffle) and a join, so a node with very many
    links costs no more than its rows. The link table is written to the shared
    checkpoint folder after each round. Nodes without links do not appear.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = cut_lineage(tidy(links))
    before = state(links)
    while before[0]:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = tidy(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))))
        links = cut_lineage(tidy(small))
        after = state(links)
        if after == before:
            break
        before = after
    own = F.struct(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("component")), own))).distinct()
