"""Connected components of links that no single machine has to hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, for the links ``a``-``b``
    among nodes 0 to ``n - 1``; at most one link a node."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            nodes = np.flatnonzero(root != np.arange(n))
            return nodes, root[nodes]
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of each linked ``node``'s component.

    ``links`` has the columns ``a`` and ``b``.  Each round first moves every node's larger
    neighbours to its smallest neighbour, then its smaller ones, until each node points at its
    component's smallest node.  Minima are aggregated before the shuffle and the rounds are
    stored tables, so a node with very many links is no burden.  Nodes without a link to another
    node have no row.
    """
    pointing = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component_links",
    )
    before = None
    while True:
        now = pointing.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == before or not now[0]:
            return pointing.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = pointing.unionByName(pointing.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct(), "component_links")
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pointing = stored(smaller.unionByName(least.withColumnRenamed("low", "b")).distinct(), "component_links")
