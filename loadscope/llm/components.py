"""Groups of linked rows: connected components of an edge table, and of a few edges in memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node of ``edges`` (long columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for every node that is not itself the
    smallest of its component.  Each pass links every node's neighbours to the
    smallest of them, first upwards and then downwards, until the edges are
    stars around the smallest nodes.  Both steps are a grouped minimum, which
    Spark combines before the shuffle, and a join with the stored minima.  So
    the join reads both sides straight from a shuffle, and Spark can split a
    node with very many neighbours over several tasks.
    """
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    links = written(links, "component-links")
    seen = None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = written(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "component-minima")
        raised = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        raised = written(raised.distinct(), "component-links")
        least = written(raised.groupBy("high").agg(F.min("low").alias("least")), "component-minima")
        lowered = raised.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = written(lowered.union(least).distinct(), "component-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "component")
        seen = state


def star_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same of ``n`` nodes as ``left[i] - right[i]`` do, at most one for each node."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(label, before):
            linked = np.flatnonzero(label != np.arange(n))
            return linked, label[linked]
