"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import keep


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either under one other node or above others, not both."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("under"), F.lit(0).alias("above")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("under"), F.lit(1).alias("above")))).alias("end")).select("end.*")
    places = ends.groupBy("node").agg((F.sum("under") + F.max("above")).alias("places"))
    return (places.agg(F.max("places")).first()[0] or 0) <= 1


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has bigint columns ``a`` and ``b``; nulls are ignored and links
    count in both directions. Returns ``node`` and ``component``, one row per
    node; an empty table gives an empty result.

    Each pass hangs every node's neighbours and the node itself under the
    smallest of them, first for larger neighbours and then for smaller ones
    (large-star and small-star). The number of links never grows, a node with
    very many neighbours is reduced to its minimum before they meet, and the
    passes end when the links form stars around the smallest nodes.
    """
    now = keep(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = keep(small.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The same for a graph within one task: nodes 0 to n - 1, links (a[i], b[i])."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return low
        low = new
