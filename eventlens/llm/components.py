"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.rows import cut


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b): component is the smallest node reachable.

    Large-star and small-star steps in turn: each links neighbours to the smallest node nearby, so
    paths shorten quickly and no node's neighbours are gathered in one place. Ends when a round
    changes nothing. Loops (a = b) name isolated nodes. Edges with a null end are ignored.
    """
    edges = cut(edges.filter("a IS NOT NULL AND b IS NOT NULL").distinct())
    loops, links = edges.filter("a = b").select("a"), edges.filter("a <> b")
    before = None
    while True:
        links = cut(_small_star(_large_star(links)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).union(loops.select("a")).distinct()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    alone = roots.join(found.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    return found.union(alone)


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours link to the smallest of it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours link to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()
