"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmscope.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; ``component`` is its smallest node.

    Alternates two rewrites of the links until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller neighbours are.  Each rewrite keeps the
    components and shortens the paths, so the number of passes grows with the logarithm of the
    longest path.  A node's smallest neighbour is a partial aggregate joined back, so a node with
    very many links is not gathered in one task.  Links with a null end and links of a node to
    itself are ignored; an empty table gives an empty result.
    """
    edges = _downward(links.select("a", "b"))
    edges = scratch.save(edges, "component-links")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = scratch.save(_downward(large), "component-stars")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(lowest.select("a", F.col("low").alias("b")))
        edges = scratch.save(_downward(small), "component-links")
        scratch.drop("component-stars")
        scratch.drop_older("component-links")
        before, seen = seen, _fingerprint(edges)
        if before == seen:
            break
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return nodes.union(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
