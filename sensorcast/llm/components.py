"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.storage import drop_stored, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node.

    links: columns a and b (bigint), each link once in either direction; repeats and self-links are harmless.
    Returns node and component for every node that has a link. Rows with a null end are left out.

    Links are rewired towards smaller nodes until every node points at the smallest one of its component: first all
    larger neighbours of a node are tied to its smallest neighbour, then all smaller ones. The number of rounds grows
    with the logarithm of the longest path. Smallest neighbours are combined before they are shuffled, and the joins
    hold one row per link, so a node with very many links is no group in memory.
    """
    ends = links.select("a", "b").where("a <> b")
    edges = stored(_oriented(ends), "components")
    while True:
        larger = _tied(_both_ways(edges), "v > u")
        smaller = _tied(larger, "true", with_self=True)
        new = stored(smaller, "components")
        unchanged = _checksum(new) == _checksum(edges)
        drop_stored(edges)
        edges = new
        if unchanged:
            break
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return nodes.unionByName(roots)


def _oriented(ends: DataFrame) -> DataFrame:
    """Links as u > v, each once."""
    return ends.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _tied(edges: DataFrame, which: str, with_self: bool = False) -> DataFrame:
    """Tie the chosen neighbours v of each u (and u itself) to the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = edges.where(which).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if with_self:
        tied = tied.unionByName(least.select("u", F.col("m").alias("v")))
    return tied.where("u > v").distinct()


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v") % 1000003)).first())
