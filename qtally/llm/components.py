"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qtally.llm.common import staged


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with an edge to another node; component is the
    smallest node that can be reached. Nulls and loops are no edges.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): every node passes its smallest neighbour
    on to the others, which never adds edges, until each group is one star. A node with
    very many edges is only ever aggregated or joined, never gathered."""
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links, before = staged(links, "links"), None
    while (state := _fingerprint(links)) != before:
        before = state
        if not state[0]:
            return links
        links = staged(_small_star(_large_star(links)), "links")
    return links.union(links.select("component", "component").distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (
        both.join(least, "node").where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.least("node", "least").alias("component")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("component").alias("least"))
    moved = links.join(least, "node").where(F.col("component") != F.col("least")).select("component", "least")
    return moved.union(least).toDF("node", "component").distinct()
