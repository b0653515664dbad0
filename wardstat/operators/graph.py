"""Connected components of a link graph by alternating large-star and small-star steps.

A large-star step points every larger neighbour of a node at the smallest node known in
its neighbourhood, a small-star step does the same for the smaller neighbours. Together
they at least halve long chains, so the number of rounds grows with the logarithm of a
component's longest path, not with the path. Both steps are a partially combined
minimum and a join that adaptive execution can split, so a node with very many links
does not overload one task. No round sends a table through the driver. Each round is checkpointed: plans stay small, and the work
of a lost executor is redone from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.session import checkpoint_root


def _star_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("hi") != F.col("lo")).distinct()


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each node over `links` (a, b).

    Links have no direction; links with a NULL end and links to oneself are ignored, so a
    node without any other link is not in the result. An empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    edges = _star_edges(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
            links[a].isNotNull() & links[b].isNotNull()
        )
    ).checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        seen = state
        both = edges.union(edges.select("lo", "hi"))
        lowest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("low"))
        large = _star_edges(
            both.where("lo > hi").join(lowest.hint("merge"), "hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        )
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        ends = F.explode(F.array("hi", "lo")).alias("hi")
        edges = _star_edges(large.join(lowest.hint("merge"), "hi").select(ends, F.col("low").alias("lo"))).checkpoint()


def connected_components(edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node of `edges` (node, key) with the smallest node it shares keys with.

    Nodes holding the same key are linked to the key's smallest node instead of to each
    other, so a popular key makes as many links as it has nodes, not their square.
    """
    e = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    lowest = e.groupBy("k").agg(F.min("n").alias("low"))
    labels = linked_components(e.join(lowest, "k").select("n", "low"), "n", "low")
    return (
        e.select("n").distinct().join(labels, F.col("n") == F.col("node"), "left")
        .select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
    )
