"""Connected components of a link table, by alternating star contraction.

Every round links the neighbours of each node to the smallest node among them:
first the larger neighbours, then the smaller ones.  The links of a component
shrink to a star around its smallest node in a logarithmic number of rounds.
Links stay distributed throughout; only their count and checksum reach the
driver, to notice that a round changed nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breakline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Links with a null end and
    links from a node to itself connect nothing and are left out, so a node
    without other links has no row.  An empty table gives an empty result.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges = materialize(edges.distinct())
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges))
        state, before = _state(edges), state
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    lowest = materialize(
        edges.select("node", F.col("low").alias("other"))
        .unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("other")))
        .groupBy("node")
        .agg(F.min("other").alias("lowest"))
        .filter("lowest < node")
    )
    larger = edges.select(F.col("low").alias("node"), F.col("node").alias("larger"))
    moved = larger.join(lowest, "node", "left").select(
        F.col("larger").alias("node"), F.coalesce("lowest", "node").alias("low")
    )
    return materialize(moved.distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    lowest = materialize(edges.groupBy("node").agg(F.min("low").alias("lowest")))
    moved = edges.join(lowest, "node").filter("low <> lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return materialize(moved.unionByName(lowest.withColumnRenamed("lowest", "low")).distinct())
