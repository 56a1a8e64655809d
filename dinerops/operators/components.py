"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node after the smallest node that links reach.

    ``links`` has two columns of one type, in any order and direction; repeated links,
    links to itself and links with a null end add nothing.  Returns ``node`` and
    ``component`` for nodes with a link to another node.

    Rounds of two steps: every node passes its smallest neighbour first to its larger
    neighbours and then to its smaller ones.  Links shrink to stars around the smallest
    node of each component.  Rounds go on until the links no longer change; a chain of n
    nodes takes about log n of them.  A node's smallest neighbour is an aggregate that
    combines before the shuffle, so a node with very many links needs no large task.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).filter(
        "node <> component and node is not null and component is not null"
    ).distinct()
    now = stage(now, "links")
    before = _mark(now)
    while True:
        both = now.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(
            now.select(F.col("component").alias("u"), F.col("node").alias("v"))
        )
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("node"), F.col("m").alias("component"))
        now = stage(
            small.unionByName(least.select(F.col("u").alias("node"), F.col("m").alias("component"))).distinct(),
            "links",
        )
        after = _mark(now)
        if after == before:
            return now
        before = after


def _mark(links: DataFrame) -> tuple:
    """Equal marks mean equal sets of links, but for a chance of one in 2**64."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())
