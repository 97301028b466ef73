"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """node and component, its smallest reachable node, for all nodes of `links` (a, b).

    Alternates two steps until nothing changes: every node hands the smallest node next
    to it to its larger neighbours, then to its smaller ones. Both keep components whole
    and lead to stars around the smallest nodes, in few steps even for long chains.
    Neighbours are only ever reduced to their minimum, never gathered.
    """
    downward = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(downward.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(edges.where("a <> b").distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        pairs = F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
                                  F.struct(F.greatest("b", "least").alias("a"), F.col("least").alias("b"))))
        edges = stored(edges.join(least, "a").select(pairs.alias("pair")).select("pair.*").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
