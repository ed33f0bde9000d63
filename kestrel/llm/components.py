"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kestrel.session import materialize


def _to_minimum(edges: DataFrame, compare_larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node around it."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    tied = edges.join(least, "u")
    if compare_larger:
        tied = tied.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        pairs = F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v")))
        tied = tied.select(F.inline(pairs))
    return tied.where(F.col("u") != F.col("v")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for links ``u``, ``v`` (long).

    Alternates two steps, each a grouped minimum and a join: larger neighbours are tied to a
    node's minimum, then smaller ones. The number of links never grows, and the graph becomes
    one star for each component after a few rounds. Every round is written to the shared
    folder, so a lost executor costs a re-read. Nodes without links are not returned; an
    empty graph gives an empty result. Repeated links and links to itself are harmless.
    """
    edges = links.where(F.col("u") != F.col("v")).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges, before = materialize(edges.distinct(), "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(_to_minimum(_to_minimum(both, True), False), "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
