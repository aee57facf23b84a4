"""Connected components of a graph given as links, for graphs of any size.

Alternates the large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond"): every step is a grouped minimum and a
join, so no component is ever gathered in one task, and the number of rounds
grows with the logarithm of the graph. Each round is written to the shared
folder, which cuts the lineage; a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import materialize, remove_own_folder


def connected_components(links: DataFrame, workspace: str) -> DataFrame:
    """The component of every linked node.

    `links` has two columns of one orderable type, one row per link; direction,
    repeats, self-links and rows with a NULL do not matter. Returns `node` and
    `root` (the smallest node of the component) for each node that is linked to
    another one. An empty table gives an empty result.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    path = f"{workspace}/round-0"
    edges, before, step = materialize(edges, path), None, 0
    while (now := _digest(edges)) != before:
        before, step = now, step + 1
        nxt = f"{workspace}/round-{step}"
        edges = materialize(_small_star(_large_star(edges)), nxt)
        remove_own_folder(spark, path)
        path = nxt
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        both.where("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours, and the node itself, to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest.select("high", F.col("least").alias("low"))).distinct()
