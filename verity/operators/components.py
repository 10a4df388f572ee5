"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verity.session import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest of them: its larger neighbours, or its smaller ones and itself."""
    if larger:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.min("b").alias("_low")).withColumn("_low", F.least("a", "_low"))
    tied = edges.join(least, "a")
    if larger:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        tied = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("_low").alias("b"))
    return tied.filter("a <> b").distinct()


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``component``.

    Large and small stars alternate until nothing changes, in about log(n)
    rounds, each written to the shared folder. No task holds a component;
    a node's neighbours are reduced to their minimum before they are moved.
    Null nodes and links of a node to itself are left out.
    """
    known = edges[left].isNotNull() & edges[right].isNotNull() & (edges[left] != edges[right])
    rows = edges.filter(known).select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    rows, before = stored(rows.distinct(), "links"), None
    while True:
        mark = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                rows.select("b", "b").distinct()
            )
        before = mark
        rows = stored(_stars(_stars(rows, larger=True), larger=False), "links")
