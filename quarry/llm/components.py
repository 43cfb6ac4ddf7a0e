"""Connected components of a link table, by alternating star contraction.

Each step points every node of a neighbourhood at its smallest member, so
long chains shrink in a logarithmic number of steps.  Links stay in Spark;
each step's result is checkpointed to shared storage, so lineage stays short
and lost executors cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.scratch import saved


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (its first two columns):
    root is the smallest node that links reach.  Nodes without a link to
    another node, and null ends, are left out; an empty table gives none."""
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = saved(edges.where("a <> b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        edges = saved(_small_star(_large_star(edges)), "links")
