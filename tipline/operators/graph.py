"""Connected components of an undirected graph, as DataFrame joins.

Alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which converge in
O(log^2 n) rounds, unlike label propagation whose rounds grow with the
graph's diameter.  Every round is a pair of partial aggregates and joins over
the edge list; lineage is cut each round with a reliable checkpoint.  A hub
node with very many edges is one skewed join key, which adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipline.session import checkpoint_root


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``, without duplicates or loops."""
    return edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")) \
        .where(F.col("hi") != F.col("lo")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least_seen = both.groupBy("u").agg(F.min("v").alias("m")) \
        .withColumn("m", F.least("m", "u"))
    out = both.join(least_seen, "u").where(F.col("v") > F.col("u")) \
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalise(out)


def _small_star(edges: DataFrame) -> DataFrame:
    least_below = edges.groupBy(F.col("hi").alias("u")).agg(F.min("lo").alias("m"))
    moved = edges.join(least_below, edges.hi == least_below.u) \
        .select(F.col("lo").alias("a"), F.col("m").alias("b"))
    kept = least_below.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalise(moved.unionByName(kept))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every edge joins a node to the least node of its component.

    That holds if no node has two smaller neighbours, or both a smaller and a larger one.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("hi").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("lo").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger")) \
        .where("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, component, size)`` for every node on an edge; the component is its least node."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    current = _normalise(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))).checkpoint()
    while not _is_settled(current):
        current = _small_star(_large_star(current)).checkpoint()
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
        .unionByName(current.select(F.col("lo").alias("node"), F.col("lo").alias("component"))) \
        .groupBy("node").agg(F.min("component").alias("component"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select("node", "component", "size")


def fewest_steps(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that can be reached along directed ``edges`` (source, target), with the fewest steps.

    ``starts`` holds pairs of an origin and a node to start from, under any two
    names; the result has these names and ``steps``, and leaves out the starts
    themselves.  Each round moves every origin's frontier one step, so the rounds
    are as many as the longest shortest way, and circles end by themselves.
    """
    checkpoint_root(edges.sparkSession)
    origin, node = starts.columns
    edges = edges.select(F.col("source").alias(node), F.col("target").alias("_target")).checkpoint()
    # Only nodes with an edge to them can be met again.
    seen = starts.join(edges.select(F.col("_target").alias(node)).distinct(), node, "left_semi") \
        .select(origin, node, F.lit(0).alias("steps")).checkpoint()
    frontier, steps = starts, 0
    while True:
        steps += 1
        frontier = frontier.join(edges, node).select(origin, F.col("_target").alias(node)).distinct() \
            .join(seen, [origin, node], "left_anti").checkpoint()
        if frontier.isEmpty():
            return seen.where("steps > 0")
        seen = seen.unionByName(frontier.withColumn("steps", F.lit(steps)))
        if steps % 8 == 0:  # keeps the plan of a long search short
            seen = seen.checkpoint()
