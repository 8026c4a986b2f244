"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.sources.store import use_checkpoint_dir


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    With larger_only, each node moves its larger neighbours; otherwise it moves itself
    and its smaller ones. The smallest neighbour is an aggregate, so a node with many
    edges is reduced before the shuffle, and the join may be split at a hot node.
    """
    if larger_only:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    moved = around.join(smallest, "node")
    if larger_only:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); component is the smallest node reachable.

    The number of rounds grows with the logarithm of the graph's size, also for long
    chains. Each round ends in a checkpoint, so a lost executor costs one round at most,
    and the driver reads one row of totals from it.
    """
    use_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        edges = _point_to_smallest(_point_to_smallest(edges, True), False).checkpoint()
        totals = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if totals == before:
            break
        before = totals
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
