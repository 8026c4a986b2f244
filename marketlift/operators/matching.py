"""Near-duplicate entity candidates and their clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.text import deletion_neighbourhood
from marketlift.sources.store import use_checkpoint_dir


def near_duplicate_pairs(
    records: DataFrame, id_col: str, name_col: str, normalized: F.Column, max_distance: int = 1
) -> DataFrame:
    """Unordered pairs of records with different ids whose normalized names are
    within ``max_distance`` edits (Unicode characters).

    Records are blocked on their deletion neighbourhoods, which is exact for the
    bound: every qualifying pair shares a neighbourhood string, and only pairs
    that share one are compared.
    """
    base = records.select(
        F.col(id_col).alias("__id"), F.col(name_col).alias("__name"), normalized.alias("__norm")
    ).where(F.col("__norm").isNotNull())
    blocks = base.select("*", F.explode(deletion_neighbourhood(F.col("__norm"), max_distance)).alias("__b"))
    a = blocks.select(*[F.col(c).alias(f"a{c}") for c in ("__id", "__name", "__norm", "__b")])
    b = blocks.select(*[F.col(c).alias(f"b{c}") for c in ("__id", "__name", "__norm", "__b")])
    pairs = a.join(b, (a["a__b"] == b["b__b"]) & (a["a__id"] < b["b__id"]), "inner")
    pairs = pairs.select("a__id", "b__id", "a__name", "b__name", "a__norm", "b__norm").distinct()
    dist = F.levenshtein(F.col("a__norm"), F.col("b__norm")).cast("int")
    return pairs.withColumn("distance", dist).where(F.col("distance") <= max_distance)


def connected_components(edges: DataFrame, src: str, dst: str, checkpoint_every: int = 4) -> DataFrame:
    """(node, component) where component is the smallest node id reachable.

    Minimum-label propagation over the edge list until no label changes. Each
    round is a join and an aggregation; the lineage is cut with a reliable
    checkpoint every few rounds. The driver only reads one count per round.
    """
    use_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed(
        "a", "node"
    )
    rounds = 0
    while True:
        rounds += 1
        nbr = both.join(labels, both["b"] == labels["node"]).select(
            F.col("a").alias("node"), F.col("label").alias("nlabel")
        )
        new = labels.join(nbr.groupBy("node").agg(F.min("nlabel").alias("nlabel")), "node", "left")
        new = new.select("node", F.least("label", F.coalesce("nlabel", "label")).alias("label"))
        if rounds % checkpoint_every == 0:
            new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = new
        if changed == 0:
            return labels
