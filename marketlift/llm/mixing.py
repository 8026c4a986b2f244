"""Order documents so that every stretch of the result holds its sources at target weights.

Each source gets a whole number of places in a round, in proportion to its weight. Within
a round of C places, block i of a source with c places is released at floor(i C / c) and
due at ceil((i + 1) C / c); the released block with the earliest deadline takes the next
place. This is proportionate fair scheduling: at every place each source is less than one
block away from its share. All full rounds are alike, so one is scheduled per kind of
round, and a document's place follows from its rank in its source by arithmetic.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Places in a round. A source whose weight is below one place is pooled with the others
# like it, so a schedule never has more sources than this.
ROUND = 1000
# Weight of a source where no table is given: its document count to this power.
TEMPER = 0.5
# Documents ranked together in one task.
RANKED_TOGETHER = 20_000


def schedule_round(counts: dict[int, int]) -> dict[int, list[int]]:
    """Places of each source's blocks in one round, by earliest deadline first."""
    total = sum(counts.values())
    releases: dict[int, list[tuple[int, int]]] = {}
    for source, count in counts.items():
        for i in range(count):
            due = -((i + 1) * total // -count)
            releases.setdefault(i * total // count, []).append((due, source))
    places: dict[int, list[int]] = {source: [] for source in counts}
    ready: list[tuple[int, int]] = []
    for place in range(total):
        for block in releases.get(place, ()):
            heapq.heappush(ready, block)
        places[heapq.heappop(ready)[1]].append(place)
    return places


def schedule(sizes: dict[int, int], shares: dict[int, int]) -> list[tuple[int, int, int, int, int, list[int]]]:
    """The schedule of all rounds: (source, first round, last round, offset, round length, places).

    A source that runs out leaves its remaining places free; they are closed up, and in the
    rounds after it the others keep their proportions. Rounds alike are one entry.
    """
    full = {s: n // shares[s] for s, n in sizes.items()}
    cuts = sorted({0, *full.values(), *(r + 1 for r in full.values())})
    rows, offset = [], 0
    for first, after in zip(cuts, cuts[1:]):
        left = {s: n - first * shares[s] for s, n in sizes.items() if n > first * shares[s]}
        if not left:
            break
        used = {s: places[:left[s]] for s, places in schedule_round({s: shares[s] for s in left}).items()}
        closed = {place: k for k, place in enumerate(sorted(p for places in used.values() for p in places))}
        for source, places in used.items():
            rows.append((source, first, after - 1, offset, len(closed), [closed[p] for p in places]))
        offset += len(closed) * (after - first)
    return rows


def mixed_positions(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                    weights: dict[str, float] | None = None, seed: int = 42) -> DataFrame:
    """The rows of docs as the struct `row`, with `pool` (source number) and `position`, from 0 without gaps.

    Within a source the order is random by a hash of id and seed. Every row has exactly
    one position, repeated rows included. A null source is a source of its own. Sources
    missing from `weights`, and those below one place in a round, share one pool with the
    sum of their weights.

    The hash also splits each source into many ranges, so a source with a third of all
    rows is ranked by many tasks.
    """
    spark = docs.sparkSession
    by_source = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights:
        given = F.create_map(*[F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))])
        by_source = by_source.withColumn("weight", F.coalesce(given[F.col("source")], F.lit(0.0)))
    else:
        by_source = by_source.withColumn("weight", F.pow("n", F.lit(TEMPER)))
    total, rows = by_source.agg(F.sum("weight"), F.sum("n")).first()
    places = F.col("weight") * ROUND / F.lit(total or 1.0)
    # At most ROUND sources can have a whole place each.
    own = by_source.where(places >= 1).orderBy(F.desc("n"), "source").collect()
    rest = by_source.where(~(places >= 1)).agg(F.sum("weight"), F.sum("n")).first()
    sizes = {k: r["n"] for k, r in enumerate(own, 1)}
    shares = {k: max(1, round(Fraction(r["weight"]) * ROUND / Fraction(total))) for k, r in enumerate(own, 1)}
    if rest[1]:
        sizes[0], shares[0] = rest[1], max(1, round((rest[0] or 0.0) * ROUND / (total or 1.0)))
    pools = spark.createDataFrame([(r["source"], k) for k, r in enumerate(own, 1)], "own_source string, pool int")
    plan = spark.createDataFrame(
        [(*row, shares[row[0]]) for row in schedule(sizes, shares)],
        "pool int, first long, last long, offset long, length long, places array<int>, share long")

    ranges = max(1, -(-(rows or 0) // RANKED_TOGETHER))
    key = F.xxhash64(F.lit(seed), id_col)
    keyed = (docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), key.alias("key"),
                         F.shiftrightunsigned(key, 33).alias("high"))
             .join(F.broadcast(pools), F.col("source").eqNullSafe(F.col("own_source")), "left").drop("source", "own_source")
             .withColumn("pool", F.coalesce("pool", F.lit(0)))
             .withColumn("range", F.expr(f"(high * {ranges}) div {1 << 31}")).drop("high"))
    sized = keyed.groupBy("pool", "range").agg(F.count("*").alias("n"))
    before = sized.withColumn("before", F.sum("n").over(
        Window.partitionBy("pool").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))).drop("n")
    in_range = Window.partitionBy("pool", "range").orderBy("key", F.col(f"row.{id_col}"))
    ranked = (keyed.withColumn("rank", F.row_number().over(in_range) - 1).join(before, ["pool", "range"])
              .withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0))))
    at = ranked.join(F.broadcast(plan), "pool").where(
        F.expr("rank div share").between(F.col("first"), F.col("last")))
    return at.select("row", "pool", (
        F.col("offset") + (F.expr("rank div share") - F.col("first")) * F.col("length")
        + F.get("places", (F.col("rank") % F.col("share")).cast("int"))).alias("position"))


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
        weights: dict[str, float] | None = None, seed: int = 42) -> DataFrame:
    """The rows of docs, columns unchanged, sorted into the order of `mixed_positions`."""
    return mixed_positions(docs, source_col, id_col, weights, seed).orderBy("position").select("row.*")
