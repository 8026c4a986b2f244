"""The shared taxonomy: merging the primary lookup with the seed, and lookups.

``canon(type, value)``: among lookup rows of that type whose raw value equals the
value exactly (case and white space count), primary rows win over seed rows, then
the lowest canonical value in binary order. Effective dates and confidence play
no part. A miss gives no canonical value; a lookup never adds or drops rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlift.functions.parse import parse_date, parse_double
from marketlift.operators.common import bounded_broadcast

LOOKUP_COLUMNS = [
    "taxonomy_type", "raw_value", "canonical_value", "effective_start_date",
    "effective_end_date", "source_system", "confidence_score", "lookup_source",
]

# Preference of lookup sources when a type and raw value have several rows.
SOURCE_RANK = {"raw": 0, "seed": 1, "suggestion": 2}


def type_primary_lookup(lookup_raw: DataFrame) -> DataFrame:
    return lookup_raw.select(
        "taxonomy_type",
        "raw_value",
        "canonical_value",
        parse_date("effective_start_date").alias("effective_start_date"),
        parse_date("effective_end_date").alias("effective_end_date"),
        "source_system",
        parse_double("confidence_score").alias("confidence_score"),
        F.lit("raw").alias("lookup_source"),
    )


def merge_taxonomy(primary: DataFrame, seed: DataFrame) -> DataFrame:
    """All primary rows, plus seed rows whose (type, raw value) the primary lacks.

    ``primary`` is typed with ``type_primary_lookup``; ``seed`` is the typed seed.
    Matching is exact and NULL matches nothing.
    """
    keys = primary.select(
        F.col("taxonomy_type").alias("_t"), F.col("raw_value").alias("_v")
    ).where(F.col("_t").isNotNull() & F.col("_v").isNotNull()).distinct()
    missing = seed.join(
        keys,
        (seed["taxonomy_type"] == keys["_t"]) & (seed["raw_value"] == keys["_v"]),
        "left_anti",
    )
    seed_rows = missing.select(
        "taxonomy_type",
        "raw_value",
        "canonical_value",
        "effective_start_date",
        F.lit(None).cast("date").alias("effective_end_date"),
        "source_system",
        "confidence_score",
        F.lit("seed").alias("lookup_source"),
    )
    return primary.select(*LOOKUP_COLUMNS).unionByName(seed_rows)


def source_rank() -> Column:
    """Place of a lookup row's source in the order of preference."""
    return F.coalesce(
        *[F.when(F.col("lookup_source") == s, F.lit(r)) for s, r in SOURCE_RANK.items()],
        F.lit(len(SOURCE_RANK)),
    )


def canonical_map(lookup: DataFrame, sources: tuple[str, ...] | None = None) -> DataFrame:
    """One row per (taxonomy_type, raw_value) with the winning canonical value."""
    if sources is not None:
        lookup = lookup.where(F.col("lookup_source").isin(list(sources)))
    rank = source_rank()
    return (
        lookup.where(F.col("raw_value").isNotNull() & F.col("taxonomy_type").isNotNull())
        .groupBy("taxonomy_type", "raw_value")
        .agg(F.min(F.struct(rank.alias("rank"), F.col("canonical_value"))).alias("w"))
        .select("taxonomy_type", "raw_value", F.col("w.canonical_value").alias("canonical_value"))
    )


def values_on_date(values: DataFrame, lookup: DataFrame, output: str = "dated_value") -> DataFrame:
    """Rows of (taxonomy_type, raw_value, on_date, ...) with the canonical value that was valid on the date.

    An entry is valid from its effective start to its effective end, both included; a missing bound is open. Of several
    entries, primary rows win over seed rows, then the latest start, then the lowest canonical value. Values without
    a valid entry get NULL. ``values`` has one row per type, raw value and date.
    """
    keys = ["taxonomy_type", "raw_value", "on_date"]
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    valid = (start.isNull() | (start <= F.col("on_date"))) & (end.isNull() | (F.col("on_date") <= end))
    order = F.struct(source_rank().alias("source"), start.isNull().alias("undated"), (-F.unix_date(start)).alias("age"), "canonical_value")
    entries = lookup.select("taxonomy_type", "raw_value", "canonical_value", "effective_start_date", "effective_end_date", "lookup_source")
    best = values.select(*keys).join(entries, ["taxonomy_type", "raw_value"]).where(valid).groupBy(*keys).agg(
        F.min(order)["canonical_value"].alias(output))
    return values.join(best, keys, "left")


class Canon:
    """Applies canonical lookups to columns of a DataFrame with broadcast joins."""

    def __init__(self, canon_map: DataFrame, broadcast_row_limit: int = 200_000):
        # The map is a vocabulary (one row per type and raw spelling): it is kept in
        # memory once, so each lookup reads it instead of re-deriving the merge.
        self.map = bounded_broadcast(canon_map.cache(), broadcast_row_limit)

    def apply(
        self,
        df: DataFrame,
        column: str,
        taxonomy_type: str,
        output: str | None = None,
        fallback: str | None = "raw",
    ) -> DataFrame:
        """Set ``output`` to canon(type, column); on a miss keep the raw value
        (``fallback='raw'``), use a literal, or NULL (``fallback=None``)."""
        output = output or column
        tag = f"__canon_{taxonomy_type}_{column}"
        lk = self.map.where(F.col("taxonomy_type") == taxonomy_type).select(
            F.col("raw_value").alias(f"{tag}_k"), F.col("canonical_value").alias(f"{tag}_v")
        )
        joined = df.join(lk, df[column] == lk[f"{tag}_k"], "left")
        if fallback == "raw":
            value = F.coalesce(F.col(f"{tag}_v"), F.col(column))
        elif fallback is None:
            value = F.col(f"{tag}_v")
        else:
            value = F.coalesce(F.col(f"{tag}_v"), F.lit(fallback))
        return joined.withColumn(output, value).drop(f"{tag}_k", f"{tag}_v")

    def mapped(self, df: DataFrame, column: str, taxonomy_type: str, flag_col: str) -> DataFrame:
        """Add a 0/1 column telling whether the value has a canonical mapping."""
        tag = f"__has_{taxonomy_type}_{column}"
        lk = self.map.where(F.col("taxonomy_type") == taxonomy_type).select(
            F.col("raw_value").alias(tag)
        )
        joined = df.join(lk, df[column] == lk[tag], "left")
        return joined.withColumn(flag_col, F.col(tag).isNotNull().cast("int")).drop(tag)
