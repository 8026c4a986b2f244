"""Deduplication and top-1-per-group selection.

Rows go to the task of their key first and are aggregated there. Nearly all keys have
one row, so aggregating before the shuffle as well would hardly make it smaller. As
whole rows are compared, it would also sort everything that a task reads, which spills
to disk when a file holds one large row group. The rows of a key are read one after
another and never held together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlift.operators.common import null_safe_join


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_col: str | None = None,
) -> DataFrame:
    """One row per key group (NULL keys group together): the row that sorts first by
    ``order`` ascending with NULL first. ``order`` must end in a total order of
    the rows that matter. With ``count_col``, also the number of rows in the group."""
    others = [c for c in df.columns if c not in keys]
    winner = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others]
    )
    aggs = [F.min(winner).alias("__w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.repartition(*keys).groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"__w.{c}").alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def prefer(cond: Column) -> Column:
    """Sort key putting rows where cond holds first (NULL counts as false)."""
    return F.when(cond, F.lit(0)).otherwise(F.lit(1))


def flag_duplicate_grain(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Flag every row whose key (NULLs equal) occurs more than once."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    joined = null_safe_join(df, counts, list(keys), "left")
    return joined.withColumn(flag_col, F.when(F.col("__n") > 1, 1).otherwise(0)).drop("__n")


def flag_multiple_values(
    df: DataFrame, keys: Sequence[str], column: str, flag_col: str
) -> DataFrame:
    """Flag rows whose key group holds more than one distinct non-NULL value of
    ``column``; 0 when any key is NULL."""
    stats = (
        df.where(F.col(column).isNotNull())
        .groupBy(*keys)
        .agg((F.min(column) != F.max(column)).alias("__multi"))
    )
    joined = null_safe_join(df, stats, list(keys), "left")
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    value = F.when(any_null, 0).when(F.col("__multi"), 1).otherwise(0)
    return joined.withColumn(flag_col, value).drop("__multi")


def merge_keep_first(
    state: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_col: str = "__rows",
) -> DataFrame:
    """Merge new rows into a keep-first state.

    ``state`` holds one row per key with ``count_col`` = raw rows seen so far;
    ``batch`` holds raw rows. The result is what ``keep_first`` with counts gives
    over all rows seen, because the minimum and the count are both associative.
    """
    rows = batch.withColumn(count_col, F.lit(1).cast("long"))
    if state is not None:
        rows = state.select(*rows.columns).unionByName(rows)
    others = [c for c in rows.columns if c not in keys and c != count_col]
    winner = F.struct(
        *[o.alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others]
    )
    out = rows.repartition(*keys).groupBy(*keys).agg(F.min(winner).alias("__w"), F.sum(count_col).alias(count_col))
    return out.select(
        *[F.col(c) if c in keys else F.col(f"__w.{c}").alias(c) for c in rows.columns if c != count_col],
        F.col(count_col).cast("long"),
    )


def dedup_by_preference(df: DataFrame, keys: Sequence[str], preferences: Sequence[Column]) -> DataFrame:
    """One row per key: rows meeting the earlier preferences first, then the lowest
    row by the remaining columns in table order (NULL first)."""
    rest = [F.col(c) for c in df.columns if c not in keys]
    return keep_first(df, keys, [*[prefer(p) for p in preferences], *rest])


def dedup_keep_first(df: DataFrame, keys: Sequence[str], seq: str, flag_col: str) -> DataFrame:
    """The first-loaded row per key (lowest ``seq``), flagged when the key had twins."""
    best = keep_first(df, keys, [F.col(seq)], count_col="__rows")
    return best.withColumn(flag_col, F.when(F.col("__rows") > 1, 1).otherwise(0)).drop("__rows")


def dedup_keep_lowest(df: DataFrame, keys: Sequence[str], measure: str, tiebreak: str,
                      flag_col: str) -> DataFrame:
    """One row per key: lowest ``measure`` (NULL first), then lowest ``tiebreak``;
    flagged when the key had several rows."""
    best = keep_first(df, keys, [F.col(measure), F.col(tiebreak)], count_col="__rows")
    return best.withColumn(flag_col, F.when(F.col("__rows") > 1, 1).otherwise(0)).drop("__rows")


def flag_multiple_methods(df: DataFrame, keys: Sequence[str], column: str, flag_col: str) -> DataFrame:
    """Flag keys holding more than one distinct non-NULL method (0 for NULL keys)."""
    return flag_multiple_values(df, keys, column, flag_col)
