"""Summaries of sorted values that can be merged: few values, each standing for many.

A summary is a table of (value, weight). Merging summaries is a union: if each puts values in the wrong rank
by less than a share of its own rows, so does the union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts that the distinct values of one group are dealt to, so that no task sorts a very large group alone.
PARTS = 16


def thin_out(values: DataFrame, by: Sequence[str], share: float) -> DataFrame:
    """Fewer rows of (*by, value, weight): about 1 / share per group, with the same total weight.

    The weight up to a value falls short of the true one by less than `share` of the group's. Groups with a total
    weight under 2 / share stay as they are.
    """
    ordered = Window.partitionBy(*by).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    placed = values.withColumns({"reached": F.sum("weight").over(ordered), "total": F.sum("weight").over(whole)})
    step = F.greatest(F.lit(1), F.floor(F.col("total") * share))

    def rounded(weight):
        """Down to a full step; all of it at the end, so that nothing gets lost."""
        return F.when(weight == F.col("total"), weight).otherwise(weight - weight % step)

    kept = rounded(F.col("reached")) - rounded(F.col("reached") - F.col("weight"))
    return placed.select(*by, "value", kept.alias("weight")).where("weight > 0")


def summarise(counts: DataFrame, by: Sequence[str], share: float) -> DataFrame:
    """A summary of at most about 2 / share rows per group, from distinct values and how often each occurs (weight)."""
    dealt = counts.withColumn("part", F.pmod(F.xxhash64("value"), F.lit(PARTS)))
    return thin_out(thin_out(dealt, [*by, "part"], share / 2).drop("part"), by, share / 2)
