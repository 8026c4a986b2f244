"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer texts are left out of a sample, so its size in bytes is bounded too.
LONGEST = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text and label (0 or 1) of at most per_class documents of each label, chosen by a hash of the id.

    `usable` is a condition on the id; rows where it does not hold are never read as labels.
    Ids with conflicting labels are left out.
    """
    known = (labels.where(usable & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("label"), F.max(label_col).alias("most"))
             .where("label = most").select("id", F.col("label").cast("int").alias("label")))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id")).limit(per_class) for k in (0, 1)]
    return (docs.where(F.length(text_col) <= LONGEST).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("text", "label"))
