"""Text normalization and exact blocking keys for edit-distance matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def alnum_lower(c: Column) -> Column:
    """Lower-cased with every character that is not a letter or digit removed."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def squash_spaces_lower(c: Column) -> Column:
    """Lower-cased, runs of white space made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def _drop_one(s: Column) -> Column:
    """Array of s and every string made by deleting one character of s."""
    n = F.char_length(s)
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30))),
    )
    return F.array_union(F.array(s), F.when(n > 0, dels).otherwise(F.array().cast("array<string>")))


def deletion_neighbourhood(s: Column, k: int) -> Column:
    """Distinct strings obtained from s by deleting at most k characters (k = 1 or 2).

    Two strings are within edit distance k only if their neighbourhoods share a
    string, so joining on the neighbourhood finds every such pair without
    comparing all pairs.
    """
    one = _drop_one(s)
    if k == 1:
        return one
    if k == 2:
        return F.array_distinct(F.flatten(F.transform(one, _drop_one)))
    raise ValueError("k must be 1 or 2")
