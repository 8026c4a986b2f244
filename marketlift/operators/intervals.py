"""Interval joins: a dated row against [start, end] ranges sharing an equality key.

Each range is expanded to the Mondays of the weeks it overlaps and joined on
(key, week) with the exact range test as a residual condition. A row only meets
the ranges active in its own week, so the work grows with the output instead of
with (rows x ranges) for keys that have many ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.calendar import iso_week_start, week_buckets


def interval_join(
    points: DataFrame,
    ranges: DataFrame,
    point_keys: Sequence[str],
    range_keys: Sequence[str],
    point_date: str,
    range_start: str,
    range_end: str,
    how: str = "left",
    salt_buckets: int = 1,
    salt_columns: Sequence[str] = (),
    between: tuple[dt.date | None, dt.date | None] = (None, None),
) -> DataFrame:
    """Rows of ``points`` paired with every range whose keys match exactly and
    whose inclusive [start, end] contains the point date. NULL dates match nothing.
    The range side's key columns and bucket column are dropped from the result.

    With ``salt_buckets`` > 1, point rows are spread over that many salts by a hash
    of ``salt_columns`` (deterministic, so a recomputed task places rows the same
    way) and every range is repeated once per salt. A (key, week) holding a large
    share of the points is then joined by several tasks instead of one.

    ``between`` holds the first and last date of the points, where known. Ranges are
    expanded only within it, so an open end such as 9999-12-31 costs no more than the
    last point's date.
    """
    bucket_p = "__bucket_p"
    bucket_r = "__bucket_r"
    rk = [f"__rk{i}" for i in range(len(range_keys))]
    first, last = (F.lit(day).cast("date") for day in between)
    missing = F.col(range_start).isNull() | F.col(range_end).isNull()
    r = ranges.where(~missing).select(
        *[F.col(k).alias(a) for k, a in zip(range_keys, rk)],
        *[c for c in ranges.columns if c not in range_keys],
        F.explode(week_buckets(F.greatest(range_start, first), F.least(range_end, last))).alias(bucket_r),
    )
    p = points.withColumn(bucket_p, iso_week_start(F.col(point_date)))
    cond = p[bucket_p] == r[bucket_r]
    if salt_buckets > 1:
        p = p.withColumn("__salt_p", F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(salt_buckets)))
        r = r.withColumn("__salt_r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
        cond = (p[bucket_p] == r[bucket_r]) & (p["__salt_p"] == r["__salt_r"])
    for pk, a in zip(point_keys, rk):
        cond = cond & (p[pk] == r[a])
    cond = cond & (r[range_start] <= p[point_date]) & (p[point_date] <= r[range_end])
    return p.join(r, cond, how).drop(bucket_p, bucket_r, "__salt_p", "__salt_r", *rk)
