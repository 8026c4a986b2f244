"""Week labels and calendar attributes.

The project's week label for a daily row is the latest Monday strictly before the
day, so a week runs Tuesday to Monday and a Monday belongs to the previous week.
The ISO rule gives the Monday on or before the day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prior_monday(d: Column) -> Column:
    """Latest Monday strictly before the date (the project's week label)."""
    return F.trunc(F.date_sub(d, 1), "week")


def iso_week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(d, "week")


def week_label(d: Column, rule: str = "project") -> Column:
    if rule == "project":
        return prior_monday(d)
    if rule == "iso":
        return iso_week_start(d)
    raise ValueError(f"unknown week rule {rule!r}")


def week_of_year_monday_first(d: Column) -> Column:
    """Week of year with weeks starting Monday, days before the first Monday in week 0."""
    return F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")


def week_buckets(start: Column, end: Column) -> Column:
    """Array of the Mondays of every week that overlaps [start, end]; empty when invalid.

    Used to turn an interval join into an equi-join on (key, week) plus a residual
    range test, so the candidate pairs stay proportional to the output.
    """
    first = iso_week_start(start)
    last = iso_week_start(end)
    return F.when(
        start.isNotNull() & end.isNotNull() & (end >= start),
        F.sequence(first, last, F.expr("INTERVAL 7 DAYS")),
    ).otherwise(F.array().cast("array<date>"))


_DAY_MICROS = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def whole_days_since_midnight(ts: Column, day: Column) -> Column:
    """Whole days from 00:00 UTC of ``day`` to ``ts``, rounded down."""
    midnight = F.unix_date(day).cast("long") * F.lit(_DAY_MICROS)
    return F.floor((F.unix_micros(ts) - midnight) / F.lit(_DAY_MICROS)).cast("int")
