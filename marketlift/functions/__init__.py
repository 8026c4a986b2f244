"""Column expressions built from Spark's built-in functions only."""

from marketlift.functions.calendar import iso_week_start, prior_monday, week_label
from marketlift.functions.parse import (
    exact_sum,
    flag,
    parse_date,
    parse_double,
    parse_long,
    ratio,
    round_half_up,
)

__all__ = [
    "exact_sum",
    "flag",
    "iso_week_start",
    "parse_date",
    "parse_double",
    "parse_long",
    "prior_monday",
    "ratio",
    "round_half_up",
    "week_label",
]
