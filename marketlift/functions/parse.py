"""Typing of raw text columns and small numeric helpers.

Raw tables hold every measure as text. A value is a number only when, after
trimming spaces, it is an optional sign, digits and an optional decimal part;
anything else ('N/A', blank, '12,480', 'unknown', NULL) becomes NULL, never 0.
Dates parse only in the strict ``yyyy-MM-dd`` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Plain decimal text as a double, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_long(c: Column | str) -> Column:
    """Plain decimal text as a long, truncated toward zero ('42.9' gives 42)."""
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(PLAIN_NUMBER), whole.try_cast("long"))


def parse_date(c: Column | str) -> Column:
    """Text in the exact form yyyy-MM-dd as a date (invalid days give NULL)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def flag(cond: Column) -> Column:
    """1 when the condition is true, 0 when false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero, as on the decimal value the figure stands for.

    The double is first brought to 10 decimal places, which removes binary noise
    such as 22.33 / 40 = 0.55824999...; the exact quotient 0.55825 then rounds
    to 0.5583 as intended. Values too large for that are rounded as they are.
    """
    exact = F.round(c.try_cast("decimal(38,10)"), places).cast("double")
    return F.coalesce(exact, F.round(c.cast("double"), places))


def ratio(num: Column, den: Column, places: int, scale: float = 1.0) -> Column:
    """num / den * scale rounded, NULL unless den > 0 and num is not NULL.

    The quotient is taken of decimals and rounded once: 27595 / 2385563 lies just below
    0.0115675 and gives 0.011567. Numbers with over 14 digits before the point are
    divided as doubles.
    """
    exact = num.try_cast("decimal(20,6)") / den.try_cast("decimal(20,6)") * F.lit(int(scale))
    value = F.coalesce(F.round(exact, places).cast("double"), round_half_up(num / den * F.lit(scale), places))
    return F.when((den > 0) & num.isNotNull(), value)


def exact_sum(c: Column | str) -> Column:
    """Sum of money values exact to 6 decimals, returned as a double.

    Double sums depend on row order; summing as decimal makes the result
    independent of partitioning. Amounts with over 22 digits before the point are
    summed as doubles and added.
    """
    amount = _col(c)
    fitting = amount.try_cast("decimal(28,6)")
    exact, oversized = F.sum(fitting).cast("double"), F.sum(F.when(fitting.isNull(), amount).cast("double"))
    return F.when(oversized.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + oversized)
