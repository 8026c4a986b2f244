"""Row-level cleansing operators: typing, code standardization and 0/1 quality flags.

Each takes a DataFrame and column names and returns a DataFrame; none shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.parse import flag, parse_date, parse_double, parse_long
from marketlift.operators.taxonomy import Canon


def normalize_via_taxonomy(
    df: DataFrame, canon: Canon, columns: Mapping[str, str], fallback: str | None = "raw"
) -> DataFrame:
    """Replace each column (name -> taxonomy type) by its canonical value; on a miss
    keep the raw value (``fallback='raw'``), use a literal, or NULL. Never adds rows."""
    for column, taxonomy_type in columns.items():
        df = canon.apply(df, column, taxonomy_type, fallback=fallback)
    return df


def clean_measures(df: DataFrame, spec: Mapping[str, tuple]) -> DataFrame:
    """Type measure columns. ``spec`` maps a column to (kind, default, null_flag):
    kind 'double' or 'long'; default replaces NULL (None keeps NULL); null_flag,
    if given, names a 0/1 column set where the typed value is NULL."""
    typed = {}
    flags = {}
    for column, (kind, default, null_flag) in spec.items():
        value = parse_double(column) if kind == "double" else parse_long(column)
        if null_flag:
            flags[null_flag] = flag(value.isNull())
        if default is not None:
            value = F.coalesce(value, F.lit(default))
        typed[column] = value
    return df.withColumns({**flags, **typed})


def standardize_codes(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Apply a code rule per column: 'upper'; 'lower_trim'; 'code' (lower-cased,
    '-' and ' ' become '_'); 'na_null' ('N/A' becomes NULL)."""
    exprs = {}
    for column, rule in rules.items():
        c = F.col(column)
        if rule == "upper":
            exprs[column] = F.upper(c)
        elif rule == "lower_trim":
            exprs[column] = F.lower(F.trim(c))
        elif rule == "code":
            exprs[column] = F.translate(F.lower(c), "- ", "__")
        elif rule == "na_null":
            exprs[column] = F.when(c == "N/A", F.lit(None).cast("string")).otherwise(c)
        else:
            raise ValueError(f"unknown code rule {rule!r}")
    return df.withColumns(exprs)


def clean_dates(df: DataFrame, column: str, flag_col: str | None = None, slashes: bool = False) -> DataFrame:
    """Parse a date column strictly as yyyy-MM-dd (optionally after turning '/' into
    '-'); with ``flag_col``, mark non-NULL values that fail to parse."""
    src = F.col(column)
    text = F.translate(src, "/", "-") if slashes else src
    parsed = parse_date(text)
    out = {column: parsed}
    if flag_col:
        out = {flag_col: flag(src.isNotNull() & parsed.isNull()), **out}
    return df.withColumns(out)


def flag_sku_keys(df: DataFrame, key: str, flag_col: str = "dq_product_key_is_sku") -> DataFrame:
    """1 when the key starts with 'SKU-' in any case."""
    return df.withColumn(flag_col, flag(F.upper(F.col(key)).startswith("SKU-")))


def normalize_promo_flag(df: DataFrame, column: str, output: str = "is_promo_week") -> DataFrame:
    """Upper-cased, untrimmed: Y, YES, 1 give 1; N, NO, 0 give 0; anything else NULL."""
    v = F.upper(F.col(column))
    return df.withColumn(
        output, F.when(v.isin("Y", "YES", "1"), 1).when(v.isin("N", "NO", "0"), 0).cast("int")
    )


def classify_stock_status(df: DataFrame, canon: Canon, column: str = "on_hand_status") -> DataFrame:
    """Canonical stock status ('unknown' on a miss), keeping the raw text, with
    is_oos and is_low_stock."""
    df = df.withColumn(f"{column}_raw", F.col(column))
    df = canon.apply(df, column, "on_hand_status", fallback="unknown")
    return df.withColumns(
        {
            "is_oos": flag(F.col(column) == "out_of_stock"),
            "is_low_stock": flag(F.col(column) == "low_stock"),
        }
    )


def flag_returns(df: DataFrame, units: str = "units_sold", sales: str = "gross_sales") -> DataFrame:
    """is_return_adjustment when units < 0; dq_units_sales_sign_mismatch when sales are also > 0."""
    return df.withColumns(
        {
            "is_return_adjustment": flag(F.col(units) < 0),
            "dq_units_sales_sign_mismatch": flag((F.col(units) < 0) & (F.col(sales) > 0)),
        }
    )


def classify_suggestions(df: DataFrame) -> DataFrame:
    """is_approved / is_rejected when reviewed_flag is exactly 'Y' and the lower-cased
    decision is 'accepted' / 'rejected'; is_pending_review when the flag is 'N',
    NULL or empty. Other combinations give three zeros."""
    reviewed = F.col("reviewed_flag") == "Y"
    decision = F.lower("reviewer_decision")
    return df.withColumns(
        {
            "is_approved": flag(reviewed & (decision == "accepted")),
            "is_rejected": flag(reviewed & (decision == "rejected")),
            "is_pending_review": flag(F.col("reviewed_flag").isNull() | F.col("reviewed_flag").isin("N", "")),
        }
    )


def flag_watchlist(df: DataFrame, key: str, ids: Iterable[str], flag_col: str) -> DataFrame:
    """Mark rows whose upper-cased key is on a watch list, without merging anything."""
    return df.withColumn(flag_col, flag(F.upper(F.col(key)).isin(list(ids))))


def flag_policy_match(df: DataFrame, column: str, value: str, flag_col: str) -> DataFrame:
    """1 when the column equals the configured policy value (NULL gives 0)."""
    return df.withColumn(flag_col, flag(F.col(column) == F.lit(value)))


def campaign_duration(df: DataFrame, start: str = "start_date", end: str = "end_date",
                      output: str = "duration_days") -> DataFrame:
    """End minus start in whole days, no +1; NULL if either date is NULL."""
    return df.withColumn(output, F.datediff(F.col(end), F.col(start)).cast("int"))
