"""Marketing efficiency and sales-lift metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.parse import ratio, round_half_up


def efficiency_metrics(
    df: DataFrame,
    spend: str = "spend",
    impressions: str = "impressions",
    clicks: str = "clicks",
    conversions: str = "conversions",
    revenue: str = "revenue_attributed",
) -> DataFrame:
    """cpm, cpc, roas to 4 places and ctr, cvr to 6 places; NULL unless the
    denominator is > 0 and the numerator is present."""
    s, i, c, v, r = (F.col(x) for x in (spend, impressions, clicks, conversions, revenue))
    return df.withColumns(
        {
            "cpm": ratio(s, i, 4, scale=1000.0),
            "cpc": ratio(s, c, 4),
            "ctr": ratio(c, i, 6),
            "cvr": ratio(v, c, 6),
            "roas": ratio(r, s, 4),
        }
    )


def expected_from_baseline(df: DataFrame) -> DataFrame:
    """Expected units and sales: baseline average times seasonality, to 2 places."""
    return df.withColumns(
        {
            "expected_units": round_half_up(F.col("avg_weekly_units") * F.col("seasonality_index"), 2),
            "expected_sales": round_half_up(F.col("avg_weekly_sales") * F.col("seasonality_index"), 2),
        }
    )


def compute_lift(df: DataFrame) -> DataFrame:
    """Absolute lift to 2 places and fractional lift to 4 places (NULL unless expected > 0)."""
    out = df
    for what, actual, expected in (
        ("unit", "actual_units", "expected_units"),
        ("sales", "actual_sales", "expected_sales"),
    ):
        diff = F.col(actual) - F.col(expected)
        out = out.withColumns(
            {
                f"absolute_{what}_lift": round_half_up(diff, 2),
                f"pct_{what}_lift": F.when(
                    F.col(expected) > 0, round_half_up(diff / F.col(expected), 4)
                ),
            }
        )
    return out


def classify_lift_confidence(df: DataFrame) -> DataFrame:
    """First match wins: unresolvable, incomplete, confounded, else clean."""
    label = (
        F.when((F.col("dq_orphaned_retailer_id") == 1) | (F.col("dq_orphaned_product_key") == 1),
               "unresolvable")
        .when((F.col("dq_baseline_missing") == 1) | (F.col("dq_null_avg_units") == 1), "incomplete")
        .when((F.col("is_confirmed_promo_week") == 1) | (F.col("is_oos") == 1), "confounded")
        .otherwise("clean")
    )
    return df.withColumn("lift_confidence", label)
