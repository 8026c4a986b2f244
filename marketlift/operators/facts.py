"""Operators that assemble facts: attaching dimensions, promotions, campaign
exposure and baselines, and the effectiveness report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlift.functions.calendar import prior_monday, week_of_year_monday_first
from marketlift.functions.parse import flag, ratio
from marketlift.operators.common import bounded_broadcast
from marketlift.operators.dedup import keep_first, prefer
from marketlift.operators.intervals import interval_join
from marketlift.operators.metrics import classify_lift_confidence, compute_lift, expected_from_baseline


Span = tuple[dt.date | None, dt.date | None]


def collect_keys(*frames_and_columns: tuple[DataFrame, str], output: str = "raw_key") -> DataFrame:
    """Distinct union of key columns from several tables (NULL counts as one key)."""
    parts = [df.select(F.col(c).alias(output)) for df, c in frames_and_columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def attach_campaign(df: DataFrame, campaigns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left join campaign columns, product_id among them, on campaign_id; the row's own platform stays.

    A campaign whose SKU several products share counts for the lowest product id, so
    no row is repeated.
    """
    first = F.min_by(F.struct(*columns), F.struct("product_id"))
    camp = campaigns.groupBy(F.col("campaign_id").alias("__cid")).agg(first.alias("__c")).select("__cid", "__c.*")
    return df.join(camp, df["campaign_id"] == camp["__cid"], "left").drop("__cid")


def attach_promotions(pos: DataFrame, promos: DataFrame, one_per_week: bool = False, between: Span = (None, None)) -> DataFrame:
    """Calendar promotions of the same retailer and raw key whose dates contain the
    week start (orphan-retailer promotions ignored). Each match repeats the row;
    is_confirmed_promo_week is 1 when the row's flag is 1 or a promotion matched.

    With ``one_per_week`` a row gets at most one promotion: the one with the latest
    start, then the lowest promo id. The choice depends only on (retailer, raw key,
    week), so it is made once per distinct week key and joined back on equality.
    ``between`` is the first and last week of ``pos``, where known.
    """
    p = promos.where(F.col("dq_orphaned_retailer_id") == 0).select(
        "promo_id", "retailer_id", "product_key", "promo_start_date", "promo_end_date", "promo_type",
        "expected_discount_pct", "funding_source", F.lit(1).alias("__promo_hit"),
    )
    keys = ["retailer_id", "product_key_raw", "week_start_date"]
    if one_per_week:
        weeks = pos.select(*keys).where(
            F.col("retailer_id").isNotNull() & F.col("product_key_raw").isNotNull()
            & F.col("week_start_date").isNotNull()
        ).distinct()
        hits = interval_join(
            weeks, p, ["retailer_id", "product_key_raw"], ["retailer_id", "product_key"],
            "week_start_date", "promo_start_date", "promo_end_date", "inner", between=between,
        )
        carried = ["promo_start_date", "promo_end_date", "promo_type", "expected_discount_pct",
                   "funding_source", "__promo_hit"]
        # Smallest (negated start day, promo id): latest start first, then lowest id.
        order = F.struct(-F.unix_date("promo_start_date"), F.col("promo_id"))
        chosen = hits.groupBy(*keys).agg(F.min_by(F.struct(*carried), order).alias("__p")).select(*keys, "__p.*")
        df = pos.join(chosen, keys, "left")
    else:
        df = interval_join(
            pos, p.drop("promo_id"), ["retailer_id", "product_key_raw"], ["retailer_id", "product_key"],
            "week_start_date", "promo_start_date", "promo_end_date", "left", between=between,
        )
    df = df.withColumn(
        "is_confirmed_promo_week", flag((F.col("is_promo_week") == 1) | (F.col("__promo_hit") == 1))
    )
    return df.drop("__promo_hit", "promo_start_date", "promo_end_date")


def select_baseline(baselines: DataFrame, preferred_method: str) -> DataFrame:
    """One baseline per (retailer_id, product_id) among resolvable, non-duplicate
    rows: the preferred method first, then non-NULL units, then lowest baseline_id."""
    usable = baselines.where(
        (F.col("product_key_is_resolvable") == 1) & (F.col("dq_duplicate_baseline") == 0)
    ).select(
        "retailer_id", "product_id", "baseline_id", "avg_weekly_units", "avg_weekly_sales",
        "baseline_method", "seasonality_index", "dq_null_avg_units", "has_multiple_baseline_methods",
    )
    return keep_first(
        usable,
        ["retailer_id", "product_id"],
        [prefer(F.col("baseline_method") == preferred_method),
         prefer(F.col("avg_weekly_units").isNotNull()), F.col("baseline_id")],
    )


def advertised_sales(pos: DataFrame, campaigns: DataFrame, broadcast_row_limit: int) -> DataFrame:
    """Point-of-sale rows between the first and the last day on which campaigns ran for the
    product. Other rows meet no campaign, and are left out before any shuffle."""
    flown = campaigns.where(
        (F.col("product_key_is_resolvable") == 1) & (F.col("start_date") <= F.col("end_date"))
    ).groupBy(F.col("product_id").alias("__fp")).agg(F.min("start_date").alias("__first"), F.max("end_date").alias("__last"))
    return pos.join(
        bounded_broadcast(flown, broadcast_row_limit),
        (F.col("product_id") == F.col("__fp")) & F.col("week_start_date").between(F.col("__first"), F.col("__last")),
        "left_semi",
    )


def sales_against_baseline(pos: DataFrame, baseline: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Non-return point-of-sale rows with the selected baseline of their retailer and product,
    the expected values, lift and confidence label; ``carried`` names further columns to keep.

    None of this depends on a campaign, so it is settled here, once per sale, before
    ``campaign_exposure`` repeats a sale for every campaign that ran in its week.
    """
    rows = pos.where(F.col("is_return_adjustment") == 0).select(
        "product_id", "retailer_id", "week_start_date",
        F.col("units_sold").alias("actual_units"), F.col("gross_sales").alias("actual_sales"),
        "is_confirmed_promo_week", "is_oos", "is_low_stock", "promo_type", "expected_discount_pct",
        "dq_orphaned_retailer_id", "dq_orphaned_product_key", *carried,
    )
    base = baseline.select(
        F.col("retailer_id").alias("__br"), F.col("product_id").alias("__bp"),
        "avg_weekly_units", "avg_weekly_sales", "baseline_method", "seasonality_index",
        "dq_null_avg_units", "has_multiple_baseline_methods", F.lit(1).alias("__has_baseline"),
    )
    df = rows.join(base, (rows["retailer_id"] == base["__br"]) & (rows["product_id"] == base["__bp"]), "left")
    df = df.withColumn("dq_baseline_missing", flag(F.col("__has_baseline").isNull()))
    df = classify_lift_confidence(compute_lift(expected_from_baseline(df)))
    return df.drop("__br", "__bp", "__has_baseline", "avg_weekly_units", "avg_weekly_sales")


def campaign_exposure(campaigns: DataFrame, sales: DataFrame, salt_buckets: int = 1,
                      between: Span = (None, None)) -> DataFrame:
    """Resolvable campaigns paired with the rows of ``sales`` of the same product whose
    week lies in the flight (all retailers; every overlapping campaign gets the whole week).

    A product with many sales has many campaigns too, so the pairs grow faster than either
    table. They should be the last step: whatever else a sale needs is joined to it before.
    With ``salt_buckets`` > 1, ``sales`` has a ``retailer_id``, by which a hot product-week is
    spread over several tasks. ``between`` is the first and last week of ``sales``, where known."""
    camps = campaigns.where(F.col("product_key_is_resolvable") == 1).select(
        "campaign_id", F.col("product_id").alias("__cpid"),
        F.col("start_date").alias("campaign_start_date"), F.col("end_date").alias("campaign_end_date"),
        "platform", "funnel_stage", "campaign_type",
    )
    # Spread over weeks and salts, campaigns are many times larger than their table, by which Spark would choose to
    # broadcast them. A merge join also reads the sales of a week together, so the pairs are stored in little space.
    return interval_join(
        sales, camps.hint("merge"), ["product_id"], ["__cpid"], "week_start_date",
        "campaign_start_date", "campaign_end_date", "inner",
        salt_buckets=salt_buckets, salt_columns=["retailer_id", "week_start_date"], between=between,
    )


def weekly_efficiency(spend: DataFrame) -> DataFrame:
    """weekly_cpm and weekly_roas as ratios of the weekly sums, to 2 places."""
    return spend.withColumns(
        {
            "weekly_cpm": ratio(F.col("weekly_spend"), F.col("weekly_impressions"), 2, 1000.0),
            "weekly_roas": ratio(F.col("weekly_revenue_attributed"), F.col("weekly_spend"), 2),
        }
    )


def effectiveness_sides(sales: DataFrame, weeks: DataFrame, campaigns: DataFrame, products: DataFrame,
                        retailers: DataFrame, spend: DataFrame, funnel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two tables whose join on product and week gives each lift row with campaign, product
    and retailer attributes and that campaign week's spend and funnel totals (left joins; a key
    matching several rows repeats the lift row). A lift row is one of ``sales`` (see
    ``sales_against_baseline``) under one campaign of ``weeks``, which holds the campaigns of
    every product and week.

    Attributes are joined to the campaign weeks and to the sales, which are both far fewer
    than the lift rows.
    """
    camp = campaigns.select(
        F.col("campaign_id").alias("__cid"), F.col("start_date").alias("__cs"),
        F.col("end_date").alias("__ce"), "campaign_name",
    )
    weeks = weeks.join(
        camp,
        (weeks["campaign_id"] == camp["__cid"]) & (camp["__cs"] <= weeks["week_start_date"])
        & (weeks["week_start_date"] <= camp["__ce"]),
        "left",
    ).drop("__cid", "__cs", "__ce")
    prod = products.select(F.col("product_id").alias("__pid"), "product_name", "category",
                           "franchise", "product_status")
    weeks = weeks.join(prod, weeks["product_id"] == prod["__pid"], "left").drop("__pid")
    for weekly, tag in ((spend, "s"), (funnel, "f")):
        w = weekly.withColumnsRenamed({"campaign_id": f"__{tag}c", "week_start_date": f"__{tag}w"})
        weeks = weeks.join(
            w, (weeks["campaign_id"] == w[f"__{tag}c"]) & (weeks["week_start_date"] == w[f"__{tag}w"]), "left"
        ).drop(f"__{tag}c", f"__{tag}w")
    ret = retailers.select(F.col("retailer_id").alias("__rid"), "retailer_name", "channel",
                           "retailer_tier", "dq_potential_duplicate_retailer")
    sold = sales.join(ret, sales["retailer_id"] == ret["__rid"], "left").drop("__rid")
    return sold, weeks


def calendar_attributes(df: DataFrame, column: str = "date_day") -> DataFrame:
    """Week label, week of year (Monday-first, 0-53), month, year_month, quarter,
    year, day of week (Monday is 1) and week-start flag of a date column."""
    d = F.col(column)
    return df.withColumns(
        {
            "week_start_date": prior_monday(d),
            "week_of_year": week_of_year_monday_first(d),
            "month_num": F.month(d),
            "year_month": F.date_format(d, "yyyy-MM"),
            "fiscal_quarter": F.concat(F.lit("Q"), F.quarter(d)),
            "fiscal_year": F.year(d),
            "day_of_week": F.weekday(d) + 1,
            "is_week_start": flag(F.weekday(d) == 0),
        }
    )


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from start to end inclusive, with its calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day"))
    return calendar_attributes(days)
