"""Staging models: type, clean, deduplicate and flag each raw table.

Staging drops only duplicate rows; every other problem is kept and marked in a
0/1 ``dq_*`` column so later models and the quality summary can count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.parse import flag, parse_date, parse_double, parse_long
from marketlift.operators.cleanse import (
    campaign_duration,
    classify_stock_status,
    classify_suggestions,
    clean_dates,
    clean_measures,
    flag_returns,
    flag_sku_keys,
    flag_watchlist,
    normalize_promo_flag,
    normalize_via_taxonomy,
    standardize_codes,
)
from marketlift.operators.dedup import (
    flag_duplicate_grain,
    flag_multiple_values,
    keep_first,
    prefer,
)
from marketlift.operators.keys import flag_orphans, product_key_set
from marketlift.operators.taxonomy import Canon, merge_taxonomy, type_primary_lookup
from marketlift.sources.raw import type_taxonomy_seed


def stage_taxonomy_lookup(lookup_raw: DataFrame, seed_raw: DataFrame) -> DataFrame:
    """The one shared lookup: every primary row plus seed rows for missing keys."""
    return merge_taxonomy(type_primary_lookup(lookup_raw), type_taxonomy_seed(seed_raw))


PRODUCT_COLUMNS = [
    "product_id", "sku", "product_name", "category", "franchise", "product_status",
    "launch_date", "age_grade", "dq_invalid_launch_date", "dq_was_duplicate",
]


def stage_products(products_raw: DataFrame, primary_canon: Canon) -> DataFrame:
    """One row per product id, preferring an upper-case SKU, then a clean
    10-character launch date, then the lowest row by the remaining columns."""
    raw_cols = [c for c in products_raw.columns if c != "product_id"]
    order = [
        prefer(F.col("sku") == F.upper("sku")),
        prefer((F.length("launch_date") == 10) & ~F.col("launch_date").contains("/")),
        *[F.col(c) for c in raw_cols],
    ]
    best = keep_first(products_raw, ["product_id"], order)
    out = clean_dates(best, "launch_date", "dq_invalid_launch_date", slashes=True)
    out = standardize_codes(out, {"sku": "upper", "age_grade": "na_null"})
    out = out.withColumn("dq_was_duplicate", F.lit(0))
    # Product status uses only the primary lookup rows.
    out = normalize_via_taxonomy(out, primary_canon, {"product_status": "product_status"})
    return out.select(*PRODUCT_COLUMNS)


RETAILER_COLUMNS = [
    "retailer_id", "retailer_name", "channel", "region", "country", "retailer_tier",
    "dq_potential_duplicate_retailer", "dq_orphaned_in_pos",
]


def stage_retailers(
    retailers_raw: DataFrame, canon: Canon, watchlist: tuple[str, ...] = ("R00000002",)
) -> DataFrame:
    df = standardize_codes(retailers_raw, {"retailer_id": "upper"})
    df = normalize_via_taxonomy(
        df, canon, {"channel": "channel", "region": "region", "country": "country",
                    "retailer_tier": "retailer_tier"},
    )
    df = flag_watchlist(df, "retailer_id", watchlist, "dq_potential_duplicate_retailer")
    return df.withColumn("dq_orphaned_in_pos", F.lit(0)).select(*RETAILER_COLUMNS)


CAMPAIGN_COLUMNS = [
    "campaign_id", "campaign_name", "campaign_code", "platform", "start_date", "end_date",
    "mapped_product_key", "funnel_stage", "campaign_type", "region", "campaign_code_raw",
    "platform_raw", "duration_days", "dq_product_key_is_sku", "dq_orphaned_product_key",
    "funnel_stage_raw",
]


def stage_campaigns(campaigns_raw: DataFrame, products_raw: DataFrame, canon: Canon) -> DataFrame:
    df = campaigns_raw.withColumns(
        {
            "campaign_code_raw": F.col("campaign_code"),
            "platform_raw": F.col("platform"),
            "funnel_stage_raw": F.col("funnel_stage"),
        }
    )
    df = standardize_codes(df, {"campaign_code": "code"})
    df = clean_dates(clean_dates(df, "start_date"), "end_date")
    df = normalize_via_taxonomy(
        df, canon, {"platform": "platform", "funnel_stage": "funnel_stage", "region": "region"}
    )
    df = campaign_duration(df)
    df = flag_sku_keys(df, "mapped_product_key")
    df = flag_orphans(
        df, F.col("mapped_product_key"), product_key_set(products_raw, include_raw_sku=True),
        "dq_orphaned_product_key",
    )
    return df.select(*CAMPAIGN_COLUMNS)


PERFORMANCE_COLUMNS = [
    "performance_id", "campaign_id", "platform", "activity_date", "spend", "impressions",
    "reach", "clicks", "link_clicks", "video_views", "engagements", "conversions",
    "revenue_attributed", "attribution_window", "currency", "platform_raw",
    "attribution_window_raw", "dq_duplicate_record", "dq_null_spend",
]

_PERF_LONGS = ["impressions", "reach", "clicks", "link_clicks", "video_views", "engagements",
               "conversions"]


def clean_performance(df: DataFrame, canon: Canon) -> DataFrame:
    """Type and normalize performance rows (already one row per id, with its
    ``dq_duplicate_record`` flag)."""
    typed = df.withColumns(
        {"platform_raw": F.col("platform"), "attribution_window_raw": F.col("attribution_window")}
    )
    typed = clean_dates(typed, "activity_date")
    typed = clean_measures(
        typed,
        {
            "spend": ("double", None, "dq_null_spend"),
            **{c: ("long", None, None) for c in _PERF_LONGS},
            "revenue_attributed": ("double", None, None),
        },
    )
    typed = normalize_via_taxonomy(
        typed, canon,
        {"platform": "platform", "attribution_window": "attribution_window", "currency": "currency"},
    )
    return typed.select(*PERFORMANCE_COLUMNS)


def first_loaded_performance(performance_raw: DataFrame) -> DataFrame:
    """The first-loaded row per performance id, flagged when the id was loaded again."""
    best = keep_first(
        performance_raw, ["performance_id"], [F.col("_ingest_seq")], count_col="__rows"
    )
    return best.withColumn("dq_duplicate_record", flag(F.col("__rows") > 1)).drop("__rows")


def stage_marketing_performance(performance_raw: DataFrame, canon: Canon) -> DataFrame:
    return clean_performance(first_loaded_performance(performance_raw), canon)


FUNNEL_COLUMNS = [
    "event_id", "campaign_id", "platform", "platform_raw", "event_date", "raw_event_name",
    "raw_event_name_original", "event_count", "dq_null_event_count", "platform_definition_note",
]


def stage_funnel_events(events_raw: DataFrame, canon: Canon) -> DataFrame:
    df = events_raw.withColumns(
        {"platform_raw": F.col("platform"), "raw_event_name_original": F.col("raw_event_name"),
         "event_count": F.col("raw_event_count")}
    )
    df = clean_dates(df, "event_date")
    df = standardize_codes(df, {"raw_event_name": "lower_trim"})
    df = clean_measures(df, {"event_count": ("long", None, "dq_null_event_count")})
    df = normalize_via_taxonomy(df, canon, {"platform": "platform"})
    return df.select(*FUNNEL_COLUMNS)


POS_COLUMNS = [
    "pos_id", "retailer_id", "product_key", "week_start_date", "units_sold", "gross_sales",
    "inventory_units", "regular_price", "promo_price", "on_hand_status", "region", "country",
    "is_promo_week", "on_hand_status_raw", "is_oos", "is_low_stock", "is_return_adjustment",
    "dq_product_key_is_sku", "dq_orphaned_product_key", "dq_orphaned_retailer_id",
    "dq_units_sales_sign_mismatch", "dq_duplicate_grain",
]

POS_GRAIN = ["retailer_id", "product_key", "week_start_date"]


def type_pos(pos_raw: DataFrame) -> DataFrame:
    """Typed point-of-sale rows, before deduplication (row-level, no shuffle)."""
    return pos_raw.select(
        "pos_id",
        F.upper("retailer_id").alias("retailer_id"),
        "product_key",
        parse_date("week_start_date").alias("week_start_date"),
        parse_double("units_sold").alias("units_sold"),
        parse_double("gross_sales").alias("gross_sales"),
        parse_long("inventory_units").alias("inventory_units"),
        parse_double("regular_price").alias("regular_price"),
        parse_double("promo_price").alias("promo_price"),
        "promo_flag",
        "on_hand_status",
        "region",
        "country",
    )


def pos_grain_winners(typed: DataFrame) -> DataFrame:
    """One typed row per grain: lowest units (NULL first), then lowest pos_id, with
    ``__rows``, the number of raw rows of the grain."""
    return keep_first(typed, POS_GRAIN, [F.col("units_sold"), F.col("pos_id")], count_col="__rows")


def finish_pos(
    winners: DataFrame, products_raw: DataFrame, retailers_raw: DataFrame, canon: Canon
) -> DataFrame:
    """Flags, lookups and orphan checks on deduplicated rows carrying ``__rows``."""
    df = winners.withColumn("dq_duplicate_grain", flag(F.col("__rows") > 1)).drop("__rows")
    df = normalize_promo_flag(df, "promo_flag").drop("promo_flag")
    df = classify_stock_status(df, canon)
    df = normalize_via_taxonomy(df, canon, {"region": "region", "country": "country"})
    df = flag_returns(df)
    df = flag_sku_keys(df, "product_key")
    df = flag_orphans(
        df, F.col("product_key"), product_key_set(products_raw, include_raw_sku=False),
        "dq_orphaned_product_key",
    )
    df = flag_orphans(
        df, F.col("retailer_id"), retailers_raw.select(F.upper("retailer_id")),
        "dq_orphaned_retailer_id",
    )
    return df.select(*POS_COLUMNS)


def stage_pos_weekly(
    pos_raw: DataFrame, products_raw: DataFrame, retailers_raw: DataFrame, canon: Canon
) -> DataFrame:
    """One row per (upper-cased retailer, raw product key, week); see ``pos_grain_winners``."""
    return finish_pos(pos_grain_winners(type_pos(pos_raw)), products_raw, retailers_raw, canon)


BASELINE_COLUMNS = [
    "baseline_id", "retailer_id", "product_key", "baseline_period_start", "baseline_period_end",
    "avg_weekly_units", "avg_weekly_sales", "baseline_method", "seasonality_index",
    "dq_product_key_is_sku", "dq_null_avg_units", "dq_null_avg_sales", "dq_duplicate_baseline",
    "has_multiple_baseline_methods",
]


def stage_pos_baseline(baseline_raw: DataFrame) -> DataFrame:
    # The duplicate check uses the raw retailer id, case not folded.
    df = flag_duplicate_grain(
        baseline_raw, ["retailer_id", "product_key", "baseline_method"], "dq_duplicate_baseline"
    )
    df = standardize_codes(df, {"retailer_id": "upper"})
    df = clean_dates(clean_dates(df, "baseline_period_start"), "baseline_period_end")
    df = clean_measures(
        df,
        {
            "avg_weekly_units": ("double", None, "dq_null_avg_units"),
            "avg_weekly_sales": ("double", None, "dq_null_avg_sales"),
            "seasonality_index": ("double", 1.0, None),
        },
    )
    df = flag_sku_keys(df, "product_key")
    df = flag_multiple_values(
        df, ["retailer_id", "product_key"], "baseline_method", "has_multiple_baseline_methods"
    )
    return df.select(*BASELINE_COLUMNS)


PROMO_COLUMNS = [
    "promo_id", "retailer_id", "product_key", "promo_start_date", "promo_end_date", "promo_type",
    "expected_discount_pct", "funding_source", "dq_null_discount_pct", "dq_orphaned_retailer_id",
]


def stage_promo_calendar(promo_raw: DataFrame, retailers_raw: DataFrame) -> DataFrame:
    df = standardize_codes(promo_raw, {"retailer_id": "upper"})
    df = clean_dates(clean_dates(df, "promo_start_date"), "promo_end_date")
    df = clean_measures(df, {"expected_discount_pct": ("double", None, "dq_null_discount_pct")})
    df = flag_orphans(
        df, F.col("retailer_id"), retailers_raw.select(F.upper("retailer_id")),
        "dq_orphaned_retailer_id",
    )
    return df.select(*PROMO_COLUMNS)


SUGGESTION_COLUMNS = [
    "suggestion_id", "source_field", "raw_value", "suggested_taxonomy_type",
    "suggested_canonical_value", "model_confidence", "suggested_reason", "reviewed_flag",
    "reviewer_decision", "is_approved", "is_rejected", "is_pending_review",
]


def stage_taxonomy_suggestions(suggestions_raw: DataFrame) -> DataFrame:
    df = clean_measures(suggestions_raw, {"model_confidence": ("double", None, None)})
    return classify_suggestions(df).select(*SUGGESTION_COLUMNS)
