"""Declared schemas of the eleven raw tables.

Every raw column is a nullable string holding the source text exactly, except the
load-order column ``_ingest_seq`` (bigint) and the load time ``_loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

RAW_COLUMNS: dict[str, list[str]] = {
    "products_raw": [
        "product_id", "sku", "product_name", "category", "franchise", "product_status",
        "launch_date", "age_grade",
    ],
    "retailers_raw": [
        "retailer_id", "retailer_name", "channel", "region", "country", "retailer_tier",
    ],
    "marketing_campaigns_raw": [
        "campaign_id", "campaign_name", "campaign_code", "platform", "start_date", "end_date",
        "mapped_product_key", "funnel_stage", "campaign_type", "region",
    ],
    "marketing_performance_raw": [
        "performance_id", "campaign_id", "platform", "activity_date", "spend", "impressions",
        "reach", "clicks", "link_clicks", "video_views", "engagements", "conversions",
        "revenue_attributed", "attribution_window", "currency", "_ingest_seq", "_loaded_at",
    ],
    "platform_funnel_events_raw": [
        "event_id", "campaign_id", "platform", "event_date", "raw_event_name",
        "raw_event_count", "platform_definition_note",
    ],
    "retail_pos_weekly_raw": [
        "pos_id", "retailer_id", "retailer_name", "product_key", "week_start_date",
        "units_sold", "gross_sales", "inventory_units", "regular_price", "promo_price",
        "promo_flag", "on_hand_status", "region", "country", "_loaded_at",
    ],
    "pos_baseline_history_raw": [
        "baseline_id", "retailer_id", "product_key", "baseline_period_start",
        "baseline_period_end", "avg_weekly_units", "avg_weekly_sales", "baseline_method",
        "seasonality_index",
    ],
    "promo_calendar_raw": [
        "promo_id", "retailer_id", "product_key", "promo_start_date", "promo_end_date",
        "promo_type", "expected_discount_pct", "funding_source",
    ],
    "taxonomy_lookup_raw": [
        "taxonomy_type", "raw_value", "canonical_value", "effective_start_date",
        "effective_end_date", "source_system", "confidence_score",
    ],
    "taxonomy_supplement": [
        "taxonomy_type", "raw_value", "canonical_value", "effective_start_date",
        "source_system", "confidence_score",
    ],
    "ai_taxonomy_suggestions_raw": [
        "suggestion_id", "source_field", "raw_value", "suggested_taxonomy_type",
        "suggested_canonical_value", "model_confidence", "suggested_reason", "reviewed_flag",
        "reviewer_decision",
    ],
}

_TYPED = {"_ingest_seq": T.LongType(), "_loaded_at": T.TimestampType()}


def raw_schema(table: str) -> T.StructType:
    """The declared StructType of a raw table."""
    return T.StructType(
        [T.StructField(c, _TYPED.get(c, _S), True) for c in RAW_COLUMNS[table]]
    )


RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)
