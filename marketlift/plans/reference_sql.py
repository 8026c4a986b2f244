"""Reference SQL (DuckDB dialect) stating what the model queries return.

The test suite runs these statements over the same raw tables and compares them
with the Spark results. ``sql/models.sql`` holds one CTE per model; a statement is
that CTE list followed by the query's own SELECT.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@cache
def model_ctes() -> str:
    return (_SQL_DIR / "models.sql").read_text()


def with_models(select: str) -> str:
    """A full statement: every model CTE, then ``select``."""
    return f"WITH\n{model_ctes()}\n{select}"


# Data-quality counters: one UNION branch per staged table and flag, zeros dropped.
DQ_SUMMARY_SELECT = """
SELECT source_table, dq_flag, CAST(count_flagged AS BIGINT) AS count_flagged FROM (
    SELECT 'stg_products' AS source_table, 'dq_invalid_launch_date' AS dq_flag, count(*) FILTER (WHERE dq_invalid_launch_date = 1) AS count_flagged FROM stg_products
    UNION ALL SELECT 'stg_products', 'dq_was_duplicate', count(*) FILTER (WHERE dq_was_duplicate = 1) FROM stg_products
    UNION ALL SELECT 'stg_retailers', 'dq_potential_duplicate_retailer', count(*) FILTER (WHERE dq_potential_duplicate_retailer = 1) FROM stg_retailers
    UNION ALL SELECT 'stg_campaigns', 'dq_product_key_is_sku', count(*) FILTER (WHERE dq_product_key_is_sku = 1) FROM stg_campaigns
    UNION ALL SELECT 'stg_campaigns', 'dq_orphaned_product_key', count(*) FILTER (WHERE dq_orphaned_product_key = 1) FROM stg_campaigns
    UNION ALL SELECT 'stg_marketing_performance', 'dq_null_spend', count(*) FILTER (WHERE dq_null_spend = 1) FROM stg_marketing_performance
    UNION ALL SELECT 'stg_funnel_events', 'dq_null_event_count', count(*) FILTER (WHERE dq_null_event_count = 1) FROM stg_funnel_events
    UNION ALL SELECT 'stg_pos_weekly', 'is_return_adjustment', count(*) FILTER (WHERE is_return_adjustment = 1) FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_weekly', 'dq_product_key_is_sku', count(*) FILTER (WHERE dq_product_key_is_sku = 1) FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_weekly', 'dq_orphaned_product_key', count(*) FILTER (WHERE dq_orphaned_product_key = 1) FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_weekly', 'dq_orphaned_retailer_id', count(*) FILTER (WHERE dq_orphaned_retailer_id = 1) FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_weekly', 'dq_units_sales_sign_mismatch', count(*) FILTER (WHERE dq_units_sales_sign_mismatch = 1) FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_weekly', 'dq_duplicate_grain', count(*) FILTER (WHERE dq_duplicate_grain = 1) FROM stg_pos_weekly
    UNION ALL SELECT 'stg_pos_baseline', 'dq_null_avg_units', count(*) FILTER (WHERE dq_null_avg_units = 1) FROM stg_pos_baseline
    UNION ALL SELECT 'stg_pos_baseline', 'dq_duplicate_baseline', count(*) FILTER (WHERE dq_duplicate_baseline = 1) FROM stg_pos_baseline
    UNION ALL SELECT 'stg_pos_baseline', 'has_multiple_baseline_methods', count(*) FILTER (WHERE has_multiple_baseline_methods = 1) FROM stg_pos_baseline
    UNION ALL SELECT 'stg_pos_baseline', 'dq_product_key_is_sku', count(*) FILTER (WHERE dq_product_key_is_sku = 1) FROM stg_pos_baseline
    UNION ALL SELECT 'stg_promo_calendar', 'dq_orphaned_retailer_id', count(*) FILTER (WHERE dq_orphaned_retailer_id = 1) FROM stg_promo_calendar
    UNION ALL SELECT 'stg_promo_calendar', 'dq_null_discount_pct', count(*) FILTER (WHERE dq_null_discount_pct = 1) FROM stg_promo_calendar
    UNION ALL SELECT 'stg_ai_taxonomy_suggestions', 'is_pending_review', count(*) FILTER (WHERE is_pending_review = 1) FROM stg_ai_taxonomy_suggestions
    UNION ALL SELECT 'fct_marketing_lift', 'lift_confidence_' || lift_confidence, count(*) FROM fct_marketing_lift GROUP BY lift_confidence
) WHERE count_flagged > 0
ORDER BY source_table, dq_flag
"""

# The model each query publishes, for queries whose answer is one model table.
MODEL_OF_QUERY = {
    "stage_taxonomy_lookup": "stg_taxonomy_lookup",
    "stage_products": "stg_products",
    "stage_retailers": "stg_retailers",
    "stage_campaigns": "stg_campaigns",
    "stage_marketing_performance": "stg_marketing_performance",
    "stage_funnel_events": "stg_funnel_events",
    "stage_pos_weekly": "stg_pos_weekly",
    "stage_pos_baseline": "stg_pos_baseline",
    "stage_promo_calendar": "stg_promo_calendar",
    "stage_taxonomy_suggestions": "stg_ai_taxonomy_suggestions",
    "resolve_product_keys": "int_product_key_resolution",
    "map_funnel_events": "int_funnel_event_mapping",
    "dim_product": "dim_product",
    "dim_retailer": "dim_retailer",
    "dim_campaign": "dim_campaign",
    "fct_marketing_performance": "fct_marketing_performance",
    "fct_funnel_performance": "fct_funnel_performance",
    "fct_pos_weekly": "fct_pos_weekly",
    "fct_pos_baseline": "fct_pos_baseline",
    "fct_marketing_lift": "fct_marketing_lift",
    "rpt_marketing_effectiveness": "rpt_marketing_effectiveness",
    "campaign_weekly_spend": "campaign_weekly_spend_final",
    "campaign_weekly_funnel": "campaign_weekly_funnel",
}


def model_statement(query: str) -> str:
    return with_models(f"SELECT * FROM {MODEL_OF_QUERY[query]}")


def dq_summary_statement() -> str:
    return with_models(DQ_SUMMARY_SELECT)
