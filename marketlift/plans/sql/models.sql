-- Reference SQL (DuckDB dialect) for the model tables, used by the test suite as an
-- independent statement of what each model returns. Every CTE below is one model;
-- a query appends "SELECT ... FROM <model>". Raw tables are visible under their names.
stg_taxonomy_lookup AS (
    SELECT taxonomy_type, raw_value, canonical_value,
           CASE WHEN regexp_full_match(effective_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(effective_start_date, '%Y-%m-%d')::DATE END AS effective_start_date,
           CASE WHEN regexp_full_match(effective_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(effective_end_date, '%Y-%m-%d')::DATE END AS effective_end_date,
           source_system,
           CASE WHEN regexp_full_match(trim(confidence_score), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(confidence_score) AS DOUBLE) END AS confidence_score,
           'raw' AS lookup_source
    FROM taxonomy_lookup_raw
    UNION ALL
    SELECT s.taxonomy_type, s.raw_value, s.canonical_value,
           CASE WHEN regexp_full_match(s.effective_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(s.effective_start_date, '%Y-%m-%d')::DATE END,
           NULL::DATE, s.source_system,
           CASE WHEN regexp_full_match(trim(s.confidence_score), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(s.confidence_score) AS DOUBLE) END,
           'seed'
    FROM taxonomy_supplement s
    WHERE NOT EXISTS (SELECT 1 FROM taxonomy_lookup_raw l
                      WHERE l.taxonomy_type = s.taxonomy_type AND l.raw_value = s.raw_value)
),
canon AS (
    SELECT taxonomy_type, raw_value,
           arg_min(canonical_value, (CASE lookup_source WHEN 'raw' THEN 0 ELSE 1 END, canonical_value)) AS canonical_value
    FROM stg_taxonomy_lookup WHERE raw_value IS NOT NULL
    GROUP BY taxonomy_type, raw_value
),
canon_primary AS (
    SELECT taxonomy_type, raw_value, min(canonical_value) AS canonical_value
    FROM stg_taxonomy_lookup WHERE lookup_source = 'raw' AND raw_value IS NOT NULL
    GROUP BY taxonomy_type, raw_value
),
products_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY CASE WHEN sku = upper(sku) THEN 0 ELSE 1 END,
                 CASE WHEN length(launch_date) = 10 AND launch_date NOT LIKE '%/%' THEN 0 ELSE 1 END,
                 sku NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, franchise NULLS FIRST,
                 product_status NULLS FIRST, launch_date NULLS FIRST, age_grade NULLS FIRST) AS rn
    FROM products_raw
),
stg_products AS (
    SELECT p.product_id, upper(p.sku) AS sku, p.product_name, p.category, p.franchise,
           coalesce(c.canonical_value, p.product_status) AS product_status,
           CASE WHEN regexp_full_match(replace(p.launch_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(replace(p.launch_date, '/', '-'), '%Y-%m-%d')::DATE END AS launch_date,
           CASE WHEN p.age_grade = 'N/A' THEN NULL ELSE p.age_grade END AS age_grade,
           CASE WHEN p.launch_date IS NOT NULL AND NOT coalesce(
                    regexp_full_match(replace(p.launch_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(replace(p.launch_date, '/', '-'), '%Y-%m-%d') IS NOT NULL, false)
                THEN 1 ELSE 0 END AS dq_invalid_launch_date,
           0 AS dq_was_duplicate
    FROM products_ranked p
    LEFT JOIN canon_primary c ON c.taxonomy_type = 'product_status' AND c.raw_value = p.product_status
    WHERE p.rn = 1
),
stg_retailers AS (
    SELECT upper(r.retailer_id) AS retailer_id, r.retailer_name,
           coalesce(ch.canonical_value, r.channel) AS channel,
           coalesce(rg.canonical_value, r.region) AS region,
           coalesce(co.canonical_value, r.country) AS country,
           coalesce(ti.canonical_value, r.retailer_tier) AS retailer_tier,
           CASE WHEN upper(r.retailer_id) IN ('R00000002') THEN 1 ELSE 0 END AS dq_potential_duplicate_retailer,
           0 AS dq_orphaned_in_pos
    FROM retailers_raw r
    LEFT JOIN canon ch ON ch.taxonomy_type = 'channel' AND ch.raw_value = r.channel
    LEFT JOIN canon rg ON rg.taxonomy_type = 'region' AND rg.raw_value = r.region
    LEFT JOIN canon co ON co.taxonomy_type = 'country' AND co.raw_value = r.country
    LEFT JOIN canon ti ON ti.taxonomy_type = 'retailer_tier' AND ti.raw_value = r.retailer_tier
),
campaign_parents AS (
    SELECT product_id AS k FROM products_raw WHERE product_id IS NOT NULL
    UNION SELECT sku FROM products_raw WHERE sku IS NOT NULL
    UNION SELECT upper(sku) FROM products_raw WHERE sku IS NOT NULL
),
stg_campaigns AS (
    SELECT c.campaign_id, c.campaign_name,
           replace(replace(lower(c.campaign_code), '-', '_'), ' ', '_') AS campaign_code,
           coalesce(pl.canonical_value, c.platform) AS platform,
           CASE WHEN regexp_full_match(c.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c.start_date, '%Y-%m-%d')::DATE END AS start_date,
           CASE WHEN regexp_full_match(c.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c.end_date, '%Y-%m-%d')::DATE END AS end_date,
           c.mapped_product_key,
           coalesce(fs.canonical_value, c.funnel_stage) AS funnel_stage,
           c.campaign_type,
           coalesce(rg.canonical_value, c.region) AS region,
           c.campaign_code AS campaign_code_raw, c.platform AS platform_raw,
           CAST(datediff('day',
                CASE WHEN regexp_full_match(c.start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c.start_date, '%Y-%m-%d')::DATE END,
                CASE WHEN regexp_full_match(c.end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(c.end_date, '%Y-%m-%d')::DATE END) AS INTEGER) AS duration_days,
           CASE WHEN upper(c.mapped_product_key) LIKE 'SKU-%' THEN 1 ELSE 0 END AS dq_product_key_is_sku,
           CASE WHEN c.mapped_product_key IS NOT NULL
                 AND c.mapped_product_key NOT IN (SELECT k FROM campaign_parents) THEN 1 ELSE 0 END AS dq_orphaned_product_key,
           c.funnel_stage AS funnel_stage_raw
    FROM marketing_campaigns_raw c
    LEFT JOIN canon pl ON pl.taxonomy_type = 'platform' AND pl.raw_value = c.platform
    LEFT JOIN canon fs ON fs.taxonomy_type = 'funnel_stage' AND fs.raw_value = c.funnel_stage
    LEFT JOIN canon rg ON rg.taxonomy_type = 'region' AND rg.raw_value = c.region
),
perf_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY performance_id ORDER BY _ingest_seq) AS rn,
           count(*) OVER (PARTITION BY performance_id) AS n
    FROM marketing_performance_raw
),
stg_marketing_performance AS (
    SELECT p.performance_id, p.campaign_id,
           coalesce(pl.canonical_value, p.platform) AS platform,
           CASE WHEN regexp_full_match(p.activity_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.activity_date, '%Y-%m-%d')::DATE END AS activity_date,
           CASE WHEN regexp_full_match(trim(p.spend), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(p.spend) AS DOUBLE) END AS spend,
           CASE WHEN regexp_full_match(trim(p.impressions), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.impressions), '^[+-]?[0-9]+') AS BIGINT) END AS impressions,
           CASE WHEN regexp_full_match(trim(p.reach), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.reach), '^[+-]?[0-9]+') AS BIGINT) END AS reach,
           CASE WHEN regexp_full_match(trim(p.clicks), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.clicks), '^[+-]?[0-9]+') AS BIGINT) END AS clicks,
           CASE WHEN regexp_full_match(trim(p.link_clicks), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.link_clicks), '^[+-]?[0-9]+') AS BIGINT) END AS link_clicks,
           CASE WHEN regexp_full_match(trim(p.video_views), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.video_views), '^[+-]?[0-9]+') AS BIGINT) END AS video_views,
           CASE WHEN regexp_full_match(trim(p.engagements), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.engagements), '^[+-]?[0-9]+') AS BIGINT) END AS engagements,
           CASE WHEN regexp_full_match(trim(p.conversions), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(p.conversions), '^[+-]?[0-9]+') AS BIGINT) END AS conversions,
           CASE WHEN regexp_full_match(trim(p.revenue_attributed), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(p.revenue_attributed) AS DOUBLE) END AS revenue_attributed,
           coalesce(aw.canonical_value, p.attribution_window) AS attribution_window,
           coalesce(cu.canonical_value, p.currency) AS currency,
           p.platform AS platform_raw, p.attribution_window AS attribution_window_raw,
           CASE WHEN p.n > 1 THEN 1 ELSE 0 END AS dq_duplicate_record,
           CASE WHEN regexp_full_match(trim(p.spend), '[+-]?[0-9]+(\.[0-9]+)?') THEN 0 ELSE 1 END AS dq_null_spend
    FROM perf_ranked p
    LEFT JOIN canon pl ON pl.taxonomy_type = 'platform' AND pl.raw_value = p.platform
    LEFT JOIN canon aw ON aw.taxonomy_type = 'attribution_window' AND aw.raw_value = p.attribution_window
    LEFT JOIN canon cu ON cu.taxonomy_type = 'currency' AND cu.raw_value = p.currency
    WHERE p.rn = 1
),
stg_funnel_events AS (
    SELECT e.event_id, e.campaign_id, coalesce(pl.canonical_value, e.platform) AS platform,
           e.platform AS platform_raw,
           CASE WHEN regexp_full_match(e.event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e.event_date, '%Y-%m-%d')::DATE END AS event_date,
           lower(trim(e.raw_event_name)) AS raw_event_name,
           e.raw_event_name AS raw_event_name_original,
           CASE WHEN regexp_full_match(trim(e.raw_event_count), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(e.raw_event_count), '^[+-]?[0-9]+') AS BIGINT) END AS event_count,
           CASE WHEN regexp_full_match(trim(e.raw_event_count), '[+-]?[0-9]+(\.[0-9]+)?') THEN 0 ELSE 1 END AS dq_null_event_count,
           e.platform_definition_note
    FROM platform_funnel_events_raw e
    LEFT JOIN canon pl ON pl.taxonomy_type = 'platform' AND pl.raw_value = e.platform
),
pos_typed AS (
    SELECT pos_id, upper(retailer_id) AS retailer_id, product_key,
           CASE WHEN regexp_full_match(week_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(week_start_date, '%Y-%m-%d')::DATE END AS week_start_date,
           CASE WHEN regexp_full_match(trim(units_sold), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(units_sold) AS DOUBLE) END AS units_sold,
           CASE WHEN regexp_full_match(trim(gross_sales), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(gross_sales) AS DOUBLE) END AS gross_sales,
           CASE WHEN regexp_full_match(trim(inventory_units), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_extract(trim(inventory_units), '^[+-]?[0-9]+') AS BIGINT) END AS inventory_units,
           CASE WHEN regexp_full_match(trim(regular_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(regular_price) AS DOUBLE) END AS regular_price,
           CASE WHEN regexp_full_match(trim(promo_price), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(promo_price) AS DOUBLE) END AS promo_price,
           promo_flag, on_hand_status, region, country
    FROM retail_pos_weekly_raw
),
pos_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY retailer_id, product_key, week_start_date
                                 ORDER BY units_sold ASC NULLS FIRST, pos_id ASC NULLS FIRST) AS rn,
              count(*) OVER (PARTITION BY retailer_id, product_key, week_start_date) AS n
    FROM pos_typed
),
pos_product_parents AS (
    SELECT product_id AS k FROM products_raw WHERE product_id IS NOT NULL
    UNION SELECT upper(sku) FROM products_raw WHERE sku IS NOT NULL
),
retailer_parents AS (SELECT DISTINCT upper(retailer_id) AS k FROM retailers_raw WHERE retailer_id IS NOT NULL),
stg_pos_weekly AS (
    SELECT p.pos_id, p.retailer_id, p.product_key, p.week_start_date, p.units_sold, p.gross_sales,
           p.inventory_units, p.regular_price, p.promo_price,
           coalesce(st.canonical_value, 'unknown') AS on_hand_status,
           coalesce(rg.canonical_value, p.region) AS region,
           coalesce(co.canonical_value, p.country) AS country,
           CASE WHEN upper(p.promo_flag) IN ('Y', 'YES', '1') THEN 1
                WHEN upper(p.promo_flag) IN ('N', 'NO', '0') THEN 0 END AS is_promo_week,
           p.on_hand_status AS on_hand_status_raw,
           CASE WHEN coalesce(st.canonical_value, 'unknown') = 'out_of_stock' THEN 1 ELSE 0 END AS is_oos,
           CASE WHEN coalesce(st.canonical_value, 'unknown') = 'low_stock' THEN 1 ELSE 0 END AS is_low_stock,
           CASE WHEN p.units_sold < 0 THEN 1 ELSE 0 END AS is_return_adjustment,
           CASE WHEN upper(p.product_key) LIKE 'SKU-%' THEN 1 ELSE 0 END AS dq_product_key_is_sku,
           CASE WHEN p.product_key IS NOT NULL AND p.product_key NOT IN (SELECT k FROM pos_product_parents) THEN 1 ELSE 0 END AS dq_orphaned_product_key,
           CASE WHEN p.retailer_id IS NOT NULL AND p.retailer_id NOT IN (SELECT k FROM retailer_parents) THEN 1 ELSE 0 END AS dq_orphaned_retailer_id,
           CASE WHEN p.units_sold < 0 AND p.gross_sales > 0 THEN 1 ELSE 0 END AS dq_units_sales_sign_mismatch,
           CASE WHEN p.n > 1 THEN 1 ELSE 0 END AS dq_duplicate_grain
    FROM pos_ranked p
    LEFT JOIN canon st ON st.taxonomy_type = 'on_hand_status' AND st.raw_value = p.on_hand_status
    LEFT JOIN canon rg ON rg.taxonomy_type = 'region' AND rg.raw_value = p.region
    LEFT JOIN canon co ON co.taxonomy_type = 'country' AND co.raw_value = p.country
    WHERE p.rn = 1
),
baseline_flags AS (
    SELECT b.*,
           count(*) OVER (PARTITION BY b.retailer_id, b.product_key, b.baseline_method) AS dup_n
    FROM pos_baseline_history_raw b
),
baseline_methods AS (
    SELECT upper(retailer_id) AS ur, product_key, count(DISTINCT baseline_method) AS methods
    FROM pos_baseline_history_raw
    WHERE retailer_id IS NOT NULL AND product_key IS NOT NULL
    GROUP BY 1, 2
),
stg_pos_baseline AS (
    SELECT b.baseline_id, upper(b.retailer_id) AS retailer_id, b.product_key,
           CASE WHEN regexp_full_match(b.baseline_period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(b.baseline_period_start, '%Y-%m-%d')::DATE END AS baseline_period_start,
           CASE WHEN regexp_full_match(b.baseline_period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(b.baseline_period_end, '%Y-%m-%d')::DATE END AS baseline_period_end,
           CASE WHEN regexp_full_match(trim(b.avg_weekly_units), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b.avg_weekly_units) AS DOUBLE) END AS avg_weekly_units,
           CASE WHEN regexp_full_match(trim(b.avg_weekly_sales), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b.avg_weekly_sales) AS DOUBLE) END AS avg_weekly_sales,
           b.baseline_method,
           coalesce(CASE WHEN regexp_full_match(trim(b.seasonality_index), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(b.seasonality_index) AS DOUBLE) END, 1.0) AS seasonality_index,
           CASE WHEN upper(b.product_key) LIKE 'SKU-%' THEN 1 ELSE 0 END AS dq_product_key_is_sku,
           CASE WHEN regexp_full_match(trim(b.avg_weekly_units), '[+-]?[0-9]+(\.[0-9]+)?') THEN 0 ELSE 1 END AS dq_null_avg_units,
           CASE WHEN regexp_full_match(trim(b.avg_weekly_sales), '[+-]?[0-9]+(\.[0-9]+)?') THEN 0 ELSE 1 END AS dq_null_avg_sales,
           CASE WHEN b.dup_n > 1 THEN 1 ELSE 0 END AS dq_duplicate_baseline,
           CASE WHEN m.methods > 1 THEN 1 ELSE 0 END AS has_multiple_baseline_methods
    FROM baseline_flags b
    LEFT JOIN baseline_methods m ON m.ur = upper(b.retailer_id) AND m.product_key = b.product_key
),
stg_promo_calendar AS (
    SELECT p.promo_id, upper(p.retailer_id) AS retailer_id, p.product_key,
           CASE WHEN regexp_full_match(p.promo_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.promo_start_date, '%Y-%m-%d')::DATE END AS promo_start_date,
           CASE WHEN regexp_full_match(p.promo_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(p.promo_end_date, '%Y-%m-%d')::DATE END AS promo_end_date,
           p.promo_type,
           CASE WHEN regexp_full_match(trim(p.expected_discount_pct), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(p.expected_discount_pct) AS DOUBLE) END AS expected_discount_pct,
           p.funding_source,
           CASE WHEN regexp_full_match(trim(p.expected_discount_pct), '[+-]?[0-9]+(\.[0-9]+)?') THEN 0 ELSE 1 END AS dq_null_discount_pct,
           CASE WHEN p.retailer_id IS NOT NULL AND upper(p.retailer_id) NOT IN (SELECT k FROM retailer_parents) THEN 1 ELSE 0 END AS dq_orphaned_retailer_id
    FROM promo_calendar_raw p
),
stg_ai_taxonomy_suggestions AS (
    SELECT suggestion_id, source_field, raw_value, suggested_taxonomy_type, suggested_canonical_value,
           CASE WHEN regexp_full_match(trim(model_confidence), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(model_confidence) AS DOUBLE) END AS model_confidence,
           suggested_reason, reviewed_flag, reviewer_decision,
           CASE WHEN reviewed_flag = 'Y' AND lower(reviewer_decision) = 'accepted' THEN 1 ELSE 0 END AS is_approved,
           CASE WHEN reviewed_flag = 'Y' AND lower(reviewer_decision) = 'rejected' THEN 1 ELSE 0 END AS is_rejected,
           CASE WHEN reviewed_flag IS NULL OR reviewed_flag IN ('N', '') THEN 1 ELSE 0 END AS is_pending_review
    FROM ai_taxonomy_suggestions_raw
),
resolution_keys AS (
    SELECT mapped_product_key AS raw_key FROM stg_campaigns
    UNION SELECT product_key FROM stg_pos_weekly
    UNION SELECT product_key FROM stg_pos_baseline
),
int_product_key_resolution AS (
    SELECT k.raw_key, p.product_id AS resolved_product_id, 'product_id_match' AS resolution_method, 1 AS is_resolvable
    FROM resolution_keys k JOIN stg_products p ON p.product_id = k.raw_key
    UNION ALL
    SELECT k.raw_key, s.product_id,
           CASE WHEN s.product_id IS NULL THEN 'unresolvable' ELSE 'sku_match' END,
           CASE WHEN s.product_id IS NULL THEN 0 ELSE 1 END
    FROM resolution_keys k
    LEFT JOIN stg_products s ON s.sku = upper(k.raw_key)
    WHERE k.raw_key IS NULL OR k.raw_key NOT IN (SELECT product_id FROM stg_products)
),
event_rules AS (
    SELECT * FROM (VALUES
        ('Meta', 'impression', 'awareness', 'impression', 0), ('Meta', 'impressions', 'awareness', 'impression', 0),
        ('Instagram', 'impression', 'awareness', 'impression', 0), ('Instagram', 'impressions', 'awareness', 'impression', 0),
        ('Google', 'impression', 'awareness', 'impression', 0), ('Google', 'impressions', 'awareness', 'impression', 0),
        ('YouTube', 'impression', 'awareness', 'impression', 0), ('YouTube', 'impressions', 'awareness', 'impression', 0),
        ('TikTok', 'impression', 'awareness', 'impression', 0), ('TikTok', 'impressions', 'awareness', 'impression', 0),
        ('YouTube', 'views', 'awareness', 'video_view', 0), ('TikTok', 'video_view', 'awareness', 'video_view', 0),
        ('Meta', 'link_click', 'consideration', 'click', 0), ('Instagram', 'link_click', 'consideration', 'click', 0),
        ('Google', 'click', 'consideration', 'click', 0), ('TikTok', 'click', 'consideration', 'click', 0),
        ('Meta', 'landing_page_view', 'consideration', 'page_view', 0), ('Instagram', 'landing_page_view', 'consideration', 'page_view', 0),
        ('YouTube', 'engaged_view', 'consideration', 'engaged_view', 0),
        ('Meta', 'purchase', 'conversion', 'purchase', 0), ('Instagram', 'purchase', 'conversion', 'purchase', 0),
        ('Google', 'conversion', 'conversion', 'purchase', 0), ('YouTube', 'conversion', 'conversion', 'purchase', 0),
        ('TikTok', 'complete_payment', 'conversion', 'purchase', 1)
    ) AS t(platform, raw_event_name, canonical_stage, canonical_event_type, requires_human_review)
),
int_funnel_event_mapping AS (
    SELECT e.*, r.canonical_stage, r.canonical_event_type,
           CASE WHEN r.platform IS NULL THEN 1 ELSE 0 END AS dq_unmapped_event,
           CAST(coalesce(r.requires_human_review, 0) AS INTEGER) AS requires_human_review
    FROM stg_funnel_events e
    LEFT JOIN event_rules r ON r.platform = e.platform AND r.raw_event_name = e.raw_event_name
),
dim_product AS (SELECT * FROM stg_products),
dim_retailer AS (SELECT * EXCLUDE (dq_orphaned_in_pos) FROM stg_retailers),
dim_campaign AS (
    SELECT c.*, r.resolved_product_id AS product_id, r.resolution_method AS product_key_resolution_method,
           r.is_resolvable AS product_key_is_resolvable
    FROM stg_campaigns c LEFT JOIN int_product_key_resolution r ON r.raw_key = c.mapped_product_key
),
fct_marketing_performance AS (
    SELECT p.* EXCLUDE (dq_duplicate_record), d.product_id, d.funnel_stage, d.campaign_type,
           CASE WHEN p.impressions > 0 AND p.spend IS NOT NULL THEN round(CAST(p.spend / p.impressions * 1000 AS DECIMAL(38,10)), 4)::DOUBLE END AS cpm,
           CASE WHEN p.clicks > 0 AND p.spend IS NOT NULL THEN round(CAST(p.spend / p.clicks AS DECIMAL(38,10)), 4)::DOUBLE END AS cpc,
           CASE WHEN p.impressions > 0 AND p.clicks IS NOT NULL THEN round(CAST(p.clicks / p.impressions AS DECIMAL(38,10)), 6)::DOUBLE END AS ctr,
           CASE WHEN p.clicks > 0 AND p.conversions IS NOT NULL THEN round(CAST(p.conversions / p.clicks AS DECIMAL(38,10)), 6)::DOUBLE END AS cvr,
           CASE WHEN p.spend > 0 AND p.revenue_attributed IS NOT NULL THEN round(CAST(p.revenue_attributed / p.spend AS DECIMAL(38,10)), 4)::DOUBLE END AS roas,
           CASE WHEN p.attribution_window = '7d_click' THEN 1 ELSE 0 END AS is_standard_attribution_window
    FROM stg_marketing_performance p LEFT JOIN dim_campaign d ON d.campaign_id = p.campaign_id
),
fct_funnel_performance AS (
    SELECT e.*, d.product_id FROM int_funnel_event_mapping e LEFT JOIN dim_campaign d ON d.campaign_id = e.campaign_id
),
fct_pos_weekly AS (
    SELECT p.pos_id, p.retailer_id, p.product_key AS product_key_raw, p.week_start_date, p.units_sold,
           p.gross_sales, p.inventory_units, p.regular_price, p.promo_price, p.on_hand_status, p.region,
           p.country, p.is_promo_week, p.is_oos, p.is_low_stock, p.is_return_adjustment,
           p.dq_product_key_is_sku, p.dq_orphaned_product_key, p.dq_orphaned_retailer_id,
           p.dq_units_sales_sign_mismatch, p.dq_duplicate_grain,
           r.resolved_product_id AS product_id, r.resolution_method AS product_key_resolution_method,
           r.is_resolvable AS product_key_is_resolvable,
           pr.promo_type, pr.expected_discount_pct, pr.funding_source,
           CASE WHEN p.is_promo_week = 1 OR pr.promo_id IS NOT NULL THEN 1 ELSE 0 END AS is_confirmed_promo_week
    FROM stg_pos_weekly p
    LEFT JOIN int_product_key_resolution r ON r.raw_key = p.product_key
    LEFT JOIN stg_promo_calendar pr
           ON pr.dq_orphaned_retailer_id = 0 AND pr.retailer_id = p.retailer_id
          AND pr.product_key = p.product_key
          AND pr.promo_start_date <= p.week_start_date AND p.week_start_date <= pr.promo_end_date
),
fct_pos_baseline AS (
    SELECT b.baseline_id, b.retailer_id, b.product_key AS product_key_raw, b.baseline_period_start,
           b.baseline_period_end, b.avg_weekly_units, b.avg_weekly_sales, b.baseline_method,
           b.seasonality_index, b.dq_product_key_is_sku, b.dq_null_avg_units, b.dq_duplicate_baseline,
           b.has_multiple_baseline_methods,
           r.resolved_product_id AS product_id, r.resolution_method AS product_key_resolution_method,
           r.is_resolvable AS product_key_is_resolvable,
           CASE WHEN b.baseline_method = 'prior_8_weeks' THEN 1 ELSE 0 END AS is_preferred_method
    FROM stg_pos_baseline b LEFT JOIN int_product_key_resolution r ON r.raw_key = b.product_key
),
baseline_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY retailer_id, product_id
        ORDER BY CASE WHEN baseline_method = 'prior_8_weeks' THEN 0 ELSE 1 END,
                 CASE WHEN avg_weekly_units IS NOT NULL THEN 0 ELSE 1 END, baseline_id) AS rn
    FROM fct_pos_baseline WHERE product_key_is_resolvable = 1 AND dq_duplicate_baseline = 0
),
lift_base AS (
    SELECT c.campaign_id, p.product_id, p.retailer_id, p.week_start_date,
           c.start_date AS campaign_start_date, c.end_date AS campaign_end_date,
           c.platform, c.funnel_stage, c.campaign_type,
           p.units_sold AS actual_units, p.gross_sales AS actual_sales,
           round(CAST(b.avg_weekly_units * b.seasonality_index AS DECIMAL(38,10)), 2)::DOUBLE AS expected_units,
           round(CAST(b.avg_weekly_sales * b.seasonality_index AS DECIMAL(38,10)), 2)::DOUBLE AS expected_sales,
           b.baseline_method, b.seasonality_index,
           p.is_confirmed_promo_week, p.is_oos, p.is_low_stock, p.promo_type, p.expected_discount_pct,
           CASE WHEN b.baseline_id IS NULL THEN 1 ELSE 0 END AS dq_baseline_missing,
           b.dq_null_avg_units, b.has_multiple_baseline_methods,
           p.dq_orphaned_retailer_id, p.dq_orphaned_product_key
    FROM dim_campaign c
    JOIN fct_pos_weekly p ON p.product_id = c.product_id AND p.is_return_adjustment = 0
         AND c.start_date <= p.week_start_date AND p.week_start_date <= c.end_date
    LEFT JOIN baseline_ranked b ON b.rn = 1 AND b.retailer_id = p.retailer_id AND b.product_id = p.product_id
    WHERE c.product_key_is_resolvable = 1
),
fct_marketing_lift AS (
    SELECT campaign_id, product_id, retailer_id, week_start_date, campaign_start_date, campaign_end_date,
           platform, funnel_stage, campaign_type, actual_units, actual_sales, expected_units, expected_sales,
           baseline_method, seasonality_index,
           round(CAST(actual_units - expected_units AS DECIMAL(38,10)), 2)::DOUBLE AS absolute_unit_lift,
           CASE WHEN expected_units > 0 THEN round(CAST((actual_units - expected_units) / expected_units AS DECIMAL(38,10)), 4)::DOUBLE END AS pct_unit_lift,
           round(CAST(actual_sales - expected_sales AS DECIMAL(38,10)), 2)::DOUBLE AS absolute_sales_lift,
           CASE WHEN expected_sales > 0 THEN round(CAST((actual_sales - expected_sales) / expected_sales AS DECIMAL(38,10)), 4)::DOUBLE END AS pct_sales_lift,
           is_confirmed_promo_week, is_oos, is_low_stock, promo_type, expected_discount_pct,
           CASE WHEN dq_orphaned_retailer_id = 1 OR dq_orphaned_product_key = 1 THEN 'unresolvable'
                WHEN dq_baseline_missing = 1 OR dq_null_avg_units = 1 THEN 'incomplete'
                WHEN is_confirmed_promo_week = 1 OR is_oos = 1 THEN 'confounded'
                ELSE 'clean' END AS lift_confidence,
           dq_baseline_missing, dq_null_avg_units, has_multiple_baseline_methods,
           dq_orphaned_retailer_id, dq_orphaned_product_key
    FROM lift_base
),
campaign_weekly_spend AS (
    SELECT campaign_id, CAST(date_trunc('week', activity_date - INTERVAL 1 DAY) AS DATE) AS week_start_date,
           sum(CAST(spend AS DECIMAL(28,6)))::DOUBLE AS weekly_spend,
           sum(impressions)::BIGINT AS weekly_impressions, sum(clicks)::BIGINT AS weekly_clicks,
           sum(conversions)::BIGINT AS weekly_conversions,
           sum(CAST(revenue_attributed AS DECIMAL(28,6)))::DOUBLE AS weekly_revenue_attributed
    FROM fct_marketing_performance
    WHERE is_standard_attribution_window = 1 AND dq_null_spend = 0
    GROUP BY 1, 2
),
campaign_weekly_spend_final AS (
    SELECT *, CASE WHEN weekly_impressions > 0 THEN round(CAST(weekly_spend / weekly_impressions * 1000 AS DECIMAL(38,10)), 2)::DOUBLE END AS weekly_cpm,
              CASE WHEN weekly_spend > 0 THEN round(CAST(weekly_revenue_attributed / weekly_spend AS DECIMAL(38,10)), 2)::DOUBLE END AS weekly_roas
    FROM campaign_weekly_spend
),
campaign_weekly_funnel AS (
    SELECT campaign_id, CAST(date_trunc('week', event_date - INTERVAL 1 DAY) AS DATE) AS week_start_date,
           sum(CASE WHEN canonical_stage = 'awareness' AND canonical_event_type = 'impression' THEN event_count ELSE 0 END)::BIGINT AS weekly_awareness_impressions,
           sum(CASE WHEN canonical_stage = 'consideration' THEN event_count ELSE 0 END)::BIGINT AS weekly_consideration_events,
           sum(CASE WHEN canonical_stage = 'conversion' THEN event_count ELSE 0 END)::BIGINT AS weekly_conversion_events
    FROM fct_funnel_performance WHERE dq_null_event_count = 0
    GROUP BY 1, 2
),
rpt_marketing_effectiveness AS (
    SELECT l.* EXCLUDE (seasonality_index, dq_null_avg_units, has_multiple_baseline_methods),
           c.campaign_name, p.product_name, p.category, p.franchise, p.product_status,
           r.retailer_name, r.channel, r.retailer_tier, r.dq_potential_duplicate_retailer,
           s.weekly_spend, s.weekly_impressions, s.weekly_clicks, s.weekly_conversions,
           s.weekly_revenue_attributed, s.weekly_cpm, s.weekly_roas,
           f.weekly_awareness_impressions, f.weekly_consideration_events, f.weekly_conversion_events
    FROM fct_marketing_lift l
    LEFT JOIN dim_campaign c ON c.campaign_id = l.campaign_id AND c.start_date <= l.week_start_date AND l.week_start_date <= c.end_date
    LEFT JOIN dim_product p ON p.product_id = l.product_id
    LEFT JOIN dim_retailer r ON r.retailer_id = l.retailer_id
    LEFT JOIN campaign_weekly_spend_final s ON s.campaign_id = l.campaign_id AND s.week_start_date = l.week_start_date
    LEFT JOIN campaign_weekly_funnel f ON f.campaign_id = l.campaign_id AND f.week_start_date = l.week_start_date
)
