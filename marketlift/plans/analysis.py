"""Analyses over the star schema: efficiency, lift summaries, quality reports,
approximate statistics, matching and anomaly detection.

Every function takes a ``Models`` instance (and parameters) and returns a lazy
DataFrame; the jobs module binds them to a raw-table location.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from marketlift.functions.calendar import whole_days_since_midnight
from marketlift.functions.parse import exact_sum, flag, parse_date, ratio, round_half_up
from marketlift.functions.text import alnum_lower, deletion_neighbourhood, squash_spaces_lower
from marketlift.operators.common import null_safe_join
from marketlift.operators.intervals import interval_join
from marketlift.operators.taxonomy import canonical_map, values_on_date
from marketlift.plans.models import Models, every_dq_counter


def pos_once(m: Models, columns: Sequence[str] | None = None) -> DataFrame:
    """The point-of-sale fact with one row per (pos_id, product_id).

    Overlapping promotions repeat a week in the fact; this undoes that repeat. A
    week counts as a promotion week when any of its copies is one. With ``columns``, only
    these are carried through the shuffle, beside the keys that tell rows apart.
    """
    f = m.fct_pos_weekly
    keep = [c for c in f.columns if c not in ("promo_type", "expected_discount_pct",
                                               "funding_source", "is_confirmed_promo_week")]
    if columns is not None:
        keys = ("pos_id", "retailer_id", "product_key_raw", "week_start_date", "product_id")
        keep = [c for c in keep if c in keys or c in columns]
    return f.groupBy(*keep).agg(F.max("is_confirmed_promo_week").alias("is_confirmed_promo_week"))


# -- spend and delivery ---------------------------------------------------------------
def campaign_efficiency(m: Models) -> DataFrame:
    """Campaign totals and efficiency ratios per attribution window (never summed across windows)."""
    p = m.fct_marketing_performance
    agg = p.groupBy("campaign_id", "attribution_window").agg(
        F.count(F.lit(1)).alias("performance_rows"),
        F.count_if(F.col("dq_null_spend") == 1).alias("rows_without_spend"),
        exact_sum("spend").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        exact_sum("revenue_attributed").alias("total_revenue_attributed"),
    )
    s, i, c, v, r = (F.col(x) for x in ("total_spend", "total_impressions", "total_clicks",
                                         "total_conversions", "total_revenue_attributed"))
    return agg.withColumns(
        {
            "cpm": ratio(s, i, 4, 1000.0),
            "cpc": ratio(s, c, 4),
            "ctr": ratio(c, i, 6),
            "cvr": ratio(v, c, 6),
            "roas": ratio(r, s, 4),
        }
    )


def monthly_platform_spend(m: Models) -> DataFrame:
    """Monthly spend, delivery and revenue by platform, window and currency."""
    p = m.fct_marketing_performance.withColumn(
        "year_month", F.date_format("activity_date", "yyyy-MM")
    )
    return p.groupBy("year_month", "platform", "attribution_window", "currency").agg(
        F.count(F.lit(1)).alias("performance_rows"),
        exact_sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        exact_sum("revenue_attributed").alias("revenue_attributed"),
        F.countDistinct("campaign_id").alias("campaigns"),
    )


def campaign_funnel_rates(m: Models) -> DataFrame:
    """Whole-flight funnel totals per campaign and stage-to-stage rates."""
    f = m.fct_funnel_performance.where(F.col("dq_null_event_count") == 0)
    stage, etype = F.col("canonical_stage"), F.col("canonical_event_type")

    def total(cond):
        return F.sum(F.when(cond, F.col("event_count")).otherwise(F.lit(0))).cast("long")

    agg = f.groupBy("campaign_id").agg(
        total((stage == "awareness") & (etype == "impression")).alias("awareness_impressions"),
        total((stage == "awareness") & (etype == "video_view")).alias("video_views"),
        total(stage == "consideration").alias("consideration_events"),
        total(stage == "conversion").alias("conversion_events"),
        total(F.col("dq_unmapped_event") == 1).alias("unmapped_events"),
    )
    return agg.withColumns(
        {
            "consideration_rate": ratio(F.col("consideration_events"), F.col("awareness_impressions"), 6),
            "conversion_rate": ratio(F.col("conversion_events"), F.col("consideration_events"), 6),
        }
    )


def unmapped_event_volume(m: Models) -> DataFrame:
    """Volume of funnel event names without a mapping rule, per platform."""
    e = m.int_funnel_event_mapping.where(F.col("dq_unmapped_event") == 1)
    return e.groupBy("platform", "raw_event_name").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total_event_count"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
    )


# -- lift summaries ---------------------------------------------------------------------
def _pct(actual: str, expected: str) -> F.Column:
    return ratio(F.col(actual) - F.col(expected), F.col(expected), 4)


def headline_lift(m: Models, with_confounded_sums: bool = False) -> DataFrame:
    """Lift per campaign from clean weeks only; confounded weeks reported apart, on request with their sums."""
    lift = m.fct_marketing_lift
    label = F.col("lift_confidence")
    clean_u = (label == "clean") & F.col("actual_units").isNotNull() & F.col("expected_units").isNotNull()
    clean_s = (label == "clean") & F.col("actual_sales").isNotNull() & F.col("expected_sales").isNotNull()
    conf_u = (label == "confounded") & F.col("actual_units").isNotNull() & F.col("expected_units").isNotNull()

    def total(cond, col):
        return exact_sum(F.when(cond, F.col(col)))

    agg = lift.groupBy("campaign_id").agg(
        F.count_if(label == "clean").alias("clean_rows"),
        F.count_if(label == "confounded").alias("confounded_rows"),
        F.count_if(label == "incomplete").alias("incomplete_rows"),
        F.count_if(label == "unresolvable").alias("unresolvable_rows"),
        total(clean_u, "actual_units").alias("clean_actual_units"),
        total(clean_u, "expected_units").alias("clean_expected_units"),
        total(clean_s, "actual_sales").alias("clean_actual_sales"),
        total(clean_s, "expected_sales").alias("clean_expected_sales"),
        total(conf_u, "actual_units").alias("confounded_actual_units"),
        total(conf_u, "expected_units").alias("confounded_expected_units"),
    )
    return agg.select(
        "campaign_id", "clean_rows", "confounded_rows", "incomplete_rows", "unresolvable_rows",
        "clean_actual_units", "clean_expected_units", "clean_actual_sales", "clean_expected_sales",
        _pct("clean_actual_units", "clean_expected_units").alias("clean_pct_unit_lift"),
        _pct("clean_actual_sales", "clean_expected_sales").alias("clean_pct_sales_lift"),
        _pct("confounded_actual_units", "confounded_expected_units").alias("confounded_pct_unit_lift"),
        *(["confounded_actual_units", "confounded_expected_units"] if with_confounded_sums else []),
    )


def attributed_vs_pos(m: Models) -> DataFrame:
    """Platform-claimed revenue beside observed clean sales lift, per campaign.

    Each side is aggregated to the campaign first, so no total is repeated.
    """
    perf = m.fct_marketing_performance.where(
        (F.col("is_standard_attribution_window") == 1) & (F.col("dq_null_spend") == 0)
    ).groupBy("campaign_id").agg(
        exact_sum("spend").alias("attributed_spend"),
        exact_sum("revenue_attributed").alias("attributed_revenue"),
    )
    lift = m.fct_marketing_lift.where(
        (F.col("lift_confidence") == "clean") & F.col("absolute_sales_lift").isNotNull()
    ).groupBy("campaign_id").agg(
        exact_sum("absolute_sales_lift").alias("observed_sales_lift"),
        F.count(F.lit(1)).alias("clean_rows"),
    )
    both = perf.join(lift, "campaign_id", "full_outer")
    return both.select(
        "campaign_id", "attributed_spend", "attributed_revenue", "observed_sales_lift",
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
        F.when(
            F.col("observed_sales_lift") > 0,
            round_half_up(F.col("attributed_revenue") / F.col("observed_sales_lift"), 4),
        ).alias("revenue_to_lift_ratio"),
    )


def franchise_marketing_return(m: Models) -> DataFrame:
    """Marketing spend, platform-attributed revenue and clean sales lift per franchise
    and category, to compare marketing return across product lines.

    Spend and attributed revenue come from standard-window performance rows with a
    spend and follow the campaign's advertised product. Clean sales lift follows the
    product sold, and a sale under several campaigns adds its lift once. Each side is aggregated per product first (a hot
    product is reduced map-side), labelled with its franchise and category, and
    summed to the product line before the two sides are joined, so no total is
    repeated. A product missing from the product table, or a line without a
    franchise or category, is reported under NULL.

    Columns: franchise, category, campaigns_with_spend, spend, attributed_revenue,
    campaigns_with_clean_lift, clean_rows, clean_sales_lift, return_on_spend
    (attributed revenue per unit of spend), lift_per_spend (clean sales lift per
    unit of spend).
    """
    line = m.dim_product.select("product_id", "franchise", "category")

    def by_line(per_product: DataFrame, *totals: F.Column) -> DataFrame:
        return per_product.join(line, "product_id", "left").groupBy("franchise", "category").agg(*totals)

    perf = m.fct_marketing_performance.where(
        (F.col("is_standard_attribution_window") == 1) & (F.col("dq_null_spend") == 0)
    ).groupBy("product_id", "campaign_id").agg(
        exact_sum("spend").alias("spend"),
        exact_sum("revenue_attributed").alias("attributed_revenue"),
    )
    spend = by_line(
        perf, F.count_distinct("campaign_id").alias("campaigns_with_spend"),
        exact_sum("spend").alias("spend"), exact_sum("attributed_revenue").alias("attributed_revenue"),
    )
    clean = m.lift_rows(m.fct_pos_weekly, ["pos_id"]).where(
        (F.col("lift_confidence") == "clean") & F.col("absolute_sales_lift").isNotNull())
    campaigns = by_line(clean.select("product_id", "campaign_id").distinct(),
                        F.count_distinct("campaign_id").alias("campaigns_with_clean_lift"))
    # All campaigns of a sale find the same lift.
    sales = clean.groupBy("pos_id", "product_id").agg(F.max("absolute_sales_lift").alias("lift")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("clean_rows"), exact_sum("lift").alias("clean_sales_lift"))
    lifted = null_safe_join(
        by_line(sales, F.sum("clean_rows").alias("clean_rows"), exact_sum("clean_sales_lift").alias("clean_sales_lift")),
        campaigns, ["franchise", "category"], "inner")
    both = null_safe_join(spend, lifted, ["franchise", "category"], "full_outer")
    return both.select(
        "franchise", "category",
        F.coalesce("campaigns_with_spend", F.lit(0)).cast("long").alias("campaigns_with_spend"),
        "spend", "attributed_revenue",
        F.coalesce("campaigns_with_clean_lift", F.lit(0)).cast("long").alias("campaigns_with_clean_lift"),
        F.coalesce("clean_rows", F.lit(0)).cast("long").alias("clean_rows"),
        "clean_sales_lift",
        ratio(F.col("attributed_revenue"), F.col("spend"), 4).alias("return_on_spend"),
        ratio(F.col("clean_sales_lift"), F.col("spend"), 4).alias("lift_per_spend"),
    )


def top_campaigns_by_clean_lift(m: Models, k: int = 20) -> DataFrame:
    """The k campaigns with the largest total clean sales lift (distributed top-k)."""
    totals = m.fct_marketing_lift.where(
        (F.col("lift_confidence") == "clean") & F.col("absolute_sales_lift").isNotNull()
    ).groupBy("campaign_id").agg(
        exact_sum("absolute_sales_lift").alias("total_clean_sales_lift"),
        F.count(F.lit(1)).alias("clean_rows"),
    )
    order = [F.col("total_clean_sales_lift").desc(), F.col("campaign_id").asc()]
    top = totals.orderBy(*order).limit(k)
    # The window below sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "campaign_id", "total_clean_sales_lift", "clean_rows")


# -- point of sale --------------------------------------------------------------------------
def average_selling_price(m: Models) -> DataFrame:
    """Sales by units per retailer and product, without returns. Overlapping promotions count a sale once; a sale under
    a SKU that several products share counts once for each of them."""
    rows = pos_once(m).where(
        F.col("product_id").isNotNull() & (F.col("is_return_adjustment") == 0)
        & F.col("units_sold").isNotNull() & F.col("gross_sales").isNotNull()
    )
    agg = rows.groupBy("retailer_id", "product_id").agg(
        F.count(F.lit(1)).alias("pos_rows"),
        exact_sum("units_sold").alias("total_units"),
        exact_sum("gross_sales").alias("total_sales"),
    )
    return agg.withColumn("asp", ratio(F.col("total_sales"), F.col("total_units"), 2))


def category_weekly_sales(m: Models) -> DataFrame:
    """Weekly units, sales and returns per category; a sale under a shared SKU counts for the lowest product id."""
    product = m.int_product_key_resolution.groupBy(F.col("raw_key").alias("product_key")).agg(
        F.min("resolved_product_id").alias("product_id"))
    rows = m.stg_pos_weekly.where(F.col("week_start_date").isNotNull()).join(product, "product_key", "left")
    prod = m.dim_product.select(F.col("product_id").alias("__pid"), "category")
    rows = rows.join(prod, rows["product_id"] == prod["__pid"], "left")
    sale = F.col("is_return_adjustment") == 0
    ret = F.col("is_return_adjustment") == 1
    return rows.groupBy("category", "week_start_date").agg(
        F.coalesce(exact_sum(F.when(sale, F.col("units_sold"))), F.lit(0.0)).alias("units"),
        F.coalesce(exact_sum(F.when(sale, F.col("gross_sales"))), F.lit(0.0)).alias("sales"),
        F.coalesce(exact_sum(F.when(ret, F.col("units_sold"))), F.lit(0.0)).alias("return_units"),
        F.countDistinct("retailer_id").alias("retailers"),
        F.countDistinct("product_id").alias("products"),
    )


def stock_status_share(m: Models) -> DataFrame:
    rows = m.stg_pos_weekly.where(F.col("week_start_date").isNotNull()).withColumn(
        "year_month", F.date_format("week_start_date", "yyyy-MM")
    )
    agg = rows.groupBy("retailer_id", "year_month").agg(
        F.count(F.lit(1)).alias("pos_rows"),
        F.count_if(F.col("is_oos") == 1).alias("oos_rows"),
        F.count_if(F.col("is_low_stock") == 1).alias("low_stock_rows"),
        F.count_if(F.col("on_hand_status") == "unknown").alias("unknown_status_rows"),
    )
    return agg.withColumn("oos_share", ratio(F.col("oos_rows"), F.col("pos_rows"), 6))


def return_adjustment_report(m: Models) -> DataFrame:
    rows = m.stg_pos_weekly.where(F.col("is_return_adjustment") == 1)
    return rows.groupBy("retailer_id", "product_key").agg(
        F.count(F.lit(1)).alias("return_rows"),
        (-exact_sum("units_sold")).alias("units_returned"),
        F.count_if(F.col("dq_units_sales_sign_mismatch") == 1).alias("sign_mismatch_rows"),
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
    )


def promo_week_uplift(m: Models) -> DataFrame:
    rows = pos_once(m, ["units_sold", "is_return_adjustment"]).where(
        F.col("product_id").isNotNull() & F.col("units_sold").isNotNull()
        & (F.col("is_return_adjustment") == 0)
    )
    promo = F.col("is_confirmed_promo_week") == 1
    agg = rows.groupBy("product_id").agg(
        F.count_if(promo).alias("promo_weeks"),
        F.count_if(~promo).alias("other_weeks"),
        exact_sum(F.when(promo, F.col("units_sold"))).alias("__promo_units"),
        exact_sum(F.when(~promo, F.col("units_sold"))).alias("__other_units"),
    )
    agg = agg.withColumns(
        {
            "promo_avg_units": F.when(F.col("promo_weeks") > 0, F.col("__promo_units") / F.col("promo_weeks")),
            "other_avg_units": F.when(F.col("other_weeks") > 0, F.col("__other_units") / F.col("other_weeks")),
        }
    )
    return agg.select(
        "product_id", "promo_weeks", "other_weeks", "promo_avg_units", "other_avg_units",
        ratio(F.col("promo_avg_units"), F.col("other_avg_units"), 4).alias("promo_ratio"),
    )


def pos_grain_violations(m: Models) -> DataFrame:
    f = m.fct_pos_weekly
    return (
        f.groupBy("retailer_id", "product_id", "week_start_date")
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("pos_id").alias("distinct_pos_ids"))
        .where(F.col("row_count") > 1)
    )


def promo_overlap_report(m: Models) -> DataFrame:
    """Point-of-sale rows matching two or more calendar promotions."""
    pos = m.stg_pos_weekly.select("pos_id", "retailer_id", "product_key", "week_start_date")
    promos = m.stg_promo_calendar.where(F.col("dq_orphaned_retailer_id") == 0).select(
        "promo_id", F.col("retailer_id").alias("__r"), F.col("product_key").alias("__k"),
        "promo_start_date", "promo_end_date",
    )
    matched = interval_join(
        pos, promos, ["retailer_id", "product_key"], ["__r", "__k"], "week_start_date",
        "promo_start_date", "promo_end_date", "inner", between=m.sales_span,
    )
    return (
        matched.groupBy("pos_id", "retailer_id", "product_key", "week_start_date")
        .agg(F.count(F.lit(1)).alias("promotions"),
             F.array_sort(F.collect_set("promo_id")).alias("promo_ids"))
        .where(F.col("promotions") >= 2)
    )


def pos_sales_spikes(m: Models, history: int = 8, sigmas: float = 3.0) -> DataFrame:
    """Weekly unit spikes against each retailer and product's trailing reported weeks.

    A series holds at most one point per week, so every window partition is small.
    """
    rows = pos_once(m).where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull()
        & F.col("units_sold").isNotNull() & (F.col("is_return_adjustment") == 0)
    )
    series = rows.groupBy("retailer_id", "product_id", "week_start_date").agg(
        exact_sum("units_sold").alias("units")
    )
    w = Window.partitionBy("retailer_id", "product_id").orderBy("week_start_date").rowsBetween(-history, -1)
    s = series.withColumns(
        {
            "__n": F.count("units").over(w),
            "trailing_mean": F.avg("units").over(w),
            "trailing_stddev": F.stddev_samp("units").over(w),
        }
    )
    spikes = s.where(
        (F.col("__n") == history) & (F.col("trailing_stddev") > 0)
        & (F.col("units") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_stddev"))
    )
    return spikes.select(
        "retailer_id", "product_id", "week_start_date", "units", "trailing_mean",
        "trailing_stddev",
        ((F.col("units") - F.col("trailing_mean")) / F.col("trailing_stddev")).alias("z_score"),
    )


def retailer_reporting_gaps(m: Models, silent_weeks: int = 4) -> DataFrame:
    rows = m.stg_pos_weekly.where(F.col("week_start_date").isNotNull())
    per = rows.groupBy("retailer_id").agg(
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
        F.countDistinct("week_start_date").alias("weeks_reported"),
    )
    # One-row aggregate, broadcast to every task.
    latest = F.broadcast(rows.agg(F.max("week_start_date").alias("__latest")))
    out = per.join(latest, how="inner", on=F.lit(True))
    span = F.floor(F.datediff("last_week", "first_week") / 7).cast("long")
    silent = F.floor(F.datediff("__latest", "last_week") / 7).cast("long")
    return out.select(
        "retailer_id", "first_week", "last_week", "weeks_reported",
        (span + 1 - F.col("weeks_reported")).alias("missing_weeks"),
        silent.alias("weeks_silent"),
        flag(silent >= silent_weeks).alias("stopped_reporting"),
    )


def late_pos_rows(m: Models, threshold_days: int = 28) -> DataFrame:
    from marketlift.functions.parse import parse_date

    raw = m.raw["retail_pos_weekly_raw"]
    week = parse_date("week_start_date")
    rows = raw.select("pos_id", "retailer_id", "product_key", week.alias("week_start_date"),
                      F.col("_loaded_at").alias("loaded_at")).where(F.col("week_start_date").isNotNull())
    days = whole_days_since_midnight(F.col("loaded_at"), F.date_add("week_start_date", 7))
    return rows.withColumn("days_late", days).where(F.col("days_late") > threshold_days)


def late_performance_rows(m: Models, threshold_days: int = 28) -> DataFrame:
    from marketlift.functions.parse import parse_date

    raw = m.raw["marketing_performance_raw"]
    rows = raw.select(
        "performance_id", F.col("_ingest_seq").alias("ingest_seq"), "campaign_id",
        parse_date("activity_date").alias("activity_date"), F.col("_loaded_at").alias("loaded_at"),
    ).where(F.col("activity_date").isNotNull())
    days = whole_days_since_midnight(F.col("loaded_at"), F.date_add("activity_date", 1))
    late = rows.withColumn("days_late", days).where(F.col("days_late") > threshold_days)
    first = raw.groupBy("performance_id").agg(F.min("_ingest_seq").alias("__first"))
    late = late.join(first, "performance_id", "left")
    return late.select(
        "performance_id", "ingest_seq", "campaign_id", "activity_date", "loaded_at", "days_late",
        flag(F.col("ingest_seq") > F.col("__first")).alias("is_reload"),
    )


# -- keys and quarantine -----------------------------------------------------------------
def _staged_key_sources(m: Models) -> list[tuple[str, DataFrame, str]]:
    return [
        ("stg_campaigns", m.stg_campaigns, "mapped_product_key"),
        ("stg_pos_weekly", m.stg_pos_weekly, "product_key"),
        ("stg_pos_baseline", m.stg_pos_baseline, "product_key"),
    ]


def resolution_coverage(m: Models) -> DataFrame:
    """Rows and distinct keys per source and resolution method."""
    method = m.int_product_key_resolution.groupBy("raw_key").agg(
        F.min("resolution_method").alias("__method")
    ).where(F.col("raw_key").isNotNull())
    parts = []
    for table, df, key in _staged_key_sources(m):
        keys = df.select(F.col(key).alias("__key"))
        joined = keys.join(method, keys["__key"] == method["raw_key"], "left")
        parts.append(
            joined.select(
                F.lit(table).alias("source_table"),
                F.coalesce(F.col("__method"), F.lit("unresolvable")).alias("resolution_method"),
                "__key",
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("source_table", "resolution_method").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct("__key") + F.max(F.col("__key").isNull().cast("int"))).cast("long").alias(
            "distinct_keys"
        ),
    )


def _unresolvable(df: DataFrame, key: str, products: DataFrame) -> DataFrame:
    """Rows whose non-NULL key matches no staged product id nor, upper-cased, any staged SKU."""
    ids = products.select(F.col("product_id").alias("__id")).distinct()
    skus = products.select(F.col("sku").alias("__sku")).distinct()
    rows = df.where(F.col(key).isNotNull())
    rows = rows.join(ids, rows[key] == ids["__id"], "left_anti")
    return rows.join(skus, F.upper(rows[key]) == skus["__sku"], "left_anti")


def quarantine_unresolvable_rows(m: Models) -> DataFrame:
    prods = m.stg_products
    sources = [
        ("stg_campaigns", m.stg_campaigns, "campaign_id", "mapped_product_key"),
        ("stg_pos_weekly", m.stg_pos_weekly, "pos_id", "product_key"),
        ("stg_pos_baseline", m.stg_pos_baseline, "baseline_id", "product_key"),
        ("stg_promo_calendar", m.stg_promo_calendar, "promo_id", "product_key"),
    ]
    parts = []
    for table, df, row_id, key in sources:
        missing = df.where(F.col(key).isNull()).select(
            F.lit(table).alias("source_table"), F.col(row_id).alias("row_id"),
            F.lit("missing_product_key").alias("reason"), F.lit(None).cast("string").alias("key_value"),
        )
        unres = _unresolvable(df.select(row_id, key), key, prods).select(
            F.lit(table).alias("source_table"), F.col(row_id).alias("row_id"),
            F.lit("unresolvable_product_key").alias("reason"), F.col(key).alias("key_value"),
        )
        parts += [missing, unres]
        if table in ("stg_pos_weekly", "stg_promo_calendar"):
            parts.append(
                df.where(F.col("dq_orphaned_retailer_id") == 1).select(
                    F.lit(table).alias("source_table"), F.col(row_id).alias("row_id"),
                    F.lit("orphan_retailer_id").alias("reason"), F.col("retailer_id").alias("key_value"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_key_report(m: Models) -> DataFrame:
    specs = [
        ("stg_campaigns", m.stg_campaigns, "mapped_product_key", "dq_orphaned_product_key"),
        ("stg_pos_weekly", m.stg_pos_weekly, "product_key", "dq_orphaned_product_key"),
        ("stg_pos_weekly", m.stg_pos_weekly, "retailer_id", "dq_orphaned_retailer_id"),
        ("stg_promo_calendar", m.stg_promo_calendar, "retailer_id", "dq_orphaned_retailer_id"),
    ]
    parts = [
        df.where(F.col(fl) == 1).groupBy(F.col(col).alias("key_value")).agg(
            F.count(F.lit(1)).alias("flagged_rows")
        ).select(F.lit(t).alias("source_table"), F.lit(col).alias("key_column"), "key_value",
                 "flagged_rows")
        for t, df, col, fl in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_method_conflicts(m: Models) -> DataFrame:
    b = m.stg_pos_baseline.where(F.col("retailer_id").isNotNull() & F.col("product_key").isNotNull())
    return (
        b.groupBy("retailer_id", "product_key")
        .agg(
            F.array_sort(F.collect_set("baseline_method")).alias("methods"),
            F.count(F.lit(1)).alias("baseline_rows"),
            F.count_if(F.col("dq_duplicate_baseline") == 1).alias("duplicate_rows"),
            F.count_if(F.col("dq_null_avg_units") == 1).alias("units_missing_rows"),
        )
        .where(F.size("methods") > 1)
    )


# -- taxonomy stewardship --------------------------------------------------------------------
# Raw columns looked up in the taxonomy: (source table, column, taxonomy type, primary rows only).
VOCABULARY_COLUMNS: list[tuple[str, str, str, bool]] = [
    ("products_raw", "product_status", "product_status", True),
    ("retailers_raw", "channel", "channel", False),
    ("retailers_raw", "country", "country", False),
    ("retailers_raw", "region", "region", False),
    ("retailers_raw", "retailer_tier", "retailer_tier", False),
    ("marketing_campaigns_raw", "platform", "platform", False),
    ("marketing_campaigns_raw", "funnel_stage", "funnel_stage", False),
    ("marketing_campaigns_raw", "region", "region", False),
    ("marketing_performance_raw", "platform", "platform", False),
    ("marketing_performance_raw", "attribution_window", "attribution_window", False),
    ("marketing_performance_raw", "currency", "currency", False),
    ("platform_funnel_events_raw", "platform", "platform", False),
    ("retail_pos_weekly_raw", "on_hand_status", "on_hand_status", False),
    ("retail_pos_weekly_raw", "region", "region", False),
    ("retail_pos_weekly_raw", "country", "country", False),
]


def unmapped_taxonomy_values(m: Models) -> DataFrame:
    """Raw vocabulary values the shared taxonomy does not map, with row counts.

    Values are counted per table first, so the lookup join sees distinct values only.
    """
    lookup = m.stg_taxonomy_lookup
    parts = []
    for table, column, ttype, primary_only in VOCABULARY_COLUMNS:
        counts = m.raw[table].where(F.col(column).isNotNull()).groupBy(
            F.col(column).alias("raw_value")
        ).agg(F.count(F.lit(1)).alias("rows"))
        lk = lookup.where(F.col("taxonomy_type") == ttype)
        if primary_only:
            lk = lk.where(F.col("lookup_source") == "raw")
        lk = F.broadcast(lk.select(F.col("raw_value").alias("__v")).distinct())
        missing = counts.join(lk, counts["raw_value"] == lk["__v"], "left_anti")
        parts.append(missing.select(F.lit(ttype).alias("taxonomy_type"),
                                    F.lit(table).alias("source_table"), "raw_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("taxonomy_type", "source_table", "raw_value").agg(
        F.sum("rows").cast("long").alias("rows")
    )


# Date that a row's vocabulary values are looked up by, per source table.
VOCABULARY_DATES = {
    "marketing_campaigns_raw": "start_date", "marketing_performance_raw": "activity_date",
    "platform_funnel_events_raw": "event_date", "retail_pos_weekly_raw": "week_start_date",
}


def taxonomy_by_effective_date(m: Models) -> DataFrame:
    """Raw values whose taxonomy entry valid on the row's date differs from the undated lookup in use.

    Each table is read once and counted by value and date, so the lookup joins only see distinct ones. Rows without a
    valid date are left out. Columns: source_table, taxonomy_type, raw_value, undated_value, dated_value, rows,
    first_date, last_date.
    """
    parts = []
    for table, day in VOCABULARY_DATES.items():
        types = {column: kind for source, column, kind, _ in VOCABULARY_COLUMNS if source == table}
        dated = m.raw[table].select(parse_date(day).alias("on_date"), *[F.col(c).alias(kind) for c, kind in types.items()])
        parts.append(dated.where("on_date is not null").unpivot("on_date", list(types.values()), "taxonomy_type", "raw_value")
                     .where("raw_value is not null").groupBy("taxonomy_type", "raw_value", "on_date")
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("source_table", F.lit(table)))
    counts = reduce(DataFrame.unionByName, parts)
    keys = ["taxonomy_type", "raw_value"]
    dated = values_on_date(counts.select(*keys, "on_date").distinct(), m.stg_taxonomy_lookup)
    undated = canonical_map(m.stg_taxonomy_lookup).withColumnRenamed("canonical_value", "undated_value")
    changed = dated.join(undated, keys, "left").where(~F.col("undated_value").eqNullSafe(F.col("dated_value")))
    return counts.join(changed, [*keys, "on_date"]).groupBy("source_table", *keys, "undated_value", "dated_value").agg(
        F.sum("rows").alias("rows"), F.min("on_date").alias("first_date"), F.max("on_date").alias("last_date"))


def taxonomy_match_candidates(m: Models, max_distance: int = 2) -> DataFrame:
    """Canonical values within a small edit distance of each unmapped raw value.

    Both sides are reduced to letters and digits, lower-cased. Candidate pairs are
    found by joining on shared deletion-neighbourhood strings (exact for the
    distance bound) and then verified with Levenshtein distance.
    """
    unmapped = unmapped_taxonomy_values(m).select("taxonomy_type", "raw_value").distinct()
    cands = m.stg_taxonomy_lookup.select(
        "taxonomy_type", F.col("canonical_value").alias("candidate")
    ).where(F.col("candidate").isNotNull()).distinct()
    u = unmapped.withColumn("__n", alnum_lower(F.col("raw_value")))
    c = cands.withColumn("__m", alnum_lower(F.col("candidate")))
    ub = u.select("taxonomy_type", "raw_value", "__n",
                  F.explode(deletion_neighbourhood(F.col("__n"), max_distance)).alias("__b"))
    cb = c.select(F.col("taxonomy_type").alias("__t"), "candidate", "__m",
                  F.explode(deletion_neighbourhood(F.col("__m"), max_distance)).alias("__b2"))
    pairs = ub.join(cb, (ub["taxonomy_type"] == cb["__t"]) & (ub["__b"] == cb["__b2"]), "inner")
    pairs = pairs.select("taxonomy_type", "raw_value", "candidate", "__n", "__m").distinct()
    dist = F.levenshtein(F.col("__n"), F.col("__m"))
    return pairs.withColumn("distance", dist.cast("int")).where(
        F.col("distance") <= max_distance
    ).select("taxonomy_type", "raw_value", "candidate", "distance")


def suggestion_review_queue(m: Models) -> DataFrame:
    s = m.stg_ai_taxonomy_suggestions.where(F.col("is_pending_review") == 1)
    keys = ["suggested_taxonomy_type", "raw_value"]
    per_proposal = s.where(F.col("suggested_canonical_value").isNotNull()).groupBy(
        *keys, "suggested_canonical_value"
    ).agg(F.count(F.lit(1)).alias("__n"))
    top = per_proposal.groupBy(*keys).agg(
        F.min(F.struct((-F.col("__n")).alias("n"), F.col("suggested_canonical_value").alias("v"))).alias("__top"),
        F.count(F.lit(1)).alias("proposals"),
    )
    base = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pending"), F.max("model_confidence").alias("max_confidence")
    )
    out = null_safe_join(base, top, keys, "left")
    mapped = m.stg_taxonomy_lookup.select(
        F.col("taxonomy_type").alias("suggested_taxonomy_type"), "raw_value",
        F.lit(1).alias("__mapped"),
    ).distinct()
    out = out.join(mapped, keys, "left")
    return out.select(
        *keys, "pending",
        F.coalesce(F.col("proposals"), F.lit(0)).cast("long").alias("proposals"),
        F.col("__top.v").alias("top_proposal"),
        "max_confidence",
        F.coalesce(F.col("__mapped"), F.lit(0)).cast("int").alias("already_mapped"),
    )


def promote_approved_suggestions(m: Models) -> DataFrame:
    """The shared lookup plus approved suggestions for pairs it does not map yet."""
    lookup = m.stg_taxonomy_lookup
    approved = m.stg_ai_taxonomy_suggestions.where(F.col("is_approved") == 1)
    best = approved.groupBy("suggested_taxonomy_type", "raw_value").agg(
        F.min(
            F.struct(
                F.when(F.col("model_confidence").isNull(), 1).otherwise(0).alias("null_last"),
                (-F.col("model_confidence")).alias("neg_conf"),
                F.col("suggested_canonical_value").alias("v"),
                F.col("model_confidence").alias("c"),
            )
        ).alias("__w")
    )
    known = lookup.select(F.col("taxonomy_type").alias("__t"), F.col("raw_value").alias("__v")).distinct()
    new = best.join(
        known,
        (best["suggested_taxonomy_type"] == known["__t"]) & (best["raw_value"] == known["__v"]),
        "left_anti",
    )
    rows = new.select(
        F.col("suggested_taxonomy_type").alias("taxonomy_type"), "raw_value",
        F.col("__w.v").alias("canonical_value"),
        F.lit(None).cast("date").alias("effective_start_date"),
        F.lit(None).cast("date").alias("effective_end_date"),
        F.lit("suggestion").alias("source_system"),
        F.col("__w.c").alias("confidence_score"),
        F.lit("suggestion").alias("lookup_source"),
    )
    return lookup.unionByName(rows)


# -- approximate statistics --------------------------------------------------------------------
def approx_distinct_products_per_retailer(m: Models, rsd: float = 0.01) -> DataFrame:
    rows = m.fct_pos_weekly.where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull()
        & (F.col("is_return_adjustment") == 0)
    )
    return rows.groupBy("retailer_id", F.year("week_start_date").alias("sales_year")).agg(
        F.count(F.lit(1)).alias("pos_rows"),
        F.greatest(F.approx_count_distinct("product_id", rsd), F.lit(1)).cast("long").alias("approx_products"),
    )


def approx_weekly_units_quantiles(m: Models, accuracy: int = 10_000) -> DataFrame:
    rows = pos_once(m).where(
        F.col("product_id").isNotNull() & F.col("units_sold").isNotNull()
        & (F.col("is_return_adjustment") == 0)
    )
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("units_sold", 0.5, accuracy).alias("p50_units"),
        F.percentile_approx("units_sold", 0.9, accuracy).alias("p90_units"),
    )


def approx_weekly_spend_percentiles(m: Models, accuracy: int = 10_000) -> DataFrame:
    spend = m.campaign_weekly_spend().where(F.col("weekly_spend").isNotNull())
    platform = m.dim_campaign.groupBy(F.col("campaign_id").alias("__cid")).agg(
        F.first("platform", ignorenulls=False).alias("platform")
    )
    rows = spend.join(platform, spend["campaign_id"] == platform["__cid"], "left")
    q = F.percentile_approx("weekly_spend", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("campaign_weeks"), q.alias("__q")
    ).select(
        "platform", "campaign_weeks",
        F.col("__q")[0].alias("p25_spend"), F.col("__q")[1].alias("p50_spend"),
        F.col("__q")[2].alias("p75_spend"),
    )


# -- baselines computed from history --------------------------------------------------------------
BASELINE_WINDOWS = {"prior_8_weeks": 56, "prior_12_weeks": 84}


def compute_baselines(m: Models, method: str = "prior_8_weeks") -> DataFrame:
    """Pre-campaign baselines per lift target from point-of-sale history."""
    history = pos_once(m).where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull()
        & F.col("units_sold").isNotNull() & (F.col("is_return_adjustment") == 0)
    ).select(
        F.col("retailer_id").alias("__hr"), F.col("product_id").alias("__hp"),
        F.col("week_start_date").alias("__w"), "units_sold", "gross_sales",
    )
    targets = m.fct_marketing_lift.select(
        "campaign_id", "retailer_id", "product_id", "campaign_start_date", "campaign_end_date"
    ).distinct()
    s, e = F.col("campaign_start_date"), F.col("campaign_end_date")
    if method in BASELINE_WINDOWS:
        lo, hi = F.date_sub(s, BASELINE_WINDOWS[method]), F.date_sub(s, 1)
    elif method == "same_period_last_year":
        lo, hi = F.date_sub(s, 364), F.date_sub(e, 364)
    else:
        raise ValueError(f"unknown baseline method {method!r}")
    targets = targets.withColumns({"__lo": lo, "__hi": hi})
    # Each target meets only the history weeks inside its own window.
    joined = interval_join(
        history, targets, ["__hr", "__hp"], ["retailer_id", "product_id"], "__w", "__lo", "__hi",
        "inner", between=m.sales_span,
    ).withColumnsRenamed({"__hr": "retailer_id", "__hp": "product_id", "__w": "__wk"})
    return joined.groupBy("campaign_id", "retailer_id", "product_id").agg(
        F.countDistinct("__wk").alias("weeks_used"),
        F.avg("units_sold").alias("avg_weekly_units"),
        F.avg("gross_sales").alias("avg_weekly_sales"),
        F.min("__wk").alias("period_start"),
        F.max("__wk").alias("period_end"),
    ).select(
        "campaign_id", "retailer_id", "product_id", F.lit(method).alias("baseline_method"),
        "weeks_used", "avg_weekly_units", "avg_weekly_sales", "period_start", "period_end",
    )


# -- entity matching ----------------------------------------------------------------------
def retailer_match_candidates(m: Models, max_distance: int = 1) -> DataFrame:
    """Pairs of retailer records whose normalized names are near-identical."""
    from marketlift.operators.matching import near_duplicate_pairs

    recs = m.stg_retailers.where(F.col("retailer_name").isNotNull())
    pairs = near_duplicate_pairs(
        recs, "retailer_id", "retailer_name", squash_spaces_lower(F.col("retailer_name")), max_distance
    )
    return pairs.select(
        F.col("a__id").alias("retailer_id_a"), F.col("b__id").alias("retailer_id_b"),
        F.col("a__name").alias("name_a"), F.col("b__name").alias("name_b"), "distance",
    )


def retailer_duplicate_clusters(m: Models) -> DataFrame:
    """Connected components of the retailer candidate graph."""
    from marketlift.operators.matching import connected_components

    edges = retailer_match_candidates(m).select("retailer_id_a", "retailer_id_b")
    comp = connected_components(edges, "retailer_id_a", "retailer_id_b")
    sizes = comp.groupBy(F.col("label").alias("__l")).agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes, comp["label"] == sizes["__l"])
    return out.select(
        F.col("node").alias("retailer_id"), F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("long"),
    )


def dq_summary_all_flags(m: Models) -> DataFrame:
    """The quality summary over every flag the staged tables and facts carry: the
    standard counters plus duplicate performance records, NULL baseline sales,
    unmapped funnel events and lift rows without a baseline. Same columns and order
    as the standard summary (source_table, dq_flag, count_flagged)."""
    return m.data_quality_summary(every_dq_counter())


def compare_dq_snapshots(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Each counter now and in the previous snapshot (absent counts as 0), flagged when it rose.

    Without an earlier snapshot, previous_count and change are NULL and nothing rose.
    """
    keys = ["source_table", "dq_flag"]
    cur = current.select(*keys, F.col("count_flagged").alias("current_count"))
    if previous is None:
        unknown = F.lit(None).cast("long")
        return cur.select(*keys, unknown.alias("previous_count"), F.col("current_count").cast("long"),
                          unknown.alias("change"), flag(F.lit(False)).alias("rose"))
    prev = previous.select(*keys, F.col("count_flagged").alias("previous_count"))
    both = cur.join(prev, keys, "full_outer")
    both = both.select(
        *keys,
        F.coalesce("previous_count", F.lit(0)).cast("long").alias("previous_count"),
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
    )
    change = F.col("current_count") - F.col("previous_count")
    return both.withColumns({"change": change, "rose": flag(change > 0)})
