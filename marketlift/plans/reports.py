"""Reports for budget decisions: results by strategy and month, and lift under other
baselines, other weeks or merged retailers.

As in the analyses, every function takes a ``Models`` instance and returns a lazy
DataFrame. Every input is summed to the report's keys before it is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlift.functions.parse import exact_sum, ratio, round_half_up
from marketlift.functions.text import squash_spaces_lower
from marketlift.operators.dedup import keep_first
from marketlift.operators.metrics import compute_lift, efficiency_metrics
from marketlift.plans.analysis import headline_lift, retailer_duplicate_clusters
from marketlift.plans.models import Models, funnel_totals

# Confidence labels from least to most trusted.
LABELS = ("unresolvable", "incomplete", "confounded", "clean")


def _standard_spend(m: Models) -> DataFrame:
    return m.fct_marketing_performance.where(
        (F.col("is_standard_attribution_window") == 1) & (F.col("dq_null_spend") == 0))


def results_by_strategy(m: Models) -> DataFrame:
    """Ad efficiency and sales lift by campaign type, funnel stage and platform.

    Spend and lift follow their campaign, whatever platform an ad row names. Ad rows of
    unknown campaigns are reported under NULL. Clean and confounded lift stay apart.
    """
    measures = ["impressions", "clicks", "conversions"]
    money = ["spend", "revenue_attributed"]
    lifted = ["clean_actual_units", "clean_expected_units", "clean_actual_sales", "clean_expected_sales",
              "confounded_actual_units", "confounded_expected_units"]
    spend = _standard_spend(m).groupBy("campaign_id").agg(
        *[exact_sum(c).alias(c) for c in money], *[F.sum(c).alias(c) for c in measures])
    lift = headline_lift(m, with_confounded_sums=True).select(
        "campaign_id", "clean_rows", "confounded_rows", *lifted)
    keys = ["campaign_type", "funnel_stage", "platform"]
    campaigns = m.stg_campaigns.select("campaign_id", *keys, F.lit(1).alias("known"))
    total = campaigns.join(spend, "campaign_id", "full_outer").join(lift, "campaign_id", "left").groupBy(*keys).agg(
        F.count("known").alias("campaigns"),
        *[exact_sum(c).alias(c) for c in money + lifted], *[F.sum(c).alias(c) for c in measures],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("clean_rows", "confounded_rows")])

    def change(kind: str, measure: str) -> Column:
        expected = F.col(f"{kind}_expected_{measure}")
        return ratio(F.col(f"{kind}_actual_{measure}") - expected, expected, 4)

    return efficiency_metrics(total).select(
        *keys, "campaigns", "spend", *measures, "revenue_attributed", "cpm", "cpc", "ctr", "cvr", "roas",
        "clean_rows", "confounded_rows", change("clean", "units").alias("clean_pct_unit_lift"),
        change("clean", "sales").alias("clean_pct_sales_lift"),
        change("confounded", "units").alias("confounded_pct_unit_lift"))


def monthly_marketing_scorecard(m: Models) -> DataFrame:
    """Monthly spend, attributed revenue, funnel, retail sales and clean sales lift.

    A sale under several campaigns adds its lift once; ``shared_rows`` counts such sales.
    """
    funnel = m.fct_funnel_performance.where(F.col("dq_null_event_count") == 0)
    sales = m.stg_pos_weekly.where(F.col("is_return_adjustment") == 0)
    lift = m.lift_rows(m.fct_pos_weekly, ["pos_id"]).where(
        (F.col("lift_confidence") == "clean") & F.col("absolute_sales_lift").isNotNull()
    ).groupBy("pos_id", "product_id", "week_start_date").agg(
        F.max("absolute_sales_lift").alias("lift"), (F.min("campaign_id") != F.max("campaign_id")).alias("shared"))

    def monthly(rows: DataFrame, date: str, *totals: Column) -> DataFrame:
        return rows.where(F.col(date).isNotNull()).groupBy(F.date_format(date, "yyyy-MM").alias("year_month")).agg(*totals)

    parts = [
        monthly(_standard_spend(m), "activity_date", exact_sum("spend").alias("spend"),
                exact_sum("revenue_attributed").alias("revenue_attributed")),
        monthly(funnel, "event_date", *funnel_totals()),
        monthly(sales, "week_start_date", exact_sum("units_sold").alias("pos_units"),
                exact_sum("gross_sales").alias("pos_sales")),
        monthly(lift, "week_start_date", exact_sum("lift").alias("clean_sales_lift"),
                F.count_if("shared").alias("shared_rows")),
    ]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Every part has one row a month, so this sum only lines the parts up.
    total = months.groupBy("year_month").agg(*[F.sum(c).alias(c) for c in months.columns if c != "year_month"])
    return total.fillna(0, [c for c in total.columns if c not in ("year_month", "clean_sales_lift")]).select(
        "year_month", "spend", "revenue_attributed", ratio(F.col("revenue_attributed"), F.col("spend"), 4).alias("roas"),
        "awareness_impressions", "consideration_events", "conversion_events", "pos_units", "pos_sales",
        "clean_sales_lift", "shared_rows")


def rpt_marketing_effectiveness_iso(m: Models) -> DataFrame:
    """The effectiveness report with spend and funnel totals of Monday-to-Sunday weeks, the days the sales week covers."""
    return m.report_rows(m.fct_pos_weekly, "iso")


def lift_by_baseline_method(m: Models) -> DataFrame:
    """Lift per campaign, retailer and product under each baseline method, over the same weeks.

    Only weeks without promotion, stock-out or orphaned key count. A baseline expects
    the same of every week, so weeks are summed before they meet the baselines.
    """
    undisturbed = ("is_confirmed_promo_week", "is_oos", "dq_orphaned_retailer_id", "dq_orphaned_product_key")
    keys = ["retailer_id", "product_id"]
    weeks = m.fct_marketing_lift.where(" AND ".join(f"{c} = 0" for c in undisturbed)).groupBy("campaign_id", *keys).agg(
        F.count(F.lit(1)).alias("week_rows"),
        *[total for x in ("units", "sales")
          for total in (exact_sum(f"actual_{x}").alias(f"actual_{x}"), F.count(f"actual_{x}").alias(f"weeks_with_{x}"))])
    usable = m.fct_pos_baseline.where(
        (F.col("product_key_is_resolvable") == 1) & (F.col("dq_duplicate_baseline") == 0)
        & F.col("baseline_method").isNotNull() & F.col("avg_weekly_units").isNotNull()
    ).select(*keys, "baseline_method", "baseline_id", "is_preferred_method", "avg_weekly_units", "avg_weekly_sales",
             "seasonality_index")
    baselines = keep_first(usable, [*keys, "baseline_method"], [F.col("baseline_id")])

    def expected(x: str) -> Column:
        weekly = round_half_up(F.col(f"avg_weekly_{x}") * F.col("seasonality_index"), 2)
        rows = F.col(f"weeks_with_{x}")
        return F.when(rows > 0, F.round(weekly * rows, 2))

    out = weeks.join(baselines, keys).withColumns({f"expected_{x}": expected(x) for x in ("units", "sales")})
    return out.select(
        "campaign_id", *keys, "baseline_method", "is_preferred_method", "week_rows", "actual_units", "expected_units",
        ratio(F.col("actual_units") - F.col("expected_units"), F.col("expected_units"), 4).alias("pct_unit_lift"),
        "actual_sales", "expected_sales",
        ratio(F.col("actual_sales") - F.col("expected_sales"), F.col("expected_sales"), 4).alias("pct_sales_lift"))


def lift_merged_retailers(m: Models, duplicates: DataFrame | None = None) -> DataFrame:
    """Weekly lift with duplicate retailers counted as one account.

    ``duplicates`` names for each ``retailer_id`` the one to keep as ``cluster_id``; by
    default all suspected duplicates. A total is NULL if any part is, and the least
    trusted label of the parts holds for the whole.
    """
    if duplicates is None:
        duplicates = retailer_duplicate_clusters(m)
    kept = duplicates.select("retailer_id", F.col("cluster_id").alias("kept_id"))
    # Overlapping promotions repeat a sale in the fact; here it counts once.
    sales = m.measured_sales(m.fct_pos_weekly, ["pos_id"]).dropDuplicates(["product_id", "pos_id"])
    measures = ["actual_units", "actual_sales", "expected_units", "expected_sales"]
    labels = F.array(*map(F.lit, LABELS))
    merged = sales.join(kept, "retailer_id", "left").groupBy(
        "product_id", F.coalesce("kept_id", "retailer_id").alias("merged_id"), "week_start_date"
    ).agg(
        F.count_distinct("retailer_id").alias("source_retailers"),
        *[F.when(F.count(c) == F.count(F.lit(1)), exact_sum(c)).alias(c) for c in measures],
        F.element_at(labels, F.min(F.array_position(labels, F.col("lift_confidence"))).cast("int")).alias("lift_confidence"))
    # All campaigns of a week see the same totals, so these are added up before campaigns repeat them.
    campaigns = m.campaign_weeks(m.fct_pos_weekly).select("campaign_id", "product_id", "week_start_date").distinct()
    return compute_lift(merged).join(campaigns, ["product_id", "week_start_date"]).select(
        "campaign_id", "product_id", F.col("merged_id").alias("retailer_id"), "week_start_date", "source_retailers",
        *measures, "absolute_unit_lift", "pct_unit_lift", "absolute_sales_lift", "pct_sales_lift", "lift_confidence")


def profile_raw_tables(m: Models) -> DataFrame:
    """Missing values, blanks and spelling variants of every column of the raw tables.

    Each table is read once. Equal values are counted before the shuffle, then values
    that differ only in case or spacing are brought together.
    """
    every = [(table, column) for table, df in m.raw.items() for column in df.columns]

    def values(table: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(c).alias("column_name"), F.lit(kind == "string").alias("is_text"),
                          (F.unix_micros(c) if kind == "timestamp" else F.col(c)).cast("string").alias("value"))
                 for c, kind in df.dtypes]
        return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*cells)))

    keys = ["table_name", "column_name"]
    cells = reduce(DataFrame.union, [values(table, df) for table, df in m.raw.items()])
    counted = cells.groupBy(*keys, "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    folded = counted.withColumn("folded", F.when(F.col("is_text"), squash_spaces_lower(value)).otherwise(value))
    # Most frequent first, then lowest.
    best = F.when(F.col("is_text") & value.isNotNull(), F.struct((-n).alias("less"), value.alias("value")))
    spellings = folded.groupBy(*keys, "is_text", "folded").agg(
        F.sum("n").alias("n"), F.count("value").alias("spellings"), F.min(best).alias("top"))
    profile = spellings.groupBy(*keys).agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("folded").isNull(), n)).alias("null_count"),
        F.sum(F.when(F.col("is_text") & (F.col("folded") == ""), n)).alias("blank_count"),
        F.sum("spellings").alias("distinct_values"), F.count("folded").alias("distinct_folded"),
        F.min("top").alias("top"))
    columns = m.spark.createDataFrame(every, "table_name string, column_name string")
    counts = ["row_count", "null_count", "blank_count", "distinct_values", "distinct_folded"]
    return columns.join(profile, keys, "left").fillna(0, counts).select(
        *keys, *counts, F.col("top.value").alias("top_value"), (-F.col("top.less")).alias("top_count"))
