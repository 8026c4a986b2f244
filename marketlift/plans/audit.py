"""Where every raw row and its money end up, and which reported figures a taxonomy change would alter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlift.functions.calendar import prior_monday
from marketlift.functions.parse import exact_sum, parse_double, round_half_up
from marketlift.plans.analysis import headline_lift, promote_approved_suggestions
from marketlift.plans.models import REUSED_TABLES, Models
from marketlift.sources.store import Workspace


def account(raw: DataFrame, amount: str, kept: DataFrame, dropped: str) -> DataFrame:
    """Rows and money per outcome, adding up to those of the raw table.

    Every raw row is first booked as dropped. Each row that staging kept, given as (outcome, amount), is then moved
    from there to its own outcome, so no raw row has to be told from its copies.
    """
    booked = raw.select(F.lit(dropped).alias("outcome"), parse_double(amount).alias("amount"), F.lit(1).alias("n"))
    moved = kept.select(F.inline(F.array(
        F.struct("outcome", "amount", F.lit(1).alias("n")),
        F.struct(F.lit(dropped).alias("outcome"), (-F.col("amount")).alias("amount"), F.lit(-1).alias("n")))))
    return booked.unionByName(moved).groupBy("outcome").agg(
        F.sum("n").alias("rows"), F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount")).where("rows > 0")


def ad_outcomes(m: Models) -> DataFrame:
    """(outcome, amount) of every staged ad record."""
    reported = m.fct_marketing_lift.select("campaign_id", F.col("week_start_date").alias("week")).distinct().withColumn("shown", F.lit(True))
    ads = m.fct_marketing_performance.withColumn("week", prior_monday(F.col("activity_date"))).join(reported, ["campaign_id", "week"], "left")
    outcome = F.when(F.col("dq_null_spend") == 1, "no_spend").when(F.col("is_standard_attribution_window") == 0, "other_window")
    return ads.select(outcome.when(F.col("shown"), "in_report").otherwise("not_in_report").alias("outcome"), F.col("spend").alias("amount"))


def sales_outcomes(m: Models) -> DataFrame:
    """(outcome, amount) of every staged sales row, once even where promotions or a shared SKU repeat it in the fact."""
    sold = m.fct_pos_weekly.groupBy("pos_id").agg(
        F.max("is_return_adjustment").alias("is_return"), F.count("product_id").alias("products"), F.max("gross_sales").alias("amount"))
    # The labels' alphabetical order is also that of trust: clean, confounded, incomplete, unresolvable.
    labels = m.lift_rows(m.fct_pos_weekly, ["pos_id"]).groupBy("pos_id").agg(F.min("lift_confidence").alias("label"))
    outcome = F.when(F.col("is_return") == 1, "return").when(F.col("products") == 0, "no_product")
    return sold.join(labels, "pos_id", "left").select(
        outcome.otherwise(F.coalesce("label", F.lit("no_campaign"))).alias("outcome"), "amount")


def reconcile_raw_to_report(m: Models) -> DataFrame:
    """What became of every ad and sales row on its way to the effectiveness report, with its money.

    Ad rows are reloaded, no_spend, other_window, not_in_report or in_report; sales rows are duplicate, return,
    no_product, no_campaign or carry the best confidence label of their lift rows. The first that applies counts.
    """
    ads = account(m.raw["marketing_performance_raw"], "spend", ad_outcomes(m), "reloaded")
    sales = account(m.raw["retail_pos_weekly_raw"], "gross_sales", sales_outcomes(m), "duplicate")
    return ads.select(F.lit("marketing_performance_raw").alias("source_table"), "*").unionByName(
        sales.select(F.lit("retail_pos_weekly_raw").alias("source_table"), "*"))


def campaign_figures(m: Models) -> DataFrame:
    """(campaign_id, figure, value): headline lift, and spend, revenue and funnel totals over all weeks."""
    weekly = [(m.campaign_weekly_spend(), ["weekly_spend", "weekly_revenue_attributed"]),
              (m.campaign_weekly_funnel(), ["weekly_awareness_impressions", "weekly_consideration_events", "weekly_conversion_events"])]
    tables = [headline_lift(m), *[t.groupBy("campaign_id").agg(*[exact_sum(c).alias(c) for c in columns]) for t, columns in weekly]]
    parts = []
    for table in tables:
        figures = [c for c in table.columns if c != "campaign_id"]
        doubles = table.select("campaign_id", *[round_half_up(F.col(c), 4).alias(c) for c in figures])
        parts.append(doubles.unpivot("campaign_id", figures, "figure", "value"))
    return reduce(DataFrame.unionByName, parts)


def preview_approved_mappings(m: Models) -> DataFrame:
    """Campaign figures that would change if the approved taxonomy suggestions went live.

    The tables are built a second time with the extended lookup, in a folder of their own: the lookup in use and all
    stored tables stay as they are. Columns: campaign_id, figure, value_before, value_after, change.
    """
    extended = Models(m.spark, m.raw, m.settings, store=Workspace(m.spark, "mapping_preview"), keep=REUSED_TABLES)
    extended.stg_taxonomy_lookup = promote_approved_suggestions(m)
    before = campaign_figures(m).withColumnRenamed("value", "value_before")
    after = campaign_figures(extended).withColumnRenamed("value", "value_after")
    changed = before.join(after, ["campaign_id", "figure"], "full").where(~F.col("value_before").eqNullSafe(F.col("value_after")))
    return changed.withColumn("change", F.col("value_after") - F.col("value_before"))
