"""The model graph: raw tables to the effectiveness report, as lazy DataFrames.

``Models`` exposes each of the 24 tables as a property. A property is computed
once per instance; the tables that several others reuse (key resolution, the
campaign dimension, the point-of-sale fact, lift) can be written to a table store
and read back, which cuts the lineage and lets a lost executor's work be redone
from storage instead of from the raw scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlift.config import Settings
from marketlift.functions.calendar import week_label
from marketlift.functions.parse import exact_sum, parse_date
from marketlift.operators import facts
from marketlift.operators.common import bounded_broadcast
from marketlift.operators.funnel import event_rules, map_funnel_events
from marketlift.operators.keys import attach_resolution, resolve_product_keys
from marketlift.operators.cleanse import flag_policy_match
from marketlift.operators.metrics import efficiency_metrics
from marketlift.operators.taxonomy import Canon, canonical_map
from marketlift.plans import staging
from marketlift.sources.raw import read_raw_tables
from marketlift.sources.store import TableStore

# Tables written to the store when one is given, because several models read them.
REUSED_TABLES = frozenset(
    {"int_product_key_resolution", "dim_campaign", "fct_pos_weekly", "fct_marketing_lift"}
)
# Jobs that also read the staged point of sale directly (quality counters) keep it too.
REUSED_WITH_STAGED_POS = REUSED_TABLES | {"stg_pos_weekly"}

MODEL_TABLES: tuple[str, ...] = (
    "stg_taxonomy_lookup", "stg_products", "stg_retailers", "stg_campaigns",
    "stg_marketing_performance", "stg_funnel_events", "stg_pos_weekly", "stg_pos_baseline",
    "stg_promo_calendar", "stg_ai_taxonomy_suggestions", "int_product_key_resolution",
    "int_funnel_event_mapping", "int_date_spine", "dim_product", "dim_retailer", "dim_campaign",
    "dim_date", "fct_marketing_performance", "fct_funnel_performance", "fct_pos_weekly",
    "fct_pos_baseline", "fct_marketing_lift", "rpt_marketing_effectiveness",
    "mart_data_quality_summary",
)

# Flag counters of the data-quality summary, per staged table.
DQ_COUNTERS: dict[str, list[str]] = {
    "stg_products": ["dq_invalid_launch_date", "dq_was_duplicate"],
    "stg_retailers": ["dq_potential_duplicate_retailer"],
    "stg_campaigns": ["dq_product_key_is_sku", "dq_orphaned_product_key"],
    "stg_marketing_performance": ["dq_null_spend"],
    "stg_funnel_events": ["dq_null_event_count"],
    "stg_pos_weekly": [
        "is_return_adjustment", "dq_product_key_is_sku", "dq_orphaned_product_key",
        "dq_orphaned_retailer_id", "dq_units_sales_sign_mismatch", "dq_duplicate_grain",
    ],
    "stg_pos_baseline": [
        "dq_null_avg_units", "dq_duplicate_baseline", "has_multiple_baseline_methods",
        "dq_product_key_is_sku",
    ],
    "stg_promo_calendar": ["dq_orphaned_retailer_id", "dq_null_discount_pct"],
    "stg_ai_taxonomy_suggestions": ["is_pending_review"],
}

# Flags the standard summary leaves out. With DQ_COUNTERS they make the summary of every flag.
OMITTED_DQ_COUNTERS: dict[str, list[str]] = {
    "stg_marketing_performance": ["dq_duplicate_record"],
    "stg_pos_baseline": ["dq_null_avg_sales"],
    "int_funnel_event_mapping": ["dq_unmapped_event"],
    "fct_marketing_lift": ["dq_baseline_missing"],
}


def every_dq_counter() -> dict[str, list[str]]:
    """The standard counters plus the omitted flags, per table."""
    merged = {t: list(f) for t, f in DQ_COUNTERS.items()}
    for table, flags in OMITTED_DQ_COUNTERS.items():
        merged.setdefault(table, []).extend(flags)
    return merged


LIFT_COLUMNS = [
    "campaign_id", "product_id", "retailer_id", "week_start_date", "campaign_start_date",
    "campaign_end_date", "platform", "funnel_stage", "campaign_type", "actual_units",
    "actual_sales", "expected_units", "expected_sales", "baseline_method", "seasonality_index",
    "absolute_unit_lift", "pct_unit_lift", "absolute_sales_lift", "pct_sales_lift",
    "is_confirmed_promo_week", "is_oos", "is_low_stock", "promo_type", "expected_discount_pct",
    "lift_confidence", "dq_baseline_missing", "dq_null_avg_units",
    "has_multiple_baseline_methods", "dq_orphaned_retailer_id", "dq_orphaned_product_key",
]

REPORT_COLUMNS = [
    *[c for c in LIFT_COLUMNS if c not in ("seasonality_index", "dq_null_avg_units", "has_multiple_baseline_methods")],
    "campaign_name", "product_name", "category", "franchise", "product_status", "retailer_name", "channel",
    "retailer_tier", "dq_potential_duplicate_retailer", "weekly_spend", "weekly_impressions", "weekly_clicks",
    "weekly_conversions", "weekly_revenue_attributed", "weekly_cpm", "weekly_roas",
    "weekly_awareness_impressions", "weekly_consideration_events", "weekly_conversion_events",
]

# What a sale and a campaign share in the lift table and in the report.
SALE_WEEK = ["product_id", "week_start_date"]

FCT_POS_COLUMNS = [
    "pos_id", "retailer_id", "product_key_raw", "week_start_date", "units_sold", "gross_sales",
    "inventory_units", "regular_price", "promo_price", "on_hand_status", "region", "country",
    "is_promo_week", "is_oos", "is_low_stock", "is_return_adjustment", "dq_product_key_is_sku",
    "dq_orphaned_product_key", "dq_orphaned_retailer_id", "dq_units_sales_sign_mismatch",
    "dq_duplicate_grain", "product_id", "product_key_resolution_method",
    "product_key_is_resolvable", "promo_type", "expected_discount_pct", "funding_source",
    "is_confirmed_promo_week",
]

WEEKLY_SPEND_COLUMNS = [
    "campaign_id", "week_start_date", "weekly_spend", "weekly_impressions", "weekly_clicks",
    "weekly_conversions", "weekly_revenue_attributed", "weekly_cpm", "weekly_roas",
]

WEEKLY_FUNNEL_COLUMNS = [
    "campaign_id", "week_start_date", "weekly_awareness_impressions",
    "weekly_consideration_events", "weekly_conversion_events",
]


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from start to end with its calendar attributes."""
    return facts.date_spine(spark, start, end)


def campaign_weekly_spend(perf_fact: DataFrame, rule: str = "project") -> DataFrame:
    """Weekly spend, delivery and revenue per campaign on standard-window rows with
    spend, with weekly CPM and ROAS to 2 places."""
    rows = perf_fact.where(
        (F.col("is_standard_attribution_window") == 1) & (F.col("dq_null_spend") == 0)
    ).withColumn("week_start_date", week_label(F.col("activity_date"), rule))
    agg = rows.groupBy("campaign_id", "week_start_date").agg(
        exact_sum("spend").alias("weekly_spend"),
        F.sum("impressions").alias("weekly_impressions"),
        F.sum("clicks").alias("weekly_clicks"),
        F.sum("conversions").alias("weekly_conversions"),
        exact_sum("revenue_attributed").alias("weekly_revenue_attributed"),
    )
    return facts.weekly_efficiency(agg).select(*WEEKLY_SPEND_COLUMNS)


def funnel_totals(prefix: str = "") -> list[Column]:
    """Sums of awareness impressions, consideration events and conversion events."""
    stage = F.col("canonical_stage")
    parts = {
        "awareness_impressions": (stage == "awareness") & (F.col("canonical_event_type") == "impression"),
        "consideration_events": stage == "consideration",
        "conversion_events": stage == "conversion",
    }
    return [F.sum(F.when(part, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias(prefix + name)
            for name, part in parts.items()]


def campaign_weekly_funnel(funnel_fact: DataFrame, rule: str = "project") -> DataFrame:
    """Weekly awareness impressions, consideration and conversion events per campaign."""
    rows = funnel_fact.where(F.col("dq_null_event_count") == 0).withColumn(
        "week_start_date", week_label(F.col("event_date"), rule)
    )
    return rows.groupBy("campaign_id", "week_start_date").agg(*funnel_totals("weekly_")).select(*WEEKLY_FUNNEL_COLUMNS)


def dq_summary(tables: dict[str, DataFrame], lift: DataFrame,
               counters: dict[str, list[str]] = DQ_COUNTERS) -> DataFrame:
    """(source_table, dq_flag, count_flagged) for every counter above zero, sorted.

    ``counters`` names the 0/1 flags to count per table (the standard 24 by
    default). Each table is scanned once, with all its counters in one aggregate.
    """
    parts = []
    for table, flags in counters.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(f) == 1).alias(f) for f in flags]
        )
        parts.append(
            counts.select(
                F.lit(table).alias("source_table"),
                F.explode(
                    F.array(
                        *[F.struct(F.lit(f).alias("dq_flag"), F.col(f).alias("count_flagged"))
                          for f in flags]
                    )
                ).alias("c"),
            ).select("source_table", "c.dq_flag", "c.count_flagged")
        )
    parts.append(
        lift.groupBy("lift_confidence").agg(F.count(F.lit(1)).alias("count_flagged")).select(
            F.lit("fct_marketing_lift").alias("source_table"),
            F.concat(F.lit("lift_confidence_"), F.col("lift_confidence")).alias("dq_flag"),
            "count_flagged",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.where(F.col("count_flagged") > 0)
        .select("source_table", "dq_flag", F.col("count_flagged").cast("long"))
        .orderBy("source_table", "dq_flag")
    )


def model_table(build: Callable[[Models], DataFrame]) -> cached_property:
    """A table of the graph, made once per instance: read if the store has it up to date, else built."""

    @wraps(build)
    def table(models: Models) -> DataFrame:
        published = models.store.up_to_date(build.__name__) if models.store else None
        return build(models) if published is None else published

    return cached_property(table)


class Models:
    """Lazily built models over one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        raw: dict[str, DataFrame],
        settings: Settings | None = None,
        store: TableStore | None = None,
        keep: frozenset[str] = REUSED_TABLES,
    ):
        self.spark = spark
        self.raw = raw
        self.settings = settings or Settings()
        self.store = store
        self.keep = keep if store is not None else frozenset()

    @classmethod
    def from_location(
        cls,
        spark: SparkSession,
        location: str,
        settings: Settings | None = None,
        store: TableStore | None = None,
        keep: frozenset[str] = REUSED_TABLES,
        fmt: str = "parquet",
    ) -> "Models":
        return cls(spark, read_raw_tables(spark, location, fmt), settings, store, keep)

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        if name in self.keep:
            return self.store.write(name, df)
        return df

    def publish(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Write a model (or ``df`` under that name) to the store and return it read back.

        A model already written because other models reuse it is not written again.
        """
        if df is None:
            df = self.table(name)
            if name in self.keep:
                return df
        if self.store is None:
            raise RuntimeError("publishing needs a table store")
        return self.store.write(name, df)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # -- taxonomy -----------------------------------------------------------------
    @model_table
    def stg_taxonomy_lookup(self) -> DataFrame:
        return staging.stage_taxonomy_lookup(
            self.raw["taxonomy_lookup_raw"], self.raw["taxonomy_supplement"]
        )

    @cached_property
    def canon(self) -> Canon:
        return Canon(canonical_map(self.stg_taxonomy_lookup), self.settings.broadcast_row_limit)

    @cached_property
    def primary_canon(self) -> Canon:
        return Canon(
            canonical_map(self.stg_taxonomy_lookup, sources=("raw",)),
            self.settings.broadcast_row_limit,
        )

    # -- staging --------------------------------------------------------------------
    @model_table
    def stg_products(self) -> DataFrame:
        return self._kept("stg_products", staging.stage_products(self.raw["products_raw"], self.primary_canon))

    @model_table
    def stg_retailers(self) -> DataFrame:
        return staging.stage_retailers(
            self.raw["retailers_raw"], self.canon, self.settings.duplicate_retailer_watchlist
        )

    @model_table
    def stg_campaigns(self) -> DataFrame:
        return self._kept(
            "stg_campaigns",
            staging.stage_campaigns(
                self.raw["marketing_campaigns_raw"], self.raw["products_raw"], self.canon
            ),
        )

    @model_table
    def stg_marketing_performance(self) -> DataFrame:
        return self._kept(
            "stg_marketing_performance",
            staging.stage_marketing_performance(self.raw["marketing_performance_raw"], self.canon),
        )

    @model_table
    def stg_funnel_events(self) -> DataFrame:
        return staging.stage_funnel_events(self.raw["platform_funnel_events_raw"], self.canon)

    @model_table
    def stg_pos_weekly(self) -> DataFrame:
        return self._kept(
            "stg_pos_weekly",
            staging.stage_pos_weekly(
                self.raw["retail_pos_weekly_raw"], self.raw["products_raw"],
                self.raw["retailers_raw"], self.canon,
            ),
        )

    @model_table
    def stg_pos_baseline(self) -> DataFrame:
        return staging.stage_pos_baseline(self.raw["pos_baseline_history_raw"])

    @model_table
    def stg_promo_calendar(self) -> DataFrame:
        return staging.stage_promo_calendar(self.raw["promo_calendar_raw"], self.raw["retailers_raw"])

    @model_table
    def stg_ai_taxonomy_suggestions(self) -> DataFrame:
        return staging.stage_taxonomy_suggestions(self.raw["ai_taxonomy_suggestions_raw"])

    # -- intermediate -------------------------------------------------------------------
    @cached_property
    def product_keys(self) -> DataFrame:
        """Distinct product keys used by campaigns, point of sale and baselines.

        Deduplication keeps one point-of-sale row per key, so the raw columns hold
        the same distinct keys as the staged tables; reading them directly lets key
        resolution start before point-of-sale staging finishes.
        """
        r = self.raw
        return facts.collect_keys(
            (r["marketing_campaigns_raw"], "mapped_product_key"),
            (r["retail_pos_weekly_raw"], "product_key"),
            (r["pos_baseline_history_raw"], "product_key"),
        )

    @model_table
    def int_product_key_resolution(self) -> DataFrame:
        return self._kept(
            "int_product_key_resolution",
            resolve_product_keys(self.product_keys, self.stg_products),
        )

    @model_table
    def int_funnel_event_mapping(self) -> DataFrame:
        return map_funnel_events(self.stg_funnel_events, event_rules(self.spark))

    @model_table
    def int_date_spine(self) -> DataFrame:
        return date_spine(self.spark, self.settings.spine_start, self.settings.spine_end)

    # -- dimensions ---------------------------------------------------------------------
    @model_table
    def dim_product(self) -> DataFrame:
        return self.stg_products

    @model_table
    def dim_retailer(self) -> DataFrame:
        return self.stg_retailers.drop("dq_orphaned_in_pos")

    @model_table
    def dim_campaign(self) -> DataFrame:
        return self._kept(
            "dim_campaign",
            attach_resolution(self.stg_campaigns, self.int_product_key_resolution, "mapped_product_key"),
        )

    @model_table
    def dim_date(self) -> DataFrame:
        return self.int_date_spine

    # -- facts ----------------------------------------------------------------------------
    @model_table
    def fct_marketing_performance(self) -> DataFrame:
        perf = self.stg_marketing_performance.drop("dq_duplicate_record")
        df = facts.attach_campaign(perf, self.dim_campaign, ["product_id", "funnel_stage", "campaign_type"])
        df = efficiency_metrics(df)
        return flag_policy_match(
            df, "attribution_window", self.settings.standard_attribution_window,
            "is_standard_attribution_window",
        )

    @model_table
    def fct_funnel_performance(self) -> DataFrame:
        return facts.attach_campaign(self.int_funnel_event_mapping, self.dim_campaign, ["product_id"])

    @cached_property
    def sales_span(self) -> facts.Span:
        """First and last week with sales, read from the one column that holds it."""
        week = parse_date("week_start_date")
        return tuple(self.raw["retail_pos_weekly_raw"].agg(F.min(week), F.max(week)).first())

    @model_table
    def fct_pos_weekly(self) -> DataFrame:
        return self._kept("fct_pos_weekly", self.pos_fact(self.stg_pos_weekly))

    def pos_fact(self, staged_pos: DataFrame) -> DataFrame:
        """Point-of-sale fact rows for staged rows: resolved product and calendar promotions."""
        pos = staged_pos.drop("on_hand_status_raw").withColumnRenamed("product_key", "product_key_raw")
        pos = attach_resolution(pos, self.int_product_key_resolution, "product_key_raw")
        return facts.attach_promotions(
            pos, self.stg_promo_calendar, self.settings.one_promo_per_week, self.sales_span
        ).select(*FCT_POS_COLUMNS)

    @model_table
    def fct_pos_baseline(self) -> DataFrame:
        b = self.stg_pos_baseline.drop("dq_null_avg_sales").withColumnRenamed(
            "product_key", "product_key_raw"
        )
        b = attach_resolution(b, self.int_product_key_resolution, "product_key_raw")
        return flag_policy_match(
            b, "baseline_method", self.settings.preferred_baseline_method, "is_preferred_method"
        )

    @cached_property
    def selected_baseline(self) -> DataFrame:
        """One baseline per (retailer_id, product_id): preferred method, then
        non-NULL units, then lowest baseline_id."""
        best = facts.select_baseline(self.fct_pos_baseline, self.settings.preferred_baseline_method)
        return self._kept("selected_baseline", best)

    def measured_sales(self, pos_fact: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Non-return rows of the given point-of-sale fact with baseline, lift and label,
        and with more columns of the fact if asked for; without products and times that no
        campaign reaches."""
        reached = facts.advertised_sales(pos_fact, self.dim_campaign, self.settings.broadcast_row_limit)
        return facts.sales_against_baseline(reached, self.selected_baseline, carried)

    def under_campaigns(self, sales: DataFrame) -> DataFrame:
        """Rows of ``sales`` repeated for every campaign of their product and week."""
        return facts.campaign_exposure(
            self.dim_campaign, sales, self.settings.exposure_salt_buckets, self.sales_span
        )

    def campaign_weeks(self, pos_fact: DataFrame) -> DataFrame:
        """The campaigns of every product and week in the given point-of-sale fact."""
        weeks = pos_fact.select("product_id", "week_start_date").distinct()
        return facts.campaign_exposure(self.dim_campaign, weeks, between=self.sales_span)

    def lift_rows(self, pos_fact: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Lift rows for the given point-of-sale fact rows (all campaigns and baselines),
        with more columns of the fact if asked for."""
        return self.under_campaigns(self.measured_sales(pos_fact, carried)).select(*LIFT_COLUMNS, *carried)

    def lift_sides(self, pos_fact: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Sales and campaign weeks whose join on SALE_WEEK gives the lift rows for the given fact rows."""
        return self.measured_sales(pos_fact), self.campaign_weeks(pos_fact)

    @model_table
    def fct_marketing_lift(self) -> DataFrame:
        return self._kept("fct_marketing_lift", self.lift_rows(self.fct_pos_weekly))

    # -- reporting ------------------------------------------------------------------------
    def campaign_weekly_spend(self, rule: str = "project") -> DataFrame:
        return campaign_weekly_spend(self.fct_marketing_performance, rule)

    def campaign_weekly_funnel(self, rule: str = "project") -> DataFrame:
        return campaign_weekly_funnel(self.fct_funnel_performance, rule)

    @model_table
    def rpt_marketing_effectiveness(self) -> DataFrame:
        return self.report_rows(self.fct_pos_weekly)

    def report_rows(self, pos_fact: DataFrame, rule: str = "project") -> DataFrame:
        """Effectiveness report for the given point-of-sale fact rows, with the ad weeks of ``rule``."""
        sold, weeks = self.report_sides(pos_fact, rule)
        return sold.join(weeks, SALE_WEEK).select(*REPORT_COLUMNS)

    def report_sides(self, pos_fact: DataFrame, rule: str = "project") -> tuple[DataFrame, DataFrame]:
        """Sales and campaign weeks, with their attributes, whose join on SALE_WEEK gives the report."""
        return facts.effectiveness_sides(
            *self.lift_sides(pos_fact), self.dim_campaign, self.dim_product,
            bounded_broadcast(self.dim_retailer, self.settings.broadcast_row_limit),
            self.campaign_weekly_spend(rule), self.campaign_weekly_funnel(rule),
        )

    @model_table
    def mart_data_quality_summary(self) -> DataFrame:
        return self.data_quality_summary()

    def data_quality_summary(self, counters: dict[str, list[str]] = DQ_COUNTERS) -> DataFrame:
        """Quality counters over the named tables' flags, plus lift rows per confidence label."""
        tables = {t: self.table(t) for t in counters}
        return dq_summary(tables, self.fct_marketing_lift, counters)
