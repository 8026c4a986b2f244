"""Jobs that build and publish model tables from a folder of raw tables.

Each job takes a SparkSession and the location of the raw tables, writes its
table to a fresh folder under the session's checkpoint directory and returns the
table as read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlift.config import Settings
from marketlift.operators.quality import Check
from marketlift.plans import analysis, audit, causal, checks, loads, mix, reports
from marketlift.plans.build import Warehouse
from marketlift.plans.models import REUSED_TABLES, REUSED_WITH_STAGED_POS, Models
from marketlift.sources import raw as raw_sources
from marketlift.sources.store import Workspace


def open_models(spark: SparkSession, location: str, settings: Settings | None = None,
                purpose: str = "run", keep: frozenset[str] = REUSED_TABLES) -> Models:
    """Models over the raw tables at ``location`` with a fresh workspace store;
    the tables in ``keep`` are written once and read back wherever they are reused."""
    return Models.from_location(spark, location, settings, store=Workspace(spark, purpose), keep=keep)


def _publish(spark: SparkSession, location: str, name: str,
             keep: frozenset[str] = REUSED_TABLES) -> DataFrame:
    m = open_models(spark, location, purpose=name, keep=keep)
    return m.publish(name)


def load_taxonomy_seed(spark: SparkSession, location: str) -> DataFrame:
    """Typed supplementary taxonomy, written as the seed table."""
    seed = raw_sources.load_taxonomy_seed(spark, location)
    return Workspace(spark, "taxonomy_seed").write("taxonomy_seed", seed)


def stage_taxonomy_lookup(spark, location):
    return _publish(spark, location, "stg_taxonomy_lookup")


def stage_products(spark, location):
    return _publish(spark, location, "stg_products")


def stage_retailers(spark, location):
    return _publish(spark, location, "stg_retailers")


def stage_campaigns(spark, location):
    return _publish(spark, location, "stg_campaigns")


def stage_marketing_performance(spark, location):
    return _publish(spark, location, "stg_marketing_performance")


def stage_funnel_events(spark, location):
    return _publish(spark, location, "stg_funnel_events")


def stage_pos_weekly(spark, location):
    return _publish(spark, location, "stg_pos_weekly")


def stage_pos_baseline(spark, location):
    return _publish(spark, location, "stg_pos_baseline")


def stage_promo_calendar(spark, location):
    return _publish(spark, location, "stg_promo_calendar")


def stage_taxonomy_suggestions(spark, location):
    return _publish(spark, location, "stg_ai_taxonomy_suggestions")


def resolve_product_keys(spark, location):
    return _publish(spark, location, "int_product_key_resolution")


def map_funnel_events(spark, location):
    return _publish(spark, location, "int_funnel_event_mapping")


def dim_product(spark, location):
    return _publish(spark, location, "dim_product")


def dim_retailer(spark, location):
    return _publish(spark, location, "dim_retailer")


def dim_campaign(spark, location):
    return _publish(spark, location, "dim_campaign")


def fct_marketing_performance(spark, location):
    return _publish(spark, location, "fct_marketing_performance")


def fct_funnel_performance(spark, location):
    return _publish(spark, location, "fct_funnel_performance")


def fct_pos_weekly(spark, location):
    return _publish(spark, location, "fct_pos_weekly")


def fct_pos_baseline(spark, location):
    return _publish(spark, location, "fct_pos_baseline")


def fct_marketing_lift(spark, location):
    return _publish(spark, location, "fct_marketing_lift")


def rpt_marketing_effectiveness(spark, location):
    return _publish(spark, location, "rpt_marketing_effectiveness")


def dq_summary(spark, location):
    out = _publish(spark, location, "mart_data_quality_summary", REUSED_WITH_STAGED_POS)
    return out.orderBy("source_table", "dq_flag")


# -- analyses ----------------------------------------------------------------------------
def _models(spark: SparkSession, location: str) -> Models:
    """Models that read the built tables of the location, and build only what is missing or outdated."""
    return Models.from_location(spark, location, store=Warehouse(spark, location), keep=REUSED_WITH_STAGED_POS)


def campaign_weekly_spend(spark, location):
    return _models(spark, location).campaign_weekly_spend("project")


def campaign_weekly_spend_iso(spark, location):
    return _models(spark, location).campaign_weekly_spend("iso")


def campaign_weekly_funnel(spark, location):
    return _models(spark, location).campaign_weekly_funnel("project")


def _analysis(fn: Callable[..., DataFrame], write: bool = False) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, location: str) -> DataFrame:
        m = _models(spark, location)
        out = fn(m)
        return m.store.write(fn.__name__, out) if write else out

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


campaign_efficiency = _analysis(analysis.campaign_efficiency)
headline_lift = _analysis(analysis.headline_lift)
average_selling_price = _analysis(analysis.average_selling_price)
attributed_vs_pos = _analysis(analysis.attributed_vs_pos)
franchise_marketing_return = _analysis(analysis.franchise_marketing_return)
dq_summary_all_flags = _analysis(analysis.dq_summary_all_flags)
quarantine_unresolvable_rows = _analysis(analysis.quarantine_unresolvable_rows, write=True)
promote_approved_suggestions = _analysis(analysis.promote_approved_suggestions, write=True)
unmapped_event_volume = _analysis(analysis.unmapped_event_volume)
approx_distinct_products_per_retailer = _analysis(analysis.approx_distinct_products_per_retailer)
approx_weekly_units_quantiles = _analysis(analysis.approx_weekly_units_quantiles)
approx_weekly_spend_percentiles = _analysis(analysis.approx_weekly_spend_percentiles)
taxonomy_match_candidates = _analysis(analysis.taxonomy_match_candidates)
monthly_platform_spend = _analysis(analysis.monthly_platform_spend)
category_weekly_sales = _analysis(analysis.category_weekly_sales)
campaign_funnel_rates = _analysis(analysis.campaign_funnel_rates)
top_campaigns_by_clean_lift = _analysis(analysis.top_campaigns_by_clean_lift)
stock_status_share = _analysis(analysis.stock_status_share)
return_adjustment_report = _analysis(analysis.return_adjustment_report)
unmapped_taxonomy_values = _analysis(analysis.unmapped_taxonomy_values)
suggestion_review_queue = _analysis(analysis.suggestion_review_queue)
resolution_coverage = _analysis(analysis.resolution_coverage)
promo_week_uplift = _analysis(analysis.promo_week_uplift)
compute_baselines = _analysis(analysis.compute_baselines)
retailer_match_candidates = _analysis(analysis.retailer_match_candidates)
retailer_duplicate_clusters = _analysis(analysis.retailer_duplicate_clusters)
pos_sales_spikes = _analysis(analysis.pos_sales_spikes)
retailer_reporting_gaps = _analysis(analysis.retailer_reporting_gaps)
orphan_key_report = _analysis(analysis.orphan_key_report)
promo_overlap_report = _analysis(analysis.promo_overlap_report)
baseline_method_conflicts = _analysis(analysis.baseline_method_conflicts)
late_pos_rows = _analysis(analysis.late_pos_rows)
late_performance_rows = _analysis(analysis.late_performance_rows)
pos_grain_violations = _analysis(analysis.pos_grain_violations)
results_by_strategy = _analysis(reports.results_by_strategy)
monthly_marketing_scorecard = _analysis(reports.monthly_marketing_scorecard)
rpt_marketing_effectiveness_iso = _analysis(reports.rpt_marketing_effectiveness_iso, write=True)
lift_by_baseline_method = _analysis(reports.lift_by_baseline_method)
lift_merged_retailers = _analysis(reports.lift_merged_retailers)
profile_raw_tables = _analysis(reports.profile_raw_tables)
lift_against_control_products = _analysis(causal.lift_against_control_products)
split_lift_among_campaigns = _analysis(causal.split_lift_among_campaigns)
sales_units_divergence = _analysis(causal.sales_units_divergence)
lift_after_flight = _analysis(causal.lift_after_flight)
headline_lift_intervals = _analysis(causal.headline_lift_intervals)
taxonomy_by_effective_date = _analysis(analysis.taxonomy_by_effective_date)
report_load_drift = _analysis(loads.report_load_drift)
reconcile_raw_to_report = _analysis(audit.reconcile_raw_to_report)
preview_approved_mappings = _analysis(audit.preview_approved_mappings)
marketing_mix_model = _analysis(mix.marketing_mix_model)


def validate_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    """One verdict per expected raw table (existence, columns, types)."""
    return raw_sources.validate_raw_tables(spark, location)


# -- full builds and checks -------------------------------------------------------------------
def build_all_models(spark: SparkSession, location: str) -> DataFrame:
    from marketlift.plans import build

    return build.build_all_models(spark, location)


def _checked_tables(spark: SparkSession, location: str, declared: list[Check]) -> dict[str, DataFrame]:
    """The built tables that the declared checks read; what is missing or outdated is built first."""
    from marketlift.plans import build

    published, _ = build.build_models(
        spark, build.RawSource(location), build.default_warehouse(spark, location),
        tables=build.with_inputs(checks.tables_read(declared)),
    )
    return published


def check_keys(spark: SparkSession, location: str) -> DataFrame:
    return checks.check_keys(_checked_tables(spark, location, checks.key_checks()))


def check_values(spark: SparkSession, location: str) -> DataFrame:
    return checks.check_values(_checked_tables(spark, location, checks.value_checks()))


def run_data_tests(spark: SparkSession, location: str) -> DataFrame:
    results = checks.run_data_tests(_checked_tables(spark, location, checks.all_checks()))
    return Workspace(spark, "data_tests").write("data_test_results", results)


# -- incremental maintenance ----------------------------------------------------------------
def upsert_marketing_performance(spark: SparkSession, location: str, days_per_commit: int = 128) -> DataFrame:
    """Merge the performance loads day by day into a stored staged table."""
    from marketlift.plans.incremental import performance_upsert

    m = open_models(spark, location, purpose="performance_upsert")
    return performance_upsert(spark, m, f"{m.store.root}/state", days_per_commit)


def upsert_pos_weekly(spark: SparkSession, location: str, days_per_commit: int = 128) -> DataFrame:
    """Merge the point-of-sale loads day by day into a stored staged table."""
    from marketlift.plans.incremental import pos_upsert

    m = open_models(spark, location, purpose="pos_upsert")
    return pos_upsert(spark, m, f"{m.store.root}/state", days_per_commit)


def incremental_lift_refresh(spark: SparkSession, location: str, days_per_commit: int = 128) -> DataFrame:
    """Keep a stored lift table current as point-of-sale loads arrive."""
    from marketlift.plans.incremental import lift_refresh

    m = open_models(spark, location, purpose="lift_refresh", keep=REUSED_TABLES | {"selected_baseline"})
    return lift_refresh(spark, m, f"{m.store.root}/state", days_per_commit)


def rebuild_pos_weeks(spark: SparkSession, location: str, from_week: str = "2024-01-01",
                      to_week: str = "2024-03-25") -> DataFrame:
    """Rebuild the weeks from_week..to_week of the stored point-of-sale fact."""
    import datetime as dt

    from marketlift.plans import build
    from marketlift.plans.incremental import rebuild_pos_weeks as rebuild
    from marketlift.sources.store import TableStore

    source = build.RawSource(location)
    warehouse = build.default_warehouse(spark, location)
    needed = ("stg_taxonomy_lookup", "stg_products", "stg_campaigns", "stg_pos_weekly",
              "stg_pos_baseline", "stg_promo_calendar", "int_product_key_resolution", "fct_pos_weekly")
    published, _ = build.build_models(spark, source, warehouse, tables=needed)
    m = Models(spark, source.read_all(spark))
    for name, df in published.items():
        m.__dict__[name] = df
    store = TableStore(spark, warehouse)
    sig = build.table_signatures(store, source, m.settings)["fct_pos_weekly"]
    return rebuild(m, published["fct_pos_weekly"], dt.date.fromisoformat(from_week),
                   dt.date.fromisoformat(to_week), store, sig)


# -- quality trend and learned helpers -----------------------------------------------------
def dq_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compare the quality counters with the previous run's snapshot for the same tables.

    Snapshots live under the session's checkpoint directory, one folder per raw
    location; each run adds its own snapshot.
    """
    import hashlib

    from marketlift.plans.analysis import compare_dq_snapshots
    from marketlift.sources.store import TableStore, checkpoint_root

    m = open_models(spark, location, purpose="dq_trend", keep=REUSED_WITH_STAGED_POS)
    key = hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
    snapshots = TableStore(spark, f"{checkpoint_root(spark)}/marketlift/dq-snapshots-{key}")
    previous = snapshots.read("dq_summary")
    current = snapshots.write("dq_summary", m.mart_data_quality_summary)
    return compare_dq_snapshots(current, previous)


def predict_suggestion_review(spark: SparkSession, location: str) -> DataFrame:
    """Pending taxonomy suggestions scored by their modelled chance of approval."""
    from marketlift.plans.modeling import score_pending_suggestions

    return score_pending_suggestions(open_models(spark, location, purpose="suggestion_scores"))


def suggest_taxonomy_mappings(spark: SparkSession, location: str) -> DataFrame:
    """A proposed canonical value for each unmapped raw vocabulary value."""
    from marketlift.plans.modeling import suggest_mappings

    return suggest_mappings(open_models(spark, location, purpose="mapping_suggestions"))


def forecast_expected_units(spark: SparkSession, location: str) -> DataFrame:
    """Learned weekly unit forecasts for campaign weeks, beside the supplied baselines."""
    from marketlift.plans.modeling import forecast_units

    return forecast_units(open_models(spark, location, purpose="unit_forecasts"))
