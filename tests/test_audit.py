"""Accounts from raw rows to the report, taxonomy suggestions and campaign reports, on invented rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlift.plans import analysis, audit
from marketlift.plans.models import REUSED_TABLES, Models
from marketlift.sources.store import Workspace
from rawtables import write_raw_tables


def ad(number, campaign, spend, day="2024-03-12", window="7d_click", again=None):
    return {"performance_id": f"PF{number}", "campaign_id": campaign, "platform": "Meta", "activity_date": day, "spend": spend,
            "impressions": "100", "revenue_attributed": "5", "attribution_window": window, "currency": "USD",
            "_ingest_seq": again or number, "_loaded_at": dt.datetime(2024, 3, 12)}


def sale(number, retailer, key, day, units, sales, promo="N"):
    return {"pos_id": f"S{number}", "retailer_id": retailer, "retailer_name": "x", "product_key": key, "week_start_date": day,
            "units_sold": units, "gross_sales": sales, "regular_price": "10", "promo_flag": promo, "on_hand_status": "in_stock",
            "region": "NA", "country": "US"}


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    """One campaign of a SKU that two products share, with overlapping promotions, reloads, copies and returns."""
    week = "2024-03-11"
    rows = {
        "products_raw": [{"product_id": p, "sku": s, "product_name": p, "category": "Toys", "product_status": "Active"}
                         for p, s in (("P1", "SKU-S"), ("P2", "SKU-S"), ("P3", "SKU-3"))],
        "retailers_raw": [{"retailer_id": r, "retailer_name": r, "channel": "Mass", "country": "US"} for r in ("R1", "R2")],
        "marketing_campaigns_raw": [
            {"campaign_id": "C1", "campaign_name": "x", "campaign_code": "x", "platform": "Meta", "start_date": "2024-03-04",
             "end_date": "2024-03-31", "mapped_product_key": "SKU-S", "funnel_stage": "Awareness", "campaign_type": "x"}],
        "pos_baseline_history_raw": [
            {"baseline_id": "BL1", "retailer_id": "R1", "product_key": "SKU-S", "baseline_period_start": "2024-01-01",
             "baseline_period_end": "2024-02-26", "avg_weekly_units": "4", "avg_weekly_sales": "40", "baseline_method": "prior_8_weeks",
             "seasonality_index": "1"}],
        "promo_calendar_raw": [
            {"promo_id": f"PR{n}", "retailer_id": "R1", "product_key": "SKU-S", "promo_start_date": "2024-03-18", "promo_end_date": "2024-03-24",
             "promo_type": "x"} for n in (1, 2)],
        "marketing_performance_raw": [
            ad(1, "C1", "10.10"), ad(1, "C1", "99", again=9), ad(2, "C1", "N/A"), ad(3, "C1", "3", window="28 days"), ad(4, "C1", "0.2"),
            ad(5, "C1", "7", day="2023-01-01"), ad(6, "C9", "8"), ad(7, "C1", "5", day="12/03/2024")],
        "retail_pos_weekly_raw": [
            sale(1, "R1", "SKU-S", week, "5", "50"), sale(1, "R1", "SKU-S", week, "5", "50"), sale(2, "r1", "SKU-S", week, "9", "90.5"),
            sale(3, "R1", "SKU-S", "2024-03-18", "6", "60"), sale(4, "R1", "SKU-S", "2024-03-25", "-1", "10"),
            sale(5, "R1", "unknown", week, "1", "11"), sale(6, "R1", "P3", week, "1", None), sale(7, "R2", "P1", week, "2", "20"),
            sale(8, "R9", None, week, "1", "1")],
        "platform_funnel_events_raw": [
            {"event_id": f"EV{n}", "campaign_id": campaign, "platform": "Meta", "event_date": f"2024-03-0{n}", "raw_event_name": name,
             "raw_event_count": count} for n, campaign, name, count in ((1, "C1", "share", "5"), (2, "C1", "Share ", None), (3, "C9", "SHARE", "2"))],
        "taxonomy_lookup_raw": [
            {"taxonomy_type": "attribution_window", "raw_value": "7d_click", "canonical_value": "7d_click", "effective_start_date": "2020-01-01",
             "source_system": "x", "confidence_score": "1"}],
        "ai_taxonomy_suggestions_raw": [
            {"suggestion_id": f"SG{n}", "source_field": "attribution_window", "raw_value": raw, "suggested_taxonomy_type": "attribution_window",
             "suggested_canonical_value": "7d_click", "model_confidence": "0.9", "suggested_reason": "x", "reviewed_flag": flag,
             "reviewer_decision": decision} for n, (raw, flag, decision) in enumerate([("28 days", "Y", "accepted"), ("N/A", "N", None)])],
    }
    folder = write_raw_tables(spark, str(tmp_path_factory.mktemp("audit")), rows)
    return Models.from_location(spark, folder, store=Workspace(spark, "audit"), keep=REUSED_TABLES | {"selected_baseline"})


def test_every_row_and_amount_is_accounted_for(models):
    got = {(r.source_table.split("_")[0], r.outcome): (r.rows, r.amount) for r in audit.reconcile_raw_to_report(models).collect()}
    assert got == {
        ("marketing", "reloaded"): (1, 99.0), ("marketing", "no_spend"): (1, 0.0), ("marketing", "other_window"): (1, 3.0),
        ("marketing", "not_in_report"): (3, 20.0), ("marketing", "in_report"): (2, 10.3),
        ("retail", "duplicate"): (2, 140.5), ("retail", "return"): (1, 10.0), ("retail", "no_product"): (2, 12.0),
        ("retail", "no_campaign"): (1, 0.0), ("retail", "clean"): (1, 50.0), ("retail", "confounded"): (1, 60.0),
        ("retail", "incomplete"): (1, 20.0)}


def test_preview_shows_only_figures_that_approved_mappings_change(models):
    before = models.stg_taxonomy_lookup.collect()
    got = {tuple(r) for r in audit.preview_approved_mappings(models).collect()}
    # 28 days would count as the standard window: 3 more of spend, 5 more of revenue.
    assert got == {("C1", "weekly_spend", 22.3, 25.3, 3.0), ("C1", "weekly_revenue_attributed", 20.0, 25.0, 5.0)}
    assert models.stg_taxonomy_lookup.collect() == before


def values(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def test_campaign_efficiency_keeps_windows_apart(models):
    assert values(analysis.campaign_efficiency(models)) == [
        ("C1", "28 days", 1, 0, 3.0, 100, None, None, 5.0, 30.0, None, None, None, 1.6667),
        ("C1", "7d_click", 5, 1, 22.3, 500, None, None, 25.0, 44.6, None, None, None, 1.1211),
        ("C9", "7d_click", 1, 0, 8.0, 100, None, None, 5.0, 80.0, None, None, None, 0.625)]


def test_attributed_revenue_stands_beside_observed_lift(models):
    assert values(analysis.attributed_vs_pos(models)) == [("C1", 22.3, 20.0, 20.0, 2, 1.0), ("C9", 8.0, 5.0, None, 0, None)]


def test_selling_price_counts_a_promoted_sale_once(models):
    assert values(analysis.average_selling_price(models)) == [
        ("R1", "P1", 2, 11.0, 110.0, 10.0), ("R1", "P2", 2, 11.0, 110.0, 10.0), ("R2", "P1", 1, 2.0, 20.0, 10.0)]


def test_quarantine_gives_every_reason(models):
    assert values(analysis.quarantine_unresolvable_rows(models)) == [
        ("stg_pos_weekly", "S5", "unresolvable_product_key", "unknown"), ("stg_pos_weekly", "S8", "missing_product_key", None),
        ("stg_pos_weekly", "S8", "orphan_retailer_id", "R9")]


def test_only_approved_suggestions_are_promoted(models):
    added = analysis.promote_approved_suggestions(models).subtract(models.stg_taxonomy_lookup)
    assert values(added) == [("attribution_window", "28 days", "7d_click", None, None, "suggestion", 0.9, "suggestion")]


def test_unmapped_events_and_values_are_counted(models):
    assert values(analysis.unmapped_event_volume(models)) == [("Meta", "share", 3, 7, 2, dt.date(2024, 3, 1), dt.date(2024, 3, 3))]
    assert values(analysis.unmapped_taxonomy_values(models)) == sorted([
        ("product_status", "products_raw", "Active", 3), ("channel", "retailers_raw", "Mass", 2), ("country", "retailers_raw", "US", 2),
        ("country", "retail_pos_weekly_raw", "US", 9), ("region", "retail_pos_weekly_raw", "NA", 9),
        ("on_hand_status", "retail_pos_weekly_raw", "in_stock", 9), ("platform", "marketing_campaigns_raw", "Meta", 1),
        ("funnel_stage", "marketing_campaigns_raw", "Awareness", 1), ("platform", "marketing_performance_raw", "Meta", 8),
        ("currency", "marketing_performance_raw", "USD", 8), ("attribution_window", "marketing_performance_raw", "28 days", 1),
        ("platform", "platform_funnel_events_raw", "Meta", 3)], key=str)


def test_trend_compares_counters_with_the_last_snapshot(spark):
    columns = "source_table string, dq_flag string, count_flagged long"
    now = spark.createDataFrame([("a", "grew", 5), ("a", "same", 2), ("a", "new", 1)], columns)
    then = spark.createDataFrame([("a", "grew", 3), ("a", "same", 2), ("b", "gone", 4)], columns)
    assert values(analysis.compare_dq_snapshots(now, then)) == [
        ("a", "grew", 3, 5, 2, 1), ("a", "new", 0, 1, 1, 1), ("a", "same", 2, 2, 0, 0), ("b", "gone", 4, 0, -4, 0)]
    assert values(analysis.compare_dq_snapshots(now, None))[0] == ("a", "grew", None, 5, None, 0)
