"""A hand-computed lift case on invented rows, worked out from the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlift.plans.models import Models
from rawtables import write_raw_tables

D = dt.date


def _pos(pos_id, retailer, key, week, units, sales, flag, status):
    return {"pos_id": pos_id, "retailer_id": retailer, "retailer_name": "x", "product_key": key,
            "week_start_date": week, "units_sold": units, "gross_sales": sales, "inventory_units": "1",
            "regular_price": "20", "promo_flag": flag, "on_hand_status": status, "region": "NA",
            "country": "US"}


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand_case"))
    seed = [("on_hand_status", "in_stock", "in_stock"), ("on_hand_status", "In Stock", "in_stock"),
            ("on_hand_status", "OOS", "out_of_stock"), ("on_hand_status", "", "unknown")]
    rows = {
        "products_raw": [{"product_id": "PROD2", "sku": "SKU-B", "product_name": "Kite", "category": "Toys",
                          "product_status": "Active", "launch_date": "2020-01-01"}],
        "retailers_raw": [{"retailer_id": "R1", "retailer_name": "One", "channel": "Mass", "country": "US"},
                          {"retailer_id": "R2", "retailer_name": "Two", "channel": "Mass", "country": "US"}],
        "marketing_campaigns_raw": [{"campaign_id": "CAMP1", "campaign_name": "Spring", "campaign_code": "SP-1",
                                     "platform": "Meta", "start_date": "2024-03-04", "end_date": "2024-03-25",
                                     "mapped_product_key": "SKU-B", "funnel_stage": "Awareness",
                                     "campaign_type": "Launch"}],
        "pos_baseline_history_raw": [{"baseline_id": "BL1", "retailer_id": "R1", "product_key": "PROD2",
                                      "baseline_period_start": "2024-01-01", "baseline_period_end": "2024-02-26",
                                      "avg_weekly_units": "100", "avg_weekly_sales": "2000",
                                      "baseline_method": "prior_8_weeks", "seasonality_index": "1.1"}],
        "retail_pos_weekly_raw": [
            _pos("POS1", "r1", "PROD2", "2024-03-04", "120", "2400", "N", "In Stock"),
            _pos("POS2", "R1", "PROD2", "2024-03-11", "180", "3600", "Y", "in_stock"),
            _pos("POS3", "R1", "PROD2", "2024-03-11", "190", "3800", "Y", "in_stock"),
            _pos("POS4", "R1", "PROD2", "2024-03-18", "-5", "100", "N", "in_stock"),
            _pos("POS5", "R1", "SKU-B", "2024-03-25", "55", "1100", "0", "OOS"),
            _pos("POS6", "R2", "PROD2", "2024-03-04", "40", "800", "Y", ""),
            _pos("POS7", "R9", "PROD2", "2024-03-04", "10", "200", "N", "in_stock"),
        ],
        "marketing_performance_raw": [
            {"performance_id": "PF1", "campaign_id": "CAMP1", "platform": "Meta", "activity_date": "2024-03-05",
             "spend": "100", "impressions": "1000", "clicks": "10", "conversions": "1",
             "revenue_attributed": "400", "attribution_window": "7d_click", "currency": "USD",
             "_ingest_seq": 1, "_loaded_at": dt.datetime(2024, 3, 6)},
            {"performance_id": "PF2", "campaign_id": "CAMP1", "platform": "Meta", "activity_date": "2024-03-11",
             "spend": "50", "impressions": "500", "clicks": "5", "conversions": "0",
             "revenue_attributed": "100", "attribution_window": "7d_click", "currency": "USD",
             "_ingest_seq": 2, "_loaded_at": dt.datetime(2024, 3, 12)},
        ],
        "taxonomy_supplement": [{"taxonomy_type": t, "raw_value": r, "canonical_value": c,
                                 "effective_start_date": "2024-01-01", "source_system": "seed",
                                 "confidence_score": "0.9"} for t, r, c in seed],
    }
    write_raw_tables(spark, folder, rows)
    return Models.from_location(spark, folder)


def test_campaign_duration(models):
    assert models.stg_campaigns.collect()[0]["duration_days"] == 21


def test_lift_rows(models):
    got = {
        (r["retailer_id"], str(r["week_start_date"])): (
            r["actual_units"], r["expected_units"], r["absolute_unit_lift"], r["pct_unit_lift"],
            r["absolute_sales_lift"], r["lift_confidence"])
        for r in models.fct_marketing_lift.collect()
    }
    assert got == {
        ("R1", "2024-03-04"): (120.0, 110.0, 10.0, 0.0909, 200.0, "clean"),
        ("R1", "2024-03-11"): (180.0, 110.0, 70.0, 0.6364, 1400.0, "confounded"),
        ("R1", "2024-03-25"): (55.0, 110.0, -55.0, -0.5, -1100.0, "confounded"),
        ("R2", "2024-03-04"): (40.0, None, None, None, None, "incomplete"),
        ("R9", "2024-03-04"): (10.0, None, None, None, None, "unresolvable"),
    }


def test_weekly_spend_under_both_week_rules(models):
    project = {str(r["week_start_date"]): (r["weekly_spend"], r["weekly_roas"])
               for r in models.campaign_weekly_spend("project").collect()}
    assert project == {"2024-03-04": (150.0, 3.33)}
    iso = {str(r["week_start_date"]): (r["weekly_spend"], r["weekly_roas"])
           for r in models.campaign_weekly_spend("iso").collect()}
    assert iso == {"2024-03-04": (100.0, 4.0), "2024-03-11": (50.0, 2.0)}


def test_report_repeats_campaign_week_totals(models):
    rows = models.rpt_marketing_effectiveness.collect()
    assert len(rows) == 5
    by_week = {}
    for r in rows:
        by_week.setdefault(str(r["week_start_date"]), set()).add(r["weekly_spend"])
    assert by_week["2024-03-04"] == {150.0}
    assert by_week["2024-03-11"] == {None}
