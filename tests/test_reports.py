"""Reports by strategy, month, baseline method and merged retailer, on invented rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from marketlift.plans import analysis, build, jobs, reports
from marketlift.plans.models import REUSED_WITH_STAGED_POS, Models
from marketlift.sources.store import Workspace
from rawtables import write_raw_tables

MARCH_4, MARCH_11 = dt.date(2024, 3, 4), dt.date(2024, 3, 11)


def _sale(pos_id, retailer, key, week, units):
    return {"pos_id": pos_id, "retailer_id": retailer, "retailer_name": "x", "product_key": key,
            "week_start_date": str(week), "units_sold": str(units), "gross_sales": str(units * 10),
            "regular_price": "10", "promo_flag": "N", "on_hand_status": "in_stock", "region": "NA", "country": "US"}


def _ad(number, campaign, spend, revenue):
    return {"performance_id": f"PF{number}", "campaign_id": campaign, "platform": "Meta", "activity_date": "2024-03-11",
            "spend": spend, "impressions": "1000", "clicks": "10", "conversions": "1", "revenue_attributed": revenue,
            "attribution_window": "7d_click", "currency": "USD", "_ingest_seq": number,
            "_loaded_at": dt.datetime(2024, 3, 12)}


def _campaign(name, kind, key, start, end):
    return {"campaign_id": name, "campaign_name": name, "campaign_code": name, "platform": "Meta", "start_date": start,
            "end_date": end, "mapped_product_key": key, "funnel_stage": "Awareness", "campaign_type": kind}


def _baseline(number, retailer, method, units):
    return {"baseline_id": f"BL{number}", "retailer_id": retailer, "product_key": "P1",
            "baseline_period_start": "2024-01-01", "baseline_period_end": "2024-02-26", "avg_weekly_units": str(units),
            "avg_weekly_sales": str(units * 10), "baseline_method": method, "seasonality_index": "1"}


def _product(name, sku, category, status, launch):
    return {"product_id": name, "sku": sku, "product_name": name, "category": category, "product_status": status,
            "launch_date": launch}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two campaigns share the week of 11 March; products P2 and P3 share a SKU."""
    rows = {
        "products_raw": [_product("P1", "SKU-A", "Toys", "Active", None), _product("P2", "SKU-S", "Games", "Active", ""),
                         _product("P3", "SKU-S", "Books", "active ", " ")],
        "retailers_raw": [{"retailer_id": r, "retailer_name": n, "channel": "Mass", "country": "US"}
                          for r, n in (("R1", "One Shop"), ("R2", "one  shop"), ("R3", "Other"))],
        "marketing_campaigns_raw": [
            _campaign("C1", "Launch", "P1", "2024-03-04", "2024-03-31"),
            _campaign("C2", "Season", "P1", "2024-03-11", "2024-03-31"),
            _campaign("C3", "Shared", "SKU-S", "2023-01-02", "2023-01-08")],
        "pos_baseline_history_raw": [_baseline(1, "R1", "prior_8_weeks", 100), _baseline(2, "R1", "manual_override", 50),
                                     _baseline(3, "R2", "prior_8_weeks", 10)],
        "retail_pos_weekly_raw": [_sale("S1", "R1", "P1", MARCH_4, 120), _sale("S2", "R1", "P1", MARCH_11, 110),
                                  _sale("S3", "R2", "P1", MARCH_11, 15), _sale("S4", "R3", "SKU-S", MARCH_4, 7)],
        "marketing_performance_raw": [_ad(1, "C1", "100", "400"), _ad(2, "C3", "10", None), _ad(3, "C9", "5", None)],
        "taxonomy_supplement": [{"taxonomy_type": "on_hand_status", "raw_value": "in_stock", "canonical_value": "in_stock",
                                 "effective_start_date": "2024-01-01", "source_system": "seed", "confidence_score": "0.9"}],
    }
    return write_raw_tables(spark, str(tmp_path_factory.mktemp("reports")), rows)


@pytest.fixture(scope="module")
def models(spark, folder):
    return Models.from_location(spark, folder, store=Workspace(spark, "reports"), keep=REUSED_WITH_STAGED_POS)


def _table(df, keys, columns):
    """The wanted columns by key; every key once."""
    rows = df.collect()
    found = {tuple(r[k] for k in keys): tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_results_by_strategy(models):
    got = _table(reports.results_by_strategy(models), ["campaign_type"],
                 ["campaigns", "spend", "cpm", "roas", "clean_rows", "clean_pct_unit_lift", "confounded_pct_unit_lift"])
    assert got == {
        ("Launch",): (1, 100.0, 100.0, 4.0, 3, 0.1667, None),
        ("Season",): (1, None, None, None, 2, 0.1364, None),
        ("Shared",): (1, 10.0, 10.0, None, 0, None, None),
        (None,): (0, 5.0, 5.0, None, 0, None, None),
    }


def test_scorecard_counts_a_sale_under_two_campaigns_once(models):
    got = _table(reports.monthly_marketing_scorecard(models), ["year_month"],
                 ["spend", "revenue_attributed", "roas", "conversion_events", "pos_units", "pos_sales", "clean_sales_lift",
                  "shared_rows"])
    assert got == {("2024-03",): (115.0, 400.0, 3.4783, 0, 252.0, 2520.0, 350.0, 2)}


def test_each_baseline_method_sees_the_same_weeks(models):
    got = _table(reports.lift_by_baseline_method(models), ["campaign_id", "retailer_id", "baseline_method"],
                 ["week_rows", "actual_units", "expected_units", "pct_unit_lift", "pct_sales_lift"])
    assert got == {
        ("C1", "R1", "prior_8_weeks"): (2, 230.0, 200.0, 0.15, 0.15),
        ("C1", "R1", "manual_override"): (2, 230.0, 100.0, 1.3, 1.3),
        ("C1", "R2", "prior_8_weeks"): (1, 15.0, 10.0, 0.5, 0.5),
        ("C2", "R1", "prior_8_weeks"): (1, 110.0, 100.0, 0.1, 0.1),
        ("C2", "R1", "manual_override"): (1, 110.0, 50.0, 1.2, 1.2),
        ("C2", "R2", "prior_8_weeks"): (1, 15.0, 10.0, 0.5, 0.5),
    }


def test_merged_retailers_add_up(spark, models):
    expected = {
        ("C1", "R1", MARCH_4): (1, 120.0, 100.0, 0.2, "clean"),
        ("C1", "R1", MARCH_11): (2, 125.0, 110.0, 0.1364, "clean"),
        ("C2", "R1", MARCH_11): (2, 125.0, 110.0, 0.1364, "clean"),
    }
    confirmed = spark.createDataFrame([("R2", "R1")], "retailer_id string, cluster_id string")
    for duplicates in (confirmed, None):
        got = _table(reports.lift_merged_retailers(models, duplicates), ["campaign_id", "retailer_id", "week_start_date"],
                     ["source_retailers", "actual_units", "expected_units", "pct_unit_lift", "lift_confidence"])
        assert got == expected


def test_monday_spend_stands_beside_its_own_sales_week(models):
    rows = reports.rpt_marketing_effectiveness_iso(models).where("campaign_id = 'C1'").collect()
    assert {(r.week_start_date, r.weekly_spend) for r in rows} == {(MARCH_4, None), (MARCH_11, 100.0)}


def test_profile_finds_blanks_and_spellings(models):
    got = _table(reports.profile_raw_tables(models).where("table_name IN ('products_raw', 'promo_calendar_raw')"),
                 ["column_name"], ["row_count", "null_count", "blank_count", "distinct_values", "distinct_folded",
                                   "top_value", "top_count"])
    assert got[("product_status",)] == (3, 0, 0, 2, 1, "Active", 2)
    assert got[("launch_date",)] == (3, 1, 2, 2, 1, "", 1)
    assert got[("promo_id",)] == (0, 0, 0, 0, 0, None, None)


def test_shared_sku_repeats_neither_spend_nor_sales(models):
    assert models.fct_marketing_performance.count() == 3
    sales = _table(analysis.category_weekly_sales(models), ["category", "week_start_date"], ["units", "products"])
    assert sales == {("Toys", MARCH_4): (120.0, 1), ("Toys", MARCH_11): (125.0, 1), ("Games", MARCH_4): (7.0, 1)}


def test_analyses_reuse_built_tables_until_an_input_changes(spark, folder):
    stored = lambda: sorted(Path(build.default_warehouse(spark, folder)).glob("*/*/_SUCCESS"))
    assert jobs.headline_lift(spark, folder).count() == 2
    before = stored()
    assert before and jobs.headline_lift(spark, folder).count() == 2 and stored() == before
    more = spark.read.parquet(f"{folder}/retail_pos_weekly_raw.parquet").where("pos_id = 'S1'")
    more.selectExpr("* EXCEPT (pos_id, week_start_date)", "'S5' AS pos_id", "'2024-03-18' AS week_start_date").write.mode(
        "append").parquet(f"{folder}/retail_pos_weekly_raw.parquet")
    clean = {r.campaign_id: r.clean_rows for r in jobs.headline_lift(spark, folder).collect()}
    assert clean == {"C1": 4, "C2": 3} and len(stored()) > len(before)
