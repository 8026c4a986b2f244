"""Nightly refresh, streams and open-ended dates on made-up tables in which two products share a SKU."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from compare import diff_frames
from marketlift.plans.models import Models
from marketlift.streaming import jobs as stream_jobs
from rawtables import write_raw_tables

OPEN = "9999-12-31"
OCTOBER = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def _sale(number, retailer, key, week, units, loaded):
    return {"pos_id": f"S{number:03}", "retailer_id": retailer, "retailer_name": "x", "product_key": key, "week_start_date": week,
            "units_sold": units, "gross_sales": "50", "regular_price": "10", "promo_flag": "N", "on_hand_status": "in_stock",
            "region": "NA", "country": "US", "_loaded_at": loaded}


def _ad(number, name, day, spend, loaded):
    return {"performance_id": name, "campaign_id": "C1", "platform": "Meta", "activity_date": day, "spend": spend, "impressions": "1000",
            "clicks": "10", "conversions": "1", "revenue_attributed": "40", "attribution_window": "7d_click", "currency": "USD",
            "_ingest_seq": number, "_loaded_at": loaded}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    early, late = dt.datetime(2024, 9, 20, 5), dt.datetime(2024, 10, 2, 5)
    weeks = ["2024-09-02", "2024-09-09", "2024-09-16", "2024-09-23", None]
    sales = [_sale(n, f"R{n % 2}", key, week, str(5 + n), early)
             for n, (key, week) in enumerate((k, w) for k in ("SKU-S", "P1") for w in weeks for _ in range(2))]
    # A restatement with fewer units wins its week; then a new key, an unparsable week and an exact repeat.
    sales += [_sale(90, "R0", "SKU-S", "2024-09-09", "1", late), _sale(91, "R1", "sku-s", "2024-09-30", "8", late),
              _sale(92, "R1", "P1", "soon", "3", late), _sale(92, "R1", "P1", "soon", "3", late)]
    ads = [_ad(1, "A1", "2024-09-10", "10", early), _ad(2, "A2", "2024-09-17", "N/A", early), _ad(3, "A3", "2024-09-18", "5", early),
           _ad(4, "A1", "2024-09-10", "99", late), _ad(5, "A4", "2024-09-12", "7", late)]
    rows = {
        "products_raw": [{"product_id": p, "sku": s, "product_name": p, "category": "Toys", "product_status": "Active"}
                         for p, s in (("P1", "SKU-A"), ("P2", "SKU-S"), ("P3", "SKU-S"))],
        "retailers_raw": [{"retailer_id": r, "retailer_name": r, "channel": "Mass", "country": "US"} for r in ("R0", "R1")],
        "marketing_campaigns_raw": [{"campaign_id": c, "campaign_name": c, "campaign_code": c, "platform": "Meta", "start_date": "2024-09-05",
                                     "end_date": OPEN, "mapped_product_key": k, "funnel_stage": "Awareness", "campaign_type": "x"}
                                    for c, k in (("C1", "SKU-S"), *((f"O{n}", "P1") for n in range(20)))],
        "platform_funnel_events_raw": [{"event_id": f"E{n}", "campaign_id": "C1", "platform": "Meta", "event_date": "2024-09-10",
                                        "raw_event_name": "impression", "raw_event_count": "7"} for n in range(2)],
        "promo_calendar_raw": [{"promo_id": "PR1", "retailer_id": "R1", "product_key": "P1", "promo_start_date": "2024-09-16",
                                "promo_end_date": OPEN, "promo_type": "Sale"}],
        "pos_baseline_history_raw": [{"baseline_id": "B1", "retailer_id": "R0", "product_key": "P1", "baseline_period_start": "2024-01-01",
                                      "baseline_period_end": "2024-02-26", "avg_weekly_units": "6", "avg_weekly_sales": "60",
                                      "baseline_method": "prior_8_weeks", "seasonality_index": "1"}],
        "retail_pos_weekly_raw": sales, "marketing_performance_raw": ads,
    }
    return write_raw_tables(spark, str(tmp_path_factory.mktemp("refresh")), rows)


def test_streams_count_rows_under_a_shared_sku_once(spark, folder, tmp_path):
    m = Models.from_location(spark, folder)
    assert m.dim_campaign.where("campaign_id = 'C1'").count() == 2
    for table, stream, batch in (("marketing_performance_raw", stream_jobs.stream_weekly_spend, m.campaign_weekly_spend),
                                 ("platform_funnel_events_raw", stream_jobs.stream_weekly_funnel, m.campaign_weekly_funnel)):
        streamed = stream(spark, m, f"{folder}/{table}.parquet", str(tmp_path / table))
        assert diff_frames(streamed.toPandas(), batch().toPandas()) is None and streamed.count() > 0


def test_ranges_without_an_end_last_to_the_last_sale(spark, folder):
    m = Models.from_location(spark, folder)
    assert m.sales_span == (dt.date(2024, 9, 2), dt.date(2024, 9, 30))
    pos = m.fct_pos_weekly.collect()
    assert {str(r.week_start_date) for r in pos if r.promo_type} == {"2024-09-16", "2024-09-23"}
    lift = Counter(r.campaign_id for r in m.fct_marketing_lift.collect())
    running = [r for r in pos if r.week_start_date and r.week_start_date >= dt.date(2024, 9, 5)]
    assert lift["O1"] == lift["O19"] == sum(r.product_id == "P1" for r in running) == 6
    assert lift["C1"] == sum(r.product_id in ("P2", "P3") for r in running)
