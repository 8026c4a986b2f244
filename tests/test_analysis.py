"""Analyses against brute-force computations in pandas or plain Python."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlift.plans import analysis, modeling
from marketlift.plans.models import Models


@pytest.fixture(scope="module")
def m(spark, odd):
    return Models.from_location(spark, odd)


@pytest.fixture(scope="module")
def m01(spark, sf01):
    return Models.from_location(spark, sf01)


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_retailer_candidates_match_all_pairs(m):
    recs = [r for r in m.stg_retailers.collect() if r["retailer_name"] is not None]
    norm = {}
    for r in recs:
        norm.setdefault(r["retailer_id"], set()).add(" ".join(r["retailer_name"].lower().split()))
    expected = set()
    for a in recs:
        for b in recs:
            if a["retailer_id"] < b["retailer_id"]:
                na = " ".join(a["retailer_name"].lower().split())
                nb = " ".join(b["retailer_name"].lower().split())
                if _lev(na, nb) <= 1:
                    expected.add((a["retailer_id"], b["retailer_id"], a["retailer_name"], b["retailer_name"], _lev(na, nb)))
    got = {tuple(r) for r in analysis.retailer_match_candidates(m).collect()}
    assert got == expected


def test_clusters_match_union_find(m):
    pairs = [(r["retailer_id_a"], r["retailer_id_b"]) for r in analysis.retailer_match_candidates(m).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for p in pairs for n in p}
    comp = {n: find(n) for n in nodes}
    size = {c: sum(1 for v in comp.values() if v == c) for c in set(comp.values())}
    expected = {(n, min(k for k in nodes if comp[k] == comp[n]), size[comp[n]]) for n in nodes}
    got = {tuple(r) for r in analysis.retailer_duplicate_clusters(m).collect()}
    assert got == expected


def test_taxonomy_candidates_match_brute_force(m):
    import re

    def norm(s):
        return re.sub(r"[^\w]|_", "", s.lower())

    unmapped = {(r["taxonomy_type"], r["raw_value"]) for r in analysis.unmapped_taxonomy_values(m).collect()}
    cands = {(r["taxonomy_type"], r["canonical_value"]) for r in m.stg_taxonomy_lookup.collect()}
    expected = set()
    for t, v in unmapped:
        for ct, c in cands:
            if ct == t and c is not None:
                d = _lev(norm(v), norm(c))
                if d <= 2:
                    expected.add((t, v, c, d))
    got = {tuple(r) for r in analysis.taxonomy_match_candidates(m).collect()}
    assert got == expected


def test_sales_spikes_match_pandas(m01):
    rows = analysis.pos_once(m01).where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull()
        & F.col("units_sold").isNotNull() & (F.col("is_return_adjustment") == 0)
    ).select("retailer_id", "product_id", "week_start_date", "units_sold").toPandas()
    s = rows.groupby(["retailer_id", "product_id", "week_start_date"], as_index=False)["units_sold"].sum()
    s = s.sort_values(["retailer_id", "product_id", "week_start_date"])
    expected = set()
    for _, g in s.groupby(["retailer_id", "product_id"]):
        u = g["units_sold"].tolist()
        for i in range(8, len(u)):
            hist = u[i - 8:i]
            mean = sum(hist) / 8
            sd = math.sqrt(sum((x - mean) ** 2 for x in hist) / 7)
            if sd > 0 and u[i] > mean + 3 * sd:
                expected.add((g["retailer_id"].iloc[i], g["product_id"].iloc[i], str(g["week_start_date"].iloc[i])))
    got = {(r["retailer_id"], r["product_id"], str(r["week_start_date"])) for r in analysis.pos_sales_spikes(m01).collect()}
    assert got == expected


def test_quantiles_within_rank_error(m01):
    vals = analysis.pos_once(m01).where(
        F.col("product_id").isNotNull() & F.col("units_sold").isNotNull() & (F.col("is_return_adjustment") == 0)
    ).select("product_id", "units_sold").toPandas()
    got = {r["product_id"]: r for r in analysis.approx_weekly_units_quantiles(m01).collect()}
    for pid, g in vals.groupby("product_id"):
        xs = sorted(g["units_sold"])
        n = len(xs)
        assert got[pid]["n_values"] == n
        for q, col in ((0.5, "p50_units"), (0.9, "p90_units")):
            target = math.ceil(q * n)
            v = got[pid][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (pid, col)
            tol = max(1, 0.01 * n)
            assert min(abs(r - target) for r in ranks) <= tol


def test_distinct_products_estimate(m01):
    rows = m01.fct_pos_weekly.where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull() & (F.col("is_return_adjustment") == 0)
    ).select("retailer_id", F.year("week_start_date").alias("y"), "product_id").toPandas()
    exact = rows.groupby(["retailer_id", "y"])["product_id"].nunique().to_dict()
    got = {(r["retailer_id"], r["sales_year"]): r["approx_products"]
           for r in analysis.approx_distinct_products_per_retailer(m01).collect()}
    assert set(got) == set(exact)
    good = sum(abs(got[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)
    assert good >= 0.95 * len(exact)


def test_compute_baselines_match_pandas(m01):
    hist = analysis.pos_once(m01).where(
        F.col("product_id").isNotNull() & F.col("week_start_date").isNotNull()
        & F.col("units_sold").isNotNull() & (F.col("is_return_adjustment") == 0)
    ).select("retailer_id", "product_id", "week_start_date", "units_sold").toPandas()
    targets = m01.fct_marketing_lift.select(
        "campaign_id", "retailer_id", "product_id", "campaign_start_date").distinct().toPandas()
    got = {(r["campaign_id"], r["retailer_id"], r["product_id"]): r
           for r in analysis.compute_baselines(m01, "prior_8_weeks").collect()}
    expected = {}
    for _, t in targets.iterrows():
        s = t["campaign_start_date"]
        lo = s - pd.Timedelta(days=56)
        h = hist[(hist.retailer_id == t.retailer_id) & (hist.product_id == t.product_id)
                 & (hist.week_start_date >= lo) & (hist.week_start_date < s)]
        if len(h):
            expected[(t.campaign_id, t.retailer_id, t.product_id)] = (h.week_start_date.nunique(), h.units_sold.mean())
    assert set(got) == set(expected)
    for k, (weeks, avg) in expected.items():
        assert got[k]["weeks_used"] == weeks
        assert math.isclose(got[k]["avg_weekly_units"], avg, rel_tol=1e-9)


def test_top_campaigns_ranked(m01):
    lift = m01.fct_marketing_lift.where(
        (F.col("lift_confidence") == "clean") & F.col("absolute_sales_lift").isNotNull()
    ).toPandas()
    sums = lift.groupby("campaign_id")["absolute_sales_lift"].sum()
    order = sorted(sums.items(), key=lambda kv: (-round(kv[1], 6), kv[0]))[:20]
    got = analysis.top_campaigns_by_clean_lift(m01).orderBy("rank").collect()
    assert [r["campaign_id"] for r in got] == [k for k, _ in order]
    assert [r["rank"] for r in got] == list(range(1, len(order) + 1))


def test_promo_overlap_matches_brute_force(m01):
    pos = m01.stg_pos_weekly.select("pos_id", "retailer_id", "product_key", "week_start_date").toPandas()
    promos = m01.stg_promo_calendar.where("dq_orphaned_retailer_id = 0").toPandas()
    expected = {}
    for _, p in promos.iterrows():
        hit = pos[(pos.retailer_id == p.retailer_id) & (pos.product_key == p.product_key)
                  & (pos.week_start_date >= p.promo_start_date) & (pos.week_start_date <= p.promo_end_date)]
        for pid in hit.pos_id:
            expected.setdefault(pid, set()).add(p.promo_id)
    expected = {k: sorted(v) for k, v in expected.items() if len(v) >= 2}
    got = {r["pos_id"]: list(r["promo_ids"]) for r in analysis.promo_overlap_report(m01).collect()}
    assert got == expected


def test_headline_lift_ratio_of_sums(m01):
    lift = m01.fct_marketing_lift.toPandas()
    got = {r["campaign_id"]: r for r in analysis.headline_lift(m01).collect()}
    for cid, g in lift.groupby("campaign_id"):
        clean = g[(g.lift_confidence == "clean") & g.actual_units.notna() & g.expected_units.notna()]
        assert got[cid]["clean_rows"] == int((g.lift_confidence == "clean").sum())
        if len(clean) and clean.expected_units.sum() > 0:
            pct = (clean.actual_units.sum() - clean.expected_units.sum()) / clean.expected_units.sum()
            assert abs(got[cid]["clean_pct_unit_lift"] - pct) <= 0.00006


def test_lift_invariants(m01):
    lift = m01.fct_marketing_lift
    n = lift.count()
    labels = {r["lift_confidence"]: r["count"] for r in lift.groupBy("lift_confidence").count().collect()}
    assert sum(labels.values()) == n
    assert m01.rpt_marketing_effectiveness.count() >= n


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from compare import diff_frames

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = Models.from_location(spark, sf001).fct_marketing_lift.toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = Models.from_location(spark, sf001).fct_marketing_lift.toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff_frames(a, b) is None


def _franchise_return_by_hand(mm):
    line = {r["product_id"]: (r["franchise"], r["category"])
            for r in mm.dim_product.select("product_id", "franchise", "category").collect()
            if r["product_id"] is not None}
    perf = mm.fct_marketing_performance.where(
        (F.col("is_standard_attribution_window") == 1) & (F.col("dq_null_spend") == 0)).collect()
    lift = mm.lift_rows(mm.fct_pos_weekly, ["pos_id"]).where(
        (F.col("lift_confidence") == "clean") & F.col("absolute_sales_lift").isNotNull()).collect()
    out, counted = {}, set()

    def entry(pid):
        key = line.get(pid, (None, None))
        return out.setdefault(key, {"spend_c": set(), "lift_c": set(), "spend": None, "rev": None,
                                    "lift": None, "rows": 0})

    def add(acc, field, value):
        if value is not None:
            acc[field] = (acc[field] or 0.0) + value

    for r in perf:
        e = entry(r["product_id"])
        if r["campaign_id"] is not None:
            e["spend_c"].add(r["campaign_id"])
        add(e, "spend", r["spend"])
        add(e, "rev", r["revenue_attributed"])
    for r in lift:
        e = entry(r["product_id"])
        if r["campaign_id"] is not None:
            e["lift_c"].add(r["campaign_id"])
        if (r["pos_id"], r["product_id"]) not in counted:
            counted.add((r["pos_id"], r["product_id"]))
            add(e, "lift", r["absolute_sales_lift"])
            e["rows"] += 1
    return out


@pytest.mark.parametrize("which", ["m", "m01"])
def test_franchise_return_matches_by_hand(request, which):
    mm = request.getfixturevalue(which)
    expected = _franchise_return_by_hand(mm)
    got = {(r["franchise"], r["category"]): r for r in analysis.franchise_marketing_return(mm).collect()}
    assert set(got) == set(expected)

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-6 * max(1, abs(b)))

    for key, e in expected.items():
        g = got[key]
        assert g["campaigns_with_spend"] == len(e["spend_c"]), key
        assert g["campaigns_with_clean_lift"] == len(e["lift_c"]), key
        assert g["clean_rows"] == e["rows"], key
        assert close(g["spend"], e["spend"]) and close(g["attributed_revenue"], e["rev"]), key
        assert close(g["clean_sales_lift"], e["lift"]), key
        if e["spend"] and e["spend"] > 0 and e["rev"] is not None:
            assert abs(g["return_on_spend"] - e["rev"] / e["spend"]) <= 0.00006, key
        else:
            assert g["return_on_spend"] is None, key


@pytest.mark.parametrize("which", ["m", "m01"])
def test_dq_summary_all_flags_adds_the_omitted_counters(request, which):
    from marketlift.plans.models import OMITTED_DQ_COUNTERS

    mm = request.getfixturevalue(which)
    every = {(r["source_table"], r["dq_flag"]): r["count_flagged"]
             for r in analysis.dq_summary_all_flags(mm).collect()}
    standard = {(r["source_table"], r["dq_flag"]): r["count_flagged"]
                for r in mm.mart_data_quality_summary.collect()}
    assert {k: every[k] for k in standard} == standard
    for table, flags in OMITTED_DQ_COUNTERS.items():
        rows = mm.table(table).select(*flags).collect()
        for f in flags:
            n = sum(1 for r in rows if r[f] == 1)
            assert every.get((table, f), 0) == n, (table, f)
    assert set(every) - set(standard) <= {(t, f) for t, fs in OMITTED_DQ_COUNTERS.items() for f in fs}


def test_one_promo_per_week_keeps_each_staged_row_once(spark, odd):
    from marketlift.config import Settings

    mm = Models.from_location(spark, odd, Settings(one_promo_per_week=True))
    assert mm.fct_pos_weekly.count() == mm.stg_pos_weekly.count()


def test_every_unmapped_value_gets_the_most_similar_mapping(m01):
    grams = lambda text: {f"^{text}$"[i:i + 2] for i in range(len(text) + 1)}
    plain = lambda text: "".join(c for c in text.lower() if c.isascii() and c.isalnum())
    mapped = {}
    for r in m01.stg_taxonomy_lookup.where("raw_value is not null").collect():
        mapped.setdefault(r["taxonomy_type"], []).append(grams(plain(r["raw_value"])))
    want = {}
    for r in analysis.unmapped_taxonomy_values(m01).collect():
        own = grams(plain(r["raw_value"]))
        want[r["taxonomy_type"], r["raw_value"]] = max(len(own & g) / len(own | g) for g in mapped[r["taxonomy_type"]])
    got = {(r["taxonomy_type"], r["raw_value"]): r["similarity"] for r in modeling.suggest_mappings(m01).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(abs(got[k] - want[k]) < 1e-4 for k in want)


def test_weeks_with_short_history_have_a_forecast(m01):
    rows = modeling.forecast_units(m01)
    assert rows.count() > 0 and rows.where("forecast_units is null").isEmpty()
