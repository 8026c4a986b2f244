"""Control products, shared lift, diverging sales and the mix model on made-up tables, against plain loops and known effects."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from statistics import mean
from types import SimpleNamespace

import pytest

from marketlift.plans import mix, modeling

MONDAY = dt.date(2024, 1, 1)
FLAGS = ("is_return_adjustment", "is_confirmed_promo_week", "is_oos", "dq_orphaned_product_key", "dq_orphaned_retailer_id")


def week(n: int) -> dt.date:
    return MONDAY + dt.timedelta(weeks=n)


def days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


@pytest.fixture(scope="module")
def shop(spark):
    """Random sales, campaigns with odd or open ends, a product of two campaigns, missing categories and weeks."""
    rng = random.Random(4)
    sales = []
    for n in range(2500):
        flags = [int(rng.random() < 0.04) for _ in FLAGS]
        sales.append((f"S{n}", rng.choice(["R1", "R2", "R3", None]), rng.choice([*(f"P{k}" for k in range(12)), None]),
                      rng.choice([*map(week, range(40)), None]), rng.choice([None, *map(float, range(0, 30))]), *flags))
    campaigns = [(f"C{k}", rng.choice([*(f"P{k}" for k in range(7)), None]),
                  start := MONDAY + days(rng.randrange(280)), start + days(rng.randrange(-3, 50))) for k in range(14)]
    campaigns += [("C0", "P6", campaigns[0][2], campaigns[0][3]), ("open", "P1", week(30), dt.date(9999, 12, 31)),
                  ("endless", "P2", week(20), None)]
    products = [(f"P{k}", None if k == 11 else f"category {k % 3}") for k in range(12)]
    frame = spark.createDataFrame
    return SimpleNamespace(
        rows=(sales, campaigns, dict(products)), sales_span=(MONDAY, week(39)),
        fct_pos_weekly=frame(sales, "pos_id string, retailer_id string, product_id string, week_start_date date, units_sold double, "
                             + ", ".join(f"{f} int" for f in FLAGS)),
        dim_campaign=frame(campaigns, "campaign_id string, product_id string, start_date date, end_date date"),
        dim_product=frame(products, "product_id string, category string"))


def compared(sales, campaigns, category):
    """Every campaign against every other product, one by one."""
    units = defaultdict(float)
    for _, retailer, product, at, sold, *flags in sales:
        if retailer and product and at and sold is not None and not any(flags):
            units[retailer, product, at] += sold
    flights = {c for c in campaigns if c[1] and c[3] and c[2] <= c[3]}

    def means(retailer, product, start, end):
        own = [(at, sold) for (r, p, at), sold in units.items() if (r, p) == (retailer, product)]
        before = [sold for at, sold in own if start - days(56) <= at < start]
        during = [sold for at, sold in own if start <= at <= end]
        return (mean(before), mean(during)) if before and during else None

    out = {}
    for campaign, product, start, end in flights:
        for retailer in ("R1", "R2", "R3"):
            own = means(retailer, product, start, end)
            if not own:
                continue
            controls = [found for other, kind in category.items() if kind and kind == category[product]
                        and not any(p == other and s <= end and e >= start - days(56) for _, p, s, e in flights)
                        and (found := means(retailer, other, start, end))]
            before, during = (sum(c[k] for c in controls) if controls else None for k in (0, 1))
            expected = own[0] * during / before if before else None
            out[campaign, product, retailer] = (len(controls), *own, before, during, expected,
                                                (own[1] - expected) / expected if expected else None)
    return out


def test_mix_model_recovers_known_effects(spark):
    rng = random.Random(6)
    platforms, effects, left = ["Meta", "TikTok", "other"], {"Meta": 2.0, "TikTok": 0.5, "other": 0.0}, 0.5
    spend, sales = [], []
    for product in range(30):
        ads = {p: [rng.choice([0, 0, 1, 3]) * 100.0 * rng.random() for _ in range(80)] for p in platforms}
        spend += [(f"P{product}", week(w), p, v) for p, values in ads.items() for w, v in enumerate(values) if v]
        size = rng.randint(100, 5000)
        for w in range(80):
            promo = float(rng.random() < 0.2)
            carried = sum(effects[p] * ads[p][w - lag] * left ** lag for p in platforms for lag in range(min(w + 1, mix.WEEKS)))
            sales.append((f"P{product}", week(w), size + carried + 80 * promo + rng.gauss(0, 5), promo, 0.0))
    rows = mix.panel(spark.createDataFrame(sales, "product_id string, week_start_date date, sales double, promo_share double, "
                                           "out_of_stock_share double"),
                     spark.createDataFrame(spend, "product_id string, week_start_date date, platform string, spend double"), platforms)
    model, by_product = mix.fit(rows, platforms)
    assert model.carry_over == left and model.explained > 0.95 and by_product.count() == 30
    assert model.effects == pytest.approx(effects, abs=0.03) and min(model.effects.values()) >= 0
    assert model.controls["promo_share"] == pytest.approx(80, abs=2)


def test_sales_inside_a_flight_leave_its_forecast_unchanged(spark):
    rng = random.Random(9)
    flight = range(30, 36)
    usual = {(r, w): float(rng.randint(20, 40)) for r in ("R1", "R2") for w in range(45)}

    def forecast(factor: float) -> dict:
        rows = [(f"{r}-{w}", r, "P", week(w), units * (factor if w in flight else 1), 0, int(w % 9 == 0)) for (r, w), units in usual.items()]
        m = SimpleNamespace(
            sales_span=(week(0), week(44)),
            fct_pos_weekly=spark.createDataFrame(rows, "pos_id string, retailer_id string, product_id string, week_start_date date, "
                                                 "units_sold double, is_return_adjustment int, is_confirmed_promo_week int"),
            dim_campaign=spark.createDataFrame([("P", week(30), week(35), 1)], "product_id string, start_date date, end_date date, "
                                               "product_key_is_resolvable int"),
            fct_marketing_lift=spark.createDataFrame(
                [("C", r[1], "P", r[3], r[4], 30.0) for r in rows if r[3] >= week(30) and r[3] <= week(35)],
                "campaign_id string, retailer_id string, product_id string, week_start_date date, actual_units double, expected_units double"))
        return {(r.retailer_id, r.week_start_date): r.forecast_units for r in modeling.forecast_units(m).collect()}

    calm = forecast(1.0)
    assert len(calm) == 12 and all(15 < units < 45 for units in calm.values())
    assert forecast(10.0) == pytest.approx(calm)
