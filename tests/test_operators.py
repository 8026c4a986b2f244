"""Operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from marketlift.operators.dedup import (
    flag_duplicate_grain,
    flag_multiple_values,
    keep_first,
    merge_keep_first,
)
from marketlift.operators.intervals import interval_join
from marketlift.operators.keys import flag_orphans, resolve_product_keys
from marketlift.operators.taxonomy import Canon, canonical_map, merge_taxonomy


def _random_rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c", None])
        units = rnd.choice([None, -1.0, 0.0, 3.0, 5.0, 5.0])
        rows.append((key, rnd.choice([1, 2, None]), units, f"id{rnd.randint(0, 30):02d}", i))
    return rows


def test_keep_first_matches_sorting(spark):
    rows = _random_rows(1, 300)
    df = spark.createDataFrame(rows, "k string, g int, u double, pid string, seq int")
    got = {(r["k"], r["g"]): (r["u"], r["pid"], r["seq"], r["n"]) for r in
           keep_first(df, ["k", "g"], [F.col("u"), F.col("pid"), F.col("seq")], "n").collect()}

    def sort_key(r):
        return (r[2] is not None, r[2] if r[2] is not None else 0, r[3], r[4])

    expected = {}
    for key, grp in itertools.groupby(sorted(rows, key=lambda r: (str(r[0]), str(r[1]))), key=lambda r: (r[0], r[1])):
        grp = list(grp)
        best = min(grp, key=sort_key)
        expected[key] = (best[2], best[3], best[4], len(grp))
    assert got == expected


def test_rows_reach_their_key_unsorted(spark):
    """What a task reads is not sorted as a whole: a large file would spill to disk."""
    df = spark.createDataFrame([("a", 1.0, "x")], "k string, u double, name string")
    merged = merge_keep_first(None, df, ["k"], [F.col("u"), F.col("name")])
    for first in (keep_first(df, ["k"], [F.col("u"), F.col("name")], "n"), merged):
        plan = first._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        before_shuffle = plan.split("Exchange hashpartitioning")[1]
        assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle


def test_merge_keep_first_in_pieces_equals_one_shot(spark):
    rows = _random_rows(2, 200)
    schema = "k string, g int, u double, pid string, seq int"
    order = [F.col("u"), F.col("pid"), F.col("seq")]
    state = None
    for chunk in (rows[:50], rows[50:120], rows[120:]):
        state = merge_keep_first(state, spark.createDataFrame(chunk, schema), ["k", "g"], order)
        state = spark.createDataFrame(state.collect(), state.schema)
    once = keep_first(spark.createDataFrame(rows, schema), ["k", "g"], order, "__rows")
    assert sorted(map(tuple, state.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_duplicate_and_multiple_value_flags(spark):
    # Made-up baseline-like rows with NULL keys.
    rows = [("r1", "p1", "m1"), ("r1", "p1", "m1"), ("r1", "p1", "m2"), (None, "p1", "m1"),
            (None, "p1", "m1"), ("r2", None, "m1"), ("r2", None, "m2"), ("r3", "p3", None),
            ("r3", "p3", "m1")]
    df = spark.createDataFrame(rows, "r string, p string, m string")
    dup = flag_duplicate_grain(df, ["r", "p", "m"], "dup")
    got = sorted((r["r"] or "", r["p"] or "", r["m"] or "", r["dup"]) for r in dup.collect())
    assert got.count(("r1", "p1", "m1", 1)) == 2
    assert got.count(("", "p1", "m1", 1)) == 2
    assert ("r3", "p3", "", 0) in got
    multi = flag_multiple_values(df, ["r", "p"], "m", "multi")
    by_key = {}
    for r in multi.collect():
        by_key.setdefault((r["r"], r["p"]), set()).add(r["multi"])
    assert by_key[("r1", "p1")] == {1}
    assert by_key[(None, "p1")] == {0}
    assert by_key[("r2", None)] == {0}
    assert by_key[("r3", "p3")] == {0}


def test_interval_join_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.date(2024, 1, 1)
    points = [(i, rnd.choice(["x", "y", None]), base + dt.timedelta(days=rnd.randint(0, 60)) if i % 7 else None)
              for i in range(120)]
    ranges = []
    for j in range(40):
        s = base + dt.timedelta(days=rnd.randint(-5, 60))
        e = s + dt.timedelta(days=rnd.randint(-3, 25))
        ranges.append((j, rnd.choice(["x", "y", None]), s if j % 9 else None, e))
    p = spark.createDataFrame(points, "pid int, k string, d date")
    r = spark.createDataFrame(ranges, "rid int, rk string, s date, e date")
    got = sorted((row["pid"], row["rid"]) for row in interval_join(p, r, ["k"], ["rk"], "d", "s", "e", "left").collect())
    expected = []
    for pid, k, d in points:
        hits = [rid for rid, rk, s, e in ranges
                if k is not None and rk == k and d is not None and s is not None and s <= d <= e]
        expected += [(pid, h) for h in hits] if hits else [(pid, None)]
    assert got == sorted(expected, key=lambda t: (t[0], -1 if t[1] is None else t[1]))


def test_orphan_flags_ignore_null_parents(spark):
    df = spark.createDataFrame([("A",), ("b",), (None,)], "k string")
    parents = spark.createDataFrame([("A",), (None,)], "p string")
    got = {r["k"]: r["f"] for r in flag_orphans(df, F.col("k"), parents, "f").collect()}
    assert got == {"A": 0, "b": 1, None: 0}


def test_resolve_product_keys(spark):
    products = spark.createDataFrame(
        [("P1", "SKU-A"), ("P2", "SKU-B"), ("P3", "SKU-B")], "product_id string, sku string"
    )
    keys = spark.createDataFrame([("P1",), ("p1",), ("sku-a",), ("SKU-B",), ("X",), (None,), (" P1",)], "raw_key string")
    got = sorted(
        (r["raw_key"] or "", r["resolved_product_id"] or "", r["resolution_method"], r["is_resolvable"])
        for r in resolve_product_keys(keys, products).collect()
    )
    assert got == sorted([
        ("P1", "P1", "product_id_match", 1), ("p1", "", "unresolvable", 0),
        ("sku-a", "P1", "sku_match", 1), ("SKU-B", "P2", "sku_match", 1), ("SKU-B", "P3", "sku_match", 1),
        ("X", "", "unresolvable", 0), ("", "", "unresolvable", 0), (" P1", "", "unresolvable", 0),
    ])


def test_taxonomy_precedence(spark):
    schema = ("taxonomy_type string, raw_value string, canonical_value string, effective_start_date date, "
              "source_system string, confidence_score double")
    primary = spark.createDataFrame(
        [("channel", "Club", "Warehouse Club", None, "m", 0.8, "raw"),
         ("channel", "Club", "Club Store", None, "m", 0.7, "raw"),
         ("currency", "US$", "USD", None, "m", 0.9, "raw")],
        schema + ", lookup_source string",
    ).withColumn("effective_end_date", F.lit(None).cast("date"))
    seed = spark.createDataFrame(
        [("currency", "US$", "USD (seed)", None, "seed", 0.9), ("currency", "usd", "USD", None, "seed", 0.9),
         ("on_hand_status", "", "unknown", None, "seed", 0.9)], schema)
    lookup = merge_taxonomy(primary, seed)
    assert lookup.count() == 5
    canon = Canon(canonical_map(lookup))
    df = spark.createDataFrame([("Club", "US$", ""), ("club", "usd", None)], "ch string, cur string, st string")
    df = canon.apply(df, "ch", "channel")
    df = canon.apply(df, "cur", "currency")
    df = canon.apply(df, "st", "on_hand_status", fallback="unknown")
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted([("Club Store", "USD", "unknown"), ("club", "USD", "unknown")])


def test_salted_interval_join_equals_unsalted(spark):
    rnd = random.Random(5)
    base = dt.date(2024, 1, 1)
    # Made-up skewed points: most rows share one key.
    points = [(i, "hot" if i % 5 else f"k{i % 7}", f"r{i % 13}", base + dt.timedelta(days=rnd.randint(0, 40)))
              for i in range(300)]
    ranges = [(j, "hot" if j % 2 else f"k{j % 7}", base + dt.timedelta(days=rnd.randint(0, 30)),
               base + dt.timedelta(days=rnd.randint(30, 45))) for j in range(20)]
    p = spark.createDataFrame(points, "pid int, k string, retailer string, d date")
    r = spark.createDataFrame(ranges, "rid int, rk string, s date, e date")
    plain = interval_join(p, r, ["k"], ["rk"], "d", "s", "e", "inner")
    salted = interval_join(p, r, ["k"], ["rk"], "d", "s", "e", "inner", salt_buckets=5,
                           salt_columns=["retailer"])
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))


def test_one_promotion_per_week_picks_latest_start_then_lowest_id(spark):
    from marketlift.operators.facts import attach_promotions

    d = dt.date
    pos = spark.createDataFrame([
        ("p1", "R1", "K1", d(2024, 3, 11), 0),   # three promotions cover this week
        ("p2", "R1", "K1", d(2024, 3, 11), 1),   # same week key, its own row
        ("p3", "R1", "K2", d(2024, 3, 11), 1),   # no promotion: keeps its own flag
        ("p4", "R2", "K1", d(2024, 3, 11), 0),   # only an orphan-retailer promotion
        ("p5", None, "K1", d(2024, 3, 11), 0),   # NULL retailer matches nothing
        ("p6", "R1", "K1", None, 0),             # NULL week matches nothing
    ], "pos_id string, retailer_id string, product_key_raw string, week_start_date date, is_promo_week int")
    promos = spark.createDataFrame([
        ("A", "R1", "K1", d(2024, 3, 1), d(2024, 3, 31), "tpr", 0.1, "brand", 0),
        ("C", "R1", "K1", d(2024, 3, 4), d(2024, 3, 20), "bogo", 0.5, "retailer", 0),
        ("B", "R1", "K1", d(2024, 3, 4), d(2024, 3, 11), "display", 0.2, "brand", 0),
        ("D", "R1", "K1", d(2024, 3, 12), d(2024, 3, 30), "late", 0.3, "brand", 0),
        ("E", "R2", "K1", d(2024, 3, 1), d(2024, 3, 31), "orphan", 0.3, "brand", 1),
    ], "promo_id string, retailer_id string, product_key string, promo_start_date date, promo_end_date date, "
       "promo_type string, expected_discount_pct double, funding_source string, dq_orphaned_retailer_id int")
    got = {r["pos_id"]: (r["promo_type"], r["is_confirmed_promo_week"])
           for r in attach_promotions(pos, promos, one_per_week=True).collect()}
    # B and C share the latest start covering the week; B has the lower id.
    assert got == {"p1": ("display", 1), "p2": ("display", 1), "p3": (None, 1), "p4": (None, 0),
                   "p5": (None, 0), "p6": (None, 0)}
    every = attach_promotions(pos, promos).groupBy("pos_id").count()
    assert {r["pos_id"]: r["count"] for r in every.collect()}["p1"] == 3
