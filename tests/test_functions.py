"""Column functions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlift.functions.calendar import (
    iso_week_start, prior_monday, utc_day, week_of_year_monday_first, whole_days_since_midnight,
)
from marketlift.functions.parse import exact_sum, parse_date, parse_double, parse_long, ratio, round_half_up
from marketlift.functions.text import alnum_lower, deletion_neighbourhood, squash_spaces_lower


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_parse_numbers(spark):
    cases = {
        "12": (12.0, 12), " 12.70 ": (12.7, 12), "-3.9": (-3.9, -3), "+5": (5.0, 5),
        "42.0": (42.0, 42), "N/A": (None, None), "": (None, None), "12,480": (None, None),
        "unknown": (None, None), "1e3": (None, None), "NaN": (None, None), "1d": (None, None),
        "20%": (None, None), ".5": (None, None), None: (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: (r["d"], r["l"]) for r in df.select(
        "v", parse_double("v").alias("d"), parse_long("v").alias("l")).collect()}
    assert got == cases


def test_parse_dates(spark):
    cases = {
        "2024-03-18": dt.date(2024, 3, 18), "2024/03/18": None, "03/15/2022": None,
        "bad-date": None, "2024-02-30": None, "2024-3-18": None, " 2024-03-18": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", parse_date("v").alias("d")).collect()}
    assert got == cases


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(22.33, 40.0), (-1.0, 8.0), (1.0, 3.0), (2.5, 1.0)], "n double, d double")
    got = [r["r"] for r in df.select(round_half_up(F.col("n") / F.col("d"), 4).alias("r")).collect()]
    assert got == [0.5583, -0.125, 0.3333, 2.5]
    got0 = [r["r"] for r in df.select(round_half_up(F.col("n"), 0).alias("r")).collect()]
    assert got0 == [22.0, -1.0, 1.0, 3.0]


def test_ratio_guards(spark):
    df = spark.createDataFrame([(10.0, 0), (10.0, -5), (None, 4), (10.0, 4)], "n double, d long")
    got = [r["r"] for r in df.select(ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()]
    assert got == [None, None, None, 2.5]


def test_week_labels(spark):
    days = [dt.date(2024, 3, 17) + dt.timedelta(days=i) for i in range(9)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", prior_monday(F.col("d")).alias("p"), iso_week_start(F.col("d")).alias("i")).collect()
    for r in rows:
        expected_iso = r["d"] - dt.timedelta(days=r["d"].weekday())
        expected_prior = expected_iso - dt.timedelta(days=7) if r["d"].weekday() == 0 else expected_iso
        assert r["i"] == expected_iso
        assert r["p"] == expected_prior
    # 2024-03-18 is a Monday: it belongs to the week of 2024-03-11.
    assert [r["p"] for r in rows if r["d"] == dt.date(2024, 3, 18)] == [dt.date(2024, 3, 11)]


def test_week_of_year_matches_python(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(0, 1461, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", week_of_year_monday_first(F.col("d")).alias("w")).collect()}
    assert all(got[d] == int(d.strftime("%W")) for d in days)


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_neighbourhood_is_exact_blocking(spark):
    words = ["mass", "mas", "maas", "mass retail", "mart", "", "a", "zoë", "zoe", "über", "uber", "tier1", "tier 1"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for k in (1, 2):
        hoods = {r["w"]: set(r["n"]) for r in df.select("w", deletion_neighbourhood(F.col("w"), k).alias("n")).collect()}
        for a in words:
            for b in words:
                # Every pair within k edits shares a neighbourhood string.
                if _levenshtein(a, b) <= k:
                    assert hoods[a] & hoods[b], (a, b, k)


def test_text_normal_forms(spark):
    assert _one(spark, alnum_lower(F.col("v")), "Tier-One (US)") == "tieroneus"
    assert _one(spark, alnum_lower(F.col("v")), "Crème  Goods!") == "crèmegoods"
    assert _one(spark, squash_spaces_lower(F.col("v")), "  Big Orbit   Mart ") == "big orbit mart"


def test_utc_day_counts_ignore_the_session_time_zone(spark):
    # Load times near midnight UTC, read under a session zone far from UTC.
    rows = [(dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc), dt.date(2024, 3, 1)),
            (dt.datetime(2024, 3, 5, 0, 15, tzinfo=dt.timezone.utc), dt.date(2024, 3, 1)),
            (dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc), dt.date(2024, 3, 1)),
            (None, dt.date(2024, 3, 1))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = {}
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "ts timestamp, d date")
            got[zone] = [(r["day"], r["n"]) for r in df.select(
                utc_day(F.col("ts")).alias("day"), whole_days_since_midnight(F.col("ts"), F.col("d")).alias("n")
            ).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [(dt.date(2024, 3, 4), 3), (dt.date(2024, 3, 5), 4), (dt.date(2024, 3, 1), 0), (None, None)]
    assert all(v == expected for v in got.values()), got


def test_ratio_rounds_once_on_the_exact_quotient(spark):
    pairs = [(27595.0, 2385563.0), (22.33, 40.0), (1.0, 3.0), (-27595.0, 2385563.0), (1e25, 2.0), (1.0, 0.0)]
    df = spark.createDataFrame(pairs, "a double, b double")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 6)).collect()]
    assert got == [0.011567, 0.55825, 0.333333, -0.011567, 5e24, None]


def test_numbers_with_a_line_break_are_no_numbers(spark):
    df = spark.createDataFrame([("12\n",), ("12",), (" 12 ",), ("2024-01-02\n",)], "v string")
    assert [r[0] for r in df.select(parse_double("v")).collect()] == [None, 12.0, 12.0, None]
    assert [r[0] for r in df.select(parse_date("v")).collect()] == [None] * 4


def test_oversized_amounts_are_summed(spark):
    df = spark.createDataFrame([("1" + "0" * 23,), ("0.1",), ("0.2",), (None,)], "v string")
    assert df.agg(exact_sum(parse_double("v"))).first()[0] == 1e23
    assert df.where("v < '1'").agg(exact_sum(parse_double("v"))).first()[0] == 0.3
