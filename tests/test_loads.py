"""Daily loads beside earlier ones, mergeable rank summaries and dated lookups, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlift.operators.ranks import summarise
from marketlift.operators.taxonomy import values_on_date
from marketlift.plans import analysis, loads
from marketlift.plans.staging import stage_taxonomy_lookup
from marketlift.sources.schemas import raw_schema

JAN_1 = dt.date(2024, 1, 1)


def as_number(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


def ranks(values, value):
    """First and last ascending rank of a value."""
    return sum(v < value for v in values) + 1, sum(v <= value for v in values)


def test_summary_keeps_ranks_and_total(spark):
    rng = random.Random(1)
    values = [round(rng.lognormvariate(3, 2), 2) for _ in range(30_000)] + [5.0] * 15_000 + [-1.0]
    rows = [("big", v, n) for v, n in Counter(values).items()] + [("small", float(v), 1) for v in range(30)]
    counts = spark.createDataFrame(rows, "k string, value double, weight long")
    kept = defaultdict(list)
    for r in summarise(counts, ["k"], 0.01).orderBy("value").collect():
        kept[r.k].append((r.value, r.weight))
    assert kept["small"] == [(float(v), 1) for v in range(30)]
    assert len(kept["big"]) < 1000 and sum(w for _, w in kept["big"]) == len(values)
    reached = 0
    for value, weight in kept["big"]:
        reached += weight
        assert -0.01 * len(values) <= reached - ranks(values, value)[1] <= 0


@pytest.fixture(scope="module")
def performance(spark):
    """Made-up loads: uneven sizes, repeated rows, text that is no number, a load with nothing but gaps, a shifted last load."""
    rng = random.Random(2)
    rows = []
    for day in [0, 1, 2, 5, 6, 20]:
        for _ in range({0: 3, 2: 2500}.get(day, 60)):
            spend = rng.choice([f"{rng.lognormvariate(2, 1):.2f}", "7", " 8.5 "]) if day != 5 else rng.choice([None, "N/A", ""])
            rows.append((spend if day != 20 else "99999", str(JAN_1 + dt.timedelta(days=day - rng.randrange(3))) if rng.random() < 0.9 else "01/02/2024",
                         dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)))
    return rows + rows[-5:]


def drift(spark, rows):
    table = spark.createDataFrame([(*r, "x") for r in rows], "spend string, activity_date string, _loaded_at timestamp, value string")
    return {r.load_date: r for r in loads.load_drift(table, "activity_date", ["spend"]).collect()}


def test_loads_are_compared_with_all_earlier_ones(spark, performance):
    got = drift(spark, performance)
    by_day = defaultdict(list)
    for spend, day, at in performance:
        by_day[at.date()].append((as_number(spend), day))
    assert got.keys() == by_day.keys()
    earlier, previous = [], None
    for day, rows in sorted(by_day.items()):
        r, values = got[day], [v for v, _ in rows if v is not None]
        assert (r.rows, r.missing_rows, r.earlier_values) == (len(rows), len(rows) - len(values), len(earlier))
        assert r.days_since_load == (previous and (day - previous).days)
        assert str(r.newest_date) == max(d for _, d in rows if "/" not in d)
        if earlier:
            for share, point in ((0.05, r.usual_low), (0.95, r.usual_high)):
                first, last = ranks(earlier, point)
                allowed = max(1, 0.01 * len(earlier))
                assert point in earlier and first - allowed <= math.ceil(share * len(earlier)) <= last + allowed
            assert (r.low_rows, r.high_rows) == (sum(v < r.usual_low for v in values), sum(v > r.usual_high for v in values))
        else:
            assert (r.usual_low, r.usual_high, r.low_rows, r.high_rows) == (None,) * 4
        earlier, previous = earlier + values, day
    assert got[dt.date(2024, 1, 21)].high_rows == 65


def test_later_loads_change_no_earlier_row(spark, performance):
    whole = drift(spark, performance)
    start = drift(spark, [r for r in performance if r[2].day < 7])
    assert start == {day: row for day, row in whole.items() if day.day < 7} and len(start) == 4
    assert drift(spark, []) == {}


def entry(kind, raw, canonical, start, end=None):
    return {"taxonomy_type": kind, "raw_value": raw, "canonical_value": canonical, "effective_start_date": start,
            "effective_end_date": end, "source_system": "x", "confidence_score": "1"}


def frame(spark, table, rows):
    schema = raw_schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def lookup(spark):
    """Made-up entries: a mapping that changed, one that ended, open bounds, ties on the start, and a supplement row."""
    primary = [entry("platform", "fb", "Facebook", "2020-01-01", "2021-12-31"), entry("platform", "fb", "Meta", "2022-01-01"),
               entry("platform", "ig", "Instagram", "2022-01-01", "2022-06-30"), entry("platform", "tt", "b", "2022-01-01"),
               entry("platform", "tt", "a", "2022-01-01"), entry("platform", "tt", "0", "no date"), entry("region", "fb", "none", None)]
    seed = [entry("platform", "fb", "never used", "2000-01-01"), entry("platform", "new", "New", "2023-01-01")]
    return stage_taxonomy_lookup(frame(spark, "taxonomy_lookup_raw", primary), frame(spark, "taxonomy_supplement", seed))


def test_values_are_looked_up_by_date(spark, lookup):
    expected = {("fb", "2021-12-31"): "Facebook", ("fb", "2022-01-01"): "Meta", ("fb", "2019-12-31"): None, ("ig", "2022-06-30"): "Instagram",
                ("ig", "2022-07-01"): None, ("tt", "2022-01-01"): "a", ("tt", "2021-01-01"): "0", ("new", "2022-12-31"): None,
                ("new", "2023-01-01"): "New", ("FB", "2022-01-01"): None}
    values = spark.createDataFrame([("platform", *k) for k in expected], "taxonomy_type string, raw_value string, on_date string")
    got = values_on_date(values.withColumn("on_date", F.to_date("on_date")), lookup).collect()
    assert {(r.raw_value, str(r.on_date)): r.dated_value for r in got} == expected and len(got) == len(expected)


def test_report_names_values_whose_dated_entry_differs(spark, lookup):
    ads = [{"platform": p, "activity_date": d} for p, d in [("fb", "2021-03-01"), ("fb", "2021-03-01"), ("fb", "2021-02-01"), ("fb", "2022-05-01"),
                                                            ("ig", "2023-01-01"), ("fb", "2021/03/01"), ("unknown", "2021-03-01"), (None, "2021-03-01")]]
    raw = {t: frame(spark, t, ads if t == "marketing_performance_raw" else []) for t in analysis.VOCABULARY_DATES}
    got = {tuple(r) for r in analysis.taxonomy_by_effective_date(SimpleNamespace(raw=raw, stg_taxonomy_lookup=lookup)).collect()}
    # The undated lookup takes the lowest canonical value, Facebook, on every date.
    assert got == {("marketing_performance_raw", "platform", "fb", "Facebook", "Meta", 1, dt.date(2022, 5, 1), dt.date(2022, 5, 1)),
                   ("marketing_performance_raw", "platform", "ig", "Instagram", None, 1, dt.date(2023, 1, 1), dt.date(2023, 1, 1))}
