"""Full builds: validation, resume after a stop, repeat runs and taxonomy changes."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from marketlift.plans import build
from marketlift.plans.models import MODEL_TABLES
from marketlift.sources.raw import RawTablesInvalid, read_raw_table, validate_raw_tables
from marketlift.sources.store import TableStore, checkpoint_root


def _folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_validation_reports_and_stops(spark, sf001, tmp_path):
    verdicts = {r["table_name"]: r for r in validate_raw_tables(spark, sf001).collect()}
    assert len(verdicts) == 11 and all(v["status"] == "ok" for v in verdicts.values())
    # A made-up broken copy: one table missing, one column with another type.
    broken = str(tmp_path / "broken")
    for t in ("products_raw", "retailers_raw"):
        df = read_raw_table(spark, sf001, t)
        if t == "retailers_raw":
            df = df.withColumn("channel", F.lit(1)).withColumn("extra", F.lit("x"))
        df.write.parquet(f"{broken}/{t}.parquet")
    v = {r["table_name"]: r for r in validate_raw_tables(spark, broken).collect()}
    assert v["retailers_raw"]["wrong_type_columns"] == ["channel"]
    assert v["retailers_raw"]["extra_columns"] == ["extra"]
    assert v["retailers_raw"]["status"] == "error"
    assert v["promo_calendar_raw"]["row_count"] is None and v["promo_calendar_raw"]["status"] == "error"
    assert v["products_raw"]["status"] == "ok"
    with pytest.raises(RawTablesInvalid):
        build.build_models(spark, build.RawSource(broken), _folder(spark, "never"))


def test_resume_after_stop_and_repeat(spark, sf001):
    source = build.RawSource(sf001)
    warehouse = _folder(spark, "resume")
    clean = build.build_all_models(spark, sf001, _folder(spark, "clean"))
    expected = {r["table_name"]: r["row_count"] for r in clean.collect()}
    assert len(expected) == 24
    _, first = build.build_models(spark, source, warehouse, tables=MODEL_TABLES[:9])
    assert first == list(MODEL_TABLES[:9])
    # A made-up half-written version of the next table, as a stopped job leaves it.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        read_raw_table(spark, sf001, "products_raw").write.parquet(
            f"{warehouse}/{MODEL_TABLES[9]}/v99999999999999999999-partial-x")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    published, written = build.build_models(spark, source, warehouse)
    assert written == list(MODEL_TABLES[9:])
    assert {k: v.count() for k, v in published.items()} == expected
    _, again = build.build_models(spark, source, warehouse)
    assert again == []


def test_taxonomy_change_rebuilds_dependents_only(spark, sf001):
    folder = _folder(spark, "taxo")
    reduced = f"{folder}/supplement.parquet"
    read_raw_table(spark, sf001, "taxonomy_supplement").where("taxonomy_type != 'region'").write.parquet(reduced)
    warehouse = f"{folder}/wh"
    build.build_models(spark, build.RawSource(sf001, {"taxonomy_supplement": reduced}), warehouse)
    published, written = build.build_models(spark, build.RawSource(sf001), warehouse)
    untouched = {"stg_pos_baseline", "stg_promo_calendar", "stg_ai_taxonomy_suggestions",
                 "int_date_spine", "dim_date"}
    assert untouched.isdisjoint(written)
    assert set(written) == set(MODEL_TABLES) - untouched
    fresh, _ = build.build_models(spark, build.RawSource(sf001), f"{folder}/fresh")
    from compare import diff_frames

    for t in ("stg_retailers", "fct_pos_weekly", "rpt_marketing_effectiveness"):
        assert diff_frames(published[t].toPandas(), fresh[t].toPandas()) is None


def test_store_hides_partial_versions(spark, sf001):
    store = TableStore(spark, _folder(spark, "store"))
    assert store.read("t") is None
    df = read_raw_table(spark, sf001, "retailers_raw")
    store.write("t", df, "sig1")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        # Files without the commit marker, as an interrupted write leaves them.
        spark.range(3).write.parquet(f"{store.root}/t/v99999999999999999999-sig1-partial")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert store.read("t", "sig1").count() == df.count()
