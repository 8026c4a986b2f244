"""Incremental and streaming jobs equal the batch jobs, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from compare import diff_frames
from marketlift.plans.jobs import open_models
from marketlift.sources.raw import read_raw_table
from marketlift.sources.store import checkpoint_root
from marketlift.streaming import jobs as stream_jobs


def _folder(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def m(spark, odd):
    return open_models(spark, odd, purpose="tests")


def _cut(spark, location, table, order, files, folder):
    """Cut a raw table into ordered parquet parts (not yet visible to a stream)."""
    raw = read_raw_table(spark, location, table)
    tmp = f"{folder}/written"
    raw.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(tmp)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(tmp).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(tmp))
                    if s.getPath().getName().endswith(".parquet")), key=lambda p: p.getName())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{folder}/landing"))
    return fs, parts


def _arrive(spark, fs, parts, folder, first, last):
    """Move parts first..last-1 into the landing folder with ascending modification times."""
    jvm = spark.sparkContext._jvm
    for i in range(first, last):
        target = jvm.org.apache.hadoop.fs.Path(f"{folder}/landing/chunk-{i:05d}.parquet")
        fs.rename(parts[i], target)
        fs.setTimes(target, 1_600_000_000_000 + i * 1000, -1)
    return f"{folder}/landing"


def _land(spark, location, table, order, files, folder):
    fs, parts = _cut(spark, location, table, order, files, folder)
    return _arrive(spark, fs, parts, folder, 0, len(parts))


def test_stream_weekly_spend_survives_restart(spark, m, odd):
    folder = _folder(spark, "stream_spend")
    fs, parts = _cut(spark, odd, "marketing_performance_raw", ["_loaded_at", "_ingest_seq"], 6, folder)
    half = len(parts) // 2
    landing = _arrive(spark, fs, parts, folder, 0, half)
    stream_jobs.stream_weekly_spend(spark, m, landing, f"{folder}/cp", files_per_batch=1)
    # The rest of the files arrive after a stop; the job resumes from its checkpoint.
    _arrive(spark, fs, parts, folder, half, len(parts))
    out = stream_jobs.stream_weekly_spend(spark, m, landing, f"{folder}/cp", files_per_batch=2)
    assert diff_frames(out.toPandas(), m.campaign_weekly_spend().toPandas()) is None


def test_stream_weekly_funnel(spark, m, odd):
    folder = _folder(spark, "stream_funnel")
    landing = _land(spark, odd, "platform_funnel_events_raw", ["event_id"], 4, folder)
    out = stream_jobs.stream_weekly_funnel(spark, m, landing, f"{folder}/cp", files_per_batch=1)
    assert diff_frames(out.toPandas(), m.campaign_weekly_funnel().toPandas()) is None


def test_stream_pos_counters(spark, m, odd):
    folder = _folder(spark, "stream_pos")
    landing = _land(spark, odd, "retail_pos_weekly_raw", ["_loaded_at", "pos_id"], 5, folder)
    out = stream_jobs.stream_pos_quality_counters(spark, m, landing, f"{folder}/cp", files_per_batch=1)
    ref = m.mart_data_quality_summary.where("source_table = 'stg_pos_weekly'")
    assert diff_frames(out.toPandas(), ref.toPandas()) is None
