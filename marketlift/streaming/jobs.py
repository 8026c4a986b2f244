"""Structured Streaming jobs over landing folders of raw files.

Each job reads its raw table as a file stream (files in arrival order) and keeps
its progress in a checkpoint folder: Spark's checkpoint tracks which files were
read, and the job's own state is committed per micro-batch id, so a restarted
job skips a micro-batch it already committed and no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlift.functions.calendar import prior_monday
from marketlift.functions.parse import flag, ratio
from marketlift.operators.dedup import keep_first
from marketlift.operators.funnel import event_rules, map_funnel_events
from marketlift.plans import staging
from marketlift.plans.incremental import merged_weeks
from marketlift.plans.models import DQ_COUNTERS, WEEKLY_FUNNEL_COLUMNS, WEEKLY_SPEND_COLUMNS, Models
from marketlift.sources.schemas import raw_schema
from marketlift.streaming.state import BatchState


def _file_stream(spark: SparkSession, table: str, landing: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(raw_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream_df: DataFrame, checkpoint: str, process, output_mode: str = "append") -> None:
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint}/source")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _skip(state: BatchState, batch_id: int) -> bool:
    done = state.committed()
    return done is not None and batch_id <= done


# -- weekly spend -------------------------------------------------------------------------
_SPEND_SUMS = ["weekly_spend", "weekly_impressions", "weekly_clicks", "weekly_conversions",
               "weekly_revenue_attributed"]


def stream_weekly_spend(spark: SparkSession, models: Models, landing: str, checkpoint: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Weekly campaign spend kept current from a stream of performance loads.

    Per micro-batch: the first-loaded row of each id in the batch, minus ids
    counted earlier, is cleaned and added to an append-only log. From there, without
    cleaning it again, it is aggregated and merged into the stored weekly totals, and
    the changed weeks are published.
    """
    state = BatchState(spark, f"{checkpoint}/state")
    std = models.settings.standard_attribution_window

    def process(batch: DataFrame, batch_id: int) -> None:
        if _skip(state, batch_id):
            return
        prev = state.committed()
        first = keep_first(batch, ["performance_id"], [F.col("_ingest_seq")]).drop("__rows")
        done_batches = [b for b in state_batches(state) if prev is not None and b <= prev]
        if done_batches:
            seen = spark.read.parquet(*[state.table_path("new_ids", b) for b in done_batches]).select("performance_id")
            first = first.join(seen, "performance_id", "left_anti")
        new = staging.clean_performance(first.withColumn("dq_duplicate_record", F.lit(0)), models.canon).select(
            "performance_id", "campaign_id", prior_monday(F.col("activity_date")).alias("week_start_date"), "attribution_window",
            "dq_null_spend", "spend", "impressions", "clicks", "conversions", "revenue_attributed")
        old = state.read("totals", prev) if prev is not None else None
        keys = ["campaign_id", "week_start_date"]

        def counted(written: dict[str, DataFrame]) -> DataFrame:
            return written["new_ids"].where((F.col("attribution_window") == std) & (F.col("dq_null_spend") == 0))

        def totals(written: dict[str, DataFrame]) -> DataFrame:
            delta = counted(written).groupBy(*keys).agg(
                F.sum(F.col("spend").cast("decimal(28,6)")).alias("weekly_spend"),
                F.sum("impressions").alias("weekly_impressions"),
                F.sum("clicks").alias("weekly_clicks"),
                F.sum("conversions").alias("weekly_conversions"),
                F.sum(F.col("revenue_attributed").cast("decimal(28,6)")).alias("weekly_revenue_attributed"),
            )
            return _add_totals(old, delta, keys, _SPEND_SUMS)

        def updates(written: dict[str, DataFrame]) -> DataFrame:
            return _spend_ratios(written["totals"].join(counted(written).select(*keys).distinct(), keys, "left_semi"))

        state.commit(batch_id, {"new_ids": new, "totals": totals, "updates": updates})

    _run(_file_stream(spark, "marketing_performance_raw", landing, files_per_batch), checkpoint, process)
    totals = state.read("totals")
    if totals is None:
        return spark.createDataFrame([], models.campaign_weekly_spend().schema)
    return _spend_ratios(totals)


def state_batches(state: BatchState) -> list[int]:
    return [int(d[1:]) for d in state.fs.list_dirs(state.root)
            if d.startswith("b") and state.fs.exists(f"{state.root}/{d}/_COMMITTED")]


def _add_totals(old: DataFrame | None, delta: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Stored totals plus a batch's totals, key by key (NULL keys group together)."""
    rows = delta if old is None else old.unionByName(delta)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def _spend_ratios(totals: DataFrame) -> DataFrame:
    t = totals.select(
        "campaign_id", "week_start_date",
        F.col("weekly_spend").cast("double").alias("weekly_spend"),
        F.col("weekly_impressions").cast("long").alias("weekly_impressions"),
        F.col("weekly_clicks").cast("long").alias("weekly_clicks"),
        F.col("weekly_conversions").cast("long").alias("weekly_conversions"),
        F.col("weekly_revenue_attributed").cast("double").alias("weekly_revenue_attributed"),
    )
    return t.withColumns(
        {
            "weekly_cpm": ratio(F.col("weekly_spend"), F.col("weekly_impressions"), 2, 1000.0),
            "weekly_roas": ratio(F.col("weekly_revenue_attributed"), F.col("weekly_spend"), 2),
        }
    ).select(*WEEKLY_SPEND_COLUMNS)


# -- weekly funnel --------------------------------------------------------------------------
def stream_weekly_funnel(spark: SparkSession, models: Models, landing: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Weekly funnel totals kept current with Spark's streaming aggregation.

    Events are cleaned and mapped row by row (stream-static joins with the
    taxonomy and the rule table); Spark's state store
    keeps the running totals per campaign week, and each micro-batch's updated
    weeks replace their previous values in the stored result.
    """
    state = BatchState(spark, f"{checkpoint}/state")
    events = _file_stream(spark, "platform_funnel_events_raw", landing, files_per_batch)
    staged = staging.stage_funnel_events(events, models.canon)
    mapped = map_funnel_events(staged, event_rules(spark))
    rows = mapped.where(F.col("dq_null_event_count") == 0).withColumn(
        "week_start_date", prior_monday(F.col("event_date"))
    )
    stage, etype = F.col("canonical_stage"), F.col("canonical_event_type")

    def total(cond):
        return F.sum(F.when(cond, F.col("event_count")).otherwise(F.lit(0))).cast("long")

    running = rows.groupBy("campaign_id", "week_start_date").agg(
        total((stage == "awareness") & (etype == "impression")).alias("weekly_awareness_impressions"),
        total(stage == "consideration").alias("weekly_consideration_events"),
        total(stage == "conversion").alias("weekly_conversion_events"),
    )
    keys = ["campaign_id", "week_start_date"]

    def process(updates: DataFrame, batch_id: int) -> None:
        if _skip(state, batch_id):
            return
        prev = state.committed()
        old = state.read("totals", prev) if prev is not None else None
        if old is None:
            totals = updates
        else:
            kept = old.join(updates.select(*keys), [old[k].eqNullSafe(updates[k]) for k in keys], "left_anti")
            totals = kept.unionByName(updates)
        state.commit(batch_id, {"totals": totals.select(*WEEKLY_FUNNEL_COLUMNS),
                                "updates": updates.select(*WEEKLY_FUNNEL_COLUMNS)})

    _run(running, checkpoint, process, output_mode="update")
    totals = state.read("totals")
    if totals is None:
        return spark.createDataFrame([], models.campaign_weekly_funnel().schema)
    return totals


# -- point-of-sale quality counters ---------------------------------------------------------------
POS_COUNTERS = DQ_COUNTERS["stg_pos_weekly"]


def stream_pos_quality_counters(spark: SparkSession, models: Models, landing: str, checkpoint: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Point-of-sale flag counters kept current on deduplicated rows.

    The kept row of each (retailer, key, week) grain and its raw-row count are
    stored, and the counters of each sales week. A micro-batch decides the grains of
    its weeks anew and counts these weeks again, so a late row that replaces a
    grain's kept row moves the counts accordingly.
    """
    state = BatchState(spark, f"{checkpoint}/state", weekly=["grains", "counters"])
    products, retailers = models.raw["products_raw"], models.raw["retailers_raw"]

    def count(written: dict[str, DataFrame]) -> DataFrame:
        staged = staging.finish_pos(written["grains"], products, retailers, models.canon)
        return staged.groupBy("week_start_date").agg(*[F.count_if(F.col(f) == 1).alias(f) for f in POS_COUNTERS])

    def process(batch: DataFrame, batch_id: int) -> None:
        if not _skip(state, batch_id):
            state.commit(batch_id, merged_weeks(state, "grains", batch) | {"counters": count})

    _run(_file_stream(spark, "retail_pos_weekly_raw", landing, files_per_batch), checkpoint, process)
    weeks = state.read_weeks("counters")
    if weeks is None:
        weeks = spark.createDataFrame([], ", ".join(f"{f} long" for f in POS_COUNTERS))
    counters = weeks.agg(*[F.sum(f).alias(f) for f in POS_COUNTERS])
    long = counters.select(
        F.lit("stg_pos_weekly").alias("source_table"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("dq_flag"), F.col(f).alias("count_flagged"))
                            for f in POS_COUNTERS])).alias("c"),
    ).select("source_table", "c.dq_flag", F.col("c.count_flagged").cast("long").alias("count_flagged"))
    return long.where(F.col("count_flagged") > 0)
