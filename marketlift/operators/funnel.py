"""Funnel event rules: platform event names mapped to canonical funnel stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed platform event rules, 24 in all:
# (platform, trimmed lower-cased event name, canonical stage, canonical event type,
#  requires human review). Only the TikTok complete_payment rule awaits review.
EVENT_RULES: list[tuple[str, str, str, str, int]] = [
    ("Meta", "impression", "awareness", "impression", 0),
    ("Meta", "impressions", "awareness", "impression", 0),
    ("Instagram", "impression", "awareness", "impression", 0),
    ("Instagram", "impressions", "awareness", "impression", 0),
    ("Google", "impression", "awareness", "impression", 0),
    ("Google", "impressions", "awareness", "impression", 0),
    ("YouTube", "impression", "awareness", "impression", 0),
    ("YouTube", "impressions", "awareness", "impression", 0),
    ("TikTok", "impression", "awareness", "impression", 0),
    ("TikTok", "impressions", "awareness", "impression", 0),
    ("YouTube", "views", "awareness", "video_view", 0),
    ("TikTok", "video_view", "awareness", "video_view", 0),
    ("Meta", "link_click", "consideration", "click", 0),
    ("Instagram", "link_click", "consideration", "click", 0),
    ("Google", "click", "consideration", "click", 0),
    ("TikTok", "click", "consideration", "click", 0),
    ("Meta", "landing_page_view", "consideration", "page_view", 0),
    ("Instagram", "landing_page_view", "consideration", "page_view", 0),
    ("YouTube", "engaged_view", "consideration", "engaged_view", 0),
    ("Meta", "purchase", "conversion", "purchase", 0),
    ("Instagram", "purchase", "conversion", "purchase", 0),
    ("Google", "conversion", "conversion", "purchase", 0),
    ("YouTube", "conversion", "conversion", "purchase", 0),
    ("TikTok", "complete_payment", "conversion", "purchase", 1),
]

RULE_SCHEMA = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("raw_event_name", T.StringType()),
        T.StructField("canonical_stage", T.StringType()),
        T.StructField("canonical_event_type", T.StringType()),
        T.StructField("requires_human_review", T.IntegerType()),
    ]
)


def event_rules(spark: SparkSession, rules: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rules if rules is not None else EVENT_RULES, RULE_SCHEMA)


def map_funnel_events(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add canonical_stage, canonical_event_type, dq_unmapped_event and
    requires_human_review by exact match on (platform, raw_event_name).

    The rule table is a fixed, small list, so it is broadcast.
    """
    r = F.broadcast(
        rules.select(
            F.col("platform").alias("__rp"),
            F.col("raw_event_name").alias("__rn"),
            "canonical_stage",
            "canonical_event_type",
            F.col("requires_human_review").alias("__review"),
        )
    )
    joined = events.join(
        r, (events["platform"] == r["__rp"]) & (events["raw_event_name"] == r["__rn"]), "left"
    )
    return joined.select(
        *events.columns,
        "canonical_stage",
        "canonical_event_type",
        F.when(F.col("__rp").isNull(), 1).otherwise(0).alias("dq_unmapped_event"),
        F.coalesce(F.col("__review"), F.lit(0)).cast("int").alias("requires_human_review"),
    )
