"""Prepares raw documents for training: filter, deduplicate, protect, mix and encode.

STAGES lists the steps in order. Each takes (spark, docs, folder of tables) and returns
a DataFrame; `run` stores every stage's result under spark.checkpoint.dir and reads it
back for the next, so a failure repeats one stage and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlift.llm import mixing, quality_rules, queries, simhash, surrogates
from marketlift.sources.store import Workspace


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, and their new lengths."""
    replaced = surrogates.replace_entities(docs, queries.surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in an order that keeps the sources at their weights throughout."""
    return mixing.mix(docs)


def with_position(stored: DataFrame) -> DataFrame:
    """The rows of a stored table with `position`, from 0: their place in the order they were written in.

    Readers take files in any order. Spark numbers the files of a sorted result in its order.
    """
    placed = stored.select(F.struct("*").alias("row"), F.col("_metadata.file_name").alias("file"),
                           F.col("_metadata.row_index").alias("in_file"))
    number = F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long")
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("file").agg(F.count("*").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    position = (F.col("start") + F.col("in_file")).alias("position")
    kept = [F.col("row")[c].alias(c) for c in stored.columns if c != "position"]
    return placed.join(F.broadcast(starts), "file").select(*kept, position)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their position in the mix and their token ids: packed unsigned 32-bit little-endian numbers.

    The new columns position, token_ids and n_tokens take the place of older ones with these names.
    """
    encoded = with_position(docs).withColumn("token_ids", queries.tokenizer(spark).encode(F.col("text")))
    return encoded.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("private data", replace_private_data),
    ("source mixing", mix_sources),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in sf_dir and return the stored result of the last."""
    work = Workspace(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.write(name.replace(" ", "_"), stage(spark, docs, sf_dir))
    return docs
