"""The corpus operators applied to whole tables in one folder, with production parameters.

Each function takes a session and the folder that holds the tables as <name>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlift.llm import (
    bpe, collocations, credentials, line_quality, mixing, quality_rules, simhash, surrogates, toxicity, url_rules, vectors)

VOCABULARY = "byte_bpe_50k.tiktoken"
SITE_RULES = (
    url_rules.site_rule("block", "net"),
    url_rules.site_rule("allow", "example.net", "/en/"),
    url_rules.site_rule("block", "example.com", "/de/"),
    url_rules.site_rule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def surrogate_key() -> str:
    """The secret behind surrogates, from SURROGATE_KEY; the same key gives the same surrogates in every run."""
    return os.environ.get("SURROGATE_KEY", "corpus")


def tokenizer(spark: SparkSession, folder: str | None = None) -> bpe.Tokenizer:
    """The byte-level vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return bpe.Tokenizer(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts per document and whether it passes the quality rules."""
    return quality_rules.judge(read(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document when sources are mixed by tempered weights."""
    return mixing.mixed_positions(read(spark, sf_dir, "documents").select("doc_id", "source")).select(
        "row.doc_id", "row.source", "position")


def _fold(parts: int, held_out: int) -> Column:
    """Whether an id belongs to the part of the labels that is kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score per document from a model trained on two thirds of the labels."""
    docs, held_out = read(spark, sf_dir, "documents"), _fold(3, 1)
    chain = line_quality.train(docs, read(spark, sf_dir, "labels"), ~held_out)
    return _scored(docs, held_out, line_quality.score(chain, F.col("text")))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score per document from a model trained on four fifths of the labels."""
    docs, held_out = read(spark, sf_dir, "documents"), _fold(5, 0)
    model = toxicity.train(docs, read(spark, sf_dir, "labels"), ~held_out)
    return _scored(docs, held_out, toxicity.score(model, F.col("text")))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count per document, with digests of the token ids and of the text decoded from them."""
    documents = read(spark, sf_dir, "documents")
    coded = documents.select("doc_id", tokenizer(spark).round_trip(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for each page by site rules, then by unwanted words in host names.

    Only site rules are reported by name.
    """
    judged = url_rules.judge_urls(read(spark, sf_dir, "pages"), SITE_RULES + url_rules.UNWANTED)
    return judged.withColumn("rule", F.when(F.col("rule").isin(*[r.name for r in SITE_RULES]), F.col("rule")))


def private_data_replaced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.replace_entities(read(spark, sf_dir, "documents"), surrogate_key())


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return vectors.nearest(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in each document."""
    return credentials.summarize(read(spark, sf_dir, "documents"))


def bound_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are bound together most."""
    return collocations.collocations(read(spark, sf_dir, "documents"))
