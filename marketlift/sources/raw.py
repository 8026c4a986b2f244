"""Readers for the raw tables and the taxonomy seed, and the ingestion check."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlift.functions.parse import parse_date, parse_double
from marketlift.sources.schemas import RAW_TABLES, raw_schema


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    return f"{location.rstrip('/')}/{table}.{fmt}"


def read_raw_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema (no inference)."""
    reader = spark.read.schema(raw_schema(table))
    if fmt == "csv":
        return reader.option("header", True).csv(table_path(location, table, "csv"))
    return reader.format(fmt).load(table_path(location, table, fmt))


def read_raw_tables(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    tables: Iterable[str] = RAW_TABLES,
) -> dict[str, DataFrame]:
    """All raw tables, lazily, keyed by name."""
    return {t: read_raw_table(spark, location, t, fmt) for t in tables}


SEED_COLUMNS = [
    "taxonomy_type", "raw_value", "canonical_value", "effective_start_date",
    "source_system", "confidence_score",
]


def type_taxonomy_seed(seed_raw: DataFrame) -> DataFrame:
    """Type the supplement's date and confidence; text columns stay exactly as given."""
    return seed_raw.select(
        "taxonomy_type",
        "raw_value",
        "canonical_value",
        parse_date("effective_start_date").alias("effective_start_date"),
        "source_system",
        parse_double("confidence_score").alias("confidence_score"),
    )


def load_taxonomy_seed(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The supplementary taxonomy mapping table, typed, one row per input row."""
    return type_taxonomy_seed(read_raw_table(spark, location, "taxonomy_supplement", fmt))


def _type_name(dt: T.DataType) -> str:
    # A timestamp without time zone is accepted where a timestamp is expected.
    if isinstance(dt, T.TimestampNTZType):
        return T.TimestampType().simpleString()
    return dt.simpleString()


def validate_raw_tables(
    spark: SparkSession, location: str, fmt: str = "parquet", tables: Iterable[str] = RAW_TABLES
) -> DataFrame:
    """One verdict per expected raw table: row count, missing, wrong-type and extra columns.

    The file footers give the schema and Spark's count uses parquet metadata, so
    this touches no data pages.
    """
    rows = []
    for table in tables:
        expected = {f.name: _type_name(f.dataType) for f in raw_schema(table).fields}
        try:
            df = spark.read.format(fmt).load(table_path(location, table, fmt))
            actual = {f.name: _type_name(f.dataType) for f in df.schema.fields}
            row_count = df.count()
        except Exception as exc:  # absent or unreadable table
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            rows.append((table, None, None, None, None, "error"))
            continue
        missing = sorted(c for c in expected if c not in actual)
        wrong = sorted(c for c in expected if c in actual and actual[c] != expected[c])
        extra = sorted(c for c in actual if c not in expected)
        status = "ok" if not missing and not wrong else "error"
        rows.append((table, row_count, missing, wrong, extra, status))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("missing_columns", T.ArrayType(T.StringType())),
            T.StructField("wrong_type_columns", T.ArrayType(T.StringType())),
            T.StructField("extra_columns", T.ArrayType(T.StringType())),
            T.StructField("status", T.StringType()),
        ]
    )
    fixed = []
    for table, n, missing, wrong, extra, status in rows:
        if n is None:
            missing = sorted(raw_schema(table).fieldNames())
            wrong, extra = [], []
        fixed.append((table, n, missing, wrong, extra, status))
    return spark.createDataFrame(fixed, schema)


class RawTablesInvalid(RuntimeError):
    """Raised when an ingestion check finds a missing table or a wrong column."""


def require_valid_raw_tables(verdicts: DataFrame) -> None:
    """Stop the build when any raw table failed validation."""
    bad = [r["table_name"] for r in verdicts.where(F.col("status") == "error").select("table_name").collect()]
    if bad:
        raise RawTablesInvalid(f"raw tables failed validation: {', '.join(sorted(bad))}")
