"""Writing small made-up raw tables for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlift.sources.schemas import RAW_TABLES, raw_schema


def write_raw_tables(spark: SparkSession, folder: str, rows: dict[str, list[dict]]) -> str:
    """Write every raw table under `folder`; tables not given are empty."""
    for table in RAW_TABLES:
        schema = raw_schema(table)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(table, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
