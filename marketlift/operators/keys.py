"""Key conformance: orphan flags and product-key resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESOLUTION_COLUMNS = ["raw_key", "resolved_product_id", "resolution_method", "is_resolvable"]


def flag_orphans(df: DataFrame, key: Column, valid_keys: DataFrame, flag_col: str) -> DataFrame:
    """1 when the key is not NULL and equals none of ``valid_keys`` (one column);
    NULL parent keys are ignored; 0 otherwise."""
    parents = valid_keys.toDF("__parent").where(F.col("__parent").isNotNull()).distinct()
    tmp = "__orphan_key"
    joined = df.withColumn(tmp, key).join(parents, F.col(tmp) == F.col("__parent"), "left")
    value = F.when(F.col(tmp).isNotNull() & F.col("__parent").isNull(), 1).otherwise(0)
    return joined.withColumn(flag_col, value).drop(tmp, "__parent")


def product_key_set(products_raw: DataFrame, include_raw_sku: bool) -> DataFrame:
    """Keys that identify a product: ids and upper-cased SKUs (and raw SKUs if asked)."""
    parts = [
        products_raw.select(F.col("product_id").alias("k")),
        products_raw.select(F.upper("sku").alias("k")),
    ]
    if include_raw_sku:
        parts.append(products_raw.select(F.col("sku").alias("k")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("k").isNotNull()).distinct()


def resolve_product_keys(keys: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve each distinct raw key (column ``raw_key``) to product ids.

    An exact product id wins; otherwise the upper-cased key is matched against the
    staged (upper-cased) SKUs, one row per product sharing the SKU; otherwise the
    key is unresolvable. NULL is always unresolvable. One pass over the keys: the
    SKU join only applies where the id join missed.
    """
    ids = products.select(F.col("product_id").alias("__id")).where(F.col("__id").isNotNull()).distinct()
    skus = products.select(F.col("sku").alias("__sku"), F.col("product_id").alias("__pid")).where(
        F.col("__sku").isNotNull()
    ).distinct()
    step1 = keys.join(ids, keys["raw_key"] == ids["__id"], "left")
    step2 = step1.join(
        skus, (F.upper(step1["raw_key"]) == skus["__sku"]) & step1["__id"].isNull(), "left"
    )
    method = (
        F.when(F.col("__id").isNotNull(), F.lit("product_id_match"))
        .when(F.col("__pid").isNotNull(), F.lit("sku_match"))
        .otherwise(F.lit("unresolvable"))
    )
    return step2.select(
        "raw_key",
        F.coalesce(F.col("__id"), F.col("__pid")).alias("resolved_product_id"),
        method.alias("resolution_method"),
        F.when(method == "unresolvable", 0).otherwise(1).alias("is_resolvable"),
    )


def attach_resolution(df: DataFrame, resolution: DataFrame, key: str) -> DataFrame:
    """Add product_id, product_key_resolution_method and product_key_is_resolvable
    from the resolution row whose raw_key equals ``key`` exactly (NULL matches nothing).
    A key resolving to several products repeats the row once per product."""
    r = resolution.where(F.col("raw_key").isNotNull()).select(
        F.col("raw_key").alias("__rk"),
        F.col("resolved_product_id").alias("product_id"),
        F.col("resolution_method").alias("product_key_resolution_method"),
        F.col("is_resolvable").alias("product_key_is_resolvable"),
    )
    return df.join(r, df[key] == r["__rk"], "left").drop("__rk")
