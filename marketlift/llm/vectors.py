"""Nearest neighbours by largest inner product, with one-bit codes and exact reranking.

Vectors are rotated at random and each coordinate is kept as one sign bit. With two
scalars per vector the bits give an unbiased estimate of an inner product and a bound on
its error. In each block of candidates, a query reranks on the original vectors only
those whose upper bound reaches the best lower bounds. Every row is compared with every
query, block by block; no index decides which rows are seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
# Candidates are searched in blocks of about CANDIDATE_BLOCK rows, and in at least SPREAD blocks, to keep all tasks busy.
CANDIDATE_BLOCK, SPREAD = 8192, 32
# Standard deviations of the estimate's error within its bound: fewer than one in ten thousand lie beyond.
ERROR_WIDTH = 4.0


def rotation(size: int, seed: int = 42) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, the factor from code product to estimate, and the error's deviation for a unit query."""
    turned, size = vectors @ turn, vectors.shape[1]
    lengths = np.linalg.norm(vectors, axis=1)
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(size) / lengths
    spread = np.sqrt(np.maximum(0, 1 - alignment**2) / max(1, size - 1)) / alignment
    return np.packbits(turned > 0, axis=1), lengths / alignment / np.sqrt(size), lengths * spread


def select(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray], turn: np.ndarray,
           k: int) -> Iterator[np.ndarray]:
    """Per query, the candidates whose upper bound reaches the k-th best lower bound."""
    bits, factor, spread = codes
    signs = np.unpackbits(bits, axis=1, count=queries.shape[1]).astype(np.float32) * 2 - 1
    estimates = (queries @ turn).astype(np.float32) @ signs.T * factor
    errors = ERROR_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread
    for estimate, error in zip(estimates, errors):
        lower = estimate - error
        bar = np.partition(lower, len(lower) - k)[len(lower) - k] if k < len(lower) else -np.inf
        yield np.flatnonzero(estimate + error >= bar)


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))


def _blocks(rows: DataFrame, n: int) -> DataFrame:
    """Rows gathered by a hash of their id and vector into n blocks, one row each and at most one vector length.

    The number of partitions is given, as little data can mean much work.
    """
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("id", "vector"), F.lit(n)), "size": F.size("vector")})
    return dealt.repartition(2 * n, "block").groupBy("block", "size").agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values"))


def nearest(table: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            seed: int = 42) -> DataFrame:
    """For each row of table where is_query holds, its k nearest other rows.

    Columns: query_id, rank from 1, the neighbour's id, and score, the inner product of
    the original vectors in double precision. Ties go to the smaller id. Vectors that are
    null or all zero, or that hold null or non-finite numbers, take no part; vectors of
    different lengths are not compared. A query id that occurs in several rows is one
    query with the first of its vectors. A query with no other row has no result.
    """
    usable = _usable(table, id_col, vector_col).where("id is not null")
    asked = _usable(table.where(is_query), id_col, vector_col).where("id is not null")
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    n = max(SPREAD, -(-usable.count() // CANDIDATE_BLOCK))
    # Queries go to every block of candidates. The block's number in the key spreads the search over tasks.
    queries = _blocks(asked, max(1, -(-asked.count() // QUERY_BLOCK))).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("block"), "size",
        F.col("ids").alias("query_ids"), F.col("values").alias("asked"))
    pairs = _blocks(usable, n).join(queries, ["block", "size"]).select("size", "ids", "values", "query_ids", "asked")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, ids, values, query_ids, asked in batch.itertuples(index=False):
                candidates, wanted = np.reshape(values, (-1, size)), np.reshape(asked, (-1, size))
                ids, turn, found = np.asarray(ids), rotation(size, seed), []
                codes = encode(candidates, turn)
                for query_id, query, near in zip(query_ids, wanted, select(wanted, codes, turn, k + 1)):
                    near = near[ids[near] != query_id]
                    scores = np.einsum("ij,j->i", candidates[near], query)
                    best = np.lexsort((ids[near], -scores))[:k]
                    found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
                yield pd.DataFrame(dict(zip(("query_id", "near_id", "score"), map(np.concatenate, zip(*found)))))

    best = pairs.mapInPandas(search, "query_id long, near_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "near_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("near_id").alias(id_col), "score"))
