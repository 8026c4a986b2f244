"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Only distinct fingerprints are compared, so a text copied a million times costs as much
as one. A fingerprint is cut into three segments. Of two fingerprints that differ in at
most two bits, some segment is equal in both, and the next segment shares a Golay key.
The pair of both is a join key: it finds all links, and the distance is then checked.

Many different fingerprints can crowd one key, for example the variants of a template.
Joining those would give all their pairs. They are linked through the fingerprints one
bit away instead: two fingerprints within two bits have such a neighbour in common, and
all fingerprints around one neighbour are within two bits of each other, so a star of
links replaces the pairs. That path is exact too and grows in proportion to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from marketlift.llm.golay import codeword_indices
from marketlift.llm.components import connected_components
from marketlift.sources.store import Workspace

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
# Shingles whose bits are counted at once; bounds the memory for a very long text.
COUNTED_AT_ONCE = 1 << 16
# Keys with more distinct fingerprints than this are linked by stars, not by pairs.
CROWDED = 32


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text: bit by bit, what over half its shingle hashes have.

    A-Z are lower-cased; words are separated by ASCII white space. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = zip(*[words[k:] for k in range(shingle_words)])
    else:
        shingles = iter([words])
    total, counts = 0, np.zeros(64, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    n = max(1, len(words) - shingle_words + 1)
    while total < n:
        size = min(COUNTED_AT_ONCE, n - total)
        hashes = np.fromiter((digest(join(next(shingles)), SEED) for _ in range(size)), dtype="<u8", count=size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
        total += size
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed long."""

    @pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.array([text_fingerprint(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(prints.view(np.int64))

    return of(text)


@pandas_udf(ArrayType(LongType()))
def _golay_keys(prints: pd.Series) -> pd.Series:
    """Join keys: segment number, its exact bits and a codeword index of the next segment."""
    values = prints.to_numpy(dtype=np.int64).view(np.uint64)
    parts = [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    columns = []
    for k, part in enumerate(parts):
        indices = codeword_indices(parts[(k + 1) % len(parts)])
        columns.append(np.where(indices < 0, -1, (k << 35 | part << 12)[:, None] | indices))
    keys = np.concatenate(columns, axis=1)
    return pd.Series([row[row >= 0] for row in keys])


def links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) among the distinct fingerprints in column fp.

    Every two fingerprints within MAX_BITS bits are connected: directly, or where they
    share a crowded key, perhaps through others that are within MAX_BITS themselves.
    """
    keyed = prints.select("fp", F.explode(_golay_keys("fp")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("n") <= crowded)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
             .select("a", "b"))
    one_bit = [0] + [1 << b for b in range(63)] + [-(1 << 63)]
    around = (shared.where(F.col("n") > crowded).select("fp").distinct()
              .select("fp", F.explode(F.array(*[F.lit(f).cast("long") for f in one_bit])).alias("flip"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near")))
    centres = around.groupBy("near").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = around.join(centres, "near").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(stars).distinct()


def _groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """The stored fingerprint of each row (id, fp), and per distinct fingerprint its first id and group."""
    work = Workspace(docs.sparkSession, "simhash")
    prints = work.write("prints", docs.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = work.write("distinct", prints.groupBy("fp").agg(F.min("id").alias("first_id")))
    groups = connected_components(links(distinct)).withColumnRenamed("node", "fp")
    return prints, distinct.join(groups, "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of docs: id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest id among the rows reachable over fingerprints that
    differ in at most MAX_BITS bits, the row itself included. Null and empty texts have
    fingerprint zero and link like any other. Repeated rows stay; a null id takes its
    component_id from the others of its group, or null. Other columns are not returned.
    """
    prints, grouped = _groups(docs, id_col, text_col, shingle_words)
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(smallest, "group").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of docs from each group of near-duplicates, the one with the smallest id.

    Rows keep their columns. Of rows repeated with the same id and text one stays. A
    group whose ids are all null keeps one row of its smallest fingerprint.
    """
    _, grouped = _groups(docs, id_col, text_col, shingle_words)
    chosen = grouped.groupBy("group").agg(F.min(F.struct(
        F.col("first_id").isNull().alias("no_id"), "first_id", "fp")).alias("one")).select("one.first_id", "one.fp")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       fingerprint(F.col(text_col), shingle_words).alias("print"))
    kept = rows.join(chosen, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("print") == F.col("fp")))
    return kept.dropDuplicates(["id", "print"]).select("row.*")
