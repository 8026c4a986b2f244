"""Word pairs and triples that occur together more often than their parts suggest.

Every word points at the text that follows it. Map tasks cut these suffixes to three
words, add up equal ones and send them to a bucket chosen by their first two words. In a
bucket a multikey quicksort orders the suffixes: each group is parted by a pivot word into
less, equal and greater, and the equal part goes on with the next word. The size of an
equal part is the number of times its phrase occurs. Groups that hold fewer occurrences
than asked for are abandoned. All groups of a bucket are parted in one pass over the
array, so the number of passes grows with the logarithm of its size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlift.sources.store import Workspace

DEPTH = 3
# Bytes of text whose suffixes are added up together, and that share a bucket on average.
BYTES_TOGETHER = 8_000_000
# Words end at blanks and tabs; a piece ends at punctuation or a line break. The byte 255 is in no UTF-8 text.
BREAK = b"\xff"
CLEAN = bytes(BREAK[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))
# What follows the last word of a phrase. In `suffixes`, words are numbered from 1.
END = 0
PACKED = "lang string, bucket int, packed binary"
COUNTED = "lang string, phrase string, words int, n long"


def _pack(words: list[bytes], suffixes: np.ndarray) -> bytes:
    """Words and a table of numbers as compressed bytes, with the sizes first."""
    names = b" ".join(words)
    raw = names + suffixes.astype("<i4").tobytes(order="F")
    return b"".join(n.to_bytes(8, "little") for n in (len(names), len(raw))) + pa.compress(raw, "zstd", asbytes=True)


def _unpack(packed: bytes) -> tuple[list[bytes], np.ndarray]:
    names, size = (int.from_bytes(packed[k:k + 8], "little") for k in (0, 8))
    raw = pa.decompress(packed[16:], size, "zstd", asbytes=True)
    return raw[:names].split(b" "), np.frombuffer(raw, "<i4", offset=names).reshape((-1, DEPTH + 1), order="F")


def suffix_counts(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The words of some texts, and their suffixes as rows of DEPTH word numbers and a count.

    One row without words counts all words, and rows of one word count that word. Other
    suffixes have two words where a piece of text ends, else three.
    """
    text = BREAK.join([*texts, b""]).lower().translate(CLEAN).replace(BREAK, b" \xff ")
    coded = pa.array([BREAK, *text.split()], pa.large_binary()).dictionary_encode()
    numbers, known = coded.indices.to_numpy(), len(coded.dictionary)
    padded = np.concatenate([numbers[1:], np.zeros(DEPTH, numbers.dtype)]).astype(np.int64)
    first, second, third = (padded[k:len(padded) - DEPTH + k] for k in range(DEPTH))
    starts = (first != END) & (second != END)
    bits = known.bit_length()
    pair = first[starts] << bits | second[starts]
    if 3 * bits > 63:  # number the pairs, so that a third word fits beside them
        pairs, pair = np.unique(pair, return_inverse=True)
    key, counts = np.unique(pair << bits | third[starts], return_counts=True)
    pair = key >> bits if 3 * bits <= 63 else pairs[key >> bits]
    single = np.bincount(first, minlength=known)
    single[END] = 0
    used = np.flatnonzero(single)
    rows = np.zeros((len(key) + len(used) + 1, DEPTH + 1), dtype=np.int64, order="F")
    rows[0, DEPTH] = single.sum()
    rows[1:len(used) + 1, 0], rows[1:len(used) + 1, DEPTH] = used, single[used]
    low = (1 << bits) - 1
    for column, values in enumerate((pair >> bits, pair & low, key & low, counts)):
        rows[len(used) + 1:, column] = values
    return coded.dictionary.to_pylist(), rows


def _buckets(lang: str, texts: list[bytes], buckets: int) -> Iterator[tuple[str, int, bytes]]:
    """The suffixes of some texts by bucket; which one depends on language and first two words alone."""
    words, rows = suffix_counts(texts)
    hashes = np.array([zlib.crc32(word) for word in words], dtype=np.uint64)
    mixed = (hashes[rows[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[rows[:, 1]]) * np.uint64(0xBF58476D1CE4E5B9)
    bucket = ((mixed >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends, local = np.cumsum(np.bincount(bucket, minlength=buckets)), np.zeros(len(words), dtype=np.int64)
    for number, (start, end) in enumerate(zip([0, *ends], ends)):
        if start < end:
            part = rows[order[start:end]]
            used = np.unique(np.append(part[:, :DEPTH], END))
            local[used] = np.arange(len(used))
            part[:, :DEPTH] = local[part[:, :DEPTH]]
            yield lang, number, _pack([words[i] for i in used.tolist()], part)


def frequent_phrases(suffixes: np.ndarray, least: int) -> np.ndarray:
    """Phrases of up to DEPTH words that occur at least so often: rows of DEPTH word numbers and the count."""
    keys, weights = suffixes[:, :DEPTH], suffixes[:, DEPTH].astype(np.int64)
    order = np.arange(len(suffixes))
    starts, depths, found = np.zeros(min(1, len(order)), dtype=np.int64), np.zeros(1, dtype=np.int64), []
    while len(order):
        sizes = np.diff(np.append(starts, len(order)))
        group = np.repeat(np.arange(len(starts)), sizes)
        key = keys[order, depths[group]]
        pivots = key[starts + sizes // 2]
        side = np.sign(key - pivots[group]) + 1  # 0 less, 1 equal, 2 greater
        # Each element moves behind those of its group that have a lower side, and keeps its order among equals.
        part = group * 3 + side
        counts = np.bincount(part, minlength=3 * len(starts))
        order = order[np.argsort(part, kind="stable")]
        new_starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        filled = np.flatnonzero(counts)
        totals = np.add.reduceat(weights[order], new_starts[filled])
        live = totals >= least
        equal = filled % 3 == 1
        depth = depths[filled // 3]
        ended = equal & (pivots[filled // 3] == END)
        # A word is counted by its own row, where nothing follows; longer phrases by all suffixes that begin with them.
        counted = live & equal & np.where(ended, depth < 2, depth > 0)
        phrases = keys[order[new_starts[filled[counted]]]].astype(np.int64)
        phrases[np.arange(DEPTH) > depth[counted][:, None]] = END
        found.append(np.column_stack([phrases, totals[counted]]))
        depth = depth + equal
        live &= ~ended & (depth < DEPTH)
        order = order[np.repeat(live, counts[filled])]
        kept = counts[filled][live]
        starts, depths = np.concatenate([[0], np.cumsum(kept)[:-1]]).astype(np.int64), depth[live]
    return np.concatenate([np.zeros((0, DEPTH + 1), dtype=np.int64), *found])


def _count_bucket(packed: list[bytes], least: int) -> tuple[list[bytes], list[int], list[int]]:
    """Phrases of one bucket, their numbers of words and their counts."""
    numbers: dict[bytes, int] = {BREAK: END}
    tables = []
    for part in packed:
        words, table = _unpack(part)
        own = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int32)
        tables.append(np.column_stack([own[table[:, :DEPTH]], table[:, DEPTH]]))
    found, words = frequent_phrases(np.concatenate(tables), least), list(numbers)
    phrases = [b" ".join([words[i] for i in row if i != END]) for row in found[:, :DEPTH].tolist()]
    return phrases, (found[:, :DEPTH] != END).sum(axis=1).tolist(), found[:, DEPTH].tolist()


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """(lang, phrase, words, n): phrases of one to three words with n >= least occurrences in a language.

    Letters A-Z are lower-cased. The row with the empty phrase counts all words of a language.
    Occurrences inside others count. A null text is empty, a null language is `und`; repeated
    documents count each time. Only the columns lang and text are read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BYTES_TOGETHER

    def batch(rows: list[tuple], fields: tuple[str, ...], types: list[pa.DataType]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate(types)], list(fields))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for lang in list(waiting):
                rows = list(_buckets(lang, waiting.pop(lang), buckets))
                yield batch(rows, ("lang", "bucket", "packed"), [pa.string(), pa.int32(), pa.binary()])

        for rows in batches:
            for lang, text in zip(*(rows.column(k) for k in range(2))):
                data = text.as_py().encode()
                waiting.setdefault(lang.as_py(), []).append(data)
                held += len(data)
                if held >= BYTES_TOGETHER:
                    yield from flush()
                    held = 0
        yield from flush()

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        phrases, words, counts = _count_bucket(table.column("packed").to_pylist(), least)
        arrays = [pa.array([key[0].as_py()] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                  pa.array(words, pa.int32()), pa.array(counts, pa.int64())]
        return pa.Table.from_arrays(arrays, ["lang", "phrase", "words", "n"])

    return texts.mapInArrow(route, PACKED).groupBy("lang", "bucket").applyInArrow(count, COUNTED)


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a² / (left · right)) in exact integers; the products may pass 64 bits."""
    a, left, right = (c.cast("decimal(16,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The `top` phrases of two or three words per language whose weakest cut binds them most.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of the parts at the cut), n
    (all words of the language) and score. A phrase is left out if it mostly occurs inside one
    longer phrase: at least half of the time. See `phrase_counts` for nulls and repeated rows.
    """
    counts = Workspace(docs.sparkSession, "phrases").write("counts", phrase_counts(docs, least))
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    first = lambda k: F.substring_index("phrase", " ", k)
    rest = lambda k: F.substring(F.col("phrase"), F.length(first(k)) + 2, F.length("phrase"))
    inside = (phrases.where("words = 3").select("lang", "a", F.explode(F.array(first(2), rest(1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    cut = lambda k: F.struct(F.lit(k).alias("k"), first(k).alias("first"), rest(k).alias("rest"))
    cuts = alone.select("lang", "phrase", "a", F.explode(F.slice(F.array(cut(1), cut(2)), F.lit(1), F.col("words") - 1)).alias("cut")
                        ).select("lang", "phrase", "a", "cut.*")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumn(
        "score", association(F.col("a"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counts.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
