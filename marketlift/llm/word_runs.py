"""Stretches in which a few words repeat over and over, and texts with each cut to its first round.

A run is a stretch whose words equal those one period later, at least three periods long.
Periods of up to five words are found by comparing the words with themselves, shifted.
Longer ones are found by string synchronising sets, one for each doubling of the scale:
positions where the hash of the block there, or one block later, is the least around. Equal
surroundings make equal choices, so a position inside a run is chosen again one period
later with the same context, and such pairs propose periods. Blocks with a period of up to
a third of their length are never chosen. They lie in runs of smaller scales, which are
known by then. Every proposal is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Runs reported: at least so many periods and words long.
PERIODS, WORDS = 4, 6
# Documents are searched together up to about so many bytes; a longer text is searched alone.
BYTES_TOGETHER = 2_000_000
SHIFTED = range(1, 6)
# A block chosen at one scale comes again after more than a third of its length, so at most
# eight contexts lie within the longest period of the scale.
NEAR = 8
NOT_CHOSEN = np.uint64(2**64 - 1)
Run = tuple[int, int, int]


def _mixed(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash for each pair of hashes."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + second
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _pairs(blocks: np.ndarray, size: int) -> np.ndarray:
    """Hashes of blocks of twice the size. What reaches past the end holds the last separator, so it stays unique."""
    out = blocks.copy()
    out[:-size] = _mixed(blocks[:-size], blocks[size:])
    return out


def _equal_words(words: np.ndarray, at: int, other: int, step: int) -> int:
    """How many words are equal from two places on, forwards (step 1) or backwards (step -1)."""
    known, width = 0, 64
    while True:
        a, b = at + step * known, other + step * known
        width = min(width, len(words) - b if step > 0 else a + 1)
        if width <= 0:
            return known
        ends = [(k, k + width) if step > 0 else (k - width + 1, k + 1) for k in (a, b)]
        differ = np.flatnonzero(words[slice(*ends[0])] != words[slice(*ends[1])])
        if differ.size:
            return known + int(differ[0] if step > 0 else width - 1 - differ[-1])
        known, width = known + width, width * 4


def _short_periods(words: np.ndarray) -> Iterator[Run]:
    """Runs (start, end, period) of each period in SHIFTED."""
    for period in SHIFTED:
        same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= 3 * period
        yield from zip(starts[long].tolist(), ends[long].tolist(), [period] * int(long.sum()))


def _chosen(blocks: np.ndarray, size: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: places whose block, or the one `size` later, has the least hash of those from here to there."""
    hashes = np.where(periodic, NOT_CHOSEN, blocks)
    least, width = hashes.copy(), 1
    while width < size:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    least, here, later = np.minimum(least[:-size], hashes[size:]), hashes[:-size], hashes[size:]
    return np.flatnonzero((least != NOT_CHOSEN) & ((least == here) | (least == later)))


def find_runs(words: np.ndarray, document: np.ndarray) -> list[Run]:
    """All runs (start, end, smallest period) of at least three periods in word numbers.

    `document` numbers the document of each word. The last word of a document is a separator
    that occurs nowhere else, so no run crosses from one document into the next.
    """
    found: dict[tuple[int, int], int] = {}
    for start, end, period in _short_periods(words):
        found.setdefault((start, end), period)  # the smallest period comes first
    place, blocks, size = np.arange(len(words)), _mixed(words.astype(np.uint64), 1), 1
    while size < 4:
        blocks, size = _pairs(blocks, size), size * 2
    while len(place) > 3 * size:
        covered = np.zeros(len(words) + 1, dtype=np.int32)
        for (start, end), period in found.items():
            if 3 * period <= size <= end - start:
                covered[start] += 1
                covered[end - size + 1] -= 1
        chosen = _chosen(blocks, size, np.cumsum(covered)[place] > 0)
        blocks = _pairs(blocks, size)
        context = blocks[chosen]
        order = np.argsort(context, kind="stable")
        chosen, context = chosen[order], context[order]
        proposals = set()
        for further in range(1, NEAR + 1):
            distance = chosen[further:] - chosen[:-further]
            fits = (context[further:] == context[:-further]) & (2 * distance >= 3 * size - 1) & (2 * distance < 6 * size - 1)
            proposals.update(zip(distance[fits].tolist(), place[chosen[:-further][fits]].tolist()))
        last_period, last_end = 0, 0
        for period, at in sorted(proposals):
            if period == last_period and at + period < last_end:
                continue
            start = at - _equal_words(words, at - 1, at + period - 1, -1)
            end = at + period + _equal_words(words, at, at + period, 1)
            last_period, last_end = period, end
            if end - start >= 3 * period:
                found.setdefault((start, end), period)
        # A document in which no context comes twice holds no longer period.
        again = context[1:] == context[:-1]
        live = np.zeros(int(document[-1]) + 1, dtype=bool)
        here, before = document[place[chosen[1:][again]]], document[place[chosen[:-1][again]]]
        live[here[here == before]] = True
        keep = live[document[place]]
        place, blocks, size = place[keep], blocks[keep], size * 2
    return [(start, end, period) for (start, end), period in found.items()]


def search(texts: list[bytes]) -> list[tuple[list[Run], bytes]]:
    """For each text its runs of at least PERIODS periods and WORDS words as (start, length, period),
    by start, and its words without those that repeat an earlier round of a run, joined by one space."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    every = [word for words in split for word in [*words, None]]
    numbers = pa.array(every, pa.large_binary()).dictionary_encode().indices
    words = numbers.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    document = np.repeat(np.arange(len(texts)), sizes)
    words[offsets[1:] - 1] = -1 - np.arange(len(texts))
    runs: list[list[Run]] = [[] for _ in texts]
    for start, end, period in find_runs(words, document):
        if end - start >= max(WORDS, PERIODS * period):
            at = int(document[start])
            runs[at].append((start - int(offsets[at]), end - start, period))
    out = []
    for own, parts in zip(runs, split):
        if own:
            own.sort(key=lambda run: (run[0], run[2]))
            dropped = np.zeros(len(parts), dtype=bool)
            for start, length, period in own:
                dropped[start + period:start + length] = True
            parts = [parts[i] for i in np.flatnonzero(~dropped).tolist()]
        out.append((own, b" ".join(parts)))
    return out


def _result(rows: list[tuple[list[Run], bytes]]) -> pa.Array:
    flat = np.array([run for runs, _ in rows for run in runs], dtype=np.int64).reshape(-1, 3)
    fields = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
    ends = np.cumsum([0, *[len(runs) for runs, _ in rows]], dtype=np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends), fields), pa.array([text.decode() for _, text in rows], pa.string())],
        ["runs", "text"])


def word_runs(text: Column) -> Column:
    """The runs of a text, and the text with each run cut to its first round.

    struct<runs: array<struct<start, length, period>>, text: string>. Words are separated by
    ASCII white space and counted from 0; the runs are ordered by start, then period. A run is
    a longest stretch of at least PERIODS periods and WORDS words. Null counts as empty. The
    remaining words are joined by one space.
    """

    @arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            together, size = [], 0
            for value in batch:
                together.append((value.as_py() or "").encode())
                size += len(together[-1])
                if size >= BYTES_TOGETHER:
                    yield _result(search(together))
                    together, size = [], 0
            if together or not len(batch):
                yield _result(search(together) if together else [])

    return collapse(text)


def summarize(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is the first of equal length, with the smaller period; without a run its
    columns are null. Of the input only doc_id and text are read; rows are neither merged nor
    dropped, and a null text counts as empty.
    """
    found = docs.select("doc_id", word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest"), F.array_join(lines, "").alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.order")).alias("length"),
        "longest.period", F.expr("1000 * -longest.order div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
