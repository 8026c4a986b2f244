"""Byte-level byte-pair encoding as a finite-state transducer, and streaming decoding.

The encoding of a string ends in the same token whatever came before the strings that
share that ending, and a token sequence is the encoding of its bytes exactly if every two
neighbours are the encoding of their own bytes. So the transducer reads a byte, finds the
one token that can end here, and remembers only the bytes that a later token might still
take up. As soon as every continuation agrees on the earlier tokens it emits them. States
and transitions are built when first needed and reused for all later texts of a task.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Each match is encoded by itself: contractions, then letters, digits, others and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Room in the tables of a task. They take what comes a second time; the rest is worked out each time.
MAX_STATES = 100_000
MAX_NEIGHBOURS = 250_000
MAX_PIECES = 150_000
# Texts are cut into pieces in stretches of about so many characters.
STRETCH = 1 << 16
# Results are handed on after so many texts, not held for a whole batch.
ROWS_AT_ONCE = 128
WORD_END = regex.compile(r"\S(?=\s)")
BYTES = [bytes([b]) for b in range(256)]
NEVER = 1 << 32
State = tuple[bytes, bytes, tuple[bytes, ...], tuple[int, ...]]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Seen:
    """Whether something came before, by a few bits of its hash; new things may count as seen, seen ones never as new."""

    def __init__(self, bits: int = 20):
        self.marks, self.mask = bytearray(1 << bits), (1 << bits) - 1

    def again(self, item: bytes | str) -> int:
        at = hash(item) & self.mask
        before, self.marks[at] = self.marks[at], 1
        return before


class Transducer:
    """Maps the bytes of one piece to the packed ids (unsigned 32 bits, little-endian) of its tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self.numbers: dict[bytes, int] = {}
        self.seen = Seen()
        # By state: the settled token before, the pending bytes, the token that ends the
        # encoding after each of them, and the places where a later token can begin.
        self.states: list[State] = []
        # By state and byte: the next state times 256, and the ids that the byte settles.
        self.steps: dict[int, tuple[int, bytes]] = {}
        self._number((b"", b"", (), (0,)))

    def _number(self, state: State) -> int:
        """The number of a state; -1 if it came for the first time or the table is full."""
        key = b"%d %b%b" % (len(state[0]), state[0], state[1])
        number = self.numbers.get(key, -1)
        if number < 0 and len(self.states) < MAX_STATES and (self.seen.again(key) or not self.states):
            number = self.numbers[key] = len(self.states)
            self.states.append(state)
        return number

    def _pack(self, ends: tuple[bytes, ...], to: int) -> bytes:
        """The ids of the tokens that cover the first `to` pending bytes."""
        ids = b""
        while to:
            token = ends[to - 1]
            ids = self.packed[token] + ids
            to -= len(token)
        return ids

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of a short string by repeated merging, lowest rank first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [self.ranks.get(data[i:i + 2], NEVER) for i in range(len(data) - 1)]
        while ranks and (low := min(ranks)) < NEVER:
            i = ranks.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], NEVER)
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], NEVER)
        return parts

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        known = self.neighbours.get((before, token))
        if known is None:
            both = before + token
            known = not before or both not in self.ranks and self.merge(both) == [before, token]
            if len(self.neighbours) < MAX_NEIGHBOURS:
                self.neighbours[before, token] = known
        return known

    def _advance(self, state: State, byte: int) -> tuple[State, bytes]:
        """The state after one more byte, and the ids that the byte settles."""
        before, pending, ends, starts = state
        pending += BYTES[byte]
        size, last, live = len(pending), None, []
        for i in starts:
            token = pending[i:]
            if last is None and token in self.ranks and self._may_follow(ends[i - 1] if i else before, token):
                last = token
            if token in self.beginnings:
                live.append(i)
        ends += (last,)
        # Go back from every possible start until all encodings meet: what lies before is settled.
        settled = size
        if live:
            places = {*live, size}
            while len(places) > 1:
                settled = max(places)
                places.remove(settled)
                places.add(settled - len(ends[settled - 1]))
            settled = places.pop()
        live.append(size)
        following = (ends[settled - 1] if settled else before, pending[settled:], ends[settled:],
                     tuple([i - settled for i in live]))
        return following, self._pack(ends, settled)

    def encode(self, piece: bytes) -> bytes:
        number, state, out, steps = 0, self.states[0], b"", self.steps
        for byte in piece:
            if number >= 0:
                step = steps.get(number | byte)
                if step:
                    number = step[0]
                    if step[1]:
                        out += step[1]
                    continue
                state = self.states[number >> 8]
            state, settled = self._advance(state, byte)
            following = self._number(state) << 8
            if number >= 0 and following >= 0:
                steps[number | byte] = following, settled
            number = following
            out += settled
        if number >= 0:
            state = self.states[number >> 8]
        return out + self._pack(state[2], len(state[1]))


class StreamDecoder:
    """Turns token ids into text as they arrive; a character cut between tokens waits for its rest."""

    def __init__(self, vocabulary: list[bytes]):
        self.vocabulary = vocabulary
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: Iterable[int]) -> str:
        return self.utf8.decode(b"".join(map(self.vocabulary.__getitem__, ids)))

    def finish(self) -> str:
        return self.utf8.decode(b"", True)


class Pieces(dict[str, bytes]):
    """The packed ids of pieces of text, encoded when first asked for and kept from the second time on."""

    def __init__(self, transducer: Transducer):
        self.transducer, self.seen = transducer, Seen()

    def __missing__(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode("utf-8"))
        if len(self) < MAX_PIECES and self.seen.again(piece):
            self[piece] = ids
        return ids


class Codec:
    """Encoding and decoding of whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        self.pieces = Pieces(Transducer(ranks))
        self.vocabulary = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.vocabulary[rank] = token

    def _stretches(self, text: str) -> Iterator[str]:
        """A text in stretches that begin with the white space after a word, where a piece always begins."""
        start = 0
        while len(text) - start > STRETCH:
            gap = WORD_END.search(text, start + STRETCH)
            if not gap:
                break
            yield text[start:gap.end()]
            start = gap.end()
        yield text[start:] if start else text

    def encode(self, text: str | None) -> bytes:
        ids = self.pieces.__getitem__
        return b"".join([b"".join(map(ids, self.pattern.findall(part))) for part in self._stretches(text or "")])

    def decode(self, ids: bytes | None, at_once: int = 1 << 16) -> str:
        numbers, stream = np.frombuffer(ids or b"", dtype="<u4"), StreamDecoder(self.vocabulary)
        parts = [stream.push(numbers[i:i + at_once].tolist()) for i in range(0, len(numbers), at_once)]
        return "".join([*parts, stream.finish()])


@cache
def _codec(content: bytes, pattern: str) -> Codec:
    return Codec(parse_ranks(content), pattern)


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in slices of ROWS_AT_ONCE values; an empty batch stays one slice."""
    for batch in batches:
        for at in range(0, max(len(batch), 1), ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


class Tokenizer:
    """Column functions for one vocabulary file of base64 tokens and ranks.

    The file is read once on the driver and sent to the executors; its size does not
    depend on the data.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self.content: Broadcast[bytes] = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def encode(self, text: Column) -> Column:
        """Token ids of a text as packed unsigned 32-bit little-endian numbers; null counts as empty."""
        content, pattern = self.content, self.pattern

        @arrow_udf("binary")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(content.value, pattern)
            for part in _parts(texts):
                yield pa.array([codec.encode(text.as_py()) for text in part], pa.binary())

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids; null counts as empty, bytes that are no UTF-8 become U+FFFD."""
        content, pattern = self.content, self.pattern

        @arrow_udf("string")
        def decode(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(content.value, pattern)
            for part in _parts(packed):
                yield pa.array([codec.decode(ids.as_py()) for ids in part], pa.string())

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """The token ids of a text, and the text decoded from them alone, as struct<ids, text>.

        One worker does both with one vocabulary, where `encode` and `decode` in a row need
        two workers a core.
        """
        content, pattern = self.content, self.pattern

        @arrow_udf("ids binary, text string")
        def there_and_back(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(content.value, pattern)
            for part in _parts(texts):
                ids = [codec.encode(text.as_py()) for text in part]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], ["ids", "text"])

        return there_and_back(text)
