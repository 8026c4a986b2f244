"""The binary Golay code of length 23, as a hash that forgives bit errors.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords. Take as
the keys of a word all codewords within four bits of it: one codeword if the nearest is
at most two bits away, otherwise six. Two words that differ in at most two bits share a
key: the codeword nearest to a word halfway between them is within four bits of both.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    """The syndrome of a word: its remainder modulo the generator polynomial."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits of a word; error patterns by syndrome, padded with -1."""
    low = np.array([_remainder(w) for w in range(1 << 12)], dtype=np.int64)
    high = np.array([_remainder(w << 12) for w in range(1 << 11)], dtype=np.int64)
    patterns: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    single = [_remainder(1 << b) for b in range(LENGTH)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= single[b]
            patterns[syndrome].append(sum(1 << b for b in bits))
    errors = np.full((1 << CHECK_BITS, max(map(len, patterns))), -1, dtype=np.int64)
    for syndrome, found in enumerate(patterns):
        errors[syndrome, : len(found)] = found
    return np.stack([low, np.resize(high, low.shape)]), errors


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the 12-bit indices of the codewords within four bits; -1 pads a row."""
    syndromes, errors = _tables()
    found = errors[syndromes[0][words & 0xFFF] ^ syndromes[1][words >> 12]]
    return np.where(found < 0, -1, (words[:, None] ^ found) >> CHECK_BITS)
