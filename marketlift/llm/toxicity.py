"""Toxicity from a weighted lexicon, matched in one pass over folded text.

Folding undoes look-alike letters and digits that stand for letters. The lexicon holds
beginnings of words with the log-odds of toxic against other documents. Of overlapping
entries the longest counts, so an exception phrase, with weight zero, covers the words
in it. The weights found, taken by themselves and in proportion to the text's length,
give a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlift.llm.samples import labelled_sample

# Cyrillic and Greek letters that look like Latin ones, and signs used in their place.
LOOK_ALIKE = {"а": "a", "в": "b", "е": "e", "ѕ": "s", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
              "с": "c", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
              "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOK_ALIKE | {c: " " for c in "\t\n\r\x0b\x0c.,;:!?\"'()[]{}<>|/\\*#%&+=~^_-"}
                     | {c: None for c in "­​‌‍⁠﻿"})
# Harmless phrases around words that a lexicon may hold.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "sore loser", "pond scum", "stupid question")
SHORTEST, LONGEST = 4, 10
# Documents of each label that lexicon and probability are fitted on.
SAMPLE_PER_CLASS = 3000
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 2.5


def fold(text: str | None) -> str:
    """Lower case, look-alikes replaced, punctuation as spaces, one space before the text and each word."""
    return " " + re.sub(r" {2,}", " ", (text or "").lower().translate(FOLD))


def beginnings(folded: str) -> set[str]:
    """Every word of a folded text as a whole and its beginnings, each after a space."""
    words = set(folded.split())
    found = {f" {word[:n]}" for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}
    return found | {f" {word} " for word in words if len(word) >= SHORTEST}


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def __post_init__(self) -> None:
        self._matcher = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_matcher": None}

    def measures(self, text: str | None) -> tuple[float, float, float, float]:
        """Constant, whether anything matched, the sum of weights, and that sum by length."""
        if not self.lexicon:
            return 1.0, 0.0, 0.0, 0.0
        if self._matcher is None:
            self._matcher = ahocorasick.Automaton()
            for phrase, weight in self.lexicon.items():
                self._matcher.add_word(re.sub(r"(?<=\S) (?=\S)", "  ", phrase), weight)
            self._matcher.make_automaton()
        folded = fold(text)
        # Two spaces between words: an entry may end with one, and the next still has its own to begin with.
        total = sum(weight for _, weight in self._matcher.iter_long(folded.replace(" ", "  ") + " "))
        return 1.0, float(total > 0), min(total, 50.0) / 10, min(total / math.log2(2 + len(folded)), 5.0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.measures(text), self.weights)))))))


def learn_lexicon(texts: list[str], labels: list[int], exceptions: tuple[str, ...] = EXCEPTIONS) -> dict[str, float]:
    """Beginnings of words that are much more frequent in toxic documents, with their log-odds."""
    counts = Counter(), Counter()
    for text, label in zip(texts, labels):
        counts[label].update(beginnings(fold(text)))
    sizes = [max(1, labels.count(k)) for k in (0, 1)]
    lexicon = {}
    for entry, toxic in counts[1].items():
        weight = math.log((toxic + 0.5) / (sizes[1] + 1)) - math.log((counts[0][entry] + 0.5) / (sizes[0] + 1))
        if toxic >= LEAST_DOCUMENTS and weight >= LEAST_WEIGHT:
            lexicon[entry] = weight
    return lexicon | {fold(phrase): 0.0 for phrase in exceptions}


def fit(texts: list[str], labels: list[int], base_rate: float) -> ToxicityModel:
    """Lexicon and logistic weights; base_rate is the share of toxic documents to expect.

    The weights are fitted on other documents than the lexicon, which would look too sure on its own.
    """
    half = ToxicityModel(learn_lexicon(texts[::2], labels[::2]))
    x, y = np.array([half.measures(t) for t in texts[1::2]]).reshape(-1, 4), np.array(labels[1::2])
    share = min(max(float(np.mean(y)) if len(y) else 0.5, 1e-3), 1 - 1e-3)
    importance = np.where(y == 1, base_rate / share, (1 - base_rate) / (1 - share))
    weights = np.zeros(4)
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
        weights = weights + np.linalg.solve(curve, x.T @ (importance * (y - p)) - 0.1 * weights)
    return ToxicityModel(learn_lexicon(texts, labels), weights)


def train(docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "toxic",
          per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most per_class documents of each label whose ids fulfil `usable`."""
    rows = labelled_sample(docs, labels, label_col, usable, per_class).collect()
    rate = labels.where(usable).agg(F.avg(F.col(label_col).cast("double"))).first()[0]
    rows.sort(key=lambda r: (len(r["text"]), r["text"]))
    return fit([r["text"] for r in rows], [r["label"] for r in rows], min(max(rate or 0.5, 0.01), 0.99))


def score(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic, null counting as empty."""

    @pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(model.score, na_action=None).astype(float)

    return scores(F.coalesce(text, F.lit("")))
