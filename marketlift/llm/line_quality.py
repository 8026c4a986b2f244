"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The chain sees features of a line and of its neighbours, and
how often good and bad lines follow each other. A document's score is the mean of its
lines' probabilities of being good, weighted by their length. Training takes each line
of a document with the document's label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlift.llm.quality_rules import STOP_WORDS
from marketlift.llm.samples import labelled_sample

FREQUENT = frozenset(STOP_WORDS.split())
FEATURES = 9
# Documents of each label that the chain is fitted on.
SAMPLE_PER_CLASS = 2000
STEPS = 150
PENALTY = 1e-3


def line_features(line: str) -> tuple[float, ...]:
    """Ratios of symbols, exclamation marks, bars, frequent words, repeated words, capitals and digits; word length."""
    words = line.split()
    n, size = len(words) or 1, len(line) or 1
    symbols = sum(map(line.count, "#*$%&<>"))
    capitals = sum(map(str.isupper, words))
    return (1.0, min(symbols / n, 3.0), min(line.count("!") / n, 3.0), min(line.count("|") / n, 1.0),
            sum(map(FREQUENT.__contains__, words)) / n, 1 - len(set(words)) / n, capitals / n,
            min(size / n, 30.0) / 10, min(math.log(n), 6.0) / 6)


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that is not blank, with those of the lines before and after it, and line lengths."""
    lines = [line for line in (text or "").split("\n") if line and not line.isspace()]
    own = np.array([line_features(line) for line in lines]).reshape(-1, FEATURES)
    padded = np.vstack([np.zeros((1, FEATURES)), own, np.zeros((1, FEATURES))])
    return np.hstack([own, padded[:-2], padded[2:]]), np.array([len(line) for line in lines], dtype=float)


@dataclass
class LineChain:
    """Weights of the features for a good line, and of each step between bad (0) and good (1)."""

    weights: np.ndarray
    steps: np.ndarray
    prior: float

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """The probability of being good for each line, by forward and backward messages as log-odds."""
        (stay_bad, to_good), (to_bad, stay_good) = np.exp(self.steps).tolist()
        scores = np.clip(features @ self.weights, -30, 30).tolist()
        exp, log = math.exp, math.log
        forward, odds = [], None
        for score in scores:
            odds = score if odds is None else score + log((to_good + odds * stay_good) / (stay_bad + odds * to_bad))
            forward.append(odds)
            odds = exp(min(odds, 60.0))
        backward, odds = [0.0], None
        for score in reversed(scores[1:]):
            odds = exp(min(score + backward[-1], 60.0))
            backward.append(log((to_bad + odds * stay_good) / (stay_bad + odds * to_good)))
        return 1 / (1 + np.exp(-np.clip(np.array(forward) + backward[::-1], -60, 60)))

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without lines gets the share of good documents in training."""
        features, lengths = document_features(text)
        return float(self.marginals(features) @ lengths / lengths.sum()) if len(lengths) else self.prior


def fit_chain(documents: list[np.ndarray], labels: list[int]) -> LineChain:
    """Maximise the penalised likelihood of labelled line sequences by Adam steps.

    All documents advance together, line by line; they are sorted by length, so those
    still running at a line are the first ones.
    """
    order = sorted((i for i, d in enumerate(documents) if len(d)), key=lambda i: -len(documents[i]))
    prior = float(np.mean(labels)) if len(labels) else 0.5
    weights, steps = np.zeros(3 * FEATURES), np.zeros((2, 2))
    if not order or prior in (0.0, 1.0):
        return LineChain(weights, steps, prior)
    lengths = np.array([len(documents[i]) for i in order])
    good = np.array([labels[i] for i in order])
    running = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0])]
    # Row r of `flat` is line t of document d; rows are sorted by t, then d.
    flat = np.concatenate([np.stack([documents[i][t] for i in order[:n]]) for t, n in enumerate(running)])
    starts = np.concatenate([[0], np.cumsum(running)])
    truth = np.concatenate([good[:n] for n in running])
    balance = np.where(good == 1, 0.5 / prior, 0.5 / (1 - prior)) / len(order) / lengths
    share = np.concatenate([balance[:n] for n in running])
    moments = [np.zeros(3 * FEATURES + 4), np.zeros(3 * FEATURES + 4)]
    for step in range(1, STEPS + 1):
        emit = np.exp(np.stack([np.zeros(len(flat)), np.clip(flat @ weights, -30, 30)], axis=1))
        move = np.exp(steps)
        forward, backward, expected = np.empty_like(emit), np.ones_like(emit), np.zeros((2, 2))
        for t, n in enumerate(running):
            here = slice(starts[t], starts[t] + n)
            forward[here] = emit[here] * (forward[starts[t - 1]:starts[t - 1] + n] @ move if t else 1)
            forward[here] /= forward[here].sum(axis=1, keepdims=True)
        for t in range(len(running) - 1, 0, -1):
            n, before = running[t], slice(starts[t - 1], starts[t - 1] + running[t])
            ahead = emit[starts[t]:starts[t] + n] * backward[starts[t]:starts[t] + n]
            pair = forward[before][:, :, None] * move * ahead[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True) * balance[:n, None, None]).sum(axis=0)
            backward[before] = ahead @ move.T
            backward[before] /= backward[before].sum(axis=1, keepdims=True)
        both = forward * backward
        chance = both[:, 1] / both.sum(axis=1)
        seen = np.diag([((lengths - 1) * balance * (good == k)).sum() for k in (0, 1)])
        slope = np.concatenate([((truth - chance) * share) @ flat, (seen - expected).ravel()])
        slope -= PENALTY * np.concatenate([weights, steps.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope**2]
        change = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-9)
        weights, steps = weights + change[:-4], steps + change[-4:].reshape(2, 2)
    return LineChain(weights, steps, prior)


def train(docs: DataFrame, labels: DataFrame, usable: Column, label_col: str = "quality",
          per_class: int = SAMPLE_PER_CLASS) -> LineChain:
    """Fit the chain on at most per_class documents of each label whose ids fulfil `usable`."""
    rows = labelled_sample(docs, labels, label_col, usable, per_class).collect()
    return fit_chain([document_features(r["text"])[0] for r in rows], [r["label"] for r in rows])


def score(chain: LineChain, text: Column) -> Column:
    """The quality of a text column between 0 and 1, null counting as empty."""

    @pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(chain.score, na_action=None).astype(float)

    return scores(F.coalesce(text, F.lit("")))
