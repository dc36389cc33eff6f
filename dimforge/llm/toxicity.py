"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Nobody has to confirm that a text is harmless: the classifier minimises the non-negative
positive-unlabelled risk. The share of toxic texts among all texts (the class prior) tells how
much of the unlabelled risk the hidden toxic texts make up; that part is taken off, and the
rest is kept from falling below zero, which would only reward overfitting.

Features are the words of a text, and how many of its words begin alike, so that inflected forms
and compounds of a stem count together. Every feature has a weight. The less a feature stands out
in toxic texts beyond chance, the more its weight costs, so chance finds in few texts stay small.
"""

from __future__ import annotations

import re
import zlib
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.samples import sample_by

FEATURE_BITS = 22
PREFIXES = (3, 4, 5, 6)
# Words that begin alike are told apart as one, two, three, and this many or more.
LEVELS = 4
# Documents in the training sample: confirmed toxic ones, and as many unlabelled ones.
SAMPLE_DOCUMENTS = 3000
# A feature's input is halved where it stands out by so many standard errors.
HALF_TRUSTED = 4.0
# Cost of squared weights, shared by the texts of the sample.
PENALTY = 0.3
_WORDS = re.compile(r"\w+")
_MASK = np.uint32((1 << FEATURE_BITS) - 1)
_LEVEL_STEP = np.uint32(0x9E3779B1)


@lru_cache(200_000)
def _word_hashes(word: str) -> bytes:
    """32-bit hashes of a lower-case word and of its beginnings."""
    parts = [word + "$", *[word[:n] for n in PREFIXES if len(word) >= n]]
    return array("I", [zlib.crc32(p.encode()) for p in parts]).tobytes()


def text_features(text: str | None) -> np.ndarray:
    """Hashed features of a text: its distinct words, and each beginning once for every word that has it, up to ``LEVELS``."""
    words = set(_WORDS.findall(text.lower())) if text else ()
    hashes = np.sort(np.frombuffer(b"".join(map(_word_hashes, words)), np.uint32))
    place = np.arange(len(hashes), dtype=np.uint32)
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    level = place - np.maximum.accumulate(place * new)
    return ((hashes + level * _LEVEL_STEP) & _MASK)[level < LEVELS].astype(np.int32)


@dataclass
class ToxicityModel:
    """A weight for every hashed feature, and the score's starting point; no weights stand for zeros."""

    weights: np.ndarray | None
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias if self.weights is None else self.bias + self.weights[text_features(text)].sum(dtype=np.float64)
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def _trust(positive: np.ndarray, unlabelled: np.ndarray, texts: tuple[int, int]) -> np.ndarray:
    """From 0 to 1, how far each feature stands out in toxic texts, by the numbers of texts that have it.

    Most of one text is taken off, since a text's own words always stand out in it.
    """
    positive = np.maximum(positive - 0.9, 0)
    error = np.sqrt((positive + unlabelled + 1) / sum(texts) * (1 / texts[0] + 1 / texts[1]))
    surprise = np.maximum(positive / texts[0] - unlabelled / texts[1], 0) / error
    return surprise**2 / (surprise**2 + HALF_TRUSTED**2)


def fit_nonnegative_pu(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 150
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with the smallest non-negative positive-unlabelled risk; texts are lists of features."""

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))

    texts, n = [*positive, *unlabelled], len(positive)
    known, column = np.unique(np.concatenate(texts), return_inverse=True)
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    column, split = column.astype(np.int32), int(np.searchsorted(row, n))
    counts = [np.bincount(c, minlength=len(known)) for c in (column[:split], column[split:])]
    trust = _trust(*counts, (n, len(unlabelled)))
    w, b = np.zeros(len(known)), -2.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, (w * trust)[column], len(texts)) + b
        zp, zu = z[:n], z[n:]
        as_clean_u, as_clean_p = np.logaddexp(0, zu).mean(), np.logaddexp(0, zp).mean()
        gp = -prior * (1 - sigmoid(zp)) / len(zp)
        if as_clean_u - prior * as_clean_p >= 0:
            gp, gu = gp - prior * sigmoid(zp) / len(zp), sigmoid(zu) / len(zu)
        else:  # undo the part of the risk that fell below zero
            gp, gu = prior * sigmoid(zp) / len(zp), -sigmoid(zu) / len(zu)
        slope = np.concatenate([gp, gu])
        grad = np.append(np.bincount(column, slope[row], len(known)) * trust + PENALTY / len(texts) * w, slope.sum())
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[known] = w * trust
    return weights, float(b)


def _text_features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t).tobytes() for t in texts], dtype=object)


def train_toxicity_model(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, text_col: str = "text", documents: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """A model from about ``documents`` toxic and as many unlabelled texts; ``prior`` is the share of toxic texts among all.

    Without toxic texts the model scores every text near 0.
    """
    marked = toxic.select(F.lit(1).alias("toxic"), F.col(text_col).alias("text")).union(
        unlabelled.select(F.lit(0), F.col(text_col))
    )
    features = F.pandas_udf(_text_features, "binary")
    rows = sample_by(marked, "toxic", documents).select("toxic", features("text").alias("features")).toPandas()
    sides = [[np.frombuffer(f, np.int32) for f in rows.loc[rows["toxic"] == k, "features"]] for k in (1, 0)]
    if not all(sides):
        return ToxicityModel(None, -6.0)
    return ToxicityModel(*fit_nonnegative_pu(*sides, min(max(prior, 1e-3), 0.999)))


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for every text; null and empty texts get the score of a text without any known word."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.col(text))
