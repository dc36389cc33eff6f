"""Language identification with a small convolutional network over bytes.

The network slides filters of several widths over fixed-length windows of UTF-8 bytes,
keeps each filter's strongest response and maps these to languages by softmax. It is
trained in numpy on windows from a bounded sample of labelled documents and then applied
to every window of every text; a text's prediction is the mean over its windows, weighted
by the bytes they hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.samples import sample_by

UNDETERMINED = "und"
WINDOW = 240
WIDTHS = (2, 3, 4)
FILTERS = 16
# Documents per language in the training sample, and windows from each.
SAMPLE_DOCUMENTS = 1500
WINDOWS_PER_DOCUMENT = 2
_WINDOWS_AT_ONCE = 64


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``WINDOW`` bytes, the last one filled up with zeros; and windows per text."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


@dataclass
class ByteConvNet:
    """``filters[w][j, byte]``: what a byte at offset j adds to each filter of width w."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, filters, weights, np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Filter values at each position: (windows, positions, filters)."""
        span = windows.shape[1] - width + 1
        table = self.filters[width]
        total = table[0][windows[:, :span]]
        for j in range(1, width):
            total += table[j][windows[:, j : j + span]]
        return total

    def train(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 6) -> None:
        """Cross-entropy by Adam; half of the windows are shortened at random, as short texts are."""
        names = [*self.filters.values(), self.weights, self.bias]
        first, second, step = [np.zeros_like(p) for p in names], [np.zeros_like(p) for p in names], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), 128):
                batch = windows[order[at : at + 128]].copy()
                kept = np.where(rng.random(len(batch)) < 0.5, rng.integers(10, WINDOW, len(batch)), WINDOW)
                batch[np.arange(WINDOW)[None, :] >= kept[:, None]] = 0
                grads = self._gradients(batch, labels[order[at : at + 128]])
                step += 1
                for p, g, m, v in zip(names, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        rows, units = np.arange(len(batch))[:, None], np.arange(FILTERS)[None, :]
        places, pooled = [], []
        for w in WIDTHS:
            values = self.responses(batch, w)
            places.append(values.argmax(1))
            pooled.append(values[rows, places[-1], units])
        hidden = np.maximum(np.concatenate(pooled, 1), 0)
        error = _softmax(hidden @ self.weights + self.bias)
        error[np.arange(len(batch)), labels] -= 1
        error /= len(batch)
        back = (error @ self.weights.T) * (hidden > 0)
        grads = []
        for k, w in enumerate(WIDTHS):
            grad = np.zeros_like(self.filters[w])
            for j in range(w):
                np.add.at(grad[j], (batch[rows, places[k] + j], units), back[:, k * FILTERS : (k + 1) * FILTERS])
            grads.append(grad)
        return [*grads, hidden.T @ error, error.sum(0)]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row of language probabilities for each text, over all of its bytes."""
        windows, counts = byte_windows(texts)
        held = np.count_nonzero(windows, axis=1).astype(np.float64) + 1e-9
        found = np.empty((len(windows), len(self.languages)))
        for at in range(0, len(windows), _WINDOWS_AT_ONCE):
            part = windows[at : at + _WINDOWS_AT_ONCE].astype(np.intp)
            hidden = np.concatenate([self.responses(part, w).max(1) for w in WIDTHS], 1)
            found[at : at + len(part)] = _softmax(np.maximum(hidden, 0) @ self.weights + self.bias)
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(found * held[:, None], starts) / np.add.reduceat(held, starts)[:, None]


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = SAMPLE_DOCUMENTS, seed: int = 7
) -> ByteConvNet | None:
    """A network trained on about ``documents`` labelled rows per language; None without any labelled text.

    From each sampled document come ``WINDOWS_PER_DOCUMENT`` windows at random places.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("length(text) > 0")
    sample = sample_by(labelled, "lang", documents, seed)
    places = [
        F.substring("text", F.lit(1) + F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int"), F.lit(WINDOW))
        for i in range(WINDOWS_PER_DOCUMENT)
    ]
    rows = sample.select("lang", F.explode(F.array(*places)).alias("piece")).toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "piece"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    rng = np.random.default_rng(seed)
    model = ByteConvNet.initial(languages, rng)
    windows, _ = byte_windows([p.encode()[:WINDOW] for p in rows["piece"]])
    model.train(windows, rows["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(), rng)
    return model


def predicted_language(text: str, model: ByteConvNet | None) -> Column:
    """Struct (lang_pred, score) for a text column; ``und`` and 0 for null texts, texts without a letter, or no model."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = [i for i, t in enumerate(texts) if t and model and any(map(str.isalpha, t))]
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if known:
            chances = model.probabilities([texts.iat[i].encode() for i in known])
            names[known] = np.array(model.languages, object)[chances.argmax(1)]
            scores[known] = chances.max(1).clip(0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(F.col(text))


def identify_languages(
    docs: DataFrame, training: DataFrame, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` with lang_pred and score added, by a network trained on ``training``.

    Only texts and labels of ``training`` teach the network; only the text of a document decides
    its prediction. Columns of ``docs`` named lang_pred or score are replaced.
    """
    model = train_language_model(training, text_col, lang_col)
    found = docs.withColumn("_language", predicted_language(text_col, model))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score")}).drop("_language")
