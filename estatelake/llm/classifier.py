"""Text-quality classifier: a linear hinge-loss model over n-gram indicators scaled by naive Bayes.

Each n-gram indicator is multiplied by the log of the ratio between its frequencies in good and bad
training texts.  A support vector machine is then fitted on the scaled indicators by dual coordinate
descent.  N-grams run over words and over word shapes.  Shapes carry over to words never seen in
training: ``Xx``, ``x!`` and so on, marked when a word repeats the one before it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Number of hashed features.
FEATURES = 1 << 18
#: The model is fitted on at most this many labelled texts, chosen by a hash of their ids.
TRAINING_TEXTS = 8_000
#: Longer words, such as lines of a language that sets no blanks, are read as pieces of PIECE characters.
LONG_WORD, PIECE = 40, 4

_RUNS = re.compile(r"(.)\1+")


class WordCodes(dict):
    """Word -> (hash of the lower-cased word, hash of its shape), emptied when it grows too large."""

    def __missing__(self, word: str) -> tuple[int, int]:
        shape = "".join("X" if c.isupper() else "x" if c.isalpha() else "0" if c.isdigit() else c for c in word)
        shape = _RUNS.sub(r"\1", shape)
        if len(self) >= 500_000:
            self.clear()
        self[word] = codes = zlib.crc32(word.lower().encode()), zlib.crc32(shape.encode())
        return codes


def split_words(text: str | None) -> list[str]:
    """Words between white space, long ones in pieces."""
    words = (text or "").split()
    if max(map(len, words), default=0) > LONG_WORD:
        words = [w[i:i + size] for w in words for size in [len(w) if len(w) <= LONG_WORD else PIECE]
                 for i in range(0, len(w), size)]
    return words


def text_features(text: str | None, codes_of: WordCodes) -> np.ndarray:
    """Distinct hashed n-grams of a text: words, and runs of one to three word shapes.  None if empty."""
    words = split_words(text)
    if not words:
        return np.zeros(0, dtype=np.int64)
    codes = np.array([codes_of[w] for w in words], dtype=np.uint64)
    word, shape = codes[:, 0], codes[:, 1].copy()
    shape[1:] += np.where(word[1:] == word[:-1], np.uint64(77_777_777), np.uint64(0))
    mix = np.uint64(0x9E3779B97F4A7C15)
    grams = [word * mix, (shape + np.uint64(1 << 33)) * mix]
    for _ in range(2):
        longer = grams[-1][:-1] ^ (shape[len(words) - len(grams[-1]) + 1:] + np.uint64(1 << 34))
        grams.append(longer * mix)
    return np.unique(np.concatenate(grams) >> np.uint64(64 - 18)).astype(np.int64)


def fit_nbsvm(features: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12,
              seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights per hashed n-gram and a bias.

    Solves the dual of the L2-regularised hinge loss one coordinate (text) at a time.  Indicators are
    divided by the root of their number.  With only one class present, every score leans to that class.
    """
    if not len(good) or good.all() or not good.any():
        return np.zeros(FEATURES), (1.0 if len(good) == 0 or good.any() else -1.0)
    counts = [np.bincount(np.concatenate([f for f, y in zip(features, good) if y == side] or [np.zeros(0, int)]),
                          minlength=FEATURES) + 1.0 for side in (True, False)]
    ratio = np.log((counts[0] / counts[0].sum()) / (counts[1] / counts[1].sum()))
    values = [ratio[f] for f in features]
    values = [v / np.sqrt(max(len(v), 1)) for v in values]
    curvature = [v @ v + 1 for v in values]                            # 1 for the bias
    labels = np.where(good, 1.0, -1.0)
    upper = cost * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))   # classes weigh alike
    weights, bias, alpha = np.zeros(FEATURES), 0.0, np.zeros(len(good))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(good)):
            f, v, y = features[i], values[i], labels[i]
            gradient = y * (weights[f] @ v + bias) - 1
            new = min(max(alpha[i] - gradient / curvature[i], 0.0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * y
                weights[f] += step * v
                bias += step
                alpha[i] = new
    return weights * ratio, bias


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on the columns ``doc_id``, ``text`` and ``label`` (1: good, 0: bad); rows with another label are ignored.

    At most TRAINING_TEXTS rows take part.  They are read in the order of a hash of their id and text,
    so the same rows give the same model.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"features": [], "label": []}), *frames])
        features = [np.array(f, dtype=np.int64) for f in rows["features"]]
        weights, bias = fit_nbsvm(features, rows["label"].to_numpy() == 1)
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "bias": [float(bias)]})

    @F.pandas_udf("array<int>")
    def features_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes_of = WordCodes()
        for texts in batches:
            yield texts.map(lambda t: text_features(t, codes_of).astype(np.int32))

    rows = labelled.filter(F.col("label").isin(0, 1)).select(features_of("text").alias("features"), "label",
                                                              F.xxhash64("doc_id", "text").alias("place"))
    fitted = rows.orderBy("place").limit(TRAINING_TEXTS).select("features", "label").coalesce(1).mapInPandas(
        run, "weights binary, bias double").first()
    return np.frombuffer(fitted["weights"], dtype=np.float32), fitted["bias"]


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """At most TRAINING_TEXTS labelled documents as ``doc_id``, ``text``, ``label``, chosen by a hash of the id.

    The choice is made on the labels alone, so the join carries only chosen documents.
    """
    chosen = labels.filter(F.col("label").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Score from 0 to 1 of every whole text; higher means good is likelier, 0.5 is the decision line.

    NULL and empty texts have no n-grams and get the score of the bias alone.
    """
    weights, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes_of = WordCodes()                                # one task's words only

        def margin(text: str | None) -> float:
            found = text_features(text, codes_of)
            if not len(found):
                return bias
            return float(weights[found].sum() / np.sqrt(len(found))) + bias

        for texts in batches:
            yield 1 / (1 + np.exp(-np.clip(texts.map(margin).astype("float64"), -30, 30)))

    return score(text)
