"""A text quality classifier with supervised subword embeddings.

A document is the average of the learned vectors of its words, their character
trigrams and its repeated word pairs, hashed into a fixed number of buckets; a
softmax over that average gives the probability that the text is good.
Training is stochastic gradient descent in numpy on a bounded sample of
labelled documents.  The output layer is linear in the average, so for scoring
each bucket needs only one number: what it adds to the log-odds.
"""

from __future__ import annotations

import sys
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.workers import share

# Functions of this module run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 16
REPEAT = crc32(b"< >") % BUCKETS  # no word holds a space
_CACHED = 300_000


def word_features(word: bytes) -> list[int]:
    """The buckets of a word and of its character trigrams; case and punctuation count."""
    marked = b"<" + word + b">"
    return [crc32(marked) % BUCKETS, *[crc32(marked[i:i + 3]) % BUCKETS for i in range(len(marked) - 2)]]


def repeats(words: list[bytes]) -> int:
    """How many words repeat the word before them; all such word pairs share one bucket."""
    return sum(map(eq, words, words[1:]))


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and how often each occurs."""
    words = text.split()
    features = [f for w in words for f in word_features(w)] + [REPEAT] * repeats(words)
    return np.unique(np.array(features, dtype=np.int32), return_counts=True)


class QualityModel:
    """Log-odds by bucket; a document's are the mean over its features plus ``bias``."""

    def __init__(self, log_odds: np.ndarray, bias: float):
        self.log_odds = log_odds.tolist()
        self.bias = bias
        self.words = _WordOdds(self.log_odds)

    def score(self, text: bytes | None) -> float:
        """The probability of label 1, from 0 to 1; a text without words has that of the labels at large."""
        words = (text or b"").split()
        again = repeats(words)
        total = sum(map(self.words.__getitem__, words), complex(again * self.log_odds[REPEAT], again))
        odds = self.bias + (total.real / total.imag if total else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


class _WordOdds(dict):
    """By word, the sum of its features' log-odds (real part) and their number (imaginary part)."""

    def __init__(self, log_odds: list[float]):
        self.log_odds = log_odds

    def __missing__(self, word: bytes) -> complex:
        features = word_features(word)
        found = complex(sum([self.log_odds[f] for f in features]), len(features))
        if len(word) <= 64:
            if len(self) >= _CACHED:
                self.clear()
            self[word] = found
        return found


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 16, epochs: int = 12, rate: float = 4.0,
          seed: int = 5) -> QualityModel:
    """Fit on (buckets, counts, label) samples; without samples of both labels every score is their share."""
    random = np.random.default_rng(seed)
    labels = np.array([label for *_, label in samples], dtype=int)
    share_good = (labels.sum() + 1) / (len(labels) + 2)
    prior = float(np.log(share_good / (1 - share_good)))
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS), prior)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS, dim))
    output = random.uniform(-1 / dim, 1 / dim, (2, dim))
    bias = np.array([0.0, prior])
    steps, done = epochs * len(samples), 0
    for _ in range(epochs):
        for i in random.permutation(len(samples)):
            buckets, counts, label = samples[i]
            step = rate * (1 - done / steps)
            done += 1
            if not len(buckets):
                continue
            weights = counts / counts.sum()
            hidden = weights @ vectors[buckets]
            scores = output @ hidden + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = error @ output
            output -= step * np.outer(error, hidden)
            vectors[buckets] -= step * np.outer(weights, back)
    return QualityModel(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def fit_quality(df: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                max_samples: int = 2000) -> QualityModel:
    """Train on ``df``'s rows that ``labels`` (id, label 0 or 1) marks, on ``max_samples`` of them at most.

    The sample is drawn by a hash of the id, so it does not depend on row order.
    Features are computed on the executors; the driver gets at most
    ``max_samples`` times ``BUCKETS`` counts.  Null ids and labels take no part.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .filter("_id is not null and _label in (0, 1)").dropDuplicates(["_id"])
              .orderBy(F.xxhash64(F.lit(11), "_id"), "_id").limit(max_samples))
    rows = (df.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "_id").select("_id", "text", F.col("_label").alias("label")))

    def features(batches):
        for b in batches:
            found = [document_features(t.as_py() or b"") for t in b.column("text")]
            yield pa.RecordBatch.from_arrays(
                [b.column("_id"), b.column("label"), pa.array([f for f, _ in found], pa.list_(pa.int32())),
                 pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))],
                ["_id", "label", "buckets", "counts"])

    id_type = rows.schema["_id"].dataType.simpleString()
    found = rows.mapInArrow(features, f"_id {id_type}, label int, buckets array<int>, counts array<int>").toArrow()
    order = found.sort_by("_id") if len(found) else found
    return train([(b.values.to_numpy(), c.values.to_numpy(), label.as_py()) for b, c, label in
                  zip(order["buckets"], order["counts"], order["label"])])


def score_quality(df: DataFrame, text_col: str, model: QualityModel, score_col: str = "score"):
    """``df`` with the probability that each whole text is good; null and empty texts are scored too.

    A column that already has the name ``score_col`` is an error.
    """
    if score_col.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"the table already has a column {score_col}")
    shared = share(df.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared()
        return pd.Series([known.score(t) for t in texts], dtype="float64")

    return df.withColumn(score_col, score(F.col(text_col).cast("string").cast("binary")))
