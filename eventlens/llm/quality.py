"""Text quality by naive Bayes support vectors.

A text is a set of n-grams: its words, and runs of one to three word shapes
(letter case, digits, punctuation, repetition). Each n-gram's indicator is scaled
by the logarithm of how much more often good texts hold it than poor ones; a
linear hinge-loss model over the scaled indicators is fitted by dual coordinate
descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shared import id_remainder, labelled_sample, slices, table, text_or_empty

BITS = 18
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_shape(word: str) -> str:
    """Case of the letters, digits, and the punctuation a word ends with."""
    body = word.rstrip("".join({c for c in word if not c.isalnum()}))
    case = ("-" if not body else "9" if body.isdigit() else "A" if len(body) > 1 and body.isupper()
            else "Aa" if body[0].isupper() else "a" if body.isalpha() else "?")
    return case + word[len(body):][:3]


class Indicators:
    """Turns texts into sets of hashed n-grams; words met before are looked up."""

    def __init__(self, max_words: int = 400_000):
        self.max_words, self.index = max_words, {}
        self.hashes = np.zeros((0, 2), np.uint64)

    def _codes(self, words: list[str]) -> np.ndarray:
        if len(self.index) > self.max_words:
            self.index, self.hashes = {}, self.hashes[:0]
        if new := list({w for w in words if w not in self.index}):
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.hashes = np.concatenate([self.hashes, np.array(
                [(_text_hash(w.lower()), _text_hash(word_shape(w))) for w in new], np.uint64)])
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """The distinct n-gram numbers of each text, in order."""
        split = [text.split() for text in texts]
        codes = self._codes([w for words in split for w in words])
        out, start = [], 0
        for words in split:
            hashes = self.hashes[codes[start: start + len(words)]]
            start += len(words)
            word, shape = hashes[:, 0], hashes[:, 1].copy()
            shape[1:][word[1:] == word[:-1]] += np.uint64(1)  # the word before once more
            two = shape[1:] * MIX + shape[:-1]
            grams = np.concatenate([word, shape, two, two[1:] * MIX + shape[:-2]])
            out.append(np.unique((grams * MIX) >> np.uint64(64 - BITS)).astype(np.int32))
        return out


def _text_hash(text: str) -> int:
    """FNV-1a, which is the same in every process."""
    value = 0xCBF29CE484222325
    for byte in text.encode():
        value = (value ^ byte) * 0x100000001B3 & 0xFFFFFFFFFFFFFFFF
    return value


@dataclass(frozen=True)
class Model:
    """Weights of the indicators, already scaled, and the calibration of the margin."""
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, grams: np.ndarray) -> float:
        margin = self.weights[grams].sum() / np.sqrt(len(grams) + 1)
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 30) -> Model:
    """Naive Bayes scaling, dual coordinate descent, then a logistic curve over the margins.

    Texts have length one after scaling by their number of n-grams. With one class
    only, every text gets the share of that class.
    """
    size, share = 1 << BITS, (good.sum() + 0.5) / (len(good) + 1)
    prior = float(np.log(share / (1 - share)))
    if good.all() or not good.any():
        return Model(np.zeros(size, np.float32), 0.0, prior)
    counts = [np.bincount(np.concatenate([r for r, g in zip(rows, good) if g == k]), minlength=size) + 1.0
              for k in (True, False)]
    ratio = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    ratio[counts[0] + counts[1] <= 3] = 0  # met once: says nothing about other texts
    sign = np.where(good, 1.0, -1.0)
    # The rarer class weighs more, so that it is not given up for the other.
    limit = cost * np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    values = [ratio[r] / np.sqrt(len(r) + 1) for r in rows]
    norms = np.array([v @ v for v in values]) + 1e-9
    weights, alpha, shuffled = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(rounds):
        for i in shuffled.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), limit[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                alpha[i] = new
    margins = np.array([weights[r] @ v for r, v in zip(rows, values)])
    slope, offset = 1.0, prior
    for _ in range(50):  # Newton steps for the two numbers of the logistic curve
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        w = p * (1 - p) + 1e-6
        curve = np.array([[w @ margins ** 2 + 1e-3, w @ margins], [w @ margins, w.sum() + 1e-3]])
        slope, offset = np.array([slope, offset]) + np.linalg.solve(
            curve, [margins @ (good - p) - 1e-3 * slope, (good - p).sum()])
    return Model((weights * ratio).astype(np.float32), float(slope), float(offset))


def learn_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 6000) -> Model:
    """A model from about ``max_rows`` labelled texts; only their n-gram numbers reach the driver."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([g.tobytes() for g in indicators(batch.column("text").to_pylist())], pa.binary()),
                 batch.column("label")], ["grams", "label"])

    sample = labelled_sample(documents, labels, "quality", max_rows).select(text_or_empty().alias("text"), "label")
    # Sorted, since the fit depends on the order of its rows.
    rows = sorted(sample.mapInArrow(extract, "grams binary, label int").collect())
    return fit([np.frombuffer(r["grams"], np.int32) for r in rows], np.array([r["label"] > 0 for r in rows], bool))


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a whole text is good.

    Null and empty texts have no n-grams and get the model's offset. Repeated
    rows each give a row.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in slices(batches):
            scores = [model.score(grams) for grams in indicators(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return documents.select("doc_id", text_or_empty().alias("text")).mapInArrow(score, "doc_id long, score double")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder("doc_id", 5) == 0
    model = learn_quality(documents, labels.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
