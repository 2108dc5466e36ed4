"""Quality grades by ordinal regression on rated documents.

A cumulative-link model puts every text on one scale, shared by all grades,
and ordered thresholds cut the scale into grades.  It gives the expected grade
and the probability of at least a wanted grade.  The text features are the
hashed words, their hashed shapes (letter case, digits and punctuation, not the
letters themselves) and immediate repetition, averaged over the words, so that
long and short texts compare.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import TABLE_CHUNKS, text_groups
from sparkrec.llm.common import text_of
from sparkrec.llm.training_sample import Adam, Sums, features_of, hashed, held_out, sample_rows

SHAPE_DIMENSIONS, WORD_DIMENSIONS = 1 << 14, 1 << 16
DIMENSIONS = SHAPE_DIMENSIONS + WORD_DIMENSIONS
MAX_EXAMPLES = 16_000
STEPS = 300
RATE = 0.1
DECAY = 1e-5
REPEATED = hashed("repeated word", SHAPE_DIMENSIONS)
SHAPES = ((re.compile(r"\d+"), "0"), (re.compile(r"[^\W\d_]+"), lambda run: "A" if run[0].isupper() and len(run[0]) > 1 else "a"), (re.compile(r"(.)\1+"), r"\1+"))
SIGNS = re.compile(r"\W+")


def shape(word: str) -> int:
    for pattern, symbol in SHAPES:
        word = pattern.sub(symbol, word)
    return hashed(word, SHAPE_DIMENSIONS)


class WordFeatures(dict):
    """Features of words, each computed once: the hash of the word without signs and case, times ``SHAPE_DIMENSIONS``, plus its shape."""

    def __missing__(self, word: str) -> int:
        if len(self) > TABLE_CHUNKS:
            self.clear()
        self[word] = found = hashed(SIGNS.sub("", word.lower()), WORD_DIMENSIONS) * SHAPE_DIMENSIONS + shape(word)
        return found


def text_features(text: str, known: WordFeatures | None = None) -> np.ndarray:
    """Two features per word: its shape, or that it repeats the word before it, and the word itself."""
    words = text.split()
    found = np.fromiter(map((WordFeatures() if known is None else known).__getitem__, words), np.int64, len(words))
    terms, found = np.divmod(found, SHAPE_DIMENSIONS)
    found[1:][np.fromiter(map(str.__eq__, words[1:], words), bool, max(0, len(words) - 1))] = REPEATED
    return np.concatenate([found, SHAPE_DIMENSIONS + terms])


@dataclass
class GradeModel:
    """``thresholds[k]`` parts ``grades[k]`` from ``grades[k + 1]`` on the scale of ``weights``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[int]

    def above(self, scale: np.ndarray) -> np.ndarray:
        """Chance of more than each grade but the last, by document."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scale[:, None], -30, 30)))


def fit_cumulative_link(target: np.ndarray, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> GradeModel:
    """Maximum-likelihood weights and ordered thresholds; with fewer than two grades there is nothing to part."""
    grades = np.unique(target)
    model = GradeModel(np.zeros(DIMENSIONS), np.arange(len(grades) - 1, dtype=float), grades.tolist())
    if len(grades) < 2:
        return model
    level = np.searchsorted(grades, target)
    rows = np.arange(len(target))
    # Thresholds are a first cut and positive steps, which keeps them in order.
    cuts = np.concatenate([[0.0], np.zeros(len(grades) - 2)])
    sums, move, shift = Sums(features, counts, sizes, DIMENSIONS, mean=True), Adam(DIMENSIONS, RATE), Adam(len(cuts), RATE)
    for _ in range(STEPS):
        model.thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
        above = np.hstack([np.ones((len(target), 1)), model.above(sums.forward(model.weights)), np.zeros((len(target), 1))])
        upper, lower = above[rows, level], above[rows, level + 1]
        chance = np.maximum(upper - lower, 1e-9)
        rise, fall = upper * (1 - upper) / chance / len(target), lower * (1 - lower) / chance / len(target)
        by_cut = np.bincount(level, rise, len(grades))[1:] - np.bincount(level, fall, len(grades))[:-1]
        slopes = np.concatenate([[by_cut.sum()], np.exp(cuts[1:]) * np.cumsum(by_cut[::-1])[::-1][1:]])
        move.step(model.weights, sums.backward(fall - rise) + DECAY * model.weights)
        shift.step(cuts, slopes)
    model.thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
    return model


def train_quality(docs: DataFrame, ratings: DataFrame, grade: str) -> GradeModel:
    """Fit on at most ``MAX_EXAMPLES`` rated documents outside the held-out fifth; several ratings of one count as their lowest."""
    rated = ratings.filter(F.col("doc_id").isNotNull() & F.col(grade).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = sample_rows(rated.groupBy("doc_id").agg(F.min(grade).cast("int").alias("target")), MAX_EXAMPLES)
    return fit_cumulative_link(*features_of(docs, chosen, text_features))


def grades(docs: DataFrame, model: GradeModel, wanted: int) -> Column:
    """Struct of ``expected_grade`` and ``tail_probability``, the chance of at least ``wanted``, for each row of ``docs``.

    Null and empty texts have no evidence for or against them and get what the
    thresholds alone say of the scale's origin; repeated rows are graded one
    by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    cut = int(np.searchsorted(model.grades, wanted))
    known = WordFeatures()

    @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def grade(texts: pa.Array) -> pa.Array:
        model, scale = sent.value, []
        for _, part in text_groups(pa.record_batch([texts], names=["text"])):
            scale += [float(model.weights[f].mean()) if len(f) else 0.0 for f in (text_features(t, known) for t in part)]
        above = model.above(np.array(scale))
        expected = (model.grades[0] if model.grades else 0) + above @ np.diff(model.grades)
        tail = np.hstack([np.ones((len(scale), 1)), above, np.zeros((len(scale), 1))])[:, min(cut, above.shape[1] + 1)]
        return pa.StructArray.from_arrays([pa.array(expected), pa.array(tail)], names=["expected_grade", "tail_probability"])

    return grade(text_of(docs))
