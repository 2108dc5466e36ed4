"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Clean examples are not needed: unlabelled text is a mixture of both classes,
and the non-negative positive-unlabelled risk estimator subtracts the toxic
share from its negative loss.  Where that difference turns negative, which
means that the model has begun to learn unlabelled toxic texts as clean, the
step is taken back instead.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import TABLE_CHUNKS, text_groups
from sparkrec.llm.common import text_of
from sparkrec.llm.training_sample import Adam, Sums, features_of, hashed, held_out, sample_rows

DIMENSIONS = 1 << 18
#: Word beginnings stand for all forms of a stem.
STEM_LENGTHS = (4, 5)
MAX_EXAMPLES = 8_000
STEPS = 150
RATE = 0.05
DECAY = 1e-3
DEFAULT_PRIOR = 0.1
#: Only features of at least this share of the confirmed documents, and so many times as common there as elsewhere, get a weight.
SUPPORT, LEAST_SUPPORT, LIFT = 0.01, 3, 2.0
WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    return [hashed(word, DIMENSIONS), *(hashed(f"{n}:{word[:n]}", DIMENSIONS) for n in STEM_LENGTHS if len(word) >= n)]


def text_features(text: str) -> np.ndarray:
    """Features of every distinct word."""
    return np.array([f for word in sorted(set(WORD.findall(text.lower()))) for f in word_features(word)], np.int64)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(positive: np.ndarray, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mask over all features: those common enough among confirmed documents to learn from."""
    confirmed = np.repeat(positive == 1, sizes)
    toxic, rest = (np.bincount(features[rows], counts[rows], DIMENSIONS) for rows in (confirmed, ~confirmed))
    known = max(1, int((positive == 1).sum()))
    share = toxic / known
    return (toxic >= max(LEAST_SUPPORT, SUPPORT * known)) & (share >= LIFT * rest / max(1, len(positive) - known))


def fit_positive_unlabelled(positive: np.ndarray, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray, prior: float) -> ToxicityModel:
    """Logistic weights that minimise the non-negative risk; ``positive`` is 1 for confirmed rows, else 0.

    Without any confirmed row every score is the prior.
    """
    weights, bias = np.zeros(DIMENSIONS), np.array([np.log(prior / (1 - prior))])
    known, rest = positive == 1, positive == 0
    if not known.any() or not rest.any():
        return ToxicityModel(weights, float(bias[0]))
    used = telling_features(positive, features, counts, sizes)[features]
    sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[used], minlength=len(sizes))
    sums, move, shift = Sums(features[used], counts[used], sizes, DIMENSIONS), Adam(DIMENSIONS, RATE), Adam(1, RATE)
    for _ in range(STEPS):
        logit = sums.forward(weights) + bias
        chance = _sigmoid(logit)
        loss_negative = np.logaddexp(0, logit)
        as_clean = loss_negative[rest].mean() - prior * loss_negative[known].mean()
        slope = np.zeros(len(positive))
        if as_clean >= 0:
            slope[rest] = chance[rest] / rest.sum()
            slope[known] = -prior / known.sum()  # (chance - 1) as toxic less chance as clean
        else:
            slope[rest] = -chance[rest] / rest.sum()
            slope[known] = prior * chance[known] / known.sum()
        move.step(weights, sums.backward(slope) + DECAY * weights)
        shift.step(bias, slope.sum(keepdims=True))
    return ToxicityModel(weights, float(bias[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most ``MAX_EXAMPLES`` confirmed toxic and as many unlabelled documents outside the held-out fifth.

    The class prior is the toxic share of the labelled rows of ``docs``; labels
    of other documents, such as ones that an earlier filter dropped, say nothing
    about it.  A document with conflicting labels counts as toxic.
    """
    rated = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    rated = rated.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic = sample_rows(rated.filter("toxic = 1").select("doc_id"), MAX_EXAMPLES)
    anything = sample_rows(docs.select("doc_id").filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct(), MAX_EXAMPLES)
    chosen = toxic.withColumn("target", F.lit(1)).unionByName(anything.withColumn("target", F.lit(0)))
    share = rated.agg(F.avg("toxic")).first()[0]
    prior = min(max(share or DEFAULT_PRIOR, 0.001), 0.9)
    return fit_positive_unlabelled(*features_of(docs, chosen, text_features), prior)


def toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that the whole text of a row of ``docs`` is toxic.

    Null and empty texts have no words and get the score of the bias alone;
    repeated rows are scored one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights
    known: dict[str, float] = {}

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, logits = sent.value.weights, []
        for _, part in text_groups(pa.record_batch([texts], names=["text"])):
            if len(known) > TABLE_CHUNKS:
                known.clear()
            for text in part:
                words = set(WORD.findall(text.lower()))
                for word in words.difference(known):
                    known[word] = float(weights[word_features(word)].sum())
                logits.append(math.fsum(map(known.__getitem__, words)))
        return pa.array(_sigmoid(np.array(logits) + sent.value.bias))

    return score(text_of(docs))
