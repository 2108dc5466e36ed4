"""Bounded training samples of hashed document features for models fitted on the driver."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.chunk_table import text_groups
from sparkrec.llm.common import text_of

HELD_OUT_PARTS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may see (never for null ids)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_PARTS == 0, F.lit(False))


def hashed(feature: str, size: int) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % size


def sample_rows(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows with the smallest hashes of ``doc_id``: the same ones on every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def features_of(docs: DataFrame, chosen: DataFrame, extract: Callable[[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(target, features end to end, their counts, features per document) of the documents in ``chosen``.

    ``chosen`` holds a bounded number of ``doc_id, target`` rows; ``extract``
    turns one text into an integer array.  Repeats within a document are
    counted where the text is, so each distinct feature travels once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                counted = [np.unique(extract(text), return_counts=True) for text in texts]
                packed = [pa.array([pair[i].astype("<i4").tobytes() for pair in counted], pa.binary()) for i in range(2)]
                yield pa.record_batch([part.column("doc_id"), part.column("target"), *packed], names=["doc_id", "target", "features", "counts"])

    texts = docs.select("doc_id", text_of(docs).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.select("doc_id", "target", "text").mapInArrow(run, "doc_id bigint, target int, features binary, counts binary")
    rows = found.orderBy("doc_id", "target", "features").select("target", "features", "counts").collect()
    flat = lambda name: np.frombuffer(b"".join(row[name] for row in rows), "<i4")
    sizes = np.array([len(row["features"]) // 4 for row in rows], np.int64)
    return np.array([row["target"] for row in rows], np.int64), flat("features"), flat("counts"), sizes


class Sums:
    """Sums (or means) of per-feature weights by document, and their gradient."""

    def __init__(self, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray, dimensions: int, mean: bool = False) -> None:
        self.dimensions, self.documents, self.features = dimensions, len(sizes), features
        self.owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.values = counts / np.bincount(self.owner, counts, len(sizes))[self.owner] if mean else counts

    def forward(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.features] * self.values, self.documents)

    def backward(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, slopes[self.owner] * self.values, self.dimensions)


class Adam:
    """The Adam update rule for one weight vector."""

    def __init__(self, size: int, rate: float) -> None:
        self.mean, self.square, self.rate, self.steps = np.zeros(size), np.zeros(size), rate, 0

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        weights -= self.rate * self.mean / (1 - 0.9**self.steps) / (np.sqrt(self.square / (1 - 0.999**self.steps)) + 1e-8)
