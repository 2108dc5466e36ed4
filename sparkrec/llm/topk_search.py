"""Exact top-k inner-product search of a query set against every vector.

Vectors are packed into shards and queries into tiles, both of bounded size.
Each shard meets every query tile in one task as a matrix product, a partial
selection keeps ``k`` candidates per query and shard, and a tree of merges
joins these lists until each query has one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.common import shuffle_partitions
from sparkrec.operators.common import broadcast_if_small, stored, top_k_per_group

SHARD_ROWS = 16_384
TILE_ROWS = 512
MERGE_FAN_IN = 16
SCALE = 256
BLOCK_SCHEMA = "block bigint, dim int, ids binary, matrix binary"
EXACT_IN_FLOAT = 2.0**53


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def _pack(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of at most ``rows`` vectors of one length, sorted by id, as integer matrices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        number = TaskContext.get().partitionId() << 33

        def block(dim: int) -> pa.RecordBatch:
            nonlocal number
            ids, matrix = (np.concatenate(part) for part in zip(*waiting.pop(dim)))
            order = np.argsort(ids, kind="stable")
            number += 1
            return pa.record_batch([pa.array([number]), pa.array([dim], pa.int32()), pa.array([ids[order].tobytes()]),
                                    pa.array([matrix[order].tobytes()])], names=["block", "dim", "ids", "matrix"])

        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(vectors.offsets.to_numpy())
            for dim in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dim)
                values = vectors.take(pa.array(own)).flatten().to_numpy().astype(np.float64)
                matrix = np.floor(SCALE * values).astype(np.int64).reshape(len(own), dim)
                for at in range(0, len(own), rows):
                    part = ids[own[at:at + rows]], matrix[at:at + rows]
                    if dim in waiting and sum(len(x) for x, _ in waiting[dim]) + len(part[0]) > rows:
                        yield block(dim)
                    waiting.setdefault(dim, []).append(part)
        for dim in list(waiting):
            yield block(dim)

    return pack


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, shard row, score) of the ``k`` best per query; ``ids`` ascend, so ties go to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(shard).max(initial=0)) * max(1, queries.shape[1])
    if largest < EXACT_IN_FLOAT:
        scores, lowest = queries.astype(np.float64) @ shard.astype(np.float64).T, -np.inf
    else:
        scores, lowest = queries @ shard.T, np.iinfo(np.int64).min
    low, high = np.searchsorted(ids, query_ids, "left"), np.searchsorted(ids, query_ids, "right")
    for i in np.flatnonzero(high > low):
        scores[i, low[i]:high[i]] = lowest
    if scores.shape[1] > k:
        bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
        above, level = scores > bar, scores == bar
        row, col = np.nonzero(above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))))
    else:
        row, col = np.nonzero(np.ones(scores.shape, dtype=bool))
    found = scores[row, col]
    real = found != lowest
    return row[real], col[real], found[real].astype(np.int64)


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = ids = None
        for batch in batches:
            for row in batch.to_pylist():
                own = np.frombuffer(row["ids"], np.int64)
                matrix = np.frombuffer(row["matrix"], np.int64).reshape(len(own), row["dim"])
                if not row["is_tile"]:
                    shard, ids = matrix, own
                    continue
                q, v, score = best_of_tile(matrix, own, shard, ids, k)
                yield pa.record_batch([pa.array(own[q]), pa.array(ids[v]), pa.array(score), pa.array(np.full(len(q), row["shard"]))],
                                      names=["query_id", "vec_id", "score", "shard"])

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of every query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``embedding``; other columns are ignored.
    The score is the integer inner product of ``floor(256 * x)`` over the
    components, highest first, ties to the smaller ``vec_id``.  Rows that
    carry the query's own id are no candidates.  Vectors that are null or hold
    null or non-finite components, and rows without an id, take no part;
    vectors meet only queries of their own length.  A query id that occurs
    repeatedly is asked once, with its smallest vector.
    """
    clean = lambda df: df.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    shards = stored(clean(vectors).mapInArrow(_pack(SHARD_ROWS), BLOCK_SCHEMA), "vector-shards")
    asked = clean(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    tiles = asked.mapInArrow(_pack(TILE_ROWS), BLOCK_SCHEMA)

    count = shards.count()
    directory = broadcast_if_small(shards.select(F.col("block").alias("shard"), "dim"))
    sent = tiles.join(directory, "dim").select("shard", F.lit(True).alias("is_tile"), "dim", "ids", "matrix")
    held = shards.select(F.col("block").alias("shard"), F.lit(False).alias("is_tile"), "dim", "ids", "matrix")
    met = held.unionByName(sent).repartition(max(count, shuffle_partitions(vectors)), "shard").sortWithinPartitions("shard", "is_tile")
    best = met.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint, shard bigint")

    order = [F.desc("score"), F.asc("vec_id")]
    groups = 1
    while groups * MERGE_FAN_IN < count:
        groups *= MERGE_FAN_IN
    while groups > 1:
        best = top_k_per_group(best.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(groups))), ["query_id", "shard"], order, k).drop("rank")
        groups //= MERGE_FAN_IN
    return top_k_per_group(best, ["query_id"], order, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
