"""Small plan-shaping helpers shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import passing_folder

# Above this estimated size a side is never hinted for broadcast; the join is
# left to the planner (shuffle join with AQE skew splitting).
# Estimates of Parquet tables count compressed bytes, hence the headroom below
# what executors could hold.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan of ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only when its estimated size is under ``limit``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared scratch folder and read back.

    Later steps read the table instead of computing ``df`` again, a lost
    executor costs no more than its own tasks, and the planner knows the size.
    Unlike a cached frame it is never reused for a later job over changed input.
    The table is deleted when the application ends.
    """
    path = f"{passing_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under a total order, numbered from 1.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which cuts each
    group to ``k`` rows before the shuffle as well as after it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def literal_rows(rows: list[dict], columns: list[str]) -> Column:
    """An array-of-struct literal built from a small, bounded list of rows."""
    structs = [F.struct(*[F.lit(r[c]).alias(c) for c in columns]) for r in rows]
    return F.array(*structs)


def python_parallelism(df: DataFrame, factor: int = 4) -> int:
    """Task count for a CPU-heavy Python stage: a multiple of the cluster's cores.

    AQE sizes partitions by bytes, which packs small but compute-heavy inputs
    (candidate pairs, factor blocks) into a few tasks; Python stages are
    repartitioned explicitly to this count instead.
    """
    return max(1, df.sparkSession.sparkContext.defaultParallelism * factor)
