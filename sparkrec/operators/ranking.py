"""Global positions in ordered data without sorting it in one task.

- ``dense_index``: number the distinct values of a column 0, 1, ... in
  ascending order.  Spark deals them into ranges; each range is numbered by its
  own window and shifted by the size of the ranges before it.
- ``ordered_cut``: find the key of the row at a given position of a total
  order over all rows.  Each pass counts the rows in equal steps between the
  smallest and largest value and goes on with the step that holds the position,
  so no row is shuffled until few are left.  A split only needs that cut: rows
  before it go to one part, rows after it to the other, and the copies of the
  cut key itself are regenerated in exact numbers with ``spark.range``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import broadcast_if_small, stored

RANGE_ROWS = 1_000_000  # rows that one task numbers or orders
STEPS = 1000


def _key(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _lit_key(values: tuple, cols: list[str]) -> Column:
    return F.struct(*[F.lit(v).alias(c) for v, c in zip(values, cols)])


def dense_index(df: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """Distinct values of ``col`` with their 0-based position in ascending order."""
    distinct = stored(df.select(col).filter(F.col(col).isNotNull()).distinct(), "distinct-values")
    ranges = distinct.count() // RANGE_ROWS + 1
    ranged = stored(distinct.repartitionByRange(ranges, col).withColumn("_r", F.spark_partition_id()), "value-ranges")
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    starts = ranged.groupBy("_r").agg(F.count("*").alias("_n")).select("_r", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    position = F.col("_start") + F.row_number().over(Window.partitionBy("_r").orderBy(col)) - 1
    return ranged.join(broadcast_if_small(starts), "_r").select(col, position.cast("long").alias(out))


@dataclass
class Cut:
    """Rows strictly before ``key`` and ``take`` of its ``copies`` copies form the first part."""

    key: tuple | None
    take: int
    copies: int


def _narrowed(df: DataFrame, cols: list[str], position: int) -> tuple[DataFrame, int]:
    """Few enough rows to order in one task, or copies of few keys, around ``position``, and its place among them."""
    for col in cols:
        while True:
            low, high, n = df.agg(F.min(col).cast("double"), F.max(col).cast("double"), F.count("*")).first()
            if n <= RANGE_ROWS:
                return df, position
            if low == high:
                break
            step = F.floor((F.col(col).cast("double") - low) / (high - low) * STEPS)
            for at, size in df.groupBy(step).count().sort(step).collect():
                if position <= size:
                    break
                position -= size
            df = df.filter(step == at)
    return df, position


def ordered_cut(df: DataFrame, cols: list[str], position: int) -> Cut:
    """The cut after the first ``position`` rows of ``df`` ordered by ``cols`` (numbers, none null)."""
    if position <= 0 or position > df.count():
        return Cut(None, 0, 0)
    near, position = _narrowed(df, cols, position)
    keys = near.groupBy(*cols).agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    row = keys.withColumn("_upto", upto).filter(F.col("_upto") >= position).orderBy(*cols).first()
    return Cut(tuple(row[c] for c in cols), int(position - row["_upto"] + row["_c"]), int(row["_c"]))


def split_at(df: DataFrame, cols: list[str], position: int, first: str, second: str, part_col: str = "part") -> DataFrame:
    """Every row of ``df`` with ``part_col``: ``first`` for the first ``position`` rows in order."""
    cut = ordered_cut(df, cols, position)
    if cut.key is None:
        label = F.lit(second) if position <= 0 else F.lit(first)
        return df.withColumn(part_col, label)
    key, at = _key(cols), _lit_key(cut.key, cols)
    rest = df.filter(key != at).withColumn(part_col, F.when(key < at, F.lit(first)).otherwise(F.lit(second)))
    spark = df.sparkSession
    copies = spark.range(cut.copies).select(
        *[F.lit(v).cast(df.schema[c].dataType).alias(c) for v, c in zip(cut.key, cols)],
        F.when(F.col("id") < cut.take, F.lit(first)).otherwise(F.lit(second)).alias(part_col),
    )
    return rest.unionByName(copies.select(*rest.columns))
