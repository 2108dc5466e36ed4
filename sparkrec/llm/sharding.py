"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source, ranked there, and
sorted by fractional rank, which interleaves the sources in proportion to
their sizes.  Each source starts at an offset of its own, drawn by a hash of its name,
so that many small sources do not meet in the middle.  Cutting that order into equal runs gives shards whose row
counts differ by at most one and whose mixture matches the corpus.

Global ranks come from two-level counting instead of one sorted window: rows
fall into hash buckets of bounded size, a small table of bucket counts gives
each bucket its first rank, and only rows of one bucket are sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkrec.llm.common import text_of
from sparkrec.operators.common import broadcast_if_small, stored

BUCKET_ROWS = 20_000
COPY_BLOCK = 65_536


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with their 0-based rank ``name`` within ``group`` by (bucket, order)."""
    rows = rows.withColumn("__bucket", bucket)
    counts = rows.groupBy(*group, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*group, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(*group, "__bucket").orderBy(*order)
    joined = rows.withColumn("__i", F.row_number().over(inside)).join(broadcast_if_small(stored(starts, "ranks")), [*group, "__bucket"])
    return joined.withColumn(name, F.col("__start") + F.col("__i") - 1).drop("__bucket", "__start", "__i")


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row per input row: ``doc_id, source, size, text_crc32, shard, slot``.

    ``shard`` runs from 0, ``slot`` counts without gaps within a shard and
    gives the order to write in; ``size`` is the UTF-8 length of the text plus
    16.  The result depends on the seed and the rows alone, not on how the
    input is partitioned.  A null text has no bytes, null sources form one
    source with the empty name, and rows repeated in full are separate rows
    that spread over the shards.  Other columns are ignored.
    """
    text = text_of(docs)
    light = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                        (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    columns = light.columns
    # Repeated rows are counted before the shuffle and numbered afterwards, so that each copy gets a hash of its own.
    distinct = light.groupBy(*columns).agg(F.count("*").alias("__n"))
    blocks = distinct.withColumn("__block", F.explode(F.sequence(F.lit(0), ((F.col("__n") - 1) / COPY_BLOCK).cast("int"))))
    last = F.least(F.lit(COPY_BLOCK), F.col("__n") - F.col("__block") * COPY_BLOCK).cast("int")
    copies = blocks.withColumn("__copy", F.explode(F.sequence(F.lit(1), last)))
    rows = stored(copies.select(*columns, F.xxhash64(F.lit(seed), *columns, "__block", "__copy").alias("__hash")), "shard-rows")

    total = rows.count()
    buckets = total // BUCKET_ROWS + 1
    # The top 31 bits of the hash as a fraction of their range name the bucket, so buckets keep the order of the hash.
    shuffled = F.floor((F.shiftrightunsigned("__hash", 33)) * F.lit(buckets) / F.lit(2.0**31)).cast("bigint")
    order = ["__place", "__hash", "doc_id", "size", "text_crc32"]
    in_source = _ranked(rows.withColumn("__place", F.shiftrightunsigned("__hash", 33)), ["source"], shuffled, order, "__rank")
    sizes = broadcast_if_small(stored(rows.groupBy("source").agg(F.count("*").alias("__of")), "source-sizes"))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source"), 33) / F.lit(2.0**31)
    mixed = in_source.join(sizes, "source").withColumn("__place", (F.col("__rank") + offset) / F.col("__of"))
    mixed = _ranked(mixed.withColumn("__all", F.lit(0)), ["__all"], F.floor(F.col("__place") * buckets).cast("bigint"), order, "__position")

    shard = F.expr(f"cast(__position * {shards} div {max(total, 1)} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return mixed.withColumn("shard", shard).select(*columns, "shard", (F.col("__position") - first).alias("slot"))
