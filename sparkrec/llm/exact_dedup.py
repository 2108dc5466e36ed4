"""Exact de-duplication by merging sorted runs of text digests.

Every partition first sorts the digests of its own texts and merges equal
ones, which gives a run with one entry per distinct text.  The runs then meet
in rounds: in round ``r`` groups of ``FAN_IN`` partitions exchange slices of
their runs so that digit ``r`` of an entry's partition number becomes digit
``r`` of its digest, and each partition merges the sorted slices it received.
After ``log(partitions)`` rounds every digest has met all its copies.  A text
that fills a third of the corpus never brings more than ``FAN_IN`` entries
per round to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.common import shuffle_partitions, text_of
from sparkrec.operators.common import broadcast_if_small, stored

FAN_IN = 8
WHITE_SPACE = " \n\t\r\x0b\x0c"
RUN_SCHEMA = "digest binary, proof bigint, n_chars int, doc_id bigint, row bigint, size bigint, slot int"


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of one text in a sorted stream; the first stays, sizes add up.

    Entries are of one text only if the SHA-256 digest and a second,
    independent hash both agree.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not table.num_rows:
            continue
        new = np.ones(table.num_rows, dtype=bool)
        for name in ("digest", "proof"):
            column = table[name].combine_chunks()
            differs = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            new[1:] = differs if name == "digest" else new[1:] | differs
        first = np.flatnonzero(new)
        sizes = pa.array(np.add.reduceat(table["size"].to_numpy(), first))
        merged = table.take(pa.array(first)).set_column(table.schema.get_field_index("size"), table.schema.field("size"), sizes)
        merged = merged.combine_chunks().to_batches()[0]
        yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held


def _merged(runs: DataFrame) -> DataFrame:
    """Each partition's entries sorted and merged: longest text, then smallest id first."""
    order = ["digest", "proof", F.desc("n_chars"), F.asc_nulls_last("doc_id"), "row"]
    return runs.sortWithinPartitions(*order).mapInArrow(merge_sorted, RUN_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space.  Of equal
    texts the longest original stays, then the smallest ``doc_id`` (null ids
    last); of rows repeated in full exactly one stays.  A null text counts as
    empty, and all empty texts are equal.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    text = text_of(docs)
    prints = docs.select("doc_id", F.length(text).alias("n_chars"), without_white_space(text).alias("bare")).select(
        "doc_id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("digest"), F.xxhash64("bare").alias("proof"),
        F.monotonically_increasing_id().alias("row"),
    )
    prints = stored(prints, "digests")

    rounds = 1
    while FAN_IN**rounds < shuffle_partitions(docs):
        rounds += 1
    slots = FAN_IN**rounds
    target = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("bigint"), F.lit(slots)).cast("int")
    runs = _merged(prints.select("digest", "proof", "n_chars", "doc_id", "row", F.lit(1).cast("bigint").alias("size"),
                                 F.pmod(F.spark_partition_id(), F.lit(slots)).alias("slot")))
    for r in range(rounds):
        unit = FAN_IN**r
        digit = lambda number: F.floor(number / unit).cast("int") % FAN_IN
        moved = F.col("slot") + (digit(target) - digit(F.col("slot"))) * unit
        runs = _merged(runs.withColumn("slot", moved.cast("int")).repartitionById(slots, F.col("slot")))

    groups = runs.filter("size > 1").select(
        "digest", "proof", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("size").alias("group_size"))
    groups = broadcast_if_small(stored(groups, "copy-groups"))
    alone = F.col("keep_row").isNull()
    return prints.join(groups, ["digest", "proof"], "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
