"""Text, id and partition helpers of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing document id where rows are ordered or joined by id.
NO_ID = (1 << 63) - 1


def text_of(docs: DataFrame) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(docs["text"], F.lit(""))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
