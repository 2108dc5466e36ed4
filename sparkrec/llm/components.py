"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sparkrec.operators.common import stored



def _with_least(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with ``m``, the smallest of ``a`` and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); ``root`` is the component's smallest node.

    Each pass moves larger neighbours, then smaller ones, to the smallest node
    in sight until every component is a star; the number of passes grows with
    the logarithm of the longest chain.  Links of a node to itself are ignored.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _with_least(large)
        links = stored(small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                       .select("l.*").filter("a != b").distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
