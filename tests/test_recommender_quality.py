"""List comparison, fold laws, light users and link repair against brute force on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.operators import links
from sparkrec.operators.factors import FactorModel


def test_links_are_repaired_only_where_they_lead_nowhere(spark):
    meta = [("a", i, imdb) for i, imdb in enumerate(["tt0000011", "tt12", None, "tt013", "nm14", "tt13"])]
    raw = spark.createDataFrame(meta, "src_file string, src_row long, imdb_id string")
    catalog = raw.select((F.col("src_row") + 100).alias("content_id"), F.struct("src_file", "src_row").alias("meta_order"))
    rows = [(1, "0011", 100), (2, "0011", 101), (3, "0012", 102), (4, "0013", None), (5, "0013", 7), (6, "x", None), (7, "0099", 8), (8, "", 104)]
    found = links.repair_links(spark.createDataFrame(rows, "movie_id long, imdb_id string, tmdb_id long"), catalog, raw).collect()
    assert {r.movie_id: (r.imdb_content_id, r.content_id, r.status) for r in found} == {
        1: (100, 100, "confirmed"), 2: (100, 101, "conflict"), 3: (101, 102, "unchecked"), 4: (103, 103, "repaired"),
        5: (103, 103, "repaired"), 6: (None, None, "unlinked"), 7: (None, None, "unlinked"), 8: (None, 104, "unchecked")}
