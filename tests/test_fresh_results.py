"""Results follow the input tables and do not depend on the session's time zone."""

import os
import shutil
import time

import pytest

from sparkrec.functions.literals import decode_cell
from sparkrec.operators import split
from sparkrec.plans import queries
from sparkrec.plans.dataset import Dataset


def test_replaced_table_gives_a_new_answer(spark, sf0001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for table in os.listdir(sf0001):
        shutil.copyfile(f"{sf0001}/{table}", folder / table)  # contents alone: the originals may be read-only
    before = queries.index_statistics(spark, str(folder)).first().asDict()
    films = spark.read.parquet(f"{sf0001}/film_meta.parquet").limit(20).toPandas()
    films.to_parquet(folder / "film_meta.parquet", index=False)
    spark.catalog.refreshByPath(str(folder))
    after = queries.index_statistics(spark, str(folder)).first().asDict()
    assert after != before


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize("part", [split.random_split, split.temporal_split])
def test_splits_keep_every_row_in_any_time_zone(spark, sf0001, zone, part, monkeypatch):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        prepared = Dataset(spark, sf0001).prepared.select(*split.ROW_COLS)
        parts = part(prepared)
        assert parts.schema["rated_at"].dataType == prepared.schema["rated_at"].dataType
        assert parts.drop("part").exceptAll(prepared).count() == prepared.exceptAll(parts.drop("part")).count() == 0
        n = prepared.count()
        assert parts.filter("part = 'test'").count() == -(-n // 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        monkeypatch.undo()
        time.tzset()


def test_escapes_of_half_characters_decode():
    # Made-up cells: a surrogate pair and a lone surrogate.
    assert decode_cell(r"[{'name': '😀'}]")[0][0]["name"] == "\U0001F600"
    name = decode_cell(r"[{'name': 'a\ud83d'}]")[0][0]["name"]
    assert name.startswith("a") and name.encode("utf-8")


def test_huge_vote_counts_do_not_stop_the_catalog(spark):
    from pyspark.sql import functions as F

    from sparkrec.functions.numbers import number_or_zero

    value = spark.createDataFrame([("1e30",)], "v string").select(F.coalesce(number_or_zero(F.col("v")).try_cast("long"), F.lit(0))).first()[0]
    assert value == 0
