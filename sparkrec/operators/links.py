"""Repair of the id bridge through the IMDb numbers that both film lists carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repair_links(links: DataFrame, full_catalog: DataFrame, raw_meta: DataFrame) -> DataFrame:
    """Every link with its catalog film by IMDb number, its ``status`` and the repaired ``content_id``.

    A link that leads to a catalog film stays, whatever the numbers say:
    'confirmed' if they are equal, 'conflict' if they differ, 'unchecked' if
    one is missing.  Others are 'repaired' where a film has the link's number
    (the smallest id of several), else 'unlinked'.
    """
    number = lambda pattern: F.regexp_extract("imdb_id", pattern, 1).try_cast("decimal(38,0)")
    # The number comes from the very row that the catalog film was made of.
    numbers = raw_meta.select(F.struct("src_file", "src_row").alias("meta_order"), number(r"\Att([0-9]+)\z").alias("imdb"))
    films = full_catalog.select("content_id", "meta_order").join(numbers, "meta_order").select("content_id", "imdb")
    by_number = films.filter(F.col("imdb").isNotNull()).groupBy("imdb").agg(F.min("content_id").alias("imdb_content_id"))
    linked = films.select(F.col("content_id").alias("tmdb_id"), F.col("imdb").alias("film_imdb"), F.lit(True).alias("found"))
    rows = links.withColumn("imdb", number(r"\A([0-9]+)\z")).join(by_number, "imdb", "left").join(linked, "tmdb_id", "left")
    status = (F.when(F.col("found") & (F.col("imdb").isNull() | F.col("film_imdb").isNull()), "unchecked")
              .when(F.col("found"), F.when(F.col("imdb") == F.col("film_imdb"), "confirmed").otherwise("conflict"))
              .when(F.col("imdb_content_id").isNotNull(), "repaired").otherwise("unlinked"))
    content = F.when(F.col("found"), F.col("tmdb_id")).otherwise(F.col("imdb_content_id"))
    return rows.select("movie_id", "tmdb_id", "imdb_content_id", content.alias("content_id"), status.alias("status"))
