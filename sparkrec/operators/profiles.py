"""Taste profiles: histories of liked catalog films and their breakdowns.

A history row is one rating of a film found in the catalog through the id
bridge (or one listed title of a profile).  The bridge and the catalog are
joined to each other first (two catalog-sized tables), so the rating log is
joined only once; AQE splits the partition of a film that holds a large share
of ratings.  All breakdowns are per-user aggregates followed by small per-user
windows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import joined_tokens, name_token, title_key
from .common import top_k_per_group

MIN_RATING = 3.5
TOP_PEOPLE = 8
#: History rows that one task groups at a time; each may count towards several genres or people.
TASK_ROWS = 250_000


def linked_catalog(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """(movie_id, content_id) for films whose tmdb id has a catalog row."""
    l = links.filter(F.col("tmdb_id").isNotNull()).select("movie_id", F.col("tmdb_id").alias("content_id"))
    return l.join(catalog.select("content_id"), "content_id").select("movie_id", "content_id")


def user_history(valid: DataFrame, links: DataFrame, catalog: DataFrame, min_rating: float = MIN_RATING) -> DataFrame:
    """(user_id, movie_id, content_id, rating, rated_at) for ratings >= ``min_rating``."""
    liked = valid.filter(F.col("rating") >= min_rating)
    return liked.join(linked_catalog(links, catalog), "movie_id").select(
        "user_id", "movie_id", "content_id", "rating", "rated_at"
    )


def profile_history(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """(profile_id, content_id, rating): every catalog film whose title key is listed."""
    listed = profiles.select("profile_id", title_key(F.col("movie_title")).alias("title_key"), "rating")
    films = catalog.select("content_id", title_key(F.col("title")).alias("title_key"))
    return listed.join(films, "title_key").select("profile_id", "content_id", "rating").distinct()


def with_films(history: DataFrame, catalog: DataFrame) -> DataFrame:
    return history.join(catalog, "content_id")


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows``, a stored table, in as many parts by ``key`` as its number of rows asks for.

    Repeated film details take so few bytes in a file that parts made by size
    hold ever more rows, and grouping them ever more memory.
    """
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS)), key)


def taste_summary(rows: DataFrame, key: str) -> DataFrame:
    """Per ``key``: history rows, mean vote average, floor of mean known year, distinct genre tokens.

    Few different genre lists occur in a history, so one grouping keeps them
    and counts their tokens at the end.
    """
    tokens = F.filter(F.transform("genres", name_token), lambda token: token.isNotNull())
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.avg("vote_average").alias("avg_vote"),
        F.floor(F.avg(F.when(F.col("year") > 0, F.col("year")))).cast("int").alias("avg_year"),
        F.size(F.array_distinct(F.flatten(F.collect_set(tokens)))).cast("long").alias("n_genres"),
    )


def genre_affinity(rows: DataFrame, key: str = "user_id") -> DataFrame:
    """Per ``key`` and genre token: history rows whose film carries the token (blank tokens dropped)."""
    tokens = rows.select(key, F.explode(F.array_distinct(F.transform("genres", name_token))).alias("genre"))
    return tokens.filter(F.col("genre") != "").groupBy(key, "genre").agg(F.count(F.lit(1)).alias("n_movies"))


def decade_affinity(rows: DataFrame, key: str = "user_id") -> DataFrame:
    decade = F.concat((F.floor(F.col("year") / 10) * 10).cast("int").cast("string"), F.lit("s"))
    return rows.filter(F.col("year") > 0).groupBy(key, decade.alias("decade")).agg(F.count(F.lit(1)).alias("n_movies"))


def _top_people(people: DataFrame, key: str, n: int) -> DataFrame:
    counted = people.filter(F.col("token") != "").groupBy(key, "token").agg(
        F.count(F.lit(1)).alias("n_movies"), F.min("name").alias("display_name")
    )
    ranked = top_k_per_group(counted, [key], [F.desc("n_movies"), F.asc("token")], n)
    return ranked.select(key, F.col("rank").cast("int").alias("rank"), "token", "display_name", "n_movies")


def top_directors(rows: DataFrame, key: str = "user_id", n: int = TOP_PEOPLE) -> DataFrame:
    people = rows.select(key, F.col("director").alias("name"), name_token(F.col("director")).alias("token"))
    return _top_people(people, key, n)


def top_actors(rows: DataFrame, key: str = "user_id", n: int = TOP_PEOPLE) -> DataFrame:
    """Counts history rows per cast token over each film's first three cast names."""
    cast = rows.select(key, F.explode("cast_top").alias("name")).withColumn("token", name_token(F.col("name")))
    return _top_people(cast, key, n)


def rating_histogram(rows: DataFrame, key: str = "user_id") -> DataFrame:
    return rows.filter(F.col("rating").isNotNull()).groupBy(key, "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def history_listing(rows: DataFrame, key: str = "user_id") -> DataFrame:
    order = [F.desc("vote_average"), F.asc("content_id"), F.desc("rating"), F.asc("rated_at")]
    from pyspark.sql import Window

    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.select(
        key, F.col("rank").cast("int").alias("rank"), "content_id", "rating", "title", "year",
        joined_tokens(F.col("genres")).alias("genres"), name_token(F.col("director")).alias("director"),
        joined_tokens(F.col("cast_top")).alias("cast"), "vote_average", "popularity",
    )


def user_report(valid: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary for every distinct user of the valid ratings; users without history get zeros."""
    users = valid.select("user_id").distinct()
    out = users.join(summary, "user_id", "left")
    return out.select(
        "user_id", F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies"), "avg_vote", "avg_year",
        F.coalesce("n_genres", F.lit(0)).cast("long").alias("n_genres"),
    )
