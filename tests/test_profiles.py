"""Worked examples of histories, taste profiles and catalog summaries, on made-up films."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkrec.operators import catalog as cat
from sparkrec.operators import profiles, title_recs

T0 = dt.datetime(2020, 1, 1)
FILMS = [
    (1, "Red Sea", 1994, 8.0, 5.0, 100, ["Drama", "War"], ["Ann Li", "Bo Ek", "Cy Fo"], "Di Go", "one two"),
    (2, "Blue Sky", 1999, 6.0, 200.0, 100, ["Drama"], ["Ann Li"], "Di Go", "one two three four"),
    (3, "red sea ", 0, 7.0, 9.0, 50, [], [], "", ""),
]
SCHEMA = ("content_id long, title string, year int, vote_average double, popularity double, vote_count long, "
          "genres array<string>, cast_top array<string>, director string, overview string")


@pytest.fixture(scope="module")
def films(spark):
    return spark.createDataFrame(FILMS, SCHEMA)


@pytest.fixture(scope="module")
def history(spark, films):
    valid = spark.createDataFrame(
        [(7, 10, 4.0, T0), (7, 20, 3.0, T0), (7, 30, 5.0, T0), (7, 40, 5.0, T0), (8, 10, 0.5, T0)],
        "user_id long, movie_id long, rating double, rated_at timestamp_ntz")
    links = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, None), (50, 1)], "movie_id long, tmdb_id long")
    return profiles.user_history(valid, links, films, min_rating=2.5)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_keeps_linked_films_rated_high_enough(history):
    assert _rows(history.select("user_id", "movie_id", "content_id", "rating")) == [(7, 10, 1, 4.0), (7, 20, 2, 3.0), (7, 30, 3, 5.0)]


def test_title_lists_match_every_film_of_that_title_once(spark, films):
    listed = spark.createDataFrame([(1, " RED SEA", 4.0), (1, "red sea", 4.0), (1, "No Such Film", 5.0)], "profile_id long, movie_title string, rating double")
    assert _rows(profiles.profile_history(listed, films)) == [(1, 1, 4.0), (1, 3, 4.0)]


def test_taste_of_one_user(history, films):
    rows = profiles.with_films(history, films)
    assert _rows(profiles.taste_summary(rows, "user_id")) == [(7, 3, 7.0, 1996, 2)]
    assert [r[2] for r in _rows(profiles.genre_affinity(rows))] == [2, 1]
    assert _rows(profiles.decade_affinity(rows)) == [(7, "1990s", 2)]
    assert [(r["rank"], r.display_name, r.n_movies) for r in profiles.top_directors(rows).collect()] == [(1, "Di Go", 2)]
    actors = sorted((r["rank"], r.display_name, r.n_movies) for r in profiles.top_actors(rows).collect())
    assert actors == [(1, "Ann Li", 2), (2, "Bo Ek", 1), (3, "Cy Fo", 1)]
    assert _rows(profiles.rating_histogram(rows)) == [(7, 3.0, 1), (7, 4.0, 1), (7, 5.0, 1)]
    listing = sorted((r["rank"], r.content_id) for r in profiles.history_listing(rows).collect())
    assert listing == [(1, 1), (2, 3), (3, 2)]


def test_catalog_summaries(films):
    assert _rows(cat.releases_per_decade(films)) == [(1990, 2)]
    assert _rows(cat.quality_popularity_points(films)) == [(1, 8.0, 5.0)]
    words = cat.overview_length_histogram(films, n_bins=2).collect()
    assert sum(r.n_films for r in words) == 2 and words[0].mean_words == 2.0


def test_title_belongs_to_the_film_that_comes_first(spark):
    full = spark.createDataFrame([(5, "Red Sea", ("f", 9)), (6, " red sea", ("f", 2))], "content_id long, title string, meta_order struct<src_file: string, src_row: long>")
    titles = cat.title_index(full)
    assert _rows(titles) == [("red sea", 6)]
    asked = spark.createDataFrame([(1, 7, T0, "red sea"), (2, 7, T0, "blue")], "request_id long, user_id long, requested_at timestamp_ntz, title_key string")
    got = title_recs.resolve_requests(asked, titles).select("request_id", "content_id", "matched")
    assert sorted(map(tuple, got.collect())) == [(1, 6, True), (2, None, False)]


def test_history_parts_follow_the_number_of_rows(spark, odd, monkeypatch):
    """However few bytes the stored histories take, no part has many more rows than a task should group."""
    from sparkrec.operators import profiles
    from sparkrec.plans.dataset import Dataset

    monkeypatch.setattr(profiles, "TASK_ROWS", 100, raising=False)
    rows = Dataset(spark, odd).history_rows
    parts = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.collect_set("user_id").alias("users")).collect()
    n = sum(p.n for p in parts)
    assert rows.rdd.getNumPartitions() >= n / 100 > 8
    assert sum(len(p.users) for p in parts) == rows.select("user_id").distinct().count()
    assert profiles.genre_affinity(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_taste_summary_groups_the_histories_once(spark):
    """Joining separate groupings of the same rows held several tables of all users in one task."""
    rows = spark.createDataFrame(
        [(1, 6.0, 1994, ["Drama", "War"]), (1, 8.0, 0, ["drama", None]), (2, 5.0, 1990, None), (3, None, None, [])],
        "user_id long, vote_average double, year int, genres array<string>")
    summary = profiles.taste_summary(rows, "user_id")
    assert _rows(summary.fillna(0.0)) == [(1, 2, 7.0, 1994, 2), (2, 1, 5.0, 1990, 0), (3, 1, 0.0, 0, 0)]
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
